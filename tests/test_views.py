"""Check that keyed views hold one row per key and stay consistent after failed writes."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from footfall.sources.stores import ParquetViews
from footfall.sources.views import View
from tests.builders import at, collect_rows, make_df

STOCK_VIEW = View("stock", "item string, amount int", key=("item",))


@pytest.fixture
def stock(spark):
    return lambda *rows: make_df(spark, rows, "item string, amount bigint")


def test_new_view_is_empty_with_declared_schema(store):
    with pytest.raises(FileNotFoundError):
        store.read(STOCK_VIEW)
    store.create(STOCK_VIEW)
    assert store.read(STOCK_VIEW).dtypes == [("item", "string"), ("amount", "int")]
    assert store.read(STOCK_VIEW).isEmpty()


def test_recreating_view_with_different_key_raises(store):
    store.create(STOCK_VIEW)
    with pytest.raises(ValueError, match="another key"):
        store.create(replace(STOCK_VIEW, key=("amount",)))


def test_upsert_keeps_other_keys_and_replace_does_not(store, stock):
    store.replace(STOCK_VIEW, stock(("a", 1), ("b", 2)))
    store.upsert(STOCK_VIEW, stock(("b", None), ("c", 3)))
    snapshot_df = store.read(STOCK_VIEW)
    store.replace(STOCK_VIEW, stock(("d", 4)))
    assert collect_rows(store.read(STOCK_VIEW)) == [("d", 4)]
    assert collect_rows(snapshot_df) == [("a", 1), ("b", None), ("c", 3)]


def test_versioned_view_keeps_highest_version_regardless_of_write_order(store, stock):
    versioned_view = replace(STOCK_VIEW, version="amount")
    for rows in ([("a", 5), ("a", 9)], [("a", 7)], [("a", 7)]):
        store.upsert(versioned_view, stock(*rows))
    assert collect_rows(store.read(versioned_view)) == [("a", 9)]


@pytest.mark.parametrize(
    "rows, problem",
    [
        ([(None, 1)], "is null"),
        ([("a", 2**31)], "does not fit"),
        ([("a", 2), ("a", 3)], "is repeated"),
    ],
)
def test_failed_replace_leaves_view_unchanged(store, stock, rows, problem):
    store.replace(STOCK_VIEW, stock(("a", 1)))
    with pytest.raises(PySparkException, match=problem):
        store.replace(STOCK_VIEW, stock(*rows))
    store.upsert(STOCK_VIEW, stock(("b", 2)))
    assert collect_rows(store.read(STOCK_VIEW)) == [("a", 1), ("b", 2)]


def test_repeated_upserts_trigger_compaction(spark, tmp_path, stock):
    store = ParquetViews(spark, str(tmp_path), fold_after=2)
    for amount in range(5):
        store.upsert(STOCK_VIEW, stock(("a", amount), (str(amount), 0)))
    assert collect_rows(store.read(STOCK_VIEW)) == [
        *((str(n), 0) for n in range(5)),
        ("a", 4),
    ]
    assert len(store.superseded()) == 2
    assert not any(
        old_path in file
        for old_path in store.superseded()
        for file in store.read(STOCK_VIEW).inputFiles()
    )


def test_compaction_and_recent_reads_skip_old_partitions(spark, tmp_path):
    view = View("readings", "time timestamp, amount int", key=("time",), time="time")
    store = ParquetViews(spark, str(tmp_path), fold_after=2)
    today = at(0)
    history = [(at(-86400 * days_ago), days_ago) for days_ago in range(30, 0, -1)]
    store.replace(view, make_df(spark, history, view.schema))
    old_files = set(store.read(view).inputFiles())
    for amount in range(5):
        store.upsert(view, make_df(spark, [(today, amount)], view.schema))

    assert len(old_files) == 30 and old_files < set(store.read(view).inputFiles())
    assert old_files.isdisjoint(store.read(view, since=today).inputFiles())
    assert collect_rows(store.read(view, since=today)) == [(today, 4)]
    store.upsert(view, make_df(spark, [(history[0][0], None)], view.schema))
    assert collect_rows(store.read(view)) == [
        (history[0][0], None),
        *history[1:],
        (today, 4),
    ]
    active_files = set(store.read(view).inputFiles())
    superseded_paths = store.superseded()
    for file in tmp_path.rglob("*.parquet"):
        assert any(map(file.is_relative_to, superseded_paths)) != (
            f"file://{file}" in active_files
        )
