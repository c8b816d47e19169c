"""Tests for archive loads, compaction, backfill and the aggregates derived from the archive."""

import json
from datetime import date
from pathlib import Path

import pytest

from footfall.jobs.batch_views import load_window_counts, refresh_batch_views
from footfall.jobs.item_totals import APPLIED_LOADS, ITEM_TOTALS, apply_load
from footfall.jobs.upkeep import backfill, compact
from footfall.schemas import EXPORT_SCHEMA
from footfall.sources.archive import Archive
from footfall.sources.views import (
    CONVERSION,
    ITEMSETS,
    TOP_ABANDONED,
    TOP_ITEMS,
    WINDOW_COUNTS,
)
from tests.builders import (
    at,
    make_events_df,
    payload,
    get_physical_plan,
    collect_rows,
    make_df,
)

SECONDS_PER_DAY = 86400


def test_read_returns_history_and_only_committed_loads(spark, archive):
    make_events_df(spark, [(0, "v", "view", "history")]).write.parquet(
        archive.folder.path
    )
    for index, file in enumerate(list(Path(archive.folder.path).glob("part-*"))):
        file.rename(file.with_name(f"{index:06d}_0"))
    uncommitted_writer = make_events_df(spark, [(1, "v", "view", "unfinished")]).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{archive.folder.path}/loads/000001")
    archive.append(make_events_df(spark, [(2, "v", "view", "loaded")]))
    assert collect_rows(archive.read(), "itemid") == [("history",), ("loaded",)]


def test_compaction_partitions_by_date_and_limits_rows_per_file(spark, tmp_path):
    first_day_rows = [(second, "v", "view", "i") for second in range(5)]
    events_df = make_events_df(
        spark,
        [
            *first_day_rows,
            *first_day_rows,
            (SECONDS_PER_DAY, "v", "view", "i"),
            (None, "v", "view", "i"),
        ],
    )
    compact(events_df, str(tmp_path / "once"), max_rows_per_file=3)
    compacted = Archive(spark, str(tmp_path / "once"))
    compact(compacted.read(), str(tmp_path / "twice"))

    file_counts = {
        day_dir.name.partition("=")[2]: len(list(day_dir.glob("*.parquet")))
        for day_dir in tmp_path.glob("once/event_*")
    }
    assert file_counts == {
        "2025-04-28": 2,
        "2025-04-29": 1,
        "__HIVE_DEFAULT_PARTITION__": 1,
    }
    assert collect_rows(Archive(spark, str(tmp_path / "twice")).read()) == collect_rows(
        events_df.distinct()
    )
    day_df = compacted.read(date(2025, 4, 29))
    assert collect_rows(day_df, "timestamp") == [(at(SECONDS_PER_DAY),)]
    assert "PartitionFilters: [isnotnull(event_date" in get_physical_plan(day_df)


def test_append_after_compaction_preserves_partition_pruning(spark, archive):
    compact(
        make_events_df(
            spark, [(0, "v", "view", "a"), (SECONDS_PER_DAY, "v", "view", "b")]
        ),
        archive.folder.path,
    )
    archive.append(
        make_events_df(
            spark,
            [
                (SECONDS_PER_DAY + 1, "v", "view", "c"),
                (2 * SECONDS_PER_DAY, "v", "view", "d"),
            ],
        )
    )
    day_df = archive.read(date(2025, 4, 29))
    assert not any("2025-04-30" in file for file in day_df.inputFiles())
    assert collect_rows(day_df, "itemid") == [("b",), ("c",)]
    assert "PartitionFilters: [isnotnull(event_date" in get_physical_plan(day_df)


def test_backfill_is_idempotent(spark, archive):
    archive.append(make_events_df(spark, [(0, "v", "view", "archived")] * 2))
    exported = [
        json.loads(payload(seconds, item=item))
        for seconds, item in [(0, "known"), (1, "new"), (1, "again")]
    ]
    files_df = make_df(
        spark, [("a.json", json.dumps(exported)), ("cut off.json", "[{")], EXPORT_SCHEMA
    )
    assert collect_rows(backfill(files_df, archive), "itemid") == [("new",)]
    assert backfill(files_df, archive).isEmpty()
    assert collect_rows(archive.read(), "itemid") == [
        ("archived",),
        ("archived",),
        ("new",),
    ]


def test_refresh_overwrites_views_and_optionally_keeps_conversion_history(spark, store):
    def make_purchase_df(item):
        return make_events_df(
            spark, [(0, "v", "addtocart", item), (1, "v", "transaction", item)]
        )

    refresh_batch_views(make_purchase_df("old"), store)
    refresh_batch_views(make_purchase_df("new"), store)
    for view, column in {
        TOP_ITEMS: "itemid",
        TOP_ABANDONED: "itemid",
        ITEMSETS: "items",
    }.items():
        assert set(collect_rows(store.read(view), column)) == {("new",)}
    assert store.read(CONVERSION).count() == 1
    refresh_batch_views(make_purchase_df("new"), store, keep_conversion_history=True)
    assert store.read(CONVERSION).count() == 2


def test_window_counts_are_upserted(spark, store):
    load_window_counts(
        make_events_df(spark, [(0, "v", "view", "i"), (30, "v", "view", "i")]), store
    )
    load_window_counts(
        make_events_df(spark, [(30, "v", "view", "i"), (59.999, "v", "view", "i")]),
        store,
    )
    assert collect_rows(store.read(WINDOW_COUNTS), "window_start", "count") == [
        (at(0), 1),
        (at(30), 2),
    ]


def test_loads_are_applied_exactly_once_and_in_order(spark, store, monkeypatch):
    load_df = make_events_df(spark, [(0, "v", "view", "i")])
    original_upsert = store.upsert

    def fail_on_applied_loads_upsert(view, df):
        if view == APPLIED_LOADS:
            raise InterruptedError
        original_upsert(view, df)

    assert apply_load(load_df, 1, store)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "upsert", fail_on_applied_loads_upsert)
        apply_load(load_df, 2, store)
    assert apply_load(load_df, 2, store)
    assert not apply_load(load_df, 2, store)
    assert not apply_load(load_df, 1, store)
    with pytest.raises(ValueError, match="load 3 must come first"):
        apply_load(load_df, 4, store)
    assert collect_rows(store.read(ITEM_TOTALS), "total_count", "last_load") == [(2, 2)]
