"""Tests for the Cassandra view store, using an in-memory fake and a placeholder host name."""

import re
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader, DataFrameWriter

from footfall.plans.live import external_store_publish
from footfall.sources.cassandra import CASSANDRA_FORMAT, CassandraViews
from footfall.sources.stores import open_view_store
from footfall.sources.views import REAL_TIME_VIEW, TOP_ITEMS, VERSIONED_EVENT_RATE
from tests.builders import collect_rows, make_df

CASSANDRA_URI = "cassandra://views.example:9142/shop"


class FakeCassandra:
    """In-memory fake that creates tables from CQL DDL and enforces Cassandra and connector constraints."""

    def __init__(self, spark):
        self.spark = spark
        self.calls = []
        self.declared = {}
        self.rows = {}

    def execute(self, statement: str) -> None:
        self.calls.append(statement.split(" IF NOT EXISTS ")[0])
        if match := re.search(
            r'"shop"\."(\w+)" \((.*), PRIMARY KEY \((.*)\)\)', statement
        ):
            self.declared[match[1]] = dict(
                re.findall(r'"(\w+)" (\w+)', match[2])
            ), re.findall(r"\w+", match[3])
            self.rows.setdefault(match[1], {})

    def save(self, rows, mode: str, **options: str) -> None:
        self.calls.append(mode)
        (column_types, primary_key), rows_by_key = self._table(options)
        if mode == "overwrite":
            assert options["confirm.truncate"] == "true"
            rows_by_key.clear()
        for row in rows.toArrow().to_pylist():
            assert row[primary_key[0]] != "" and all(
                uuid.UUID(row[name])
                for name in column_types
                if column_types[name] == "uuid"
            )
            rows_by_key[tuple(row[name] for name in primary_key)] = tuple(
                row[name] for name in sorted(column_types)
            )

    def load(self, **options: str):
        (column_types, _), rows_by_key = self._table(options)
        schema = ", ".join(
            f"{name} {re.sub('text|uuid', 'string', column_types[name])}"
            for name in sorted(column_types)
        )
        return make_df(self.spark, rows_by_key.values(), schema)

    def _table(self, options: dict[str, str]) -> tuple:
        address = [
            options[f"spark.cassandra.connection.{part}"] for part in ("host", "port")
        ]
        assert (options["format"], options["keyspace"], *address) == (
            CASSANDRA_FORMAT,
            "shop",
            "views.example",
            "9142",
        )
        return self.declared[options["table"]], self.rows[options["table"]]


@pytest.fixture
def cassandra(spark, monkeypatch) -> FakeCassandra:
    fake = FakeCassandra(spark)
    monkeypatch.setattr(
        CassandraViews, "execute", lambda _, statement: fake.execute(statement)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: fake.save(writer._df, **options),
    )
    monkeypatch.setattr(
        DataFrameReader, "load", lambda _, **options: fake.load(**options)
    )
    return fake


def make_top_items_df(spark, *event_types: str, count: int = 1):
    return make_df(
        spark,
        [(event_type, "i", count, 1) for event_type in event_types],
        TOP_ITEMS.schema,
    )


def test_ddl_declares_column_types_and_primary_keys(spark):
    store = open_view_store(spark, CASSANDRA_URI)
    keyspace_ddl, table_ddl = store.statements(REAL_TIME_VIEW)
    assert keyspace_ddl.endswith(
        "replication = {'class': 'SimpleStrategy', 'replication_factor': 1}"
    )
    assert table_ddl.endswith(
        '("id" uuid, "event" text, "count" int, "time_stamp" timestamp, PRIMARY KEY ("id"))'
    )
    assert store.statements(TOP_ITEMS)[1].endswith(
        'PRIMARY KEY ("event", "rank", "itemid"))'
    )


def test_replace_truncates_table_and_upsert_does_not(spark, cassandra):
    store = open_view_store(spark, CASSANDRA_URI)
    store.replace(TOP_ITEMS, make_top_items_df(spark, "old"))
    store.replace(TOP_ITEMS, make_top_items_df(spark, "", "\x1b", "view"))
    store.upsert(TOP_ITEMS, make_top_items_df(spark, "", "new", count=2))
    assert cassandra.calls == [
        "CREATE KEYSPACE",
        "CREATE TABLE",
        "overwrite",
        "overwrite",
        "append",
    ]
    assert collect_rows(store.read(TOP_ITEMS), "event", "total_count") == [
        ("", 2),
        ("\x1b", 1),
        ("new", 2),
        ("view", 1),
    ]


@pytest.mark.parametrize(
    "event, problem",
    [(None, "is null"), ("x" * 70_000, "too long")],
    ids=["null", "long"],
)
def test_invalid_key_fails_before_table_is_truncated(spark, cassandra, event, problem):
    store = open_view_store(spark, CASSANDRA_URI)
    store.replace(TOP_ITEMS, make_top_items_df(spark, "view"))
    with pytest.raises(PySparkException, match=problem):
        store.replace(TOP_ITEMS, make_top_items_df(spark, event))
    assert collect_rows(store.read(TOP_ITEMS), "event") == [("view",)]


def test_upsert_rejects_versioned_view(spark):
    with pytest.raises(ValueError, match="versioned"):
        open_view_store(spark, CASSANDRA_URI).upsert(
            VERSIONED_EVENT_RATE, make_top_items_df(spark)
        )


def test_publish_creates_all_tables_first_and_matches_parquet_store(
    spark, odd_shop, cassandra
):
    view_stats = collect_rows(external_store_publish(spark, odd_shop, CASSANDRA_URI))
    assert cassandra.calls[:16] == ["CREATE KEYSPACE", "CREATE TABLE"] * 8
    assert view_stats == collect_rows(external_store_publish(spark, odd_shop))
    assert all(n_rows == n_keys > 0 for *_, n_rows, n_keys in view_stats)
