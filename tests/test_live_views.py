"""Tests for the live views across multiple micro-batches and restarts. All messages are synthetic."""

import re
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark import SparkFiles
from pyspark.errors import StreamingQueryException

from footfall.jobs.item_totals import (
    merged_counts,
    refresh_batch_counts,
    start_live_counts,
)
from footfall.jobs.system import start_live
from footfall.plans.live import live_topic_run
from footfall.plans.sql import load_sql
from footfall.session import session_settings
from footfall.sources.stores import ParquetViews
from footfall.sources.views import EVENT_RATE, REAL_TIME_VIEW
from footfall.streaming import carts, speed, visits
from footfall.streaming.monitor import format_progress
from footfall.streaming.runner import COUNT_STATE_SETTING, await_queries
from tests.builders import (
    MESSAGE_ARROW_SCHEMA,
    at,
    make_events_df,
    to_epoch_millis,
    payload,
    collect_rows,
    write_rows,
)
from tests.compare import assert_matches, run_duckdb_query


@pytest.fixture
def feed(inbox, store, streams):
    """Provide a function that delivers messages and runs a streaming job until it has processed them."""

    def deliver_and_run(start_query, *payloads):
        inbox.deliver(*payloads)
        query = start_query(inbox.stream(), store, streams)
        await_queries(query)
        return query

    return deliver_and_run


@pytest.mark.parametrize(
    "start, view, name",
    [
        (speed.start_event_rates, EVENT_RATE, "speed_event_rates"),
        (
            speed.start_sliding_conversion,
            speed.LIVE_CONVERSION,
            "stream_sliding_conversion",
        ),
        (speed.start_top_items, speed.LIVE_TOP_ITEMS, "stream_top_items"),
        (carts.start_cart_outcomes, carts.CART_OUTCOMES, "stream_cart_timeouts"),
    ],
)
def test_view_matches_sql_after_multiple_micro_batches(
    spark, odd_shop, inbox, streams, tmp_path, start, view, name
):
    payloads = run_duckdb_query(odd_shop, "FROM event_messages ORDER BY msg_offset")[
        "payload"
    ].to_pylist()
    store = ParquetViews(spark, str(tmp_path / "folded often"), fold_after=3)
    long_watermark_config = replace(streams, lateness=timedelta(days=36_500))
    for offset in range(0, len(payloads), 200):
        inbox.deliver(*payloads[offset : offset + 200])
        await_queries(start(inbox.stream(), store, long_watermark_config))

    result_df = (
        carts.get_resolved_carts(store.read(view))
        if view == carts.CART_OUTCOMES
        else store.read(view)
    )
    assert store.superseded()
    assert_matches(result_df, odd_shop, load_sql(name))


def test_updated_window_is_upserted_with_new_total(feed, store):
    feed(speed.start_event_rates, payload(1), payload(2), payload(10, event="wishlist"))
    feed(speed.start_event_rates, payload(2), payload(3))
    assert collect_rows(store.read(EVENT_RATE)) == [
        (at(0), at(10), 3, 0, 0),
        (at(10), at(20), 0, 0, 0),
    ]


def test_future_event_is_clamped_to_max_lead_and_counted_once(feed, store):
    def start_with_max_lead(messages_df, store, streams):
        return speed.start_event_rates(
            messages_df, store, replace(streams, max_lead=timedelta(seconds=15))
        )

    feed(start_with_max_lead, payload(10**6), payload(10**7))
    feed(start_with_max_lead, payload(10**6), payload(1))
    assert collect_rows(store.read(EVENT_RATE), "window_start", "n_view") == [
        (at(0), 1),
        (at(10), 2),
    ]


def test_running_count_snapshots_are_complete_and_cumulative(feed, store):
    feed(speed.start_running_counts, payload(1), payload(2, event=None))
    feed(speed.start_running_counts, payload(3))
    rows = collect_rows(
        store.read(REAL_TIME_VIEW), "time_stamp", "event", "count", "id"
    )
    timestamps = sorted({row[0] for row in rows})
    snapshots = [
        {event: count for row_ts, event, count, _ in rows if row_ts == snapshot_ts}
        for snapshot_ts in timestamps
    ]

    assert (snapshots[0], snapshots[-1]) == ({None: 1, "view": 1}, {None: 1, "view": 2})
    assert len({row[3] for row in rows}) == len(rows) == 2 * len(snapshots)


def test_small_state_store_does_not_preallocate_disk_space(feed):
    def list_manifests():
        return set(
            Path(SparkFiles.getRootDirectory()).parent.glob(
                "StateStoreId*/*/MANIFEST-*"
            )
        )

    existing_manifests = list_manifests()
    feed(speed.start_event_rates, payload(1))
    assert (
        max(
            file.stat().st_blocks * 512
            for file in list_manifests() - existing_manifests
        )
        < 2**20
    )


@pytest.mark.parametrize(
    "start",
    [speed.start_running_counts, speed.start_event_rates, speed.start_top_items],
)
def test_dedup_performs_one_state_lookup_per_event(feed, start):
    query = feed(start, *map(payload, range(500)))
    dedup_operators = [
        op
        for progress in query.recentProgress
        for op in progress.stateOperators
        if op.operatorName == "dedupe"
    ]
    assert sum(op.numRowsRemoved for op in dedup_operators) == 480
    assert sum(op.customMetrics["rocksdbGetCount"] for op in dedup_operators) == 500
    assert format_progress(query.lastProgress).endswith(" MB in state")


def test_state_row_tracking_can_be_toggled_between_runs(spark, feed, store):
    edge_cases = [
        None,
        "",
        payload(None),
        payload(1, None),
        payload(2, item=None),
        payload(3, event=None),
    ]
    with session_settings(spark, {COUNT_STATE_SETTING: "true"}):
        feed(speed.start_top_items, *edge_cases, payload(4))
    feed(speed.start_top_items, *edge_cases, payload(4), payload(5))
    with session_settings(spark, {COUNT_STATE_SETTING: "true"}):
        query = feed(speed.start_top_items, *edge_cases, *map(payload, range(2, 7)))

    assert collect_rows(store.read(speed.LIVE_TOP_ITEMS)) == [
        (at(0), "view", 1, "i", 4)
    ]
    assert format_progress(query.lastProgress).endswith("holds 9 in state")


@pytest.mark.parametrize(
    "start",
    [speed.start_running_counts, speed.start_event_rates, speed.start_top_items],
)
def test_unused_columns_are_pruned_before_arrow_udfs(feed, capsys, start):
    feed(start, payload(1)).explain()
    arrow_plan_text = " ".join(
        line for line in capsys.readouterr().out.splitlines() if "InArrow" in line
    )
    columns = set(re.findall(r"(\w+)#\d+", arrow_plan_text))
    assert columns == {
        "group_number",
        "msg_offset",
        "visitorid",
        "timestamp",
        "itemid",
        "event",
    }


def test_item_id_breaks_offset_ties_in_view_without_item_column(feed, inbox, store):
    payloads_by_file = {
        "first": [
            payload(1, item="b"),
            payload(2, None, item="a"),
            payload(3, event=None),
            payload(None),
            None,
        ],
        "second": [
            payload(1, event="addtocart", item="a"),
            payload(2, None, "transaction", None),
            payload(3),
            "",
        ],
    }
    for name, payloads in payloads_by_file.items():
        messages = [(offset, at(0), text) for offset, text in enumerate(payloads)]
        write_rows(inbox.folder / f"{name}.parquet", MESSAGE_ARROW_SCHEMA, messages * 2)
    feed(speed.start_event_rates)
    assert collect_rows(store.read(EVENT_RATE)) == [(at(0), at(10), 2, 1, 0)]


def test_query_failure_stops_both_speed_layer_queries(spark, feed, store, monkeypatch):
    original_upsert = store.upsert

    def fail_on_event_rate_upsert(view, df):
        if view == EVENT_RATE:
            raise OSError("the store is full")
        original_upsert(view, df)

    def start_without_drain(messages_df, store, streams):
        return speed.start_speed_layer(
            messages_df, store, replace(streams, drain=False)
        )

    monkeypatch.setattr(store, "upsert", fail_on_event_rate_upsert)
    with pytest.raises(StreamingQueryException, match="the store is full"):
        feed(start_without_drain, payload(1))
    assert not spark.streams.active


def test_live_pipeline_processes_new_messages_while_running(
    inbox, archive, store, streams
):
    long_running_config = replace(streams, drain=False, trigger=timedelta(seconds=0.2))
    queries = list(start_live(inbox.topic, archive, store, long_running_config))
    try:
        for second in (1, 2):
            inbox.deliver(payload(second))
            for query in queries:
                query.processAllAvailable()
            assert archive.read().count() == second
            assert collect_rows(store.read(EVENT_RATE), "n_view") == [(second,)]
    finally:
        for query in queries:
            query.stop()


def test_archive_and_live_view_counts_are_consistent(spark, odd_shop):
    ingested_events = run_duckdb_query(odd_shop, load_sql("raw_ingest")).to_pylist()
    view_events = [event for event in ingested_events if event["event"] == "view"]
    assert dict(collect_rows(live_topic_run(spark, odd_shop), "output", "n_view")) == {
        "archive": len(view_events),
        REAL_TIME_VIEW.name: len(view_events),
        EVENT_RATE.name: sum(event["timestamp"] is not None for event in view_events),
    }


def test_outranked_item_is_removed_from_top_k(feed, store):
    def start_top_two(*args):
        return speed.start_top_items(*args, k=2)

    feed(
        start_top_two,
        payload(0, event="addtocart", item="z"),
        *(payload(1, str(n), item=i) for n, i in enumerate("aabc")),
    )
    feed(start_top_two, payload(2, item="c"), payload(3, item="c"))
    top_items = collect_rows(
        store.read(speed.LIVE_TOP_ITEMS), "event", "rank", "itemid", "total_count"
    )
    assert top_items == [
        ("addtocart", 1, "z", 1),
        ("view", 1, "c", 3),
        ("view", 2, "a", 2),
    ]


def test_visitor_is_counted_once_across_micro_batches(feed, store):
    feed(speed.start_active_visitors, payload(1, "a"), payload(2, ""))
    feed(speed.start_active_visitors, payload(1, "a"), payload(3, None))
    assert collect_rows(store.read(speed.LIVE_VISITORS)) == [(at(0), 3, 2)]


def test_carts_are_resolved_by_later_micro_batches_and_evicted_from_state(feed, store):
    def collect_resolved_carts(now):
        return collect_rows(
            carts.get_resolved_carts(store.read(carts.CART_OUTCOMES), now),
            "itemid",
            "bought_at",
            "abandoned",
        )

    feed(
        carts.start_cart_outcomes,
        *(payload(1799, event="addtocart", item=item) for item in "ab"),
    )
    assert collect_resolved_carts(at(1800)) == []
    query = feed(
        carts.start_cart_outcomes,
        payload(3599, event="transaction", item="a"),
        payload(3599.001, event="transaction", item="b"),
        payload(9000, event="addtocart", item="c"),
    )
    assert collect_resolved_carts(at(9000)) == [
        ("a", at(3599), False),
        ("b", None, True),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_new_event_for_hot_key_writes_only_changed_carts(spark, feed, store):
    def count_written_rows():
        return spark.read.parquet(
            f"{store.root.path}/{carts.CART_OUTCOMES.name}"
        ).count()

    cart_payloads = [payload(second / 2, event="addtocart") for second in range(2000)]
    feed(carts.start_cart_outcomes, *cart_payloads, payload(998, event="transaction"))
    assert count_written_rows() == 2000
    feed(carts.start_cart_outcomes, payload(1000, event="addtocart"))
    assert count_written_rows() == 2001
    feed(carts.start_cart_outcomes, payload(1200, event="transaction"))
    assert count_written_rows() == 2005
    assert collect_rows(
        store.read(carts.CART_OUTCOMES).groupBy("bought_at").count()
    ) == [(at(998), 1997), (at(1200), 4)]


def test_every_session_is_stored_as_one_row_across_runs(
    spark, inbox, streams, tmp_path
):
    path = str(tmp_path / "sessions")
    for second in (0, 1800):
        inbox.deliver(payload(second, event="view" if second else "addtocart"))
        visits.store_sessions(inbox.stream(), path, streams)
        assert collect_rows(visits.read_all_sessions(spark, path)) == [
            ("v", at(0), at(second), "carted")
        ]

    first_session = ("v", at(0), at(2000), "carted")
    inbox.deliver(payload(2000), payload(9000))
    await_queries(visits.start_sessions(inbox.stream(), path, streams))
    assert collect_rows(visits.read_all_sessions(spark, path)) == [first_session]
    visits.store_sessions(inbox.stream(), path, streams)
    assert collect_rows(visits.read_all_sessions(spark, path)) == [
        first_session,
        ("v", at(9000), at(9000), "browsed"),
    ]


def test_event_in_both_batch_and_speed_layers_is_counted_once(spark, feed, store):
    def refresh_batch_through(last_second):
        refresh_batch_counts(
            make_events_df(
                spark, [(second, "v", "view", "i") for second in range(last_second + 1)]
            ),
            store,
        )

    refresh_batch_through(1)
    feed(start_live_counts, payload(1), payload(2), payload(3))
    assert collect_rows(merged_counts(store)) == [("view", "i", 2, 2, 4)]
    refresh_batch_through(2)
    feed(start_live_counts, payload(4))
    assert collect_rows(merged_counts(store)) == [("view", "i", 3, 2, 5)]


def test_batch_refresh_during_streaming_preserves_live_counts_after_cutoff(
    spark, inbox, store, streams
):
    query = start_live_counts(
        inbox.stream(),
        store,
        replace(streams, drain=False, trigger=timedelta(seconds=0.2)),
    )
    try:
        for n_archived, live_seconds, expected in [
            (2, [1, 2, 3], (2, 2, 4)),
            (3, [4], (3, 2, 5)),
        ]:
            refresh_batch_counts(
                make_events_df(
                    spark, [(second, "v", "view", "i") for second in range(n_archived)]
                ),
                store,
            )
            inbox.deliver(*map(payload, live_seconds))
            query.processAllAvailable()
            assert collect_rows(merged_counts(store)) == [("view", "i", *expected)]
    finally:
        query.stop()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 4


def test_top_items_micro_batch_prunes_earlier_day_partitions(
    spark, inbox, streams, tmp_path
):
    store = ParquetViews(spark, str(tmp_path / "views"), fold_after=1)
    inbox.deliver(*(payload(-86400 * days_ago) for days_ago in range(20)))
    await_queries(speed.start_top_items(inbox.stream(), store, streams))
    # Corrupt the partitions of earlier days so that reading any of them fails the test.
    for file in tmp_path.glob("views/*/*/*/day=*/*.parquet"):
        if file.parent.name != f"day={to_epoch_millis(at(0)) // 86_400_000}":
            file.write_text("corrupted")
    inbox.deliver(payload(1))
    await_queries(speed.start_top_items(inbox.stream(), store, streams))
    assert collect_rows(
        store.read(speed.LIVE_TOP_ITEMS, since=at(0)), "total_count"
    ) == [(2,)]
