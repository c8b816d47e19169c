"""Streaming plans that build the live views from all available messages in the topic."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.analytics.dashboard import latest_snapshot
from footfall.functions.funnel import funnel_counts, funnel_sums
from footfall.jobs import item_totals
from footfall.jobs.system import SPEED_GROUP, set_up_views, start_live
from footfall.plans.scratch import (
    create_temp_archive,
    new_streams,
    create_temp_view_store,
)
from footfall.sources import tables
from footfall.sources.stores import open_view_store
from footfall.sources.views import (
    DASHBOARD_VIEWS,
    EVENT_RATE,
    REAL_TIME_VIEW,
    View,
    ViewStore,
)
from footfall.streaming import carts, speed, visits
from footfall.streaming.runner import StreamRunner, await_queries
from footfall.workspace import new_temp_path


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.topic(data_dir).stream(spark, SPEED_GROUP)


def _run_and_read_view(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[DataFrame, ViewStore, StreamRunner], StreamingQuery],
    view: View,
) -> DataFrame:
    store = create_temp_view_store(spark)
    await_queries(start(_stream_messages(spark, data_dir), store, new_streams(spark)))
    return store.read(view)


def speed_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by event name, saving a snapshot at each trigger, and return the latest snapshot."""
    return latest_snapshot(
        _run_and_read_view(spark, data_dir, speed.start_running_counts, REAL_TIME_VIEW)
    )


def speed_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count funnel events in ten-second windows for the dashboard's rate chart."""
    return _run_and_read_view(spark, data_dir, speed.start_event_rates, EVENT_RATE)


def stream_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by name in ten-second windows, to detect new or misspelled names immediately."""
    return _run_and_read_view(
        spark, data_dir, speed.start_window_counts, speed.LIVE_WINDOW_COUNTS
    )


def stream_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trending items by views, cart adds and purchases in five-minute windows."""
    return _run_and_read_view(
        spark, data_dir, speed.start_top_items, speed.LIVE_TOP_ITEMS
    )


def stream_sliding_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion over five-minute windows that slide every minute, to detect checkout failures quickly."""
    return _run_and_read_view(
        spark, data_dir, speed.start_sliding_conversion, speed.LIVE_CONVERSION
    )


def stream_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct visitor count per minute."""
    return _run_and_read_view(
        spark, data_dir, speed.start_active_visitors, speed.LIVE_VISITORS
    )


def stream_cart_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record whether and when each cart add converts to a purchase within a 30-minute timeout."""
    return carts.get_resolved_carts(
        _run_and_read_view(
            spark, data_dir, carts.start_cart_outcomes, carts.CART_OUTCOMES
        )
    )


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the message stream and return each session with its outcome, including sessions still open."""
    path = new_temp_path(spark, "sessions")
    visits.store_sessions(_stream_messages(spark, data_dir), path, new_streams(spark))
    return visits.read_all_sessions(spark, path)


def stream_rule_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine cross-sell offers from the archive, then enrich each cart add in the topic with the best one."""
    store = create_temp_view_store(spark)
    path = new_temp_path(spark, "offers")
    carts.refresh_offers(tables.raw_events(spark, data_dir), store)
    await_queries(
        carts.start_offers(
            _stream_messages(spark, data_dir), store, path, new_streams(spark)
        )
    )
    return spark.read.schema(carts.OFFER_SCHEMA).parquet(path)


def batch_speed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge batch item counts with streaming counts of events newer than the latest archived event."""
    store = create_temp_view_store(spark)
    item_totals.refresh_batch_counts(tables.raw_events(spark, data_dir), store)
    await_queries(
        item_totals.start_live_counts(
            _stream_messages(spark, data_dir), store, new_streams(spark)
        )
    )
    return item_totals.merged_counts(store)


def live_topic_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion and both live views concurrently, and return the funnel totals for each sink."""
    archive = create_temp_archive(spark)
    store = create_temp_view_store(spark)
    await_queries(
        start_live(tables.topic(data_dir), archive, store, new_streams(spark))
    )
    totals_by_sink = {
        "archive": archive.read().agg(*funnel_counts()),
        REAL_TIME_VIEW.name: latest_snapshot(store.read(REAL_TIME_VIEW)).agg(
            *funnel_counts(weight="count")
        ),
        EVENT_RATE.name: store.read(EVENT_RATE).agg(*funnel_sums()),
    }
    labelled_totals = (
        totals.select(F.lit(name).alias("output"), "*")
        for name, totals in totals_by_sink.items()
    )
    return reduce(DataFrame.union, labelled_totals)


def external_store_publish(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish all eight views to `location` (a temp folder by default) and return their stored row and key counts."""
    store = (
        open_view_store(spark, location) if location else create_temp_view_store(spark)
    )
    set_up_views(
        tables.topic(data_dir),
        tables.archive(spark, data_dir),
        store,
        new_streams(spark),
    )
    view_stats = (
        store.read(view).agg(
            F.lit(view.name).alias("view_name"),
            F.lit(",".join(view.key)).alias("key"),
            F.count("*").alias("n_rows"),
            F.count_distinct(*view.key).alias("n_keys"),
        )
        for view in DASHBOARD_VIEWS
    )
    return reduce(DataFrame.union, view_stats)
