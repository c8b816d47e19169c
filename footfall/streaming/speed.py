"""Real-time views: running counts and event-time window aggregations.

Totals are kept in Spark's state store and written as absolute values, so writes are idempotent.
"""

from collections.abc import Iterator
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.analytics.items import popularity_order
from footfall.analytics.sketches import visitor_sketch
from footfall.analytics.traffic import (
    counts_by_event,
    counts_by_window,
    flatten_window,
    funnel_by_window,
)
from footfall.functions.funnel import conversion_rates, is_funnel_event, all_not_null
from footfall.functions.times import MINUTE, to_interval_string
from footfall.operators.keyed import collect_timestamp
from footfall.operators.ranking import top_per_group
from footfall.sources.views import (
    EVENT_RATE,
    REAL_TIME_VIEW,
    VERSIONED_EVENT_RATE,
    WINDOW_COUNTS,
    View,
    ViewStore,
)
from footfall.streaming.events import parse_watermarked_events, deduplicate_events
from footfall.streaming.runner import StreamRunner, disable_state_row_tracking

SNAPSHOT_TRIGGER = timedelta(seconds=5)
WINDOW_TRIGGER = timedelta(seconds=10)
RATE_WINDOW = timedelta(seconds=10)

LIVE_WINDOW_COUNTS = replace(WINDOW_COUNTS, name="live_event_counts")
LIVE_CONVERSION = View(
    "live_conversion",
    "window_start timestamp, window_end timestamp, n_view bigint, addtocart bigint, transaction bigint, "
    "view_to_cart_rate double, cart_to_transaction_rate double",
    key=("window_start",),
    time="window_start",
)
LIVE_TOP_ITEMS = View(
    "live_top_items",
    "window_start timestamp, event string, rank int, itemid string, total_count bigint",
    key=("window_start", "event", "rank"),
    time="window_start",
)
LIVE_VISITORS = View(
    "live_visitors",
    "window_start timestamp, n_messages bigint, visitors bigint",
    key=("window_start",),
    time="window_start",
)


def start_running_counts(
    messages: DataFrame, store: ViewStore, streams: StreamRunner
) -> StreamingQuery:
    """Count events by type since the query first started, and append a full snapshot on each trigger."""

    def add_snapshot_columns(batch_df: DataFrame) -> DataFrame:
        return batch_df.withColumns(
            {"id": F.expr("uuid()"), "time_stamp": F.current_timestamp()}
        )

    counts = counts_by_event(deduplicate_events(messages, streams, content=["event"]))
    with disable_state_row_tracking(messages.sparkSession):
        return streams.to_view(
            counts,
            SNAPSHOT_TRIGGER,
            store,
            REAL_TIME_VIEW,
            add_snapshot_columns,
            output_mode="complete",
        )


def start_event_rates(
    messages: DataFrame, store: ViewStore, streams: StreamRunner
) -> StreamingQuery:
    """Maintain view, add-to-cart and purchase counts per 10-second window."""
    rates = funnel_by_window(
        deduplicate_events(messages, streams, content=["event"]), RATE_WINDOW
    )
    with disable_state_row_tracking(messages.sparkSession):
        return streams.to_view(rates, WINDOW_TRIGGER, store, EVENT_RATE)


def start_speed_layer(
    messages: DataFrame, store: ViewStore, streams: StreamRunner
) -> Iterator[StreamingQuery]:
    """Lazily start and yield the running-count and event-rate queries, each with its own checkpoint."""
    yield start_running_counts(messages, store, streams)
    yield start_event_rates(messages, store, streams)


def start_rate_updates(
    updates: DataFrame, store: ViewStore, streams: StreamRunner
) -> StreamingQuery:
    """Upsert versioned window totals from another producer, keeping the highest `write_id` regardless of arrival order."""
    return streams.to_view(updates, WINDOW_TRIGGER, store, VERSIONED_EVENT_RATE)


def start_window_counts(
    messages: DataFrame, store: ViewStore, streams: StreamRunner
) -> StreamingQuery:
    """Maintain counts per 10-second window for every event type, so new or misspelt types show up immediately."""
    counts = counts_by_window(deduplicate_events(messages, streams), RATE_WINDOW)
    return streams.to_view(counts, WINDOW_TRIGGER, store, LIVE_WINDOW_COUNTS)


def start_sliding_conversion(
    messages: DataFrame,
    store: ViewStore,
    streams: StreamRunner,
    length: timedelta = 5 * MINUTE,
    slide: timedelta = MINUTE,
) -> StreamingQuery:
    """Maintain funnel counts and conversion rates over sliding windows."""
    funnel = funnel_by_window(deduplicate_events(messages, streams), length, slide)
    return streams.to_view(
        funnel.withColumns(conversion_rates()), WINDOW_TRIGGER, store, LIVE_CONVERSION
    )


def start_active_visitors(
    messages: DataFrame, store: ViewStore, streams: StreamRunner
) -> StreamingQuery:
    """Maintain per-minute message counts and approximate distinct visitors, with one small HLL sketch per open window."""
    minute_counts = (
        parse_watermarked_events(messages, streams)
        .filter(all_not_null("visitorid"))
        .groupBy(F.window("timestamp", to_interval_string(MINUTE)))
        .agg(
            F.count("*").alias("n_messages"),
            F.hll_sketch_estimate(visitor_sketch()).alias("visitors"),
        )
    )
    return streams.to_view(
        flatten_window(minute_counts), WINDOW_TRIGGER, store, LIVE_VISITORS
    )


def start_top_items(
    messages: DataFrame,
    store: ViewStore,
    streams: StreamRunner,
    length: timedelta = 5 * MINUTE,
    k: int = 10,
) -> StreamingQuery:
    """Maintain the top `k` items per funnel event and window.

    Counts only increase, so the only candidates are the previous top `k` and the items updated in this batch.
    The view is keyed by rank, so an item that drops out is overwritten by its replacement. Each
    trigger reads the view only from the earliest updated window onwards.
    """
    group_cols = ["window_start", "event"]

    def merge_top_items(batch_df: DataFrame) -> DataFrame:
        min_window_start = collect_timestamp(batch_df.persist(), F.min("window_start"))
        previous_top = (
            store.read(LIVE_TOP_ITEMS, min_window_start)
            if min_window_start
            else batch_df
        )
        batch_top = top_per_group(
            batch_df, group_cols, popularity_order(), k
        ).withColumn("rose", F.lit(True))
        candidates = (
            batch_top.unionByName(previous_top, allowMissingColumns=True)
            .withColumn(
                "contested", F.bool_or("rose").over(Window.partitionBy(*group_cols))
            )
            .filter("contested")
            .groupBy(*group_cols, "itemid")
            .agg(F.max("total_count").alias("total_count"))
        )
        return top_per_group(candidates, group_cols, popularity_order(), k)

    counts = (
        deduplicate_events(messages, streams, content=["itemid", "event"])
        .filter(is_funnel_event() & all_not_null("itemid"))
        .groupBy(F.window("timestamp", to_interval_string(length)), "event", "itemid")
        .agg(F.count("*").alias("total_count"))
    )
    with disable_state_row_tracking(messages.sparkSession):
        return streams.to_view(
            flatten_window(counts),
            WINDOW_TRIGGER,
            store,
            LIVE_TOP_ITEMS,
            merge_top_items,
        )
