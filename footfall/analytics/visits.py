"""Sessionization of archived events by visitor and inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.funnel import funnel_counts, is_event, all_not_null, percent
from footfall.functions.times import to_micros, time_bucket
from footfall.operators.skew import lookup, split_hot_keys
from footfall.schemas import CART, PURCHASE
from footfall.session import get_partition_count

SESSION_GAP = timedelta(minutes=30)
EVENTS_PER_TASK = 500_000


def aggregate_sessions(
    events: DataFrame, aggregates: Sequence[Column], gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate events by `visitorid` and `session_start`. Inactivity longer than `gap` ends a session.

    Non-skewed visitors need a single shuffle. Events for hot keys, such as crawlers, are never
    sorted: a session boundary cannot fall within a time bucket of length `gap`, so sessions are
    derived from each bucket's min and max timestamps and then joined back to the events.
    """
    regular_events, hot_events = split_hot_keys(
        events.filter(all_not_null("visitorid", "timestamp")).drop("transactionid"),
        ["visitorid"],
    )
    bucketed_events = hot_events.withColumn("slot", time_bucket("timestamp", gap))
    bucket_bounds = bucketed_events.groupBy("visitorid", "slot").agg(
        F.min("timestamp").alias("from"), F.max("timestamp").alias("to")
    )

    def aggregate_by_session(sessionized: DataFrame) -> DataFrame:
        return sessionized.groupBy("visitorid", "session_start").agg(*aggregates)

    # AQE sizes partitions by compressed bytes, which greatly underestimates the memory needed to sort and aggregate.
    num_partitions = get_partition_count(
        events.sparkSession, events.count(), EVENTS_PER_TASK
    )
    regular_sessionized = _with_session_start(
        regular_events.repartition(num_partitions, "visitorid"),
        "timestamp",
        "timestamp",
        gap,
    )
    hot_sessionized = lookup(
        bucketed_events,
        _with_session_start(bucket_bounds, "from", "to", gap),
        ["visitorid", "slot"],
    )
    return aggregate_by_session(regular_sessionized).union(
        aggregate_by_session(hot_sessionized)
    )


def _with_session_start(
    intervals: DataFrame, start: str, end: str, gap: timedelta
) -> DataFrame:
    visitor_window = Window.partitionBy("visitorid").orderBy(start)
    idle_micros = F.unix_micros(start) - F.unix_micros(F.lag(end).over(visitor_window))
    with_boundaries = intervals.withColumn(
        "session_start",
        F.when(idle_micros.isNull() | (idle_micros > to_micros(gap)), F.col(start)),
    )
    return with_boundaries.withColumn(
        "session_start", F.max("session_start").over(visitor_window)
    )


def sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return each session's start and end times, event and funnel counts, and distinct item count."""
    aggregates = [
        F.max("timestamp").alias("session_end"),
        F.count("*").alias("n_events"),
        *funnel_counts(),
        F.count_distinct("itemid").alias("n_items"),
    ]
    return aggregate_sessions(events, aggregates, gap)


def landing_item_stats(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count sessions per landing item, including how many `bounced`, `carted` or `bought`.

    The landing item is the session's earliest non-null item, with ties broken by lowest id. A session is a
    bounce if all its events share one timestamp. Cart adds and purchases of any item count.
    """
    aggregates = [
        F.min(F.when(all_not_null("itemid"), F.struct("timestamp", "itemid")))[
            "itemid"
        ].alias("itemid"),
        (F.min("timestamp") == F.max("timestamp")).alias("bounced"),
        F.bool_or(is_event(CART)).alias("carted"),
        F.bool_or(is_event(PURCHASE)).alias("bought"),
    ]
    outcome_counts = [
        F.count_if(outcome).alias(outcome)
        for outcome in ("bounced", "carted", "bought")
    ]
    return (
        aggregate_sessions(events, aggregates, gap)
        .filter(all_not_null("itemid"))
        .groupBy("itemid")
        .agg(F.count("*").alias("n_sessions"), *outcome_counts)
        .withColumn("bounce_rate", percent("bounced", "n_sessions"))
    )
