"""Visitor profiles, cohort retention and bot detection.

A single visitor, such as a crawler, can account for a large share of all events. To limit skew, each analysis
pre-aggregates on a finer-grained key before aggregating by visitor.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.funnel import (
    FUNNEL_COLUMNS,
    conversion_rates,
    funnel_counts,
    funnel_sums,
    is_event,
    all_not_null,
)
from footfall.functions.times import MINUTE, time_bucket, utc_day, utc_week
from footfall.operators.skew import lookup
from footfall.schemas import PURCHASE
from footfall.workspace import materialize


def funnel_by_visitor(events: DataFrame) -> DataFrame:
    """Count views, cart adds and purchases per non-null visitor id."""
    return (
        events.filter(all_not_null("visitorid"))
        .groupBy("visitorid")
        .agg(*funnel_counts())
    )


def profiles(events: DataFrame) -> DataFrame:
    """Build visitor profiles with first and last visit, active days, funnel counts, order count and top item."""
    events = events.filter(all_not_null("visitorid"))
    activity = events.groupBy("visitorid").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_distinct(utc_day("timestamp")).alias("active_days"),
        *funnel_counts(),
    )
    order_counts = (
        events.filter(is_event(PURCHASE) & ~F.isnan("transactionid"))
        .groupBy("visitorid")
        .agg(F.count_distinct("transactionid").alias("n_orders"))
    )
    top_item = F.min(F.struct(-F.col("count"), "itemid"))["itemid"]
    item_stats = (
        events.filter(all_not_null("itemid"))
        .groupBy("visitorid", "itemid")
        .count()
        .groupBy("visitorid")
        .agg(F.count("*").alias("n_items"), top_item.alias("top_item"))
    )
    joined = activity.join(order_counts, "visitorid", "left").join(
        item_stats, "visitorid", "left"
    )
    return joined.fillna(0, ["n_orders", "n_items"])


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly active visitors, buyers and retention for each cohort, defined by week of first visit."""
    weekly_activity = (
        events.filter(all_not_null("visitorid", "timestamp"))
        .groupBy("visitorid", utc_week("timestamp").alias("week"))
        .agg(F.bool_or(is_event(PURCHASE)).alias("bought"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("visitorid")))
    )
    # Every member is active in week 0, so the maximum active count equals the cohort size.
    cohort_size = F.max("active").over(Window.partitionBy("cohort_week"))
    return (
        weekly_activity.groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number"),
        )
        .agg(F.count("*").alias("active"), F.count_if("bought").alias("buyers"))
        .select(
            "cohort_week",
            "week_number",
            cohort_size.alias("cohort_size"),
            "active",
            "buyers",
        )
        .withColumn("retention", F.col("active") / F.col("cohort_size"))
    )


def detect_bots(events: DataFrame, max_per_minute: int = 30) -> DataFrame:
    """Return each `visitorid` with more than `max_per_minute` distinct timestamps in any clock minute.

    Few visitor-minutes exceed the limit by raw row count, so timestamps are deduplicated only for those that do.
    """
    group_keys = ["visitorid", "minute"]

    def find_minutes_over_limit(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).count().filter(F.col("count") > max_per_minute)

    valid_events = events.filter(all_not_null("visitorid", "timestamp")).withColumn(
        "minute", time_bucket("timestamp", MINUTE)
    )
    candidates = lookup(
        valid_events,
        materialize(find_minutes_over_limit(valid_events)),
        group_keys,
        "left_semi",
    )
    return (
        find_minutes_over_limit(candidates.select(*group_keys, "timestamp").distinct())
        .select("visitorid")
        .distinct()
    )


def classify_visitors(events: DataFrame, max_per_minute: int = 30) -> DataFrame:
    """Return each visitor's funnel counts and `kind`: 'human', 'robot', or 'unknown' for a null id."""
    bots = detect_bots(events, max_per_minute).withColumn("is_robot", F.lit(True))
    visitor_type = (
        F.when(F.isnull("visitorid"), "unknown")
        .when(F.col("is_robot"), "robot")
        .otherwise("human")
    )
    return (
        events.groupBy("visitorid")
        .agg(*funnel_counts())
        .join(bots, "visitorid", "left")
        .select("visitorid", visitor_type.alias("kind"), *FUNNEL_COLUMNS)
    )


def conversion_by_visitor_type(classified_visitors: DataFrame) -> DataFrame:
    """Compute funnel totals and conversion rate per visitor type, given the output of `classify_visitors`."""
    return (
        classified_visitors.groupBy("kind")
        .agg(F.count("visitorid").alias("n_visitors"), *funnel_sums())
        .withColumns(conversion_rates("view_to_transaction_rate"))
    )
