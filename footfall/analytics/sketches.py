"""Approximate aggregations using fixed-size, mergeable sketches instead of a counter or row per value."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.funnel import is_funnel_event, is_event, all_not_null
from footfall.functions.times import HOUR, floor_time, utc_day
from footfall.schemas import VIEW
from footfall.sources.topic import decode

# 2^14 HyperLogLog registers: at most 16 KB, with a standard error near 0.8%.
REGISTER_BITS = 14
# Frequent-item sketches are pre-aggregated into this many groups, so no single task merges every task's sketch.
MERGE_GROUPS = 256


def visitor_sketch() -> Column:
    """Aggregate `visitorid` into a HyperLogLog sketch. Ids are hashed first because sketches ignore empty strings."""
    return F.hll_sketch_agg(F.xxhash64("visitorid"), REGISTER_BITS)


def item_reach(events: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct visitor count per funnel event and item."""
    return (
        events.filter(is_funnel_event() & all_not_null("visitorid", "itemid"))
        .groupBy("event", "itemid")
        .agg(
            F.count("*").alias("total_count"),
            F.hll_sketch_estimate(visitor_sketch()).alias("visitors"),
        )
    )


def daily_visitor_sketches(events: DataFrame) -> DataFrame:
    """Build one visitor `sketch` per UTC `day`."""
    valid_events = events.filter(all_not_null("visitorid", "timestamp"))
    return valid_events.groupBy(utc_day("timestamp").alias("day")).agg(
        visitor_sketch().alias("sketch")
    )


def rolling_visitors(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct visitors over trailing windows ending on each day, using only `daily_visitor_sketches`."""
    age = F.col("age")

    def estimate_visitors(days: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("sketch")))
        )

    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("day", age).alias("day"))
        .agg(
            F.bool_or(age == 0).alias("has_visitors"),
            *(
                estimate_visitors(days).alias(f"visitors_{days}d")
                for days in window_days
            ),
        )
        .filter("has_visitors")
        .drop("has_visitors")
    )


def heavy_hitters(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return estimated `views` for all items with at least `min_share` of views, and none with under half that share.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the total. The sketch is sized
    to keep the error below a quarter of `min_share`, and the cutoff is three quarters of `min_share`.
    """
    n_counters = math.ceil(16 / min_share)
    max_items = math.ceil(2 / min_share)
    partial_sketches = (
        events.filter(is_event(VIEW) & all_not_null("itemid"))
        .select("itemid", (F.spark_partition_id() % MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(itemid, {n_counters})").alias("summary"),
            F.count("*").alias("total"),
        )
    )
    # Group by a constant so empty input yields no rows; a global aggregate would fail.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(summary, {n_counters})").alias("summary"),
        F.sum("total").alias("total"),
    )
    return (
        merged.select(
            "total", F.inline(F.expr(f"approx_top_k_estimate(summary, {max_items})"))
        )
        .filter(F.col("count") >= F.col("total") * min_share * 0.75)
        .select(F.col("item").alias("itemid"), F.col("count").alias("views"))
    )


def arrival_delays(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate event-to-broker latency percentiles per arrival hour, with a relative rank error of 1 / `accuracy`."""
    delay_ms = F.unix_millis("arrived_at") - F.col("timestamp")
    percentiles = (50, 95, 99)
    return (
        decode(messages)
        .filter(all_not_null("timestamp"))
        .groupBy(floor_time("arrived_at", HOUR).alias("arrival_hour"))
        .agg(
            F.count("*").alias("n_messages"),
            F.percentile_approx(
                delay_ms, [p / 100 for p in percentiles], accuracy
            ).alias("delays"),
            F.max(delay_ms).alias("max_ms"),
        )
        .select(
            "arrival_hour",
            "n_messages",
            *(
                F.col("delays")[index].alias(f"p{p}_ms")
                for index, p in enumerate(percentiles)
            ),
            "max_ms",
        )
    )
