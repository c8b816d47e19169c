"""Item popularity metrics: counts, rankings and cart abandonment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.funnel import (
    funnel_counts,
    is_funnel_event,
    is_event,
    all_not_null,
    ratio,
)
from footfall.functions.times import utc_day
from footfall.operators.ranking import rank_all, top_per_group
from footfall.operators.running import with_rolling_aggregates
from footfall.operators.skew import lookup
from footfall.schemas import CART, PURCHASE, VIEW
from footfall.workspace import materialize


def popularity_order() -> list[Column]:
    """Return the sort order for item rankings. Ties are broken by id to keep results deterministic."""
    return [F.desc("total_count"), F.asc("itemid")]


def item_counts(events: DataFrame) -> DataFrame:
    """Count rows per `event` and `itemid` as `total_count`, including null keys."""
    return events.groupBy("event", "itemid").agg(F.count("*").alias("total_count"))


def top_items(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` items per event type with their `rank`, given the output of `item_counts`."""
    return top_per_group(
        counts.filter(all_not_null("event", "itemid")), ["event"], popularity_order(), k
    )


def ranked_items(counts: DataFrame) -> DataFrame:
    """Return all items with their `rank` per event type, given the output of `item_counts`."""
    return rank_all(
        counts.filter(all_not_null("event", "itemid")), ["event"], popularity_order()
    )


def abandonment(events: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute cart adds, purchases, and the abandonment count and rate per item.

    The count and rate are negative for items with more purchases than cart adds. `weight` names a count
    column for pre-aggregated input.
    """
    return (
        events.groupBy("itemid")
        .agg(*funnel_counts(weight))
        .drop("n_view")
        .withColumn("abandoned_count", F.col("addtocart") - F.col("transaction"))
        .withColumn("abandon_rate", ratio("abandoned_count", "addtocart"))
    )


def most_abandoned(
    events: DataFrame, weight: str | None = None, k: int = 10
) -> DataFrame:
    """Return the top `k` carted items by abandonment rate, then by abandoned cart count."""
    carts_and_purchases = events.filter(
        is_event(CART, PURCHASE) & all_not_null("itemid")
    )
    return (
        abandonment(carts_and_purchases, weight)
        .filter(F.col("addtocart") > 0)
        .orderBy(F.desc("abandon_rate"), F.desc("abandoned_count"), "itemid")
        .limit(k)
    )


def daily_leaders(events: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top `k` items per funnel event, with their previous day's rank and count.

    The previous rank is computed by counting the items that ranked at least as high that day, so the
    daily counts are compared against the top `k` items instead of being sorted.
    """
    counts = materialize(
        events.filter(is_funnel_event() & all_not_null("itemid", "timestamp"))
        .groupBy(utc_day("timestamp").alias("day"), "event", "itemid")
        .agg(F.count("*").alias("total_count"))
    )

    def get_previous_counts(item_col: str, count_col: str) -> DataFrame:
        return counts.select(
            F.date_add("day", 1), "event", "itemid", "total_count"
        ).toDF("day", "event", item_col, count_col)

    join_keys = ["day", "event", "itemid"]
    daily_top_items = materialize(
        top_per_group(counts, ["day", "event"], popularity_order(), k)
    )
    previous_counts = materialize(
        get_previous_counts("itemid", "previous_count").join(
            daily_top_items, join_keys, "left_semi"
        )
    )
    previous_ranks = (
        lookup(
            get_previous_counts("rival", "rival_count"),
            previous_counts,
            ["day", "event"],
        )
        .filter(F.expr("(-rival_count, rival) <= (-previous_count, itemid)"))
        .groupBy(*join_keys, "previous_count")
        .agg(F.count("*").alias("previous_rank"))
    )
    return (
        daily_top_items.join(previous_ranks, join_keys, "left")
        .fillna(0, "previous_count")
        .select(
            "day",
            "event",
            "rank",
            "itemid",
            "total_count",
            "previous_rank",
            "previous_count",
        )
    )


def trending(
    events: DataFrame, k: int = 10, baseline_days: int = 7, min_visitors: int = 3
) -> DataFrame:
    """Return each day's top `k` items by increase in viewers over `baseline`, the mean of the preceding days.

    `surprise` is the increase in Poisson standard deviations, so both low- and high-traffic items can
    trend. Counting distinct visitors instead of views prevents a single bot from creating a trend.
    The mean covers only days with at least one view in the archive; if there are none, no items trend.
    """
    daily_visitors = materialize(
        events.filter(is_event(VIEW) & all_not_null("visitorid", "itemid", "timestamp"))
        .groupBy(utc_day("timestamp").alias("day"), "itemid")
        .agg(F.count_distinct("visitorid").alias("visitors"))
    )
    visitors = F.col("visitors")
    baseline = F.col("baseline")
    epoch_day = F.unix_date("day")
    day_coverage = with_rolling_aggregates(
        daily_visitors.select("day").distinct(),
        [],
        epoch_day,
        baseline_days,
        {"covered": (F.sum, F.lit(1))},
    )
    rolling_totals = with_rolling_aggregates(
        daily_visitors,
        ["itemid"],
        epoch_day,
        baseline_days,
        {"recent": (F.sum, visitors)},
    )
    candidates = (
        lookup(rolling_totals, day_coverage, ["day"])
        .withColumn(
            "baseline", F.try_divide(F.col("recent") - visitors, F.col("covered") - 1)
        )
        .filter((visitors >= min_visitors) & (visitors > baseline))
        .withColumn("surprise", (visitors - baseline) / F.sqrt(baseline + 1))
    )
    top_trending = top_per_group(candidates, ["day"], [F.desc("surprise"), "itemid"], k)
    return top_trending.select(
        "day", "rank", "itemid", "visitors", "baseline", "surprise"
    )
