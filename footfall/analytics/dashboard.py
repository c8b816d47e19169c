"""Dashboard queries. Each takes a view's rows and returns the data for one panel."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.funnel import (
    CONVERSION_RATES,
    FUNNEL_COLUMNS,
    funnel_sums,
    is_funnel_event,
    is_event,
    all_not_null,
)
from footfall.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    seconds_between,
    utc_day,
)
from footfall.operators.keyed import merge_series, get_max_timestamp
from footfall.operators.ranking import top_k_with_position
from footfall.operators.running import with_previous
from footfall.schemas import FUNNEL_EVENTS

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return all rows of the latest snapshot in the running-count view."""
    return snapshots.filter(
        F.col("time_stamp") == get_max_timestamp(snapshots, "time_stamp")
    )


def live_view_totals(snapshots: DataFrame, rates: DataFrame) -> DataFrame:
    """Compare each event's running `count` with its rate view total, which excludes events without a timestamp."""
    windowed_totals = (
        rates.agg(*funnel_sums())
        .toDF(*FUNNEL_EVENTS)
        .unpivot([], list(FUNNEL_EVENTS), "event", "windowed")
    )
    return (
        latest_snapshot(snapshots)
        .select("event", F.col("count").cast("bigint"))
        .join(windowed_totals, "event", "left")
    )


def latest_counts(snapshots: DataFrame) -> DataFrame:
    """Return the latest non-null running count per funnel event. After a restart, this may not be the maximum."""
    return (
        snapshots.filter(is_funnel_event() & all_not_null("count"))
        .groupBy("event")
        .agg(F.max(F.struct("time_stamp", "count")).alias("latest"))
        .select("event", "latest.count", "latest.time_stamp")
    )


def daily_increase(snapshots: DataFrame) -> DataFrame:
    """Derive event counts per UTC day from running counts. A decrease is treated as a counter reset to zero."""
    count = F.col("count").cast("bigint")
    delta = F.coalesce(count - F.col("previous.count"), F.lit(0))
    return (
        with_previous(
            snapshots.filter(all_not_null("count")),
            ["event"],
            ["time_stamp", "count"],
            block=HOUR,
        )
        .groupBy("event", utc_day("time_stamp").alias("day"))
        .agg(
            F.sum(F.when(delta < 0, count).otherwise(delta)).alias("increase"),
            F.count_if(delta < 0).alias("restarts"),
        )
    )


def rate_series(rates: DataFrame) -> DataFrame:
    """Return the three series for the rate chart. They come from the same view, so no join is needed."""
    return rates.select("window_start", *FUNNEL_COLUMNS).dropna(
        "all", subset=list(FUNNEL_COLUMNS)
    )


def recent_rates(
    rates: DataFrame, until: datetime | None = None, span: timedelta = 5 * MINUTE
) -> DataFrame:
    """Return windows starting between `until - span` and `until`, which defaults to the latest window start."""
    until = until or get_max_timestamp(rates, "window_start")
    if until is None:
        return rates
    return rates.filter(F.col("window_start").between(until - span, until))


def latest_window(windows: DataFrame) -> DataFrame:
    """Return the latest window of a live view."""
    return windows.filter(
        F.col("window_start") == get_max_timestamp(windows, "window_start")
    )


def rate_rollups(rates: DataFrame) -> DataFrame:
    """Roll up the rate view by minute, hour and day, including the peak views in a single window."""
    periods = (
        F.struct(
            F.lit(grain).alias("grain"),
            floor_time("window_start", duration).alias("period_start"),
        )
        for grain, duration in GRAINS.items()
    )
    return (
        rates.select(F.inline(F.array(*periods)), *FUNNEL_COLUMNS)
        .fillna(0, "n_view")
        .groupBy("grain", "period_start")
        .agg(
            F.count("*").alias("n_windows"),
            *funnel_sums(),
            F.max("n_view").alias("peak_views"),
        )
    )


def silences(rates: DataFrame, longer_than: timedelta = MINUTE) -> DataFrame:
    """Find gaps between windows in the rate view, which indicate either no traffic or a streaming job outage."""
    return (
        with_previous(rates, [], ["window_start", "window_end"], block=DAY)
        .select(
            F.col("previous.window_end").alias("gap_start"),
            F.col("window_start").alias("gap_end"),
        )
        .withColumn("seconds", seconds_between("gap_start", "gap_end"))
        .filter(F.col("seconds") > longer_than.total_seconds())
    )


def top_items_panel(top_items: DataFrame, event_type: str) -> DataFrame:
    """Return the top items for one event type, ordered by rank."""
    return (
        top_items.filter(is_event(event_type))
        .select("rank", "itemid", "total_count")
        .orderBy("rank")
    )


def top_items_panels(top_items: DataFrame) -> DataFrame:
    """Return the most viewed, carted and purchased items side by side, one row per rank."""
    panels = [
        top_items_panel(top_items, event).toDF(
            "rank", f"{event}_itemid", f"{event}_count"
        )
        for event in FUNNEL_EVENTS
    ]
    return merge_series(panels, "rank").orderBy("rank")


def abandoned_chart(top_abandoned: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` published items by abandoned cart count."""
    return top_k_with_position(top_abandoned, [F.desc("abandoned_count"), "itemid"], k)


def conversion_gauges(runs: DataFrame) -> DataFrame:
    """Return each funnel total and rate as a `metric`, with its `value` in the latest run and the `previous` run."""
    metrics = [
        F.col(metric).cast("double").alias(metric)
        for metric in (*FUNNEL_COLUMNS, *CONVERSION_RATES)
    ]
    latest_runs = top_k_with_position(runs, [F.desc("batch_timestamp")], 2).select(
        "position", *metrics
    )
    metric_values = latest_runs.unpivot("position", None, "metric", "reading")
    return (
        metric_values.groupBy("metric")
        .pivot("position", [1, 2])
        .max("reading")
        .toDF("metric", "value", "previous")
    )


def itemset_panel(itemsets: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most frequent itemsets with their keys unescaped."""
    unescaped = itemsets.withColumn("items", F.regexp_replace("items", r"\\(.)", "$1"))
    return top_k_with_position(unescaped, [F.desc("freq"), "items"], k)


def rule_panel(rules: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` rules by confidence, ordered by ascending lift.

    Sort keys are rounded to six decimals so floating-point error does not affect the order.
    """
    rule_key = ["antecedent", "consequent"]
    top_rules = rules.orderBy(F.round("confidence", 6).desc(), *rule_key).limit(k)
    return top_k_with_position(top_rules, [F.round("lift", 6), *rule_key], k)
