"""Site-wide traffic and conversion metrics, overall and over time.

Functions that only aggregate support both streaming and batch DataFrames.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.funnel import (
    conversion_rates,
    funnel_counts,
    is_funnel_event,
    all_not_null,
    percent,
)
from footfall.functions.times import (
    MINUTE,
    floor_time,
    to_interval_string,
    time_bucket,
    utc_day,
)
from footfall.operators.running import with_rolling_aggregates


def counts_by_event(events: DataFrame) -> DataFrame:
    """Count rows per `event`, including null and unknown values."""
    return events.groupBy("event").count()


def counts_by_window(events: DataFrame, duration: timedelta) -> DataFrame:
    """Count rows per `event` and epoch-aligned tumbling window."""
    counts = (
        events.filter(all_not_null("event"))
        .groupBy("event", F.window("timestamp", to_interval_string(duration)))
        .count()
    )
    return flatten_window(counts)


def funnel_by_window(
    events: DataFrame, duration: timedelta, slide: timedelta | None = None
) -> DataFrame:
    """Count views, cart adds and purchases per non-empty window. Set `slide` for sliding windows.

    This uses a single aggregation. On a stream, a count followed by a pivot would double-count by adding
    each updated window total to the previous one.
    """
    window = F.window(
        "timestamp", to_interval_string(duration), to_interval_string(slide or duration)
    )
    return flatten_window(events.groupBy(window).agg(*funnel_counts()))


def flatten_window(df: DataFrame) -> DataFrame:
    """Flatten the `window` struct column into `window_start` and `window_end`."""
    return df.withColumns(
        {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    ).drop("window")


def conversion(events: DataFrame, weight: str | None = None) -> DataFrame:
    """Return one row with the run timestamp, funnel totals and percentage conversion rates rounded to two decimals.

    `weight` names a count column for pre-aggregated input.
    """
    rates = {name: F.round(rate, 2) for name, rate in conversion_rates().items()}
    totals = events.agg(*funnel_counts(weight)).withColumns(rates)
    return totals.select(F.current_timestamp().alias("batch_timestamp"), "*")


def daily_conversion(events: DataFrame) -> DataFrame:
    """Compute funnel counts and rates per UTC day, plus `week_rate`, the rolling seven-day view-to-purchase rate."""
    daily_counts = (
        events.filter(all_not_null("timestamp"))
        .groupBy(utc_day("timestamp").alias("day"))
        .agg(*funnel_counts())
    )
    weekly_aggs = {
        "week_views": (F.sum, F.col("n_view")),
        "week_purchases": (F.sum, F.col("transaction")),
    }
    return (
        with_rolling_aggregates(daily_counts, [], F.unix_date("day"), 6, weekly_aggs)
        .withColumns(
            {**conversion_rates(), "week_rate": percent("week_purchases", "week_views")}
        )
        .drop(*weekly_aggs)
    )


def detect_spikes(
    events: DataFrame, factor: int = 5, min_count: int = 10, baseline_minutes: int = 60
) -> DataFrame:
    """Find minutes in which a funnel event's count exceeds `factor` times its baseline.

    `baseline` is the mean of the preceding minutes, counting minutes without events as 0. `min_count`
    prevents false positives during low-traffic periods.
    """
    minute_counts = (
        events.filter(is_funnel_event() & all_not_null("timestamp"))
        .groupBy("event", floor_time("timestamp", MINUTE).alias("minute_start"))
        .count()
    )
    count = F.col("count")
    baseline_total = F.col("recent") - count
    return (
        with_rolling_aggregates(
            minute_counts,
            ["event"],
            time_bucket("minute_start", MINUTE),
            baseline_minutes,
            {"recent": (F.sum, count)},
        )
        .filter(
            (count >= min_count) & (count * baseline_minutes > baseline_total * factor)
        )
        .select(
            "event",
            "minute_start",
            "count",
            (baseline_total / baseline_minutes).alias("baseline"),
        )
    )
