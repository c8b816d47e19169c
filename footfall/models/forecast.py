"""A seasonal forecast of hourly traffic."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.funnel import is_funnel_event
from footfall.functions.times import HOUR, floor_div, to_micros
from footfall.schemas import FUNNEL_EVENTS
from footfall.workspace import materialize

HOURS_PER_WEEK = 7 * 24
# Added to the variance of the week numbers, so that a single week gives a flat trend.
TREND_RIDGE = 0.01


def forecast_week(events: DataFrame, start: datetime, decay: float = 0.8) -> DataFrame:
    """Return the hourly `forecast` and `actual` count of each funnel event for the week beginning at `start`.

    The forecast is the expected weekly total multiplied by the day-of-week and hour-of-day shares.
    All three are estimated from events before `start`, with weights decaying by a factor of `decay`
    per week of age. Weeks with no events are treated as missing data rather than zero traffic.
    """
    start_micros = F.unix_micros(F.lit(start))
    hourly_counts = materialize(
        events.filter(
            is_funnel_event() & (F.col("timestamp") < start + HOURS_PER_WEEK * HOUR)
        )
        .groupBy(
            "event",
            floor_div(F.unix_micros("timestamp") - start_micros, to_micros(HOUR)).alias(
                "hour"
            ),
        )
        .count()
        .withColumns(
            {
                "week": floor_div(F.col("hour"), HOURS_PER_WEEK),
                "hour": F.pmod("hour", HOURS_PER_WEEK),
            }
        )
    )
    history = hourly_counts.filter(F.col("week") < 0).withColumn(
        "weight", F.pow(F.lit(decay), -F.col("week"))
    )
    seasonal_profile = history.groupBy("event", "hour").agg(
        F.sum(F.col("count") * F.col("weight")).alias("usual")
    )
    actuals = hourly_counts.filter(F.col("week") == 0).select(
        "event", "hour", F.col("count").alias("actual")
    )

    time_spine = events.sparkSession.range(HOURS_PER_WEEK).select(
        F.explode(F.lit(list(FUNNEL_EVENTS))).alias("event"), F.col("id").alias("hour")
    )
    forecast = (
        F.col("total")
        * _seasonal_share(floor_div(F.col("hour"), 24))
        * _seasonal_share(F.col("hour") % 24)
    )
    return (
        time_spine.join(seasonal_profile, ["event", "hour"], "left")
        .join(actuals, ["event", "hour"], "left")
        .join(_forecast_weekly_totals(history), "event", "left")
        .select(
            "event",
            F.timestamp_micros(start_micros + F.col("hour") * to_micros(HOUR)).alias(
                "hour_start"
            ),
            F.coalesce("actual", F.lit(0)).alias("actual"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast"),
        )
    )


def _forecast_weekly_totals(history: DataFrame) -> DataFrame:
    """Forecast each event's `total` for week 0 from a weighted least-squares linear fit to its weekly totals."""

    def weighted_avg(value: Column) -> Column:
        return F.try_divide(F.sum(value * F.col("weight")), F.sum("weight"))

    week, total = F.col("week"), F.col("total")
    slope = (weighted_avg(week * total) - weighted_avg(week) * weighted_avg(total)) / (
        weighted_avg(week * week) - weighted_avg(week) ** 2 + TREND_RIDGE
    )
    weekly_totals = history.groupBy("event", "week", "weight").agg(
        F.sum("count").alias("total")
    )
    return weekly_totals.groupBy("event").agg(
        (weighted_avg(total) - slope * weighted_avg(week)).alias("total")
    )


def _seasonal_share(period: Column) -> Column:
    """Return the share of an event's weekly profile in the row's `period`. The windows hold only one row per hour."""
    period_total = F.sum("usual").over(Window.partitionBy("event", period))
    return F.try_divide(period_total, F.sum("usual").over(Window.partitionBy("event")))
