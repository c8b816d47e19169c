"""Predict which existing visitors will return."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.funnel import FUNNEL_COLUMNS, funnel_counts, all_not_null
from footfall.functions.times import DAY, seconds_between, time_bucket
from footfall.models.outcomes import with_predicted_probability
from footfall.workspace import materialize

# Return probability may not be monotonic in recency, so recency is encoded as a linear spline with this many segments.
NUM_KNOTS = 4


def predict_return_probabilities(
    events: DataFrame, cutoff: datetime, horizon: timedelta = 14 * DAY
) -> DataFrame:
    """Score visitors seen before `cutoff`, returning `last_seen`, `came_back` (within `horizon`) and its `probability`.

    Training uses a cutoff one `horizon` earlier, so all training labels precede `cutoff` and there is no leakage.
    The archive is scanned once and aggregated by visitor and day.
    """
    event_time = F.col("timestamp")
    train_cutoff = cutoff - horizon
    daily_activity = materialize(
        events.filter(all_not_null("visitorid") & (event_time < cutoff + horizon))
        .groupBy(
            "visitorid",
            time_bucket(event_time, DAY),
            event_time < train_cutoff,
            event_time < cutoff,
        )
        .agg(F.max(event_time).alias("last_seen"), *funnel_counts())
        .select("visitorid", "last_seen", *FUNNEL_COLUMNS)
    )
    train_df = materialize(_build_examples(daily_activity, train_cutoff, horizon))
    predictions = with_predicted_probability(
        train_df, _build_examples(daily_activity, cutoff, horizon), "came_back"
    )
    return predictions.select("visitorid", "last_seen", "came_back", "probability")


def _build_examples(
    daily_activity: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build examples for visitors seen before `cutoff`. Activity is time-decayed so a longer archive does not inflate it."""
    is_past = F.col("last_seen") < cutoff
    age = seconds_between("last_seen", F.lit(cutoff)) / horizon.total_seconds()
    weight = F.when(is_past, F.exp(-age / 2))
    recency = (
        F.greatest(1 - F.abs(F.max(weight) * NUM_KNOTS - knot), F.lit(0))
        for knot in range(NUM_KNOTS + 1)
    )
    activity = (
        F.log1p(F.sum(weight * count)) for count in (1, *map(F.col, FUNNEL_COLUMNS))
    )
    return (
        daily_activity.filter(F.col("last_seen") < cutoff + horizon)
        .groupBy("visitorid")
        .agg(
            F.bool_or(~is_past).alias("came_back"),
            F.array(*recency, *activity).alias("features"),
            F.max(F.when(is_past, F.col("last_seen"))).alias("last_seen"),
        )
        .filter(all_not_null("last_seen"))
    )
