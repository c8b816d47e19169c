"""Predict, at add-to-cart time, whether the item will be purchased within a day."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.analytics.carts import PAIR, cart_moments
from footfall.functions.times import DAY, to_micros
from footfall.models.outcomes import with_predicted_probability
from footfall.operators.running import with_running_aggregates
from footfall.workspace import materialize


def build_cart_examples(events: DataFrame, horizon: timedelta = DAY) -> DataFrame:
    """Return each distinct cart add with its `features` and the label `bought` (purchased within `horizon`).

    Features use only strictly earlier cart adds and purchases, per visitor and per item.
    Views are excluded because they make up most of the data and add almost no predictive value.
    """
    cart_events = cart_moments(events)
    for key in PAIR:
        aggregates = {
            f"{key}_{action}": (F.sum, F.col(action).cast("bigint"))
            for action in ("carted", "purchased")
        }
        cart_events = with_running_aggregates(
            materialize(cart_events), [key], "timestamp", aggregates
        )
    micros_to_purchase = F.unix_micros("next_purchase") - F.unix_micros("timestamp")
    return cart_events.filter("carted").select(
        *PAIR,
        F.col("timestamp").alias("carted_at"),
        F.coalesce(micros_to_purchase <= to_micros(horizon), F.lit(False)).alias(
            "bought"
        ),
        F.concat(*map(_build_history_features, PAIR)).alias("features"),
    )


def _build_history_features(key: str) -> Column:
    """Return log-scaled counts of prior cart adds and purchases, and the smoothed conversion rate."""
    carts = F.coalesce(f"{key}_carted", F.lit(0))
    purchases = F.coalesce(f"{key}_purchased", F.lit(0))
    return F.array(
        F.log1p(carts),
        F.log1p(purchases),
        (purchases + 1) / (F.greatest(carts, purchases) + 2),
    )


def predict_purchase_probabilities(
    events: DataFrame, score_from: datetime, horizon: timedelta = DAY
) -> DataFrame:
    """Score cart adds at or after `score_from`, returning `carted_at`, the label `bought` and its `probability`.

    A logistic regression is trained on cart adds more than `horizon` before `score_from`,
    whose labels were already known at that time.
    """
    examples = materialize(build_cart_examples(events, horizon))
    train_df = examples.filter(F.col("carted_at") < score_from - horizon)
    predictions = with_predicted_probability(
        train_df, examples.filter(F.col("carted_at") >= score_from), "bought"
    )
    return predictions.select(*PAIR, "carted_at", "bought", "probability")
