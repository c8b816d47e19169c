"""Models trained on earlier archive events and evaluated on a later holdout period."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.models.cart_purchase import predict_purchase_probabilities
from footfall.models.embeddings import train_item_embeddings
from footfall.models.forecast import forecast_week
from footfall.models.outcomes import quality
from footfall.models.recommender import train_recommender
from footfall.models.reports import store_report
from footfall.models.returning import predict_return_probabilities
from footfall.models.segments import segment_visitors
from footfall.plans.dates import HOLDOUT_START, LAST_WEEK_START
from footfall.session import session_settings, get_unset_defaults
from footfall.sources.tables import raw_events
from footfall.workspace import materialize

ZSTD_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


def item_recommender(
    spark: SparkSession, data_dir: str, split: datetime = HOLDOUT_START
) -> DataFrame:
    """Train before `split`, recommend ten unseen items per visitor, and report hits against a popularity baseline."""
    events = raw_events(spark, data_dir)
    with session_settings(spark, get_unset_defaults(spark, ZSTD_COMPRESSION_SETTINGS)):
        model = train_recommender(events.filter(F.col("timestamp") < split))
        recommendations = materialize(model.recommend())
        hits = model.hit_counts(
            recommendations, events.filter(F.col("timestamp") >= split)
        )
    store_report("item_recommender", hits)
    return recommendations


def cart_purchase_model(
    spark: SparkSession, data_dir: str, split: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict the purchase probability of each cart add from `split` onward, and report ROC AUC."""
    predictions = materialize(
        predict_purchase_probabilities(raw_events(spark, data_dir), split)
    )
    store_report("cart_purchase_model", quality(predictions, "bought"))
    return predictions


def visitor_return_model(
    spark: SparkSession, data_dir: str, split: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict the two-week return probability of each visitor known at `split`, for win-back targeting."""
    predictions = materialize(
        predict_return_probabilities(raw_events(spark, data_dir), split)
    )
    store_report("visitor_return_model", quality(predictions, "came_back"))
    return predictions


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitors into five k-means segments for targeting, from low engagement to heavy buyers."""
    return segment_visitors(raw_events(spark, data_dir))


def traffic_forecast(
    spark: SparkSession, data_dir: str, start: datetime = LAST_WEEK_START
) -> DataFrame:
    """Forecast hourly funnel traffic for the week from `start`, alongside actuals, for capacity planning."""
    return forecast_week(raw_events(spark, data_dir), start)


def item_embeddings(
    spark: SparkSession, data_dir: str, split: datetime = HOLDOUT_START
) -> DataFrame:
    """Train item embeddings on browsing history before `split`, for similarity search and model features."""
    return train_item_embeddings(
        raw_events(spark, data_dir).filter(F.col("timestamp") < split)
    )
