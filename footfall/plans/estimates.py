"""Plans for approximate metrics computed with sketches."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import sketches
from footfall.plans.scratch import publish_and_read
from footfall.sources.tables import event_messages, raw_events
from footfall.sources.views import View

DAILY_VISITORS = View("daily_visitor_sketches", "day date, sketch binary", key=("day",))


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per item; unlike raw event counts, this cannot be inflated by one visitor."""
    return sketches.item_reach(raw_events(spark, data_dir))


def approx_rolling_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily visitor sketches and merge them into rolling 1-, 7- and 28-day distinct visitor estimates."""
    daily_sketches = publish_and_read(
        DAILY_VISITORS, sketches.daily_visitor_sketches(raw_events(spark, data_dir))
    )
    return sketches.rolling_visitors(daily_sketches)


def approx_heavy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (items with at least 0.2% of all views) using memory independent of catalogue size."""
    return sketches.heavy_hitters(raw_events(spark, data_dir))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, tail and maximum event-to-broker latency for each arrival hour."""
    return sketches.arrival_delays(event_messages(spark, data_dir))
