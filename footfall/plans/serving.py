"""Serving-layer queries for the dashboard panels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics import dashboard
from footfall.analytics.traffic import conversion
from footfall.jobs.repair import repair_rates
from footfall.operators.keyed import latest_per_key
from footfall.plans.batch import top_abandoned_items, top_ten_items
from footfall.plans.dates import HOLDOUT_START
from footfall.plans.mining import association_rules, frequent_itemsets
from footfall.plans.scratch import create_temp_view_store
from footfall.sources.tables import count_snapshots, rate_writes, raw_events
from footfall.sources.views import CONVERSION, EVENT_RATE, VERSIONED_EVENT_RATE


def _build_rate_view(
    spark: SparkSession, data_dir: str, log: str = "rate_writes"
) -> DataFrame:
    view = VERSIONED_EVENT_RATE
    return latest_per_key(
        rate_writes(spark, data_dir, log), view.key, view.version
    ).drop(view.version)


def serve_latest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest running totals of views, cart adds and purchases for the dashboard's three tiles."""
    return dashboard.latest_counts(count_snapshots(spark, data_dir))


def snapshot_daily_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive daily event totals from the running counts, accounting for counter resets."""
    return dashboard.daily_increase(count_snapshots(spark, data_dir))


def serve_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate chart's three time series, aligned on window start."""
    return dashboard.rate_series(_build_rate_view(spark, data_dir))


def serve_recent_rates(
    spark: SparkSession, data_dir: str, until: datetime | None = None
) -> DataFrame:
    """Return five minutes of the rate view ending at `until`, which defaults to the latest window."""
    return dashboard.recent_rates(_build_rate_view(spark, data_dir), until)


def rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the rate view by minute, hour and day, for charts that span more than a few minutes."""
    return dashboard.rate_rollups(_build_rate_view(spark, data_dir))


def rate_view_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than one minute in the rate view, so that outages can be backfilled."""
    return dashboard.silences(_build_rate_view(spark, data_dir))


def rate_view_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the rate view from recent writes, repair it from the archive, and report each window's repair status."""
    store = create_temp_view_store(spark)
    store.upsert(EVENT_RATE, _build_rate_view(spark, data_dir, "recent_rate_writes"))
    return repair_rates(raw_events(spark, data_dir), store)


def serve_top_ten_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored top items as one table with the most viewed, carted and purchased item at each rank."""
    return dashboard.top_items_panels(top_ten_items(spark, data_dir))


def serve_abandoned_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored abandoned items for the chart, ordered by descending abandoned cart count."""
    return dashboard.abandoned_chart(top_abandoned_items(spark, data_dir))


def serve_conversion_gauges(
    spark: SparkSession, data_dir: str, earlier_run: datetime = HOLDOUT_START
) -> DataFrame:
    """Return the conversion gauges over all events, alongside their previous values as of `earlier_run`."""
    store = create_temp_view_store(spark)
    events = raw_events(spark, data_dir)
    store.upsert(
        CONVERSION, conversion(events.filter(F.col("timestamp") < earlier_run))
    )
    store.upsert(CONVERSION, conversion(events))
    return dashboard.conversion_gauges(store.read(CONVERSION))


def serve_top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stored itemsets by support."""
    return dashboard.itemset_panel(frequent_itemsets(spark, data_dir))


def serve_top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stored rules by confidence, ordered by lift for display."""
    return dashboard.rule_panel(association_rules(spark, data_dir))
