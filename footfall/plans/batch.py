"""Plans for batch views and for item and traffic reports."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics import items, traffic
from footfall.jobs.batch_views import (
    run_sql_query,
    load_window_counts,
    refresh_batch_views,
)
from footfall.jobs.item_totals import ITEM_TOTALS, apply_load
from footfall.plans.dates import HOLDOUT_START, LAST_WEEK_START
from footfall.plans.scratch import create_temp_view_store, publish_and_read
from footfall.sources.tables import raw_events
from footfall.sources.views import (
    CONVERSION,
    ITEMSETS,
    RULES,
    TOP_ABANDONED,
    TOP_ITEMS,
    WINDOW_COUNTS,
)

TOP_VIEWED_SQL = """
    SELECT itemid, count(*) AS transaction_count
    FROM batch_view
    WHERE event = 'view'
    GROUP BY itemid
    ORDER BY transaction_count DESC, itemid NULLS LAST
    LIMIT 10
"""

# The column summed to produce each batch view's control total.
CONTROL_COLUMNS = {
    TOP_ITEMS: "total_count",
    TOP_ABANDONED: "abandoned_count",
    CONVERSION: "n_view",
    ITEMSETS: "freq",
    RULES: "confidence",
}


def batch_views_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all five batch views and return each view's row count and control total for validation."""
    store = create_temp_view_store(spark)
    refresh_batch_views(raw_events(spark, data_dir), store)
    totals = (
        store.read(view).agg(
            F.lit(view.name).alias("view_name"),
            F.count("*").alias("n_rows"),
            F.coalesce(F.sum(column).cast("double"), F.lit(0.0)).alias("total"),
        )
        for view, column in CONTROL_COLUMNS.items()
    )
    return reduce(DataFrame.union, totals)


def top_ten_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top ten items per event type for the dashboard's best-seller lists."""
    return publish_and_read(
        TOP_ITEMS, items.top_items(items.item_counts(raw_events(spark, data_dir)))
    )


def top_abandoned_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top ten items by cart abandonment, which may indicate pricing or stock problems."""
    return publish_and_read(
        TOP_ABANDONED, items.most_abandoned(raw_events(spark, data_dir))
    )


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a single row with view-to-cart and cart-to-purchase conversion."""
    return publish_and_read(CONVERSION, traffic.conversion(raw_events(spark, data_dir)))


def event_counts_30s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert event counts per 30-second window, so history can be charted without scanning the archive."""
    store = create_temp_view_store(spark)
    load_window_counts(raw_events(spark, data_dir), store)
    return store.read(WINDOW_COUNTS)


def sql_top_viewed(
    spark: SparkSession, data_dir: str, question: str = TOP_VIEWED_SQL
) -> DataFrame:
    """Run the SQL in `question` on the archive, exposed as `batch_view`. Defaults to the ten most viewed items."""
    return run_sql_query(raw_events(spark, data_dir), question)


def event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived events by type, exposing misspelt and unknown types that the funnels exclude."""
    return traffic.counts_by_event(raw_events(spark, data_dir))


def item_event_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items within each event type, for long-tail analysis."""
    return items.ranked_items(items.item_counts(raw_events(spark, data_dir)))


def item_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare purchases with cart adds per item; this is the full table behind the abandonment chart."""
    return items.abandonment(raw_events(spark, data_dir))


def daily_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten items, with the previous day's rank to show rank changes and new entries."""
    return items.daily_leaders(raw_events(spark, data_dir))


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's items with far more viewers than in the preceding week, for promotion or restocking."""
    return items.trending(raw_events(spark, data_dir))


def daily_conversion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily funnel conversion, with a rolling seven-day rate to smooth day-of-week effects."""
    return traffic.daily_conversion(raw_events(spark, data_dir))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag minutes with five times the preceding hour's traffic rate, e.g. from a sale, bot or tracking bug."""
    return traffic.detect_spikes(raw_events(spark, data_dir))


def incremental_item_counts(
    spark: SparkSession,
    data_dir: str,
    load_ends: Sequence[datetime] = (HOLDOUT_START, LAST_WEEK_START),
) -> DataFrame:
    """Load item totals incrementally. The final load covers all remaining rows, including null timestamps."""
    store = create_temp_view_store(spark)
    remaining = raw_events(spark, data_dir)
    event_time = F.col("timestamp")
    for load_id, cutoff in enumerate(load_ends, start=1):
        apply_load(remaining.filter(event_time < cutoff), load_id, store)
        remaining = remaining.filter(event_time.isNull() | (event_time >= cutoff))
    apply_load(remaining, len(load_ends) + 1, store)
    return store.read(ITEM_TOTALS)
