"""Batch view refreshes and ad hoc SQL queries over the archive."""

from datetime import timedelta

from pyspark.sql import DataFrame

from footfall.analytics.baskets import (
    Mining,
    serialize_items,
    mine_basket_patterns,
    keyed_itemsets,
)
from footfall.analytics.items import item_counts, most_abandoned, top_items
from footfall.analytics.traffic import conversion, counts_by_window
from footfall.sources.views import (
    CONVERSION,
    ITEMSETS,
    RULES,
    TOP_ABANDONED,
    TOP_ITEMS,
    WINDOW_COUNTS,
    ViewStore,
)
from footfall.workspace import materialize

ARCHIVE_TABLE = "batch_view"


def refresh_batch_views(
    events: DataFrame,
    store: ViewStore,
    mining_config: Mining = Mining(),
    keep_conversion_history: bool = False,
) -> None:
    """Recompute and overwrite the five batch views from the same `events`.

    The archive is scanned twice: once for the item counts, which feed three views, and once for
    the purchases. With `keep_conversion_history`, the conversion view retains earlier runs.
    """
    counts = materialize(item_counts(events))
    patterns = mine_basket_patterns(events, mining_config)
    write_conversion = store.upsert if keep_conversion_history else store.replace

    store.replace(TOP_ITEMS, top_items(counts))
    store.replace(TOP_ABANDONED, most_abandoned(counts, weight="total_count"))
    write_conversion(CONVERSION, conversion(counts, weight="total_count"))
    store.replace(ITEMSETS, keyed_itemsets(patterns.itemsets))
    store.replace(RULES, serialize_items(patterns.rules, "antecedent"))


def load_window_counts(events: DataFrame, store: ViewStore) -> None:
    """Upsert event counts per 30-second window. `events` may cover any set of complete windows, such as one day."""
    store.upsert(WINDOW_COUNTS, counts_by_window(events, timedelta(seconds=30)))


def run_sql_query(events: DataFrame, query: str) -> DataFrame:
    """Run a SQL query with `events` registered as the temporary view `batch_view`."""
    events.createOrReplaceTempView(ARCHIVE_TABLE)
    return events.sparkSession.sql(query)
