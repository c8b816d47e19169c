"""Item affinity based on shared visitors, including long-tail items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.funnel import is_event, all_not_null
from footfall.operators.graph import connected_components
from footfall.operators.overlap import overlaps
from footfall.operators.similarity import find_similar_pairs
from footfall.operators.skew import lookup
from footfall.schemas import PURCHASE, VIEW
from footfall.workspace import materialize


def distinct_visitor_items(events: DataFrame, event_type: str) -> DataFrame:
    """Return distinct, non-null (`visitorid`, `itemid`) pairs for one event type."""
    return (
        events.filter(is_event(event_type) & all_not_null("visitorid", "itemid"))
        .select("visitorid", "itemid")
        .distinct()
    )


def _filter_by_min_visitors(visitor_items: DataFrame, min_visitors: int) -> DataFrame:
    frequent_items = (
        visitor_items.groupBy("itemid").count().filter(F.col("count") >= min_visitors)
    )
    return materialize(lookup(visitor_items, frequent_items, ["itemid"], "left_semi"))


def co_purchased_items(events: DataFrame, k: int = 5, min_buyers: int = 2) -> DataFrame:
    """Return the top `k` co-purchased items for each item, with confidence and lift."""
    purchases = materialize(distinct_visitor_items(events, PURCHASE))
    total_buyers = purchases.select("visitorid").distinct().count()
    buyer_counts = purchases.groupBy("itemid").count()
    top_pairs = overlaps(
        _filter_by_min_visitors(purchases, min_buyers), min_buyers
    ).best_partners(k)
    top_pairs = top_pairs.join(buyer_counts.toDF("itemid", "item_buyers"), "itemid")
    confidence = F.col("shared") / F.col("item_buyers")
    return lookup(
        top_pairs, buyer_counts.toDF("partner", "partner_buyers"), ["partner"]
    ).select(
        "itemid",
        "rank",
        "partner",
        F.col("shared").alias("n_buyers"),
        confidence.alias("confidence"),
        (confidence * total_buyers / F.col("partner_buyers")).alias("lift"),
    )


def co_purchase_clusters(events: DataFrame, min_buyers: int = 2) -> DataFrame:
    """Cluster items into connected components, linking items that share at least `min_buyers` buyers."""
    edges = overlaps(
        _filter_by_min_visitors(distinct_visitor_items(events, PURCHASE), min_buyers),
        min_buyers,
    ).links()
    return (
        connected_components(edges)
        .select("node", "component", "size")
        .toDF("itemid", "group_id", "group_size")
    )


def similar_item_pairs(
    events: DataFrame, min_jaccard: float = 0.4, min_audience: int = 5
) -> DataFrame:
    """Return all item pairs with similar sets of viewers, with their exact Jaccard similarity."""
    return find_similar_pairs(
        materialize(distinct_visitor_items(events, VIEW)), min_jaccard, min_audience
    )
