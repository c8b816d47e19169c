"""Plans for market basket analysis, association rules and item affinity."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import affinity, baskets, browsing
from footfall.plans.dates import HOLDOUT_START
from footfall.plans.scratch import publish_and_read
from footfall.schemas import CART, PURCHASE
from footfall.sources.tables import raw_events
from footfall.sources.views import ITEMSETS, RULES


def purchase_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each visitor's all-time purchases into a basket, the input for itemset and rule mining."""
    return baskets.visitor_baskets(raw_events(spark, data_dir))


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group purchase events into orders by transaction ID. Multiple visitors indicate a reused ID."""
    return baskets.reconstruct_orders(raw_events(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine and store itemsets with at least 0.5% support across purchase baskets."""
    patterns = baskets.mine_basket_patterns(raw_events(spark, data_dir))
    return publish_and_read(ITEMSETS, baskets.keyed_itemsets(patterns.itemsets))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine and store purchase association rules, with confidence and lift, for cross-selling."""
    patterns = baskets.mine_basket_patterns(raw_events(spark, data_dir))
    return publish_and_read(
        RULES, baskets.serialize_items(patterns.rules, "antecedent")
    )


def cart_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from both cart adds and purchases, which yields far more baskets."""
    patterns = baskets.mine_basket_patterns(
        raw_events(spark, data_dir), baskets.Mining(events=(CART, PURCHASE))
    )
    return baskets.serialize_items(patterns.rules, "antecedent")


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed itemsets (those with no superset of equal support) as candidate product bundles."""
    return baskets.bundles(
        baskets.mine_basket_patterns(raw_events(spark, data_dir)).itemsets
    )


def rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply association rules to recommend items that are not already in each buyer's basket."""
    return baskets.recommend_items(raw_events(spark, data_dir))


def rule_holdout_check(
    spark: SparkSession, data_dir: str, split: datetime = HOLDOUT_START
) -> DataFrame:
    """Mine rules from events before `split` and evaluate them on the holdout period to identify spurious rules."""
    return baskets.evaluate_rules_on_holdout(raw_events(spark, data_dir), split)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased items for each item page, even for items too rare to have a rule."""
    return affinity.co_purchased_items(raw_events(spark, data_dir))


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive categories as connected components of items linked by at least two common buyers."""
    return affinity.co_purchase_clusters(raw_events(spark, data_dir))


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs with high viewer overlap, such as variants and duplicate listings."""
    return affinity.similar_item_pairs(raw_events(spark, data_dir))


def next_item_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and probabilities from each item page."""
    return browsing.transitions(raw_events(spark, data_dir))


def browsing_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent sequences of two to four items, in the order visitors discovered them."""
    return browsing.discovery_paths(raw_events(spark, data_dir))


def item_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the item transition graph to identify hub items."""
    return browsing.centrality(raw_events(spark, data_dir))
