"""Market basket analysis: baskets, frequent itemsets, association rules and recommendations."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.funnel import is_event, all_not_null
from footfall.functions.payloads import to_exact_bigint
from footfall.operators.patterns import (
    Patterns,
    find_closed_itemsets,
    match_rules,
    mine_patterns,
)
from footfall.operators.ranking import top_per_group
from footfall.schemas import PURCHASE
from footfall.workspace import materialize


@dataclass(frozen=True)
class Mining:
    """Pattern mining settings: event types included in a basket, minimum support and minimum confidence."""

    events: tuple[str, ...] = (PURCHASE,)
    min_support: float = 0.005
    min_confidence: float = 0.2


def basket_contents(events: DataFrame, config: Mining = Mining()) -> DataFrame:
    """Return distinct (`visitorid`, `itemid`) pairs.

    Null visitor ids form one basket. A null item creates a basket without adding an item to it.
    """
    return (
        events.filter(is_event(*config.events)).select("visitorid", "itemid").distinct()
    )


def visitor_baskets(events: DataFrame) -> DataFrame:
    """Return each buyer's sorted `items` and item count. Items are deduplicated before aggregation."""
    baskets = (
        basket_contents(events)
        .groupBy("visitorid")
        .agg(F.sort_array(F.collect_list("itemid")).alias("items"))
    )
    return baskets.withColumn("n_items", F.size("items"))


def reconstruct_orders(events: DataFrame) -> DataFrame:
    """Reconstruct orders by transaction id. `visitorid` is null unless the order has exactly one visitor."""
    order_lines = (
        events.filter(is_event(PURCHASE))
        .withColumn("order_id", to_exact_bigint(F.col("transactionid")))
        .filter(all_not_null("order_id"))
    )
    order_headers = order_lines.groupBy("order_id").agg(
        F.when(F.count_distinct("visitorid") == 1, F.min("visitorid")).alias(
            "visitorid"
        ),
        F.count_distinct("visitorid").alias("n_visitors"),
        F.min("timestamp").alias("ordered_at"),
    )
    distinct_lines = order_lines.select("order_id", "itemid").distinct()
    order_items = distinct_lines.groupBy("order_id").agg(
        F.sort_array(F.collect_list("itemid")).alias("items")
    )
    return order_headers.join(order_items, "order_id")


def mine_basket_patterns(events: DataFrame, config: Mining = Mining()) -> Patterns:
    """Mine all frequent itemsets and association rules from visitor baskets."""
    return _mine(materialize(basket_contents(events, config)), config)


def _mine(basket_items: DataFrame, config: Mining) -> Patterns:
    return mine_patterns(basket_items, config.min_support, config.min_confidence)


def serialize_items(patterns: DataFrame, column: str) -> DataFrame:
    """Serialize the sorted items in `column` to a comma-separated string for use as a view key."""
    return patterns.withColumn(column, F.array_join(column, ","))


def keyed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Apply `serialize_items` after backslash-escaping commas and backslashes in ids to prevent key collisions."""
    escaped = F.transform(
        "items", lambda item: F.regexp_replace(item, r"[,\\]", r"\\$0")
    )
    return serialize_items(itemsets.withColumn("items", escaped), "items")


def bundles(itemsets: DataFrame) -> DataFrame:
    """Return closed frequent itemsets as bundle candidates."""
    closed_itemsets = find_closed_itemsets(itemsets).select(
        "items", F.size("items").alias("n_items"), "freq", "maximal"
    )
    return serialize_items(closed_itemsets, "items")


def top_offers(rules: DataFrame) -> DataFrame:
    """Return the highest-confidence `offer` for each `itemid`, using rules with a single-item antecedent."""
    offers = rules.filter(F.size("antecedent") == 1).select(
        F.col("antecedent")[0].alias("itemid"),
        F.col("consequent").alias("offer"),
        "confidence",
    )
    return top_per_group(offers, ["itemid"], [F.desc("confidence"), "offer"], 1).drop(
        "rank"
    )


def recommend_items(events: DataFrame, config: Mining = Mining()) -> DataFrame:
    """Recommend items not already in each buyer's basket, with the matching rule count and maximum confidence."""
    basket_items = materialize(basket_contents(events, config))
    rules = materialize(_mine(basket_items, config).rules)
    return (
        match_rules(basket_items.filter(all_not_null("visitorid")), rules)
        .filter(~F.col("has_consequent"))
        .groupBy("visitorid", F.col("consequent").alias("itemid"))
        .agg(F.count("*").alias("n_rules"), F.max("confidence").alias("confidence"))
    )


def evaluate_rules_on_holdout(
    events: DataFrame, split_time: datetime, config: Mining = Mining()
) -> DataFrame:
    """Mine rules from events before `split_time` and measure their confidence on baskets from that time onward."""
    rules = materialize(
        mine_basket_patterns(
            events.filter(F.col("timestamp") < split_time), config
        ).rules
    )
    holdout = basket_contents(events.filter(F.col("timestamp") >= split_time), config)
    rule_key = ["antecedent", "consequent"]
    holdout_counts = (
        match_rules(holdout, rules)
        .groupBy(*rule_key)
        .agg(
            F.count("*").alias("later_baskets"),
            F.count_if("has_consequent").alias("later_hits"),
        )
    )
    evaluated_rules = (
        rules.select(*rule_key, "confidence")
        .join(holdout_counts, rule_key, "left")
        .fillna(0, ["later_baskets", "later_hits"])
        .withColumn("later_confidence", F.try_divide("later_hits", "later_baskets"))
    )
    return serialize_items(evaluated_rules, "antecedent")
