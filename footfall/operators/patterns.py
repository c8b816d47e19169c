"""Frequent itemset, association rule and sequential pattern mining with Spark ML.

Inputs have one row per `visitorid` and `itemid`. Infrequent items are filtered out before each
visitor's items are collected into an array. At most (mean basket size / support) items can be
frequent, so array sizes are bounded regardless of data volume or any one visitor's activity.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.skew import lookup
from footfall.session import get_shuffle_partitions
from footfall.workspace import materialize


@dataclass(frozen=True)
class Patterns:
    """Frequent itemsets and association rules. All arrays are sorted.

    `itemsets` has `items` and `freq`. `rules` has `antecedent` (an array), `consequent` (one
    item), `support`, `confidence` and `lift`.
    """

    itemsets: DataFrame
    rules: DataFrame


def support_to_min_count(support: float, total: int) -> int:
    """Return ceil(`support` * `total`), at least 1. Uses exact arithmetic, since 0.07 * 100 > 7 in floats."""
    return max(1, math.ceil(Fraction(str(support)) * total))


def _count_to_support(count: int, total: int) -> float:
    """Return the support threshold that Spark ML converts back to exactly `count` out of `total`."""
    return min(1.0, (count - 0.5) / max(total, 1))


def _find_frequent_items(basket_items: DataFrame, min_count: int) -> DataFrame:
    return materialize(
        basket_items.groupBy("itemid").count().filter(F.col("count") >= min_count)
    )


def mine_patterns(
    basket_items: DataFrame, min_support: float, min_confidence: float
) -> Patterns:
    """Run FP-Growth on distinct (`visitorid`, `itemid`) rows, which should be materialized.

    A row with a null item counts its basket towards the total but adds no item to it.
    """
    n_baskets = basket_items.select("visitorid").distinct().count()
    min_count = support_to_min_count(min_support, n_baskets)
    baskets = materialize(
        lookup(
            basket_items,
            _find_frequent_items(basket_items, min_count),
            ["itemid"],
            "left",
        )
        .groupBy("visitorid")
        .agg(
            F.collect_list(F.when(F.isnotnull("count"), F.col("itemid"))).alias("items")
        )
        .select("items")
    )
    model = FPGrowth(
        minSupport=_count_to_support(min_count, n_baskets),
        minConfidence=min_confidence,
        numPartitions=get_shuffle_partitions(basket_items.sparkSession),
    ).fit(baskets)
    return Patterns(
        itemsets=model.freqItemsets.select(
            F.sort_array("items").alias("items"), "freq"
        ),
        rules=model.associationRules.select(
            F.sort_array("antecedent").alias("antecedent"),
            F.col("consequent")[0].alias("consequent"),
            "support",
            "confidence",
            "lift",
        ),
    )


def find_closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return closed itemsets (no equally frequent superset), flagging `maximal` ones (no frequent superset).

    Support is anti-monotone, so checking supersets with one extra item is enough for both.
    """
    itemsets = materialize(itemsets)
    subsets = F.transform("items", lambda item: F.array_remove("items", item))
    superset_freqs = (
        itemsets.select(F.explode(subsets).alias("items"), "freq")
        .groupBy("items")
        .agg(F.max("freq").alias("superset_freq"))
    )
    return (
        itemsets.join(superset_freqs, "items", "left")
        .filter(~F.col("freq").eqNullSafe(F.col("superset_freq")))
        .select("items", "freq", F.isnull("superset_freq").alias("maximal"))
    )


def match_rules(basket_items: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each basket to the rules whose antecedent it contains. `rules` should be materialized.

    Returns `visitorid`, the rule columns and `has_consequent`. Baskets are pruned to items that
    appear in a rule, and the first item of each antecedent is used as the join key.
    """
    rule_items = rules.select(
        F.explode(F.array_append("antecedent", F.col("consequent"))).alias("itemid")
    )
    relevant_items = lookup(basket_items, rule_items.distinct(), ["itemid"])
    baskets = relevant_items.groupBy("visitorid").agg(
        F.collect_list("itemid").alias("items")
    )
    keyed_baskets = baskets.withColumn("anchor", F.explode("items"))
    keyed_rules = rules.withColumn("anchor", F.col("antecedent")[0])
    return (
        keyed_baskets.join(keyed_rules, "anchor")
        .filter(F.size(F.array_except("antecedent", "items")) == 0)
        .select(
            "visitorid",
            *rules.columns,
            F.array_contains("items", F.col("consequent")).alias("has_consequent")
        )
    )


def mine_frequent_sequences(
    interactions: DataFrame, min_count: int, max_length: int
) -> DataFrame:
    """Run PrefixSpan on one row per `visitorid` and `itemid`, each with its `timestamp`.

    Returns `items`, a sequence of two or more items with strictly increasing timestamps, and `freq`,
    its visitor count (at least `min_count`). `interactions` should be materialized.
    """
    items_by_timestamp = (
        lookup(interactions, _find_frequent_items(interactions, min_count), ["itemid"])
        .repartition("visitorid")
        .groupBy("visitorid", "timestamp")
        .agg(F.collect_list("itemid").alias("items"))
    )
    sequences = materialize(
        items_by_timestamp.groupBy("visitorid")
        .agg(
            F.sort_array(F.collect_list(F.struct("timestamp", "items")))["items"].alias(
                "sequence"
            )
        )
        .filter(F.size("sequence") > 1)
        .select("sequence")
    )
    prefix_span = PrefixSpan(
        minSupport=_count_to_support(min_count, sequences.count()),
        maxPatternLength=max_length,
    )
    all_singletons = F.size(F.flatten("sequence")) == F.size("sequence")
    return (
        prefix_span.findFrequentSequentialPatterns(
            sequences.repartition(get_shuffle_partitions(interactions.sparkSession))
        )
        .filter(
            (F.size("sequence") > 1) & all_singletons & (F.col("freq") >= min_count)
        )
        .select(F.flatten("sequence").alias("items"), "freq")
    )
