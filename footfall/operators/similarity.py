"""Exact Jaccard similarity self-join with candidate pruning.

Uses prefix filtering (Bayardo, Ma and Srikant, 2007) with extended prefixes (Wang, Li and
Feng, 2012). Visitors are ordered by ascending activity. Similar visitor sets must overlap in their
prefixes, so only prefixes generate candidates. Crawlers sort last in every set and generate no
candidates, whereas with MinHash they would put most items in the same bucket.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.skew import adaptive_tiled_join, lookup
from footfall.workspace import materialize


def find_similar_pairs(
    basket_items: DataFrame, min_jaccard: float, min_visitors: int = 1
) -> DataFrame:
    """Return all pairs `item_a` < `item_b` whose visitor sets have a `jaccard` of at least `min_jaccard`.

    `basket_items` contains distinct (`visitorid`, `itemid`) rows and should be materialized. Items
    with fewer than `min_visitors` visitors are excluded.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    threshold = Fraction(min_jaccard).limit_denominator(1_000_000)
    pair_cols = ["small", "large", "small_size", "large_size"]
    intersections = (
        materialize(
            _generate_candidate_pairs(
                _with_prefix_stats(basket_items, min_visitors), threshold
            ).select(*pair_cols)
        )
        .join(basket_items.select(F.col("itemid").alias("small"), "visitorid"), "small")
        .join(
            basket_items.select(F.col("itemid").alias("large"), "visitorid"),
            ["large", "visitorid"],
            "left_semi",
        )
        .groupBy(*pair_cols)
        .count()
    )
    union_size = F.col("small_size") + F.col("large_size") - F.col("count")
    return intersections.filter(
        F.col("count") >= _ceil_fraction(union_size, threshold)
    ).select(
        F.least("small", "large").alias("item_a"),
        F.greatest("small", "large").alias("item_b"),
        (F.col("count") / union_size).alias("jaccard"),
    )


def _ceil_fraction(total: Column, ratio: Fraction) -> Column:
    """Return ceil(`total` * `ratio`) using exact integer arithmetic."""
    return F.call_function(
        "div",
        total * ratio.numerator + (ratio.denominator - 1),
        F.lit(ratio.denominator),
    )


def _with_prefix_stats(basket_items: DataFrame, min_visitors: int) -> DataFrame:
    """Add `activity` (items per visitor), `size` (visitors per item) and `tail` (those at least as active).

    `tail` is computed from a per-item activity histogram to avoid sorting large visitor sets.
    """
    activity = basket_items.groupBy("visitorid").agg(F.count("*").alias("activity"))
    with_activity = lookup(basket_items, materialize(activity), ["visitorid"])
    item_window = Window.partitionBy("itemid")
    suffix_sizes = (
        with_activity.groupBy("itemid", "activity")
        .count()
        .select(
            "itemid",
            "activity",
            F.sum("count").over(item_window.orderBy(F.desc("activity"))).alias("tail"),
            F.sum("count").over(item_window).alias("size"),
        )
    )
    has_multiple_items = F.col("activity") > 1
    eligible = suffix_sizes.filter(has_multiple_items & (F.col("size") >= min_visitors))
    return materialize(
        lookup(
            with_activity.filter(has_multiple_items), eligible, ["itemid", "activity"]
        )
    )


def _generate_candidate_pairs(
    prefix_stats: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the item pairs whose prefixes overlap enough to possibly reach `threshold`.

    Similar items share at least `min_overlap` visitors, so the first `spare + 1` of these each have
    a `tail` of at least `min_overlap - spare` in both sets. The prefix extension `spare` grows with
    set size to prune popular items that overlap by chance, which are the most expensive to verify.
    """
    overlap_ratio = threshold / (1 + threshold)

    def prefix_extension(size_col: str) -> Column:
        return F.floor(_ceil_fraction(F.col(size_col), threshold) / 4)

    def select_prefix(name: str, min_ratio: Fraction) -> DataFrame:
        prefix = prefix_stats.filter(
            F.col("tail")
            >= _ceil_fraction(F.col("size"), min_ratio) - prefix_extension("size")
        )
        return prefix.select(
            "visitorid",
            F.col("itemid").alias(name),
            F.col("size").alias(f"{name}_size"),
            F.col("tail").alias(f"{name}_tail"),
        )

    small_prefix = select_prefix("small", 2 * overlap_ratio).withColumn(
        "spare", prefix_extension("small_size")
    )
    min_overlap = _ceil_fraction(
        F.col("small_size") + F.col("large_size"), overlap_ratio
    )
    return (
        adaptive_tiled_join(
            small_prefix,
            select_prefix("large", threshold),
            "visitorid",
            "small",
            "large",
        )
        .filter(F.expr("(small_size, small) < (large_size, large)"))
        .filter(F.col("small_size") >= min_overlap)
        .filter(F.least("small_tail", "large_tail") >= min_overlap - F.col("spare"))
        .groupBy("small", "large", "small_size", "large_size", "spare")
        .count()
        .filter(F.col("count") > F.col("spare"))
    )
