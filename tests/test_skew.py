"""Tests for hot key detection and skewed join handling."""

import pytest
from pyspark.sql import functions as F

from footfall.operators.similarity import find_similar_pairs
from footfall.operators.skew import (
    adaptive_tiled_join,
    is_hot_key,
    lookup,
    build_bitmap_filter,
    tile_count,
    tiled_join,
)
from footfall.session import session_settings
from tests.builders import (
    make_basket_items_df,
    get_physical_plan,
    collect_rows,
    make_df,
)

# Scale AQE thresholds down to test size, and disable settings that would mask a poor plan.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.mark.usefixtures("many_hot_keys")
def test_hot_keys_include_null(spark):
    df = make_df(
        spark, [(None,)] * 6 + [("busy",)] * 9 + [("quiet",)] * 5, "key string"
    )
    assert collect_rows(df.filter(is_hot_key(df, ["key"])).distinct()) == [
        (None,),
        ("busy",),
    ]
    assert collect_rows(df.filter(~is_hot_key(df, ["key"])).distinct()) == [("quiet",)]


def test_lookup_matches_null_keys(spark):
    df = make_df(spark, [(None,), ("",), ("a",)], "key string")
    lookup_df = make_df(spark, [(None, 1), ("a", 2)], "key string, value int")
    assert collect_rows(lookup(df, lookup_df, ["key"], "left")) == [
        (None, 1),
        ("", None),
        ("a", 2),
    ]


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark):
    df = spark.range(60_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    with session_settings(spark, SMALL_CLUSTER_CONF):
        joined_df = lookup(df, df.groupBy("key").count(), ["key"])
        totals_df = joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
        assert len(totals_df.collect()) == 40_001
        assert "skew=true" in get_physical_plan(totals_df)


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr("footfall.operators.skew.SIEVE_WORDS", 32)
    matched_keys = {
        key
        for (key,) in collect_rows(
            build_bitmap_filter(spark.range(0, 5000, 50), "id")(spark.range(5000))
        )
    }
    assert matched_keys >= set(range(0, 5000, 50)) and len(matched_keys) < 500


def test_tiled_join_matches_inner_join(spark):
    df = make_df(
        spark,
        [("big", n, 11) for n in range(11)] + [("small", 0, 1)],
        "key string, id int, size int",
    )
    left, right = (
        df.select("key", F.col("id").alias(name), tile_count("size", 3).alias("tiles"))
        for name in "ab"
    )
    assert collect_rows(tiled_join(left, right, "key", "a", "b")) == collect_rows(
        left.join(right, "key"), "key", "a", "b"
    )


def test_adaptive_tiled_join_matches_inner_join(spark):
    left = spark.range(1500).select(
        F.least(F.col("id"), F.lit(3)).alias("key"), F.col("id").alias("a")
    )
    right = spark.range(9).select(
        (F.col("id") % 3 + 2).alias("key"), F.col("id").alias("b")
    )
    assert collect_rows(
        adaptive_tiled_join(left, right, "key", "a", "b")
    ) == collect_rows(left.join(right, "key"))


def test_shuffled_rows_scale_linearly_with_catalogue_size_despite_crawlers(
    spark, monkeypatch
):
    shuffled_row_counts = []

    def tiled_join_spy(left, right, key, left_id, right_id, tiles):
        shuffled_row_counts.append(
            sum(
                df.agg(F.sum(other_tiles)).first()[0]
                for df, other_tiles in zip((left, right), tiles[::-1])
            )
        )
        return tiled_join(left, right, key, left_id, right_id, tiles)

    monkeypatch.setattr("footfall.operators.skew.tiled_join", tiled_join_spy)
    for size in (3000, 6000):
        items = list(map(str, range(size)))
        small_baskets = {
            f"fan {start} {n}": items[start : start + 2]
            for start in range(0, size, 2)
            for n in range(3)
        }
        basket_items_df = make_basket_items_df(
            spark, {"crawler": items, "other crawler": items, **small_baskets}
        )
        assert find_similar_pairs(basket_items_df, 0.4, 5).count() == size // 2
    assert shuffled_row_counts[1] == 2 * shuffled_row_counts[0]
