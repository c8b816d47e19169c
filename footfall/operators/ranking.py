"""Ranking operators that scale to a small number of very large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.skew import lookup
from footfall.workspace import materialize


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with the row number in a new `rank` column.

    Spark also applies the limit before the shuffle, so each task writes at most `k` rows per group.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= k)


def rank_all(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a bigint `rank` column with the 1-based row number within each group.

    Rows are range-partitioned evenly, numbered in parallel, then offset by the group's row count
    in the preceding partitions. The partitions are materialized first, because recomputing them
    would pick different range boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_number": F.monotonically_increasing_id(),
            }
        )
    )
    last_rank = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("_size"), F.max("_number").alias("_last_number"))
        .select(*keys, "_slice", (last_rank - F.col("_last_number")).alias("_shift"))
    )
    with_offsets = lookup(partitioned, materialize(offsets), [*keys, "_slice"])
    return with_offsets.select(
        *df.columns, (F.col("_number") + F.col("_shift")).alias("rank")
    )


def top_k_with_position(
    df: DataFrame, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the global top `k` rows, with a 1-based `position` as the first column."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(position.alias("position"), "*")
