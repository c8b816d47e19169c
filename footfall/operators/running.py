"""Time-ordered window functions that avoid sorting a hot key in a single task.

A regular key is one window partition. A hot key is split into time blocks, each starting with a
carry-over row that holds the state it needs from the preceding blocks. Only these rows, one per
block, are shuffled to a single partition per key. The input is scanned more than once, so it
should be materialized.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.functions.times import time_bucket
from footfall.operators.skew import is_hot_key, split_hot_keys

BLOCK_DURATION = timedelta(minutes=10)

# Maps each output column name to (aggregate function, input expression).
AggregateSpecs = Mapping[str, tuple[Callable[[Column | str], Column], Column]]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: AggregateSpecs,
    *,
    inclusive: bool = False,
    backwards: bool = False,
    block: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Add running aggregates over each key's rows with an earlier `time_col`, or null if there are none.

    `inclusive` also includes rows with the same timestamp. `backwards` aggregates later rows
    instead of earlier ones. Rows with a null timestamp are dropped. Each aggregate function must
    be able to merge its own partial results, like `sum`, `min` and `max`.
    """

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in aggregates.items()
        }

    direction = -1 if backwards else 1
    is_hot = is_hot_key(df, keys)
    df = df.filter(F.isnotnull(time_col)).withColumns(
        {
            "_step": direction * F.unix_micros(time_col),
            "_block": F.when(is_hot, direction * time_bucket(time_col, block)),
            **{name: value for name, (_, value) in aggregates.items()},
        }
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = (
        df.filter(is_hot)
        .groupBy(*keys, "_block")
        .agg(
            *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items())
        )
        .withColumns(aggregate_over(preceding_blocks))
    )
    # A carry-over row has a null `_step`, so it sorts first in its block.
    block_window = Window.partitionBy(*keys, "_block").orderBy("_step")
    return (
        df.unionByName(carry_over, allowMissingColumns=True)
        .withColumns(
            aggregate_over(
                block_window.rangeBetween(
                    Window.unboundedPreceding, 0 if inclusive else -1
                )
            )
        )
        .filter(F.isnotnull("_step"))
        .drop("_step", "_block")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Return distinct `keys` and `order_by` rows, with the prior row's `order_by` values in a `previous` struct.

    The first `order_by` column is the timestamp and must not be null.
    """
    (regular_df, hot_df), current = split_hot_keys(
        df.select(*keys, *order_by), keys
    ), F.struct(*order_by)
    # Deduplicate hot keys first, since duplicate rows would all land in the same block.
    blocks = hot_df.distinct().withColumn("_block", time_bucket(order_by[0], block))
    next_block = F.lead("_block").over(Window.partitionBy(*keys).orderBy("_block"))
    carry_over = (
        blocks.groupBy(*keys, "_block")
        .agg(F.max(current).alias("last"))
        .select(
            *keys, "last.*", next_block.alias("_block"), F.lit(True).alias("_carried")
        )
        .filter(F.isnotnull("_block"))
    )
    # Lag each column separately; lagging a struct would shuffle its columns twice.
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    lagged_cols = [F.lag(name).over(block_window).alias(name) for name in order_by]
    return (
        regular_df.unionByName(blocks, allowMissingColumns=True)
        .unionByName(carry_over, allowMissingColumns=True)
        .withColumn("previous", F.struct(*lagged_cols))
        .withColumn(
            "previous",
            F.when(F.col("previous")[order_by[0]].isNotNull(), F.col("previous")),
        )
        .filter(F.isnull("_carried") & ~F.col("previous").eqNullSafe(current))
        .drop("_block", "_carried")
    )


def with_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    period: Column,
    lookback: int,
    aggregates: AggregateSpecs,
) -> DataFrame:
    """Add rolling aggregates over the current period and the preceding `lookback` periods.

    `period` is the period index and may have gaps. The series is split into blocks, and the last
    `lookback` periods of each are replicated to the next, so blocks can be processed independently.
    """
    block_size = 16 * (lookback + 1)
    source_block = F.floor(F.col("_step") / block_size)
    last_block = F.floor((F.col("_step") + lookback) / block_size)
    window = (
        Window.partitionBy(*keys, "_block").orderBy("_step").rangeBetween(-lookback, 0)
    )
    return (
        df.withColumn("_step", period)
        .withColumn("_block", F.explode(F.sequence(source_block, last_block)))
        .withColumns(
            {
                name: agg_func(value).over(window)
                for name, (agg_func, value) in aggregates.items()
            }
        )
        .filter(F.col("_block") == source_block)
        .drop("_step", "_block")
    )
