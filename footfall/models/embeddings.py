"""Item embeddings from view sequences, using random projection (Chen et al., "FastRP", 2019).

Each item is initialized with a pseudo-random vector and repeatedly averaged with the items viewed
directly before or after it. The result is a projection of its short random-walk distribution, so items
with similar contexts have high cosine similarity. Unlike Word2Vec, no machine ever holds all the vectors.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.analytics.browsing import item_views
from footfall.operators.running import with_previous
from footfall.session import get_partition_count
from footfall.workspace import cached, materialize, collect_aggregates

# Avoids a zero norm after centring a vector that equals the global mean.
EPSILON = 1e-9
# One task aggregates the sums for a block of items. Larger blocks mean fewer copies of each vector are shuffled.
SUMS_PER_BLOCK = 64_000_000
MIN_BLOCKS = 4
VIEWS_PER_TASK = 1_500_000
ITEMS_PER_FAN = 4096


def train_item_embeddings(
    events: DataFrame, size: int = 32, min_views: int = 5, num_iterations: int = 3
) -> DataFrame:
    """Return a unit-norm `vector` for each item with at least `min_views` views. Rarer items are used only as context.

    Items are hash-partitioned into blocks. Each iteration shuffles a vector once to each block that needs it, along
    with its adjacency list. Dimensions stay in separate columns until the end, so each block is a plain hash aggregate.
    """
    views = item_views(events)
    dims = [f"x{index}" for index in range(size)]
    counts = collect_aggregates(
        views, views=F.count("*"), items=F.approx_count_distinct("itemid")
    )
    num_blocks = max(MIN_BLOCKS, math.ceil(counts["items"] * size / SUMS_PER_BLOCK))
    num_partitions = get_partition_count(
        events.sparkSession, counts["views"], VIEWS_PER_TASK
    )
    adjacency = _build_adjacency_lists(
        _compute_context_weights(views).repartition(num_partitions, "context"),
        num_blocks,
    )
    with cached(adjacency):
        # Weights are symmetric, so an item's receivers are also its contexts, and the first iteration needs no shuffle.
        edges = adjacency.select(
            F.col("context").alias("itemid"),
            _explode_receivers().alias("context", "weight"),
        )
        init_exprs = (f"{_start(dim, 'context')} AS {dim}" for dim in dims)
        vectors = _average_context_vectors(edges.selectExpr("*", *init_exprs), dims)
        for _ in range(num_iterations - 1):
            context_vectors = vectors.select(F.col("itemid").alias("context"), *dims)
            messages = adjacency.join(
                context_vectors.hint("shuffle_hash"), "context"
            ).repartitionById(num_blocks, "block")
            vectors = _average_context_vectors(
                messages.select("*", _explode_receivers().alias("itemid", "weight")),
                dims,
                "block",
            )
        vectors = materialize(vectors)

    # Centre the vectors: they all converge towards the global mean, which carries no item-specific information.
    mean = collect_aggregates(
        vectors, **{dim: F.expr(f"sum(n_views * {dim}) / sum(n_views)") for dim in dims}
    )
    centred_exprs = (
        f"{dim} - ({mean[dim] or 0}D) + {EPSILON}D AS {dim}" for dim in dims
    )
    squared_norm_sql = " + ".join(f"{dim} * {dim}" for dim in dims)
    normalized_sql = ", ".join(f"{dim} / length" for dim in dims)
    return (
        vectors.filter(F.col("n_views") >= min_views)
        .selectExpr("itemid", "n_views", *centred_exprs)
        .selectExpr("*", f"sqrt({squared_norm_sql}) AS length")
        .selectExpr("itemid", "n_views", f"array({normalized_sql}) AS vector")
    )


def _compute_context_weights(views: DataFrame) -> DataFrame:
    """Compute each (`itemid`, `context`) edge's `weight`: the undirected transition count, or view count for a self-loop."""
    item = F.col("itemid")
    low = F.col("low")
    high = F.col("high")
    prev_item = F.nullif(F.col("previous.itemid"), item)
    endpoints = F.stack(
        F.lit(2),
        item,
        item,
        F.when(prev_item.isNotNull(), F.least(item, prev_item)),
        F.greatest(item, prev_item),
    )
    symmetric_edges = F.stack(F.lit(2), low, high, F.nullif(high, low), low)
    return (
        with_previous(views, ["visitorid"], ["timestamp", "itemid"])
        .select(endpoints.alias("low", "high"))
        .dropna()
        .groupBy("low", "high")
        .agg(F.count("*").alias("weight"))
        .select(symmetric_edges.alias("itemid", "context"), "weight")
        .dropna()
    )


def _build_adjacency_lists(edges: DataFrame, num_blocks: int) -> DataFrame:
    """Collect the `receivers` and their weights per `context` and `block`. High-degree items span multiple rows."""
    row_number = F.row_number().over(
        Window.partitionBy("context", "block").orderBy("itemid")
    )
    return (
        edges.withColumn(
            "block", F.pmod(F.xxhash64("itemid"), F.lit(num_blocks)).cast("int")
        )
        .withColumn("part", F.ceil(row_number / ITEMS_PER_FAN))
        .groupBy("context", "block", "part")
        .agg(
            F.collect_list("itemid").alias("receivers"),
            F.collect_list("weight").alias("weights"),
        )
        .drop("part")
    )


def _start(dim: str, item_col: str) -> str:
    """Return SQL for a pseudo-random initial value in [-1, 1], determined only by the dimension and the item."""
    return f"(xxhash64('{dim}', {item_col}) / pow(2, 63))"


def _explode_receivers() -> Column:
    return F.inline(F.arrays_zip("receivers", "weights"))


def _average_context_vectors(
    context_vectors: DataFrame, dims: Sequence[str], *partition_cols: str
) -> DataFrame:
    n_views = F.max(F.when(F.col("context") == F.col("itemid"), F.col("weight")))
    means = (F.expr(f"sum(weight * {dim}) / sum(weight) AS {dim}") for dim in dims)
    return (
        context_vectors.groupBy(*partition_cols, "itemid")
        .agg(n_views.alias("n_views"), *means)
        .drop(*partition_cols)
    )
