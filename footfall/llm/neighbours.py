"""Approximate nearest neighbour search by inner product over learned partitions.

A learned router assigns each vector to its most probable partition. Each query probes several of its most probable
partitions, and their vectors are reranked by exact score. Partitions and queries are split into tiles, so a skewed
partition with a third of the vectors produces more tasks rather than longer ones. No vectors are broadcast.

Input tables have the columns `vec_id` and `embedding`. Rows with a null id are dropped, as are vectors that are null,
all zero, or contain a null or non-finite component. Rows are deduplicated by id, keeping the greatest vector. Shorter
vectors are zero-padded. All other columns are ignored, regardless of name.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.arrays import Ragged, sizes_to_offsets, concat_ranges
from footfall.llm.frames import hashed_sample, deduplicate_by_id, checkpoint_to_table
from footfall.llm.routing import Router, fit_router
from footfall.session import get_shuffle_partitions
from footfall.workspace import collect_aggregates

TILE_ROWS = 8192
QUERY_BATCH_SIZE = 128
MIN_PARTITION_SIZE = 64
NEIGHBOUR_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "probe": pa.int32(),
    }
)


@dataclass(frozen=True)
class VectorIndex:
    """A partitioned index. `rows` holds `vec_id`, `embedding` and `partition`; `sizes` is the row count per partition."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray


def build_index(
    vectors: DataFrame, partitions: int = 64, sample_size: int = 8192
) -> VectorIndex:
    """Index all vectors, fitting the router on a hash-based sample of at most `sample_size` of them.

    `partitions` is reduced if the sample has fewer than `MIN_PARTITION_SIZE` vectors per partition. More partitions
    make searches cheaper but require a larger sample.
    """
    valid_df = _valid_vectors(vectors)
    dimension = (
        collect_aggregates(valid_df, longest=F.max(F.size("embedding")))["longest"] or 1
    )
    sample = (
        hashed_sample(valid_df, sample_size, "vec_id")
        .toArrow()
        .sort_by("vec_id")["embedding"]
        .combine_chunks()
    )
    partitions = max(1, min(partitions, len(sample) // MIN_PARTITION_SIZE))
    router = fit_router(_to_matrix(sample, dimension), partitions)

    def assign_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            router.probabilities(_to_matrix(embeddings, dimension)).argmax(axis=1),
            pa.int32(),
        )

    rows = checkpoint_to_table(
        valid_df.withColumn(
            "partition", F.arrow_udf(assign_partition, "int")("embedding")
        )
    )
    sizes = dict(rows.groupBy("partition").count().collect())
    return VectorIndex(
        rows,
        router,
        np.array([sizes.get(partition, 0) for partition in range(partitions)]),
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    probes: int,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find each query's `k` nearest neighbours in its `probes` most probable partitions.

    Returns `query_id`, `rank`, `vec_id` and `score`. The score is the double-precision inner product, and ties go to
    the smaller id. A query never matches its own id. Additional partitions are probed until there are enough
    candidates, so a query only gets fewer than `k` results if the index is exhausted.
    """
    return _search_partitions(
        index, _valid_vectors(queries), k, probes, tile_rows
    ).select("query_id", "rank", "vec_id", "score")


def recall_by_probes(
    index: VectorIndex, queries: DataFrame, k: int, sample_size: int = 256
) -> list[float]:
    """Measure recall at 1, 2, ... probes against a full brute-force search, using a hash-based sample of queries."""
    partitions = len(index.sizes)
    sample = checkpoint_to_table(
        hashed_sample(_valid_vectors(queries), sample_size, "vec_id")
    )
    hits_by_probe = dict(
        _search_partitions(index, sample, k, partitions, TILE_ROWS)
        .groupBy("probe")
        .count()
        .collect()
    )
    cumulative_hits = np.cumsum(
        [hits_by_probe.get(probe, 0) for probe in range(partitions)]
    )
    return (
        (cumulative_hits / cumulative_hits[-1]).tolist()
        if hits_by_probe
        else [1.0] * partitions
    )


def nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int = 20, target_recall: float = 0.95
) -> DataFrame:
    """Run `search` with the fewest probes whose measured recall reaches `target_recall`.

    Adds `probes` and the measured `recall` as columns. The result is empty if there are no valid vectors or queries.
    """
    recalls = recall_by_probes(index, queries, k)
    probes = min(
        sum(measured < target_recall for measured in recalls) + 1, len(recalls)
    )
    metrics = {"probes": F.lit(probes), "recall": F.lit(recalls[probes - 1])}
    return search(index, queries, k, probes).withColumns(metrics)


def _valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    valid_df = vectors.where(
        is_finite & F.exists("embedding", lambda component: component != 0)
    )
    return deduplicate_by_id(valid_df.select(F.col("vec_id").cast("long"), "embedding"))


def _search_partitions(
    index: VectorIndex, queries: DataFrame, k: int, probes: int, tile_rows: int
) -> DataFrame:
    """Return the `search` results plus the zero-based index of the `probe` that found each neighbour."""
    router, sizes = index.router, index.sizes

    def route(embeddings: pa.Array) -> pa.Array:
        order = np.argsort(
            -router.probabilities(_to_matrix(embeddings, router.dimension)),
            axis=1,
            kind="stable",
        )
        preceding_counts = np.cumsum(sizes[order], axis=1) - sizes[order]
        probe_mask = (np.arange(len(sizes)) < probes) | (preceding_counts <= k)
        return Ragged(
            order[probe_mask].astype(np.int32), sizes_to_offsets(probe_mask.sum(axis=1))
        ).to_arrow()

    def rerank(query_tile: pa.Table, vectors: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            (
                _top_k_in_tile(query_tile, vectors, router.dimension, k)
                if len(vectors)
                else []
            ),
            NEIGHBOUR_SCHEMA,
        )

    n_stripes = F.lit([max(1, math.ceil(size / tile_rows)) for size in sizes])[
        F.col("partition")
    ]
    n_bands = F.lit(max(1, math.ceil(queries.count() / tile_rows)))
    probed_partitions = F.arrow_udf(route, "array<int>")("embedding")
    routed = queries.select(
        "*", F.posexplode(probed_partitions).alias("probe", "partition")
    )
    query_tiles = _group_by_tile(
        routed.withColumn("band", _hash_salt(n_bands)).withColumn(
            "stripe", _explode_salts(n_stripes)
        )
    )
    index_tiles = _group_by_tile(
        index.rows.withColumn("stripe", _hash_salt(n_stripes)).withColumn(
            "band", _explode_salts(n_bands)
        )
    )
    candidates = query_tiles.cogroup(index_tiles).applyInArrow(
        rerank, from_arrow_schema(NEIGHBOUR_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).where(F.col("rank") <= k)


def _hash_salt(num_salts: Column) -> Column:
    return F.pmod(F.hash("vec_id"), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def _group_by_tile(df: DataFrame) -> GroupedData:
    """Group rows by tile. A fixed partition count stops AQE from coalescing tiles, which are small but compute-heavy."""
    tile_keys = ["partition", "stripe", "band"]
    return df.repartition(get_shuffle_partitions(df.sparkSession), *tile_keys).groupBy(
        *tile_keys
    )


def _top_k_in_tile(
    query_tile: pa.Table, index_tile: pa.Table, dimension: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the `k` highest-scoring indexed vectors for each query.

    Rounding error in a matrix product varies by position, so the product is only used to shortlist candidates, with a
    safety margin. Final scores are summed in component order so that identical vectors tie exactly.
    """
    ids = index_tile["vec_id"].to_numpy()
    vectors = _to_matrix(index_tile["embedding"].combine_chunks(), dimension)
    components = vectors.T.copy()
    error_bound = 4 * dimension * np.finfo(float).eps * np.abs(vectors).max()
    kth = max(len(ids) - k - 1, 0)
    for batch in query_tile.to_batches(QUERY_BATCH_SIZE):
        query_ids, queries = batch["vec_id"].to_numpy(), _to_matrix(
            batch["embedding"], dimension
        )
        approx_scores = queries @ vectors.T
        thresholds = np.partition(approx_scores, kth)[:, kth] - error_bound * np.abs(
            queries
        ).sum(axis=1)
        rows, columns = np.nonzero(
            (approx_scores >= thresholds[:, None]) & (query_ids[:, None] != ids)
        )
        scores = sum(q[rows] * v[columns] for q, v in zip(queries.T, components))
        top_k = np.lexsort((ids[columns], -scores, rows))[
            concat_ranges(0, np.bincount(rows)) < k
        ]
        result_columns = (
            query_ids[rows[top_k]],
            ids[columns[top_k]],
            scores[top_k],
            batch["probe"].take(rows[top_k]),
        )
        yield pa.record_batch(list(result_columns), NEIGHBOUR_SCHEMA)


def _to_matrix(embeddings: pa.Array, dimension: int) -> np.ndarray:
    """Convert embeddings to a matrix of doubles, zero-padding or truncating each row to `dimension`.

    Truncation does not affect scores, since the extra components would only be multiplied by zeros in the index.
    """
    rows = Ragged.from_arrow(embeddings)
    matrix = np.zeros((len(rows), rows.sizes.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < rows.sizes[:, None]] = rows.values
    return matrix[:, :dimension]
