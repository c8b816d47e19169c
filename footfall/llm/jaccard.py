"""Exact Jaccard similarity self-join of documents on word shingles, using rarest-first prefix filtering.

Each document is represented by its set of distinct `width`-word shingles. Text is split on ASCII whitespace and A-Z
are lowercased. A text with fewer than `width` words is a single shingle. Null, empty or blank texts have an empty set
and match nothing. Shingles are compared by their 56-bit hashes.

Identical sets are deduplicated, then partitioned into bounded-size blocks that co-locate likely matches. Blocks are
joined on their members' prefix shingles, subject to the length and positional filters. Any two sets are compared in
at most one block pair, where all filters are applied and the match is verified once. This handles skew: a shingle or
near-duplicate cluster that spans a third of the corpus is split into many small tasks, and the links within a cluster
are counted and merged into components without being materialised as rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.blocks import SHARD_BYTES
from footfall.llm.frames import (
    has_duplicate_keys,
    deduplicate_by_id,
    checkpoint_to_table,
)
from footfall.llm.set_filters import OrderedSets, find_similar_set_pairs
from footfall.llm.shingle_sets import build_ranked_sets
from footfall.llm.text import sanitize_text
from footfall.operators.graph import connected_components
from footfall.operators.skew import lookup, tile_count, tiled_join

# Builds the output columns for a block pair from its members, each link's endpoint indices, and the overlap sizes.
LinkReporter = Callable[
    [pa.StructArray, np.ndarray, np.ndarray, np.ndarray], dict[str, np.ndarray]
]


@dataclass(frozen=True)
class JaccardJoin:
    """Similarity join settings. Documents are linked if their similarity is at least `threshold`, compared exactly.

    The size settings limit the work per task and do not affect the result: a block holds about `block_sets` sets or
    `block_tokens` shingles, and a shard holds the shingles from `shard_bytes` of text.
    """

    width: int = 5
    threshold: float = 0.75
    block_sets: int = 256
    block_tokens: int = 2**18
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "The width must be at least 1, and the threshold above 0 and at most 1."
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def find_similar_groups(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles`, `component_id` (its connected component's minimum id) and `n_links`.

    Rows are deduplicated by id, keeping the lexicographically greatest text. Rows with a null id are excluded.
    Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    members, sets = _deduplicate_sets(docs, config)
    local_components = checkpoint_to_table(
        _verify_candidates(
            sets, config, _spanning_links, "set_id long, root long, partners long"
        )
    )
    edges = local_components.filter(F.col("set_id") != F.col("root")).select(
        F.col("root").alias("a"), F.col("set_id").alias("b")
    )
    components = connected_components(edges.distinct()).select(
        F.col("node").alias("set_id"), "component"
    )
    linked_sets = (
        local_components.groupBy("set_id")
        .agg(F.sum("partners").alias("partners"))
        .join(components, "set_id")
    )
    return lookup(members, linked_sets, ["set_id"], "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "set_id").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
    )


def find_similar_pairs(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> tuple[DataFrame, DataFrame]:
    """Return similar pairs of distinct sets (`left_id` < `right_id`, `similarity`) and a `doc_id` to `set_id` mapping.

    A set's id is the minimum id of the documents that share it. Ids are handled as in `find_similar_groups`.
    """
    members, sets = _deduplicate_sets(docs, config)
    pairs = _verify_candidates(
        sets, config, _all_links, "left_id long, right_id long, similarity double"
    )
    return pairs, members.select("doc_id", "set_id")


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each group from `find_similar_groups`, preserving all columns.

    For duplicate ids, the row with the lexicographically greatest text is kept. Rows with a null id are all kept.
    """
    if has_duplicate_keys(docs, "doc_id"):
        max_row = F.max_by(
            F.struct("*"), F.struct(sanitize_text(), F.to_json(F.struct("*")))
        ).alias("row")
        unique_docs = (
            docs.filter(F.col("doc_id").isNotNull())
            .groupBy("doc_id")
            .agg(max_row)
            .select("row.*")
        )
        docs = checkpoint_to_table(
            unique_docs.union(docs.filter(F.col("doc_id").isNull()))
        )
    groups = find_similar_groups(docs, config)
    duplicates = checkpoint_to_table(
        groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _deduplicate_sets(
    docs: DataFrame, config: JaccardJoin
) -> tuple[DataFrame, DataFrame]:
    """Return every document with its `set_id` and that set's `copies`, plus the distinct candidate sets."""
    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), sanitize_text())
    )
    ranked_sets = checkpoint_to_table(
        build_ranked_sets(texts, config.width, config.ratio, config.shard_bytes)
    )
    candidates = ranked_sets.filter(F.col("prefix") > 0)
    singletons = ranked_sets.filter(F.col("prefix") == 0)

    digest_groups = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("set_id"), F.count("*").alias("copies")
    )
    doc_to_set = checkpoint_to_table(
        lookup(
            candidates.select("doc_id", "size", "digest"), digest_groups, ["digest"]
        ).drop("digest")
    )
    representatives = doc_to_set.filter(F.col("doc_id") == F.col("set_id")).drop("size")
    members = doc_to_set.union(singletons.select("doc_id", "size", "doc_id", F.lit(1)))
    return members, candidates.join(representatives, "doc_id").drop("doc_id", "digest")


def _partition_into_blocks(sets: DataFrame, config: JaccardJoin) -> DataFrame:
    """Group sets by `anchor` into (`block`, `members`) rows, salting oversized groups across several blocks."""
    load_factor = F.greatest(
        F.count("*") / config.block_sets, F.sum("size") / config.block_tokens
    )
    split_counts = (
        sets.groupBy("anchor")
        .agg(F.ceil(load_factor).alias("splits"))
        .filter(F.col("splits") > 1)
    )
    block_id = F.xxhash64("anchor", F.pmod(F.xxhash64("set_id"), F.col("splits")))
    members = F.collect_list(
        F.struct("set_id", "copies", "size", "prefix", "tokens")
    ).alias("members")
    return (
        lookup(sets, checkpoint_to_table(split_counts), ["anchor"], "left")
        .groupBy(block_id.alias("block"))
        .agg(members)
    )


def _candidate_block_pairs(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the block pairs (`block` < `other`) that share a prefix token and pass the positional filter.

    The overlap of two sets must fit in the tokens from their first shared token onwards. That position therefore
    gives an upper bound, `reach`, on the size of a matching set. At position 0 this is the length filter.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    prefix_tokens = F.posexplode(
        F.slice("tokens", 1, F.col("prefix").cast("int"))
    ).alias("position", "token")
    max_match_size = (F.col("size") - F.col("position")) * (
        numerator + denominator
    ) / numerator - F.col("size")
    inverted_index = checkpoint_to_table(
        blocks.select("block", F.inline("members"))
        .select("block", "size", prefix_tokens)
        .groupBy("token", "block")
        .agg(F.min("size").alias("least"), F.max(max_match_size).alias("reach"))
    )
    shared_tokens = inverted_index.groupBy("token").count().filter(F.col("count") > 1)
    left = lookup(
        inverted_index,
        shared_tokens.select("token", tile_count("count").alias("tiles")),
        ["token"],
    )
    right = left.withColumnsRenamed(
        {"block": "other", "least": "other_least", "reach": "other_reach"}
    )
    sizes_compatible = (F.col("least") <= F.col("other_reach")) & (
        F.col("other_least") <= F.col("reach")
    )
    pairs = tiled_join(left, right, "token", "block", "other").filter(
        (F.col("block") < F.col("other")) & sizes_compatible
    )
    return pairs.select("block", "other").distinct()


def _verify_candidates(
    sets: DataFrame, config: JaccardJoin, reporter: LinkReporter, schema: str
) -> DataFrame:
    """Find the links within each block and across each candidate block pair, and build the output with `reporter`."""
    blocks = checkpoint_to_table(_partition_into_blocks(sets, config))
    threshold = config.ratio
    pairs = checkpoint_to_table(_candidate_block_pairs(blocks, threshold))
    paired_blocks = lookup(
        lookup(pairs, blocks, ["block"]), blocks.toDF("other", "others"), ["other"]
    )
    comparisons = blocks.select(*_concat_blocks("members")).union(
        paired_blocks.select(*_concat_blocks("members", "others")).hint("rebalance")
    )

    def compare_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                reporter(
                    members.values,
                    *find_similar_set_pairs(
                        OrderedSets(members.values), split, threshold
                    )
                )
                for members, split in zip(batch["sets"], batch["split"].to_pylist())
            ]
            yield pa.record_batch(
                {
                    name: np.concatenate([result[name] for result in results])
                    for name in results[0]
                }
            )

    return comparisons.filter(F.size("sets") > 1).mapInArrow(compare_sets, schema)


def _concat_blocks(*block_cols: str) -> tuple[Column, Column]:
    """Return the concatenated `sets` of one or two blocks, and the `split` index where the first block ends."""
    return F.concat(*block_cols).alias("sets"), F.size(block_cols[0]).alias("split")


def _spanning_links(
    members: pa.StructArray, x: np.ndarray, y: np.ndarray, _: np.ndarray
) -> dict[str, np.ndarray]:
    """Return each linked set with the `root` of its local connected component and its count of matching documents."""
    ids = members.field("set_id").to_numpy()
    copies = members.field("copies").to_numpy()
    src = np.concatenate([x, y])
    dst = np.concatenate([y, x])
    roots = np.arange(len(ids))
    match_counts = np.zeros(len(ids), np.int64)
    np.add.at(match_counts, src, copies[dst])
    while (roots[x] != roots[y]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    is_linked = match_counts > 0
    return {
        "set_id": ids[is_linked],
        "root": ids[roots[is_linked]],
        "partners": match_counts[is_linked],
    }


def _all_links(
    members: pa.StructArray, x: np.ndarray, y: np.ndarray, overlaps: np.ndarray
) -> dict[str, np.ndarray]:
    ids = members.field("set_id").to_numpy()
    sizes = members.field("size").to_numpy()
    similarity = overlaps / (sizes[x] + sizes[y] - overlaps)
    return {
        "left_id": np.minimum(ids[x], ids[y]),
        "right_id": np.maximum(ids[x], ids[y]),
        "similarity": similarity,
    }
