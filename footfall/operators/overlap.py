"""Exact item co-occurrence counts (shared visitors) that avoid a pair explosion on large baskets.

Baskets are processed in levels. Each level counts pairs only in baskets up to a size limit. In
the remaining larger baskets, items with identical visitor sets are equivalent, so each such group
is merged into one node. This shrinks the baskets: for example, the items of five large baskets
collapse into at most 31 nodes. The next level repeats the process on the merged nodes. Baskets
that do not shrink are eventually paired with a tiled join, so no task processes an entire one.

The result is a table of blocks. Each block is a lower bound on the number of visitors shared by
any item of one node and any item of another, and the maximum over the blocks covering an item pair
is its exact count. Top-k neighbours and graph edges are derived without enumerating all pairs.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.ranking import top_per_group
from footfall.operators.skew import TILE_SIZE, lookup, tile_count, tiled_join
from footfall.workspace import materialize, collect_aggregates


@dataclass(frozen=True)
class Overlaps:
    """Item co-occurrence counts, compressed into blocks. A node's id is its minimum item id.

    `blocks` has `level`, nodes `a` <= `b`, and `shared`. At level 0 each node is a single item.
    `members` has `level`, `node` and `itemid` for the higher levels, or is None if there are none.
    """

    blocks: DataFrame
    members: DataFrame | None

    def best_partners(self, k: int) -> DataFrame:
        """Return the top `k` partners per `itemid` as `partner`, `shared` and `rank`. Ties go to the lower id."""
        order_by = [F.desc("shared"), "partner"]
        both_directions = F.array(
            F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
            F.struct(F.col("b").alias("node"), F.col("a").alias("other")),
        )
        directed = self.blocks.select(
            "level", "shared", F.inline(F.array_distinct(both_directions))
        )
        candidates = directed.filter(F.col("level") == 0).select(
            F.col("node").alias("itemid"), F.col("other").alias("partner"), "shared"
        )
        if self.members is not None:
            # Items in a node tie, so only the lowest ids can rank. Keep k + 1 to allow for a self-match.
            top_members = top_per_group(
                self.members, ["level", "node"], ["itemid"], k + 1
            ).select(
                "level", F.col("node").alias("other"), F.col("itemid").alias("partner")
            )
            node_candidates = lookup(
                directed.filter(F.col("level") > 0), top_members, ["level", "other"]
            )
            per_node = top_per_group(
                node_candidates, ["level", "node"], order_by, k + 1
            )
            per_item = lookup(self.members, per_node, ["level", "node"]).filter(
                F.col("itemid") != F.col("partner")
            )
            candidates = (
                candidates.union(per_item.select(*candidates.columns))
                .groupBy("itemid", "partner")
                .agg(F.max("shared").alias("shared"))
            )
        return top_per_group(candidates, ["itemid"], order_by, k)

    def links(self) -> DataFrame:
        """Return edges `a`, `b` with the same connected components as the full co-occurrence graph."""
        edges = self.blocks.select("a", "b")
        if self.members is not None:
            nodes = self.blocks.filter(F.col("level") > 0).select(
                "level", F.explode(F.array("a", "b")).alias("node")
            )
            member_edges = lookup(self.members, nodes.distinct(), ["level", "node"])
            edges = edges.union(member_edges.select("node", "itemid"))
        return edges.filter(F.col("a") != F.col("b"))


def overlaps(
    basket_items: DataFrame, min_shared: int, basket_limit: int = TILE_SIZE
) -> Overlaps:
    """Find items that share at least `min_shared` visitors, given distinct (`visitorid`, `itemid`) rows.

    `basket_limit` controls how work is split across levels; it does not affect the result.
    """
    basket_items = basket_items.select("visitorid", F.col("itemid").alias("node"))
    blocks = members = None
    for level in count():
        basket_sizes = materialize(basket_items.groupBy("visitorid").count())
        size_stats = collect_aggregates(
            basket_sizes, smallest=F.min("count"), largest=F.max("count")
        )
        # Raise the limit when merging has not shrunk the baskets enough, so every level makes progress.
        limit = max(basket_limit, 4 * size_stats["smallest"]) if level else basket_limit
        with_sizes = basket_items.join(basket_sizes, "visitorid")
        pairs = _count_pairs(
            with_sizes.filter(F.col("count") <= limit), with_itself=level > 0
        )
        blocks = _add_level(blocks, pairs, level)
        if (size_stats["largest"] or 0) <= limit:
            blocks = blocks.filter(F.col("shared") >= min_shared).select(
                "level", "a", "b", "shared"
            )
            return Overlaps(blocks if members is None else materialize(blocks), members)

        oversized = with_sizes.filter(F.col("count") > limit).select(
            "visitorid", "node"
        )
        parent_map = _merge_equivalent_nodes(oversized)
        members = _add_members(members, parent_map, level)
        basket_items = materialize(
            oversized.join(parent_map, "node")
            .select("visitorid", F.col("parent").alias("node"))
            .distinct()
        )
        blocks = materialize(
            _map_to_parent(
                _map_to_parent(blocks, parent_map, "now_a"), parent_map, "now_b"
            )
        )


def _count_pairs(basket_items: DataFrame, with_itself: bool) -> DataFrame:
    """Count the baskets containing both `a` and `b`. `with_itself` includes self-pairs, for merged nodes."""

    def join_side(name: str) -> DataFrame:
        return basket_items.select(
            "visitorid", tile_count("count").alias("tiles"), F.col("node").alias(name)
        )

    is_ordered = F.col("a") <= F.col("b") if with_itself else F.col("a") < F.col("b")
    pairs = tiled_join(join_side("a"), join_side("b"), "visitorid", "a", "b").filter(
        is_ordered
    )
    return pairs.groupBy("a", "b").agg(F.count("*").alias("shared"))


def _add_level(blocks: DataFrame | None, pairs: DataFrame, level: int) -> DataFrame:
    """Create a block for each pair and add the pair's count to the earlier blocks it covers.

    `now_a` and `now_b` are the current level's nodes that contain a block's `a` and `b`.
    """
    new_blocks = pairs.withColumns(
        {"level": F.lit(level), "now_a": F.col("a"), "now_b": F.col("b")}
    )
    if blocks is None:
        return new_blocks
    is_active = F.isnotnull("now_a") & F.isnotnull("now_b")
    canonical_pair = {
        "now_a": F.least("now_a", "now_b"),
        "now_b": F.greatest("now_a", "now_b"),
    }
    increments = new_blocks.select("now_a", "now_b", F.col("shared").alias("gain"))
    updated_blocks = (
        lookup(
            blocks.filter(is_active).withColumns(canonical_pair),
            increments,
            ["now_a", "now_b"],
            "left",
        )
        .withColumn("shared", F.col("shared") + F.coalesce("gain", F.lit(0)))
        .drop("gain")
    )
    return new_blocks.unionByName(updated_blocks).unionByName(blocks.filter(~is_active))


def _merge_equivalent_nodes(basket_items: DataFrame) -> DataFrame:
    """Map each `node` to its `parent`, the minimum node id with the same visitor set.

    Visitor sets are compared by the sum of 128-bit hashes to avoid collecting them.
    """
    hash_sums = {
        f"half_{seed}": F.sum(F.xxhash64(F.lit(seed), "visitorid").cast("decimal(20)"))
        for seed in (1, 2)
    }
    signatures = basket_items.groupBy("node").agg(
        *(hash_sum.alias(name) for name, hash_sum in hash_sums.items())
    )
    parents = signatures.groupBy(*hash_sums).agg(F.min("node").alias("parent"))
    return materialize(
        lookup(signatures, parents, list(hash_sums)).select("node", "parent")
    )


def _add_members(
    members: DataFrame | None, parent_map: DataFrame, level: int
) -> DataFrame:
    """Append the node membership rows for `level + 1`."""
    if members is None:
        return parent_map.select(
            F.lit(1).alias("level"),
            F.col("parent").alias("node"),
            F.col("node").alias("itemid"),
        )
    with_parents = members.filter(F.col("level") == level).join(parent_map, "node")
    return members.union(
        materialize(
            with_parents.select(F.lit(level + 1).alias("level"), "parent", "itemid")
        )
    )


def _map_to_parent(
    blocks: DataFrame, parent_map: DataFrame, node_col: str
) -> DataFrame:
    """Replace the node in `node_col` with its parent, or with null if no remaining basket contains it."""
    parents = parent_map.withColumnRenamed("node", node_col)
    return (
        blocks.join(parents, node_col, "left")
        .drop(node_col)
        .withColumnRenamed("parent", node_col)
    )
