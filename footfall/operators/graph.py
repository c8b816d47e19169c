"""Graph algorithms implemented as iterative joins. Intermediate results are materialized in the shared workspace."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.skew import lookup, tile_count
from footfall.session import get_partition_count, session_settings
from footfall.workspace import cached, materialize, collect_aggregates

HUB_DEGREE = 200_000
ITERATIONS_PER_CHECK = 6
# Contributions are aggregated map-side per target, so more transitions per task means less shuffle per iteration.
TRANSITIONS_PER_TASK = 6_000_000


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
    hub_degree: int = HUB_DEGREE,
    most_passes: int = 600,
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from an edge list (`node`, `target`, `weight`).

    Solves mass = 1 + damping * (incoming mass), which, normalized to sum to 1, is PageRank with
    uniform teleportation from dangling nodes. Edges are shuffled and sorted once, so each iteration
    shuffles only masses. The edges of nodes with out-degree above `hub_degree` are split into shards.

    Each score should converge to within the relative `tolerance`. Updates propagate like random walks:
    if the last iteration's maximum relative change in mass is e, a node's remaining error is at most
    e times its `age`, the mean number of steps since the last teleport for walks that reach it.
    """
    edges = materialize(edges)
    nodes = materialize(_index_nodes(edges, hub_degree))
    graph_stats = collect_aggregates(
        nodes, mean_weight=F.avg("weight"), has_hubs=F.max("shards") > 1
    )
    join_keys = ["id", "shard"] if graph_stats["has_hubs"] else ["id"]
    num_partitions = get_partition_count(
        edges.sparkSession, edges.count() + nodes.count(), TRANSITIONS_PER_TASK
    )
    transitions = (
        _build_transitions(edges, nodes)
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
    )

    # A node's outflow roughly equals its inflow, so its outgoing weight is a good initial estimate.
    mean_age = damping / (1 - damping)
    initial_mass = 1 + mean_age * F.col("weight") / graph_stats["mean_weight"]
    masses = nodes.select(
        "id", "shards", initial_mass.alias("mass"), F.lit(mean_age).alias("age")
    )
    relative_change = F.abs(1 - F.col("before") / F.col("mass"))
    # Match the partition count of the transitions so the aggregated masses are co-partitioned for the next join.
    with cached(transitions), session_settings(
        edges.sparkSession, {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        for _ in range(most_passes // ITERATIONS_PER_CHECK):
            for _ in range(ITERATIONS_PER_CHECK):
                masses = _propagate_mass(masses, transitions, join_keys, damping)
            masses = materialize(masses)
            metrics = collect_aggregates(
                masses, error=F.max(relative_change) * F.max("age"), mass=F.sum("mass")
            )
            if (metrics["error"] or 0) <= tolerance:
                return nodes.join(masses, "id").select(
                    "node", (F.col("mass") / metrics["mass"]).alias("score")
                )
    raise RuntimeError(
        f"PageRank did not reach the tolerance {tolerance} within {most_passes} passes"
    )


def _index_nodes(edges: DataFrame, hub_degree: int) -> DataFrame:
    """Return each `node` with a numeric `id`, its total outgoing `weight` and its number of edge `shards`."""
    targets = edges.select(F.col("target").alias("node"), F.lit(0).alias("weight"))
    out_degree = F.count_if(F.col("weight") > 0)
    return (
        edges.select("node", "weight")
        .union(targets)
        .groupBy("node")
        .agg(
            F.sum("weight").alias("weight"),
            tile_count(out_degree + 1, hub_degree).alias("shards"),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the transition probability (`chance`) of each edge from `id` to `target_id`.

    Every node also gets a zero-probability self-loop so that it is not dropped from the next iteration.
    """
    sources = nodes.withColumnRenamed("weight", "leaving")
    targets = nodes.select("node", "id", "shards").toDF(
        "target", "target_id", "target_shards"
    )
    transitions = lookup(lookup(edges, sources, ["node"]), targets, ["target"]).select(
        "id",
        F.pmod(F.hash("target_id"), F.col("shards")).alias("shard"),
        "target_id",
        "target_shards",
        (F.col("weight") / F.col("leaving")).alias("chance"),
    )
    return transitions.union(nodes.select("id", F.lit(0), "id", "shards", F.lit(0.0)))


def _propagate_mass(
    masses: DataFrame, transitions: DataFrame, join_keys: list[str], damping: float
) -> DataFrame:
    """Run one iteration, returning each node's updated `mass` and `age`, and its previous mass as `before`."""
    if "shard" in join_keys:
        masses = masses.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        )
    contribution = F.col("mass") * F.col("chance") * damping
    return (
        transitions.join(masses.hint("merge"), join_keys)
        .groupBy(F.col("target_id").alias("id"))
        .agg(
            F.max("target_shards").alias("shards"),
            (1 + F.sum(contribution)).alias("mass"),
            (
                F.sum(contribution * (F.col("age") + 1)) / (1 + F.sum(contribution))
            ).alias("age"),
            F.max(F.when(F.col("chance") == 0, F.col("mass"))).alias("before"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected `edges` (`a`, `b`) with its `component` (minimum node) and component `size`.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each iteration relabels every node with
    the minimum-hash node among itself and its neighbours, then drops self-loops. The graph shrinks by a
    roughly constant fraction per iteration, even if it is one long chain.
    """
    label_history = []
    edges = materialize(edges.select("a", "b"))
    for seed in count():
        endpoints = edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            _min_hash_endpoint(seed).alias("least"),
        )
        labels = materialize(
            endpoints.groupBy("node").agg(F.min("least")["name"].alias("name"))
        )
        label_history.append(labels)
        relabelled = lookup(
            lookup(edges, labels.toDF("a", "name_a"), ["a"]),
            labels.toDF("b", "name_b"),
            ["b"],
        )
        edges = materialize(
            relabelled.filter(F.col("name_a") != F.col("name_b"))
            .select(
                F.least("name_a", "name_b").alias("a"),
                F.greatest("name_a", "name_b").alias("b"),
            )
            .distinct()
        )
        if edges.isEmpty():
            break

    final_labels = label_history.pop()
    for labels in reversed(label_history):
        joined = lookup(
            labels, final_labels.toDF("name", "final_name"), ["name"], "left"
        )
        final_labels = joined.select(
            "node", F.coalesce("final_name", "name").alias("name")
        )
    final_labels = materialize(final_labels)
    components = final_labels.groupBy("name").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(final_labels, components, ["name"]).drop("name")


def _min_hash_endpoint(seed: int) -> Column:
    hashed = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in ("a", "b")
    )
    return F.least(*hashed)
