"""Cluster visitors by their view, add-to-cart and purchase counts."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.analytics.visitors import funnel_by_visitor
from footfall.functions.funnel import FUNNEL_COLUMNS
from footfall.workspace import materialize, collect_aggregates

ROWS_PER_POINT = 20


def segment_visitors(events: DataFrame, k: int = 5, num_runs: int = 3) -> DataFrame:
    """Return each visitor's funnel counts and k-means `segment`, clustering on the log1p-transformed counts.

    Most visitors have the same few counts, so the model is fitted on the distinct points, weighted
    by visitor count. This optimizes the same objective at a fraction of the cost.
    """
    visitors = materialize(funnel_by_visitor(events))
    points = materialize(
        visitors.groupBy(*FUNNEL_COLUMNS).agg(F.count("*").alias("weight"))
    )
    stats = collect_aggregates(points, points=F.count("*"), mean_weight=F.avg("weight"))
    if stats["points"] < 2:
        return visitors.withColumn("segment", F.lit(0))

    # Spark ignores weights when sampling the initial centroids, which would favour outliers.
    # To compensate, split the weight of each common point across several rows.
    num_copies = F.ceil(
        F.col("weight") / max(1, stats["mean_weight"] / ROWS_PER_POINT)
    ).cast("int")
    train_df = points.withColumn(
        "weight", F.explode(F.array_repeat(F.col("weight") / num_copies, num_copies))
    )
    return (
        _fit_best_model(_with_features(train_df), k, num_runs)
        .transform(_with_features(visitors))
        .drop("features")
    )


def _with_features(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, FUNNEL_COLUMNS)))
    )


def _fit_best_model(train_df: DataFrame, k: int, num_runs: int) -> KMeansModel:
    """Return the lowest-cost model of `num_runs` concurrent fits, since a single fit can reach a poor local optimum."""
    inherit_session = inheritable_thread_target(train_df.sparkSession)
    params = dict(k=k, maxIter=100, weightCol="weight", predictionCol="segment")
    with ThreadPoolExecutor(num_runs) as pool:
        futures = [
            pool.submit(inherit_session(KMeans(seed=seed, **params).fit), train_df)
            for seed in range(num_runs)
        ]
    return min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )
