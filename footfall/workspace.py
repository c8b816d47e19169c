"""Temporary tables on the cluster's shared storage, which survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from footfall.session import is_local
from footfall.sources.folders import Folder

# Stack of active `temporary_workspace` folders, innermost last.
_workspaces: list[Folder] = []


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; that session gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared folder."""
    parent = _workspaces[-1].path if _workspaces else get_shared_folder(spark)
    return f"{parent}/footfall-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """Create a folder for temporary tables and delete it on exit.

    DataFrames may lazily read these tables, so they must be written or collected inside the `with` block.
    """
    workspace = Folder(spark, new_temp_path(spark, "workspace"))
    workspace.create()
    _workspaces.append(workspace)
    try:
        yield
    finally:
        _workspaces.pop()
        workspace.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary Parquet table and return a DataFrame that reads it back.

    This truncates the lineage, avoids recomputation across consumers, and gives the planner
    accurate size statistics for choosing between a broadcast and a shuffle join.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache `rows` and unpersist on exit. Caching is eager so that the planner knows the partitioning."""
    try:
        rows.persist().count()
        yield
    finally:
        rows.unpersist()


def collect_aggregates(table: DataFrame, /, **aggregates: Column) -> dict[str, Any]:
    """Compute global aggregates and collect them into a dict keyed by name."""
    return (
        table.agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .first()
        .asDict()
    )
