"""Readers for the input tables, each stored in the data directory as a `<name>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from footfall.schemas import EXPORT_SCHEMA, TRACKER_SCHEMA
from footfall.sources.archive import Archive
from footfall.sources.topic import FolderTopic
from footfall.sources.views import REAL_TIME_VIEW, VERSIONED_EVENT_RATE


def archive(spark: SparkSession, data_dir: str) -> Archive:
    """Return the event archive in `data_dir`."""
    return Archive(spark, f"{data_dir}/raw_events.parquet")


def topic(data_dir: str) -> FolderTopic:
    """Return the file-based message topic in `data_dir`."""
    return FolderTopic(f"{data_dir}/event_messages.parquet")


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived events."""
    return archive(spark, data_dir).read()


def event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic's messages as a batch DataFrame."""
    return topic(data_dir).read(spark)


def event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of export files, which has one row per file."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(f"{data_dir}/event_files.parquet")


def count_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a snapshot of the running-count view."""
    return spark.read.schema(REAL_TIME_VIEW.schema).parquet(
        f"{data_dir}/count_snapshots.parquet"
    )


def rate_writes(
    spark: SparkSession, data_dir: str, table_name: str = "rate_writes"
) -> DataFrame:
    """Read a log of writes to the event rate view."""
    return spark.read.schema(VERSIONED_EVENT_RATE.schema).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def tracker_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the external tracker's event log."""
    return spark.read.schema(TRACKER_SCHEMA).parquet(f"{data_dir}/events.parquet")
