"""Streaming jobs between the topic and storage: ingest, quarantine and replay."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.funnel import is_funnel_event
from footfall.functions.payloads import encode_event
from footfall.functions.times import utc_day
from footfall.schemas import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA
from footfall.sources.archive import Archive
from footfall.sources.topic import Topic, decode
from footfall.streaming.events import deduplicate_events
from footfall.streaming.runner import StreamRunner

STORAGE_TRIGGER = timedelta(seconds=30)
VALIDATED_SCHEMA = (
    f"msg_offset bigint, reason string, payload string, {ARCHIVE_SCHEMA}, status string"
)


def start_ingest(
    messages: DataFrame, archive: Archive, streams: StreamRunner
) -> StreamingQuery:
    """Deduplicate the topic's events and append them to the archive, partitioned by event date."""
    events = (
        deduplicate_events(messages, streams)
        .drop("timestamp")
        .withColumnRenamed("stamped_at", "timestamp")
    )
    output_df = events.withColumn("event_date", utc_day("timestamp"))
    return streams.to_folder(
        output_df,
        "ingest",
        STORAGE_TRIGGER,
        archive.streamed.path,
        partition_by="event_date",
    )


def start_replay(
    archive: Archive, topic: Topic, streams: StreamRunner
) -> StreamingQuery:
    """Republish every archived event to the topic as JSON, with its original timestamp."""
    return streams.to_topic(
        archive.stream().select(encode_event().alias("payload")),
        "replay",
        STORAGE_TRIGGER,
        topic,
    )


def rejection_reason() -> Column:
    """Return a column with the first validation failure of each decoded message, or null if it is valid."""

    def is_null_or_empty(column: str) -> Column:
        return F.isnull(column) | (F.col(column) == "")

    return (
        F.when(~F.col("well_formed"), "malformed")
        .when(F.isnull("timestamp"), "bad_time")
        .when(is_null_or_empty("visitorid"), "no_visitor")
        .when(is_null_or_empty("itemid"), "no_item")
        .when(F.isnull("event") | ~is_funnel_event(), "unknown_event")
    )


def start_validation(
    messages: DataFrame, path: str, streams: StreamRunner
) -> StreamingQuery:
    """Validate messages and write each to the `status=accepted` or `status=quarantined` partition under `path`.

    Both partitions are committed atomically, so each message lands in exactly one even if the job is interrupted.
    Only quarantined messages keep their payload.
    """
    is_rejected = F.isnotnull("reason")
    validated_df = (
        decode(messages)
        .withColumn("reason", rejection_reason())
        .withColumns(
            {
                "payload": F.when(is_rejected, F.col("payload")),
                "timestamp": F.col("event_ts"),
            }
        )
        .select("msg_offset", "reason", "payload", *ARCHIVE_COLUMNS)
        .withColumn("status", F.when(is_rejected, "quarantined").otherwise("accepted"))
    )
    return streams.to_folder(
        validated_df, "screening", STORAGE_TRIGGER, path, partition_by="status"
    )


def read_quarantined_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read the messages quarantined by `start_validation`, with their rejection reasons."""
    return _read_by_status(spark, path, "quarantined").select(
        "msg_offset", "reason", "payload"
    )


def read_accepted_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid events accepted by `start_validation`."""
    return _read_by_status(spark, path, "accepted").select(
        "msg_offset", *ARCHIVE_COLUMNS
    )


def _read_by_status(spark: SparkSession, path: str, status: str) -> DataFrame:
    return (
        spark.read.schema(VALIDATED_SCHEMA)
        .parquet(path)
        .filter(F.col("status") == status)
    )
