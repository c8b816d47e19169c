"""Plans for ingesting, replaying and maintaining archived events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.funnel import is_event
from footfall.functions.payloads import PAYLOAD_TYPE, parse_json_strict, to_exact_bigint
from footfall.jobs.forgetting import all_time_counts, erase_visitors, apply_retention
from footfall.jobs.publish import publish
from footfall.jobs.system import INGEST_GROUP, catch_up
from footfall.jobs.upkeep import backfill, compact
from footfall.plans.dates import RETENTION_RUN
from footfall.plans.scratch import (
    create_temp_archive,
    new_streams,
    create_temp_topic,
    create_temp_view_store,
)
from footfall.schemas import DATED_ARCHIVE_SCHEMA
from footfall.sources import tables
from footfall.sources.exports import build_export_inventory
from footfall.sources.topic import FolderTopic, decode
from footfall.sources.tracker import parse_tracker_events
from footfall.sources.views import TOP_ITEMS
from footfall.streaming.ingest import (
    read_quarantined_messages,
    start_ingest,
    start_replay,
    start_validation,
)
from footfall.streaming.runner import await_queries
from footfall.workspace import new_temp_path


def _read_raw_messages(
    spark: SparkSession, topic: FolderTopic, schema: str
) -> DataFrame:
    """Read a topic's messages and expand the payload fields without normalizing them."""
    messages = spark.read.schema(schema).parquet(topic.path)
    parsed = messages.select(
        "*", F.inline(F.array(parse_json_strict("payload", PAYLOAD_TYPE)))
    )
    return parsed.withColumn("timestamp", F.col("timestamp").cast("bigint"))


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the topic's JSON payloads into typed columns, one row per message. Invalid values become null."""
    decoded = decode(tables.event_messages(spark, data_dir))
    transaction_id = to_exact_bigint(F.col("transactionid")).alias("transactionid")
    return decoded.select(
        "msg_offset",
        "itemid",
        "visitorid",
        "event",
        transaction_id,
        "timestamp",
        "event_ts",
    )


def raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an empty archive, deduplicating by visitor and millisecond timestamp."""
    archive = create_temp_archive(spark)
    messages = tables.topic(data_dir).stream(spark, INGEST_GROUP)
    await_queries(start_ingest(messages, archive, new_streams(spark)))
    return archive.read()


def ingest_then_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a copy of the archive, then rank the top items over both existing and new events."""
    archive = create_temp_archive(spark)
    store = create_temp_view_store(spark)
    archive.append(tables.raw_events(spark, data_dir))
    catch_up(tables.topic(data_dir), archive, store, new_streams(spark))
    return store.read(TOP_ITEMS)


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the topic's incomplete messages and return them with their validation errors."""
    path = new_temp_path(spark, "screened")
    await_queries(
        start_validation(
            tables.topic(data_dir).stream(spark, INGEST_GROUP), path, new_streams(spark)
        )
    )
    return read_quarantined_messages(spark, path)


def event_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export file before loading: whether it is readable, its event count and its time range."""
    return build_export_inventory(tables.event_files(spark, data_dir))


def publish_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exported events to an empty topic with current timestamps, and return its messages."""
    topic = create_temp_topic(spark)
    publish(tables.event_files(spark, data_dir), topic)
    return _read_raw_messages(
        spark, topic, "file_name string, position int, payload string"
    )


def archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive to an empty topic with the original timestamps, so a consumer can reprocess it."""
    topic = create_temp_topic(spark)
    await_queries(
        start_replay(tables.archive(spark, data_dir), topic, new_streams(spark))
    )
    return _read_raw_messages(spark, topic, "payload string")


def import_tracker_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert a generic tracker log to the archive schema, so all batch plans can run on it."""
    return create_temp_archive(spark).append(
        parse_tracker_events(tables.tracker_log(spark, data_dir))
    )


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of the archive, partitioned by day and with exact duplicates removed."""
    target_path = new_temp_path(spark, "archive")
    compact(tables.raw_events(spark, data_dir), target_path)
    return spark.read.schema(DATED_ARCHIVE_SCHEMA).parquet(target_path)


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the archive from the export files, and return the added events."""
    archive = create_temp_archive(spark)
    archive.append(tables.raw_events(spark, data_dir))
    return backfill(tables.event_files(spark, data_dir), archive)


def archive_retention(
    spark: SparkSession, data_dir: str, as_of: date = RETENTION_RUN, days_kept: int = 28
) -> DataFrame:
    """Retain `days_kept` days in a new archive, roll up older events to daily counts, and return all-time counts."""
    target = create_temp_archive(spark)
    apply_retention(tables.archive(spark, data_dir), target, as_of, days_kept)
    return all_time_counts(target)


def visitor_erasure(
    spark: SparkSession, data_dir: str, request_event: str = "removefromcart"
) -> DataFrame:
    """Copy the archive without the visitors who requested erasure, treating `request_event` as the request."""
    source = tables.archive(spark, data_dir)
    target = create_temp_archive(spark)
    erase_visitors(source, target, source.read().filter(is_event(request_event)))
    return target.read()
