"""Recovery drills that replay a table in batches to show how streams handle restarts and out-of-order data."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics.dashboard import live_view_totals
from footfall.jobs.system import INGEST_GROUP, SPEED_GROUP
from footfall.plans.dates import DRILL_STOP
from footfall.plans.scratch import (
    create_temp_archive,
    new_streams,
    create_temp_topic,
    create_temp_view_store,
)
from footfall.sources import tables
from footfall.sources.folders import read_parquet_stream
from footfall.sources.topic import FolderTopic
from footfall.sources.views import EVENT_RATE, REAL_TIME_VIEW, VERSIONED_EVENT_RATE
from footfall.streaming.ingest import start_ingest
from footfall.streaming.runner import await_queries
from footfall.streaming.speed import start_rate_updates, start_speed_layer
from footfall.workspace import new_temp_path


def _deliver_topic_in_two_batches(
    spark: SparkSession, data_dir: str, stop: datetime
) -> Iterator[FolderTopic]:
    """Yield the same topic twice: first with the messages that arrived before `stop`, then with all messages."""
    messages = tables.event_messages(spark, data_dir)
    topic = create_temp_topic(spark)
    before_stop = F.col("arrived_at") < stop
    for batch_filter in (before_stop, ~before_stop):
        messages.filter(batch_filter).write.mode("append").parquet(topic.path)
        yield topic


def raw_ingest_restart(
    spark: SparkSession, data_dir: str, stop: datetime = DRILL_STOP
) -> DataFrame:
    """Restart ingestion at `stop` and return the archive, which is missing only events dropped as late data."""
    archive = create_temp_archive(spark)
    streams = new_streams(spark)
    for topic in _deliver_topic_in_two_batches(spark, data_dir, stop):
        await_queries(start_ingest(topic.stream(spark, INGEST_GROUP), archive, streams))
    return archive.read()


def speed_layer_restart(
    spark: SparkSession, data_dir: str, stop: datetime = DRILL_STOP
) -> DataFrame:
    """Restart the speed layer at `stop` and compare the final totals of its two live views."""
    store = create_temp_view_store(spark)
    streams = new_streams(spark)
    for topic in _deliver_topic_in_two_batches(spark, data_dir, stop):
        await_queries(
            start_speed_layer(topic.stream(spark, SPEED_GROUP), store, streams)
        )
    return live_view_totals(store.read(REAL_TIME_VIEW), store.read(EVENT_RATE))


def rate_view_upsert(
    spark: SparkSession, data_dir: str, n_batches: int = 3
) -> DataFrame:
    """Upsert the rate write log into a view in out-of-order micro-batches; each window keeps its latest write."""
    path = new_temp_path(spark, "writes")
    store = create_temp_view_store(spark)
    view = VERSIONED_EVENT_RATE
    files_per_batch = max(1, spark.sparkContext.defaultParallelism // n_batches)
    tables.rate_writes(spark, data_dir).repartition(
        n_batches * files_per_batch, "write_id"
    ).write.parquet(path)
    updates = read_parquet_stream(
        spark, path, view.schema, maxFilesPerTrigger=str(files_per_batch)
    )
    await_queries(start_rate_updates(updates, store, new_streams(spark)))
    return store.read(view)
