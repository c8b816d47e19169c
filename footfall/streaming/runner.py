"""Starting and awaiting streaming queries."""

import json
from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.functions.times import to_interval_string
from footfall.session import (
    session_settings,
    get_shuffle_partitions,
    get_unset_defaults,
)
from footfall.sources.folders import Folder
from footfall.sources.topic import Topic
from footfall.sources.views import View, ViewStore
from footfall.streaming.monitor import ProgressLogger

POLL_SECONDS = 0.2

# Keep state off-heap, and upload only its changelog after each micro-batch.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise every partition of every stateful operator preallocates another 4 MB of local disk on each restart.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
COUNT_STATE_SETTING = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
REQUIRED_SETTINGS = {
    # The no-data micro-batch after the last message evicts expired state and advances the late-event watermark.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    # Each task merges its own events into sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


class LostCheckpointError(RuntimeError):
    """Raised when a directory contains streaming output but the query's checkpoint is missing."""


@dataclass(frozen=True)
class StreamRunner:
    """Configures and starts streaming queries. Each query checkpoints to `checkpoints/<name>`.

    With `drain`, a query processes all available data and stops; a later run resumes from the checkpoint.
    Otherwise it runs at its own trigger interval, or at `trigger` if set. Messages that are `lateness`
    or more behind the latest event time are dropped, which bounds the state. A single far-future timestamp
    can therefore make all other messages late. To prevent this, set `max_lead`, which caps the event time
    used for windows and watermarks at arrival time plus `max_lead`. The archive keeps the original time.

    State is stored in RocksDB. If it fits on the heap, set `small_state` to use the faster on-heap store.
    The state store, `state_partitions` and whether `max_lead` is set cannot change for an existing checkpoint.

    A micro-batch writes at most `output_files` files per table partition; the default is one per task.
    """

    checkpoints: str
    drain: bool = False
    trigger: timedelta | None = None
    lateness: timedelta = timedelta(seconds=20)
    state_partitions: int | None = None
    small_state: bool = False
    max_lead: timedelta | None = None
    output_files: int | None = None

    def partitions(self, spark: SparkSession) -> int:
        """Return the number of shuffle partitions for streaming queries."""
        return self.state_partitions or get_shuffle_partitions(spark)

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the query `name`."""
        return f"{self.checkpoints.rstrip('/')}/{name}"

    def to_topic(
        self, messages: DataFrame, name: str, interval: timedelta, topic: Topic
    ) -> StreamingQuery:
        """Publish each micro-batch to `topic`, with a delivery ID built from the checkpoint's query ID and batch ID."""

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            metadata = json.loads(
                Folder(
                    batch_df.sparkSession, f"{self.checkpoint(name)}/metadata"
                ).read_text()
            )
            topic.send(batch_df, f"{metadata['id']}-{batch_id}")

        return self._start(
            messages, messages.writeStream.foreachBatch(publish_batch), name, interval
        )

    def to_folder(
        self,
        df: DataFrame,
        name: str,
        interval: timedelta,
        path: str,
        partition_by: str | None = None,
    ) -> StreamingQuery:
        """Append the stream to a Parquet directory with exactly-once semantics."""
        self._require_checkpoint(Folder(df.sparkSession, path), name)
        if self.output_files:
            df = df.repartition(self.output_files)
        writer = (
            df.writeStream.outputMode("append").format("parquet").option("path", path)
        )
        return self._start(
            df,
            writer.partitionBy(partition_by) if partition_by else writer,
            name,
            interval,
        )

    def to_view(
        self,
        df: DataFrame,
        interval: timedelta,
        store: ViewStore,
        view: View,
        transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
        output_mode: str = "update",
    ) -> StreamingQuery:
        """Apply `transform` to each micro-batch and upsert the result into `view`.

        `transform` may persist its input, which is unpersisted after the upsert.
        """

        def upsert_batch(batch_df: DataFrame, _: int) -> None:
            try:
                store.upsert(view, transform(batch_df))
            finally:
                batch_df.unpersist()

        store.create(view)
        return self._start(
            df,
            df.writeStream.foreachBatch(upsert_batch).outputMode(output_mode),
            view.name,
            interval,
        )

    def _start(
        self, df: DataFrame, writer: DataStreamWriter, name: str, interval: timedelta
    ) -> StreamingQuery:
        spark = df.sparkSession
        trigger = (
            {"availableNow": True}
            if self.drain
            else {"processingTime": to_interval_string(self.trigger or interval)}
        )
        checkpoint = self.checkpoint(name)
        settings = {
            "spark.sql.shuffle.partitions": str(self.partitions(spark)),
            **({} if self.small_state else get_unset_defaults(spark, ROCKSDB_STATE)),
            **REQUIRED_SETTINGS,
        }
        # A query copies the session configuration when it starts.
        with session_settings(spark, settings):
            return (
                writer.queryName(checkpoint)
                .trigger(**trigger)
                .option("checkpointLocation", checkpoint)
                .start()
            )

    def _require_checkpoint(self, output_dir: Folder, name: str) -> None:
        """Raise `LostCheckpointError` if `output_dir` has committed batches but the checkpoint is missing.

        The file sink skips batch IDs it has already committed, so a new checkpoint would silently lose data.
        """
        checkpoint = Folder(output_dir.spark, self.checkpoint(name))
        if (output_dir / "_spark_metadata").names("[0-9]*") and not (
            checkpoint / "offsets"
        ).names("[0-9]*"):
            raise LostCheckpointError(
                f"{output_dir.path} was written by a stream whose checkpoint is not at {checkpoint.path}. "
                "Restore the checkpoint, or write to a new folder."
            )


def disable_state_row_tracking(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable state row counts for queries started in this context, unless the session explicitly enables them.

    RocksDB maintains the count with an extra lookup before every write or delete, which is
    expensive for queries that store one key per event. Only progress reports use the count.
    """
    return session_settings(
        spark, get_unset_defaults(spark, {COUNT_STATE_SETTING: "false"})
    )


def await_queries(queries: StreamingQuery | Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, or fails to start, stop the rest and raise its error."""
    started, progress_logger = [], ProgressLogger()
    try:
        for query in [queries] if isinstance(queries, StreamingQuery) else queries:
            started.append(query)
        active = started
        while active:
            active = [
                query for query in active if not query.awaitTermination(POLL_SECONDS)
            ]
            for query in started:
                progress_logger.poll(query)
    finally:
        for query in started:
            query.stop()
