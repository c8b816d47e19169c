"""Parsing, watermarking and deduplication of the topic's event stream."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import MINUTE, to_interval_string, to_micros, time_bucket
from footfall.schemas import ARCHIVE_COLUMNS
from footfall.sources.topic import decode
from footfall.streaming.runner import StreamRunner

# Messages that match on these columns are duplicates of the same event.
DEDUP_KEY = ["visitorid", "timestamp"]
# Non-key event columns, which can differ between duplicates.
CONTENT_COLUMNS = ("itemid", "event", "transactionid")
# Sort order for choosing which duplicate to keep. Offsets can repeat across partitions, so content breaks ties.
DEDUP_ORDER = ["msg_offset", *CONTENT_COLUMNS, "arrival"]


def parse_watermarked_events(messages: DataFrame, streams: StreamRunner) -> DataFrame:
    """Parse every message into the archive's columns, with a watermark on `timestamp`.

    `stamped_at` is the original event time. `timestamp` is the same, unless capped by `StreamRunner.max_lead`.
    """
    return _with_event_time(_decode_messages(messages), streams)


def deduplicate_events(
    messages: DataFrame, streams: StreamRunner, content: Sequence[str] = CONTENT_COLUMNS
) -> DataFrame:
    """Like `parse_watermarked_events`, but keep only the first message per visitor and original event time.

    The state store retains keys from earlier micro-batches until the watermark passes them. Within a
    micro-batch, Spark would keep an arbitrary duplicate, and duplicates can differ in item or event.
    Each micro-batch is therefore first reduced to the lowest offset per key, making retries deterministic.

    Spark cannot prune columns through that step, so `content` lists the columns the caller needs.
    """
    columns = content if streams.max_lead is None else [*content, "arrival"]
    n_buckets = streams.partitions(messages.sparkSession)
    deduped_df = _with_event_time(
        _deduplicate_microbatch(_decode_messages(messages), n_buckets, columns), streams
    )
    if streams.max_lead is None:
        return deduped_df.dropDuplicates(DEDUP_KEY)
    return deduped_df.dropDuplicatesWithinWatermark(["visitorid", "stamped_at"])


def build_dedup_group_columns(n_buckets: int) -> dict[str, Column]:
    """Return the grouping columns that co-locate duplicates: the event-time minute and a hash bucket of the key.

    This limits a group to one state partition's share of a minute, for both live traffic and backlogs of any size.
    """
    key_hash = F.xxhash64(*DEDUP_KEY)
    # Spread messages with a null timestamp across synthetic minutes before the epoch.
    minute = F.coalesce(
        time_bucket(F.timestamp_millis("timestamp"), MINUTE),
        -F.shiftrightunsigned(key_hash, 58) - 1,
    )
    return {"minute": minute, "bucket": F.pmod(key_hash, F.lit(n_buckets))}


def _decode_messages(messages: DataFrame) -> DataFrame:
    return decode(messages).select(
        "msg_offset", F.unix_micros("arrived_at").alias("arrival"), *ARCHIVE_COLUMNS
    )


def _with_event_time(events: DataFrame, streams: StreamRunner) -> DataFrame:
    event_time = original_time = F.timestamp_millis("timestamp")
    if streams.max_lead is not None:
        max_time = F.timestamp_micros(F.col("arrival") + to_micros(streams.max_lead))
        event_time = F.when(original_time > max_time, max_time).otherwise(original_time)
    df = events.withColumns(
        {"timestamp": event_time, "stamped_at": original_time}
    ).drop("msg_offset", "arrival")
    return df.withWatermark("timestamp", to_interval_string(streams.lateness))


def _deduplicate_microbatch(
    events: DataFrame, n_buckets: int, required_columns: Sequence[str]
) -> DataFrame:
    """Statelessly deduplicate each micro-batch, returning the key and `required_columns` of the first row per key.

    Streaming DataFrames cannot be sorted or ranked, and an aggregation here would prevent downstream ones,
    so this operates on Arrow batches. Each batch is deduplicated before the shuffle, which keeps the shuffle
    small even with many duplicates. Each `build_dedup_group_columns` group is then deduplicated incrementally.
    """
    # Duplicates that tie through the last required column give the same output, so later columns need no shuffle.
    sort_columns = DEDUP_ORDER[
        : max(map(DEDUP_ORDER.index, required_columns), default=0) + 1
    ]
    pruned_df = events.drop(*DEDUP_ORDER[len(sort_columns) :])
    output_columns = [
        column for column in events.columns if column in (*DEDUP_KEY, *required_columns)
    ]

    # Nested functions are serialized by value, so executors do not need this package installed.
    def deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sort_indices = pc.sort_indices(
            batch, [(column, "ascending") for column in DEDUP_KEY[::-1] + sort_columns]
        )
        key_codes = [
            batch[column].dictionary_encode("encode").indices.take(sort_indices)
            for column in DEDUP_KEY
        ]
        return batch.take(
            sort_indices.filter(np.diff(key_codes, prepend=-1).any(axis=0))
        )

    def deduplicate_map_side(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(deduplicate_batch, batches)

    def deduplicate_group(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer[1:])) >= len(buffer[0]):
                buffer = [deduplicate_batch(pa.concat_batches(buffer))]
        yield deduplicate_batch(pa.concat_batches(buffer)).select(output_columns)

    group_columns = build_dedup_group_columns(n_buckets)
    group_number = (
        group_columns["minute"] * n_buckets + group_columns["bucket"]
    ).alias("group_number")
    reduced_df = pruned_df.mapInArrow(deduplicate_map_side, pruned_df.schema)
    return reduced_df.groupBy(group_number).applyInArrow(
        deduplicate_group, events.select(*output_columns).schema
    )
