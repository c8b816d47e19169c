"""Shuffle large numbers of small integer records as compressed blocks.

Shuffling one row per n-gram would take several times the size of the source text. Instead, each task packs its records
for a shard into a single row, and Spark groups these rows by shard. With very many shards, blocks would shrink to
single records. In that case, records are first routed to coarse shard ranges, then merged and split into finer ones.
This adds one shuffle stage for each thousandfold increase in corpus size.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from footfall.llm.arrays import group_indices, downcast
from footfall.llm.text import ROW_BYTES
from footfall.workspace import collect_aggregates

BLOCK_SCHEMA = "shard int, block binary"

# Bytes of input text per shard, and bytes of text a task reads before emitting its records.
SHARD_BYTES = 2**23
SEND_BYTES = 2**22
# Maximum number of blocks that one batch of records is split into.
FAN_OUT = 1024


@dataclass(frozen=True)
class Shards:
    """A shuffle plan for `count` shards. `spans` is the number of shards per block at each stage, ending with 1."""

    count: int
    spans: tuple[int, ...]

    def send(self, hashes: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
        """Hash-partition `records`, an unsigned integer matrix with one column per record, into blocks."""
        return _pack_blocks(assign_shards(hashes, self.count), records, self.spans[0])

    def receive(self, blocks: DataFrame) -> GroupedData:
        """Group blocks by `shard`, ready for `unpack_blocks`. Rows with a null block keep their original shard."""
        for span, next_span in pairwise(self.spans):
            # Salt each shard range by source partition ID, which is stable across task retries.
            salted_groups = blocks.withColumn(
                "lane", F.spark_partition_id() % span
            ).groupBy("shard", "lane")
            blocks = salted_groups.applyInArrow(
                _make_block_splitter(span, next_span), blocks.schema
            )
        return blocks.groupBy("shard")


def plan_shards(docs: DataFrame, shard_bytes: int) -> Shards:
    """Choose a shard count from the total size of `text`, so that memory per shard is independent of corpus size."""
    total_bytes = (
        collect_aggregates(
            docs, size=F.sum(F.octet_length("text").cast("long") + ROW_BYTES)
        )["size"]
        or 0
    )
    num_shards = max(
        math.ceil(total_bytes / shard_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    num_stages = max(math.ceil(math.log(num_shards, FAN_OUT)), 1)
    return Shards(
        num_shards,
        tuple(
            math.ceil(num_shards ** (1 / num_stages)) ** level
            for level in reversed(range(num_stages))
        ),
    )


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map 64-bit hashes uniformly to shard IDs using their upper 32 bits."""
    return ((hashes >> 32) * np.uint64(num_shards)) >> 32


def unpack_blocks(blocks: pa.ChunkedArray) -> np.ndarray:
    """Decompress blocks into a single record matrix with the smallest dtype that fits the values."""
    decompressor = zstandard.ZstdDecompressor()
    parts = []
    for value in blocks:
        block = value.as_py()
        num_fields, itemsize = block[:2]
        byte_planes = np.frombuffer(
            decompressor.decompress(block[2:]), np.uint8
        ).reshape(num_fields, itemsize, -1)
        parts.append(
            np.ascontiguousarray(byte_planes.transpose(0, 2, 1))
            .view(f"<u{itemsize}")
            .reshape(num_fields, -1)
        )
    return np.concatenate(parts, axis=1)


def _pack_blocks(
    shard_ids: np.ndarray, records: np.ndarray, span: int
) -> pa.RecordBatch:
    """Pack records into one block per range of `span` shards. If `span` > 1, append a field with the shard offset.

    Bytes of equal significance are compressed together (byte shuffling), so small and repeated values compress well.
    """
    records = downcast(
        np.vstack([records, downcast(shard_ids % span)]) if span > 1 else records
    )
    compressor = zstandard.ZstdCompressor(level=1)
    range_ids = []
    blocks = []
    for range_id, indices in group_indices(shard_ids // span):
        byte_planes = (
            records.take(indices, axis=1)
            .view(np.uint8)
            .reshape(len(records), -1, records.itemsize)
        )
        stream = compressor.compressobj(byte_planes.size)
        parts = [bytes([len(records), records.itemsize])]
        for plane in np.ascontiguousarray(byte_planes.transpose(0, 2, 1)).reshape(
            -1, len(indices)
        ):
            parts += stream.compress(plane), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        range_ids.append(range_id)
        blocks.append(b"".join([*parts, stream.flush()]))
    return pa.record_batch(
        {
            "shard": pa.array(range_ids, pa.int32()),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def _make_block_splitter(span: int, next_span: int) -> Callable[[pa.Table], pa.Table]:
    def split_blocks(group: pa.Table) -> pa.Table:
        output_tables = [group.drop_columns("lane").filter(group["block"].is_null())]
        if blocks := group["block"].drop_null():
            records = unpack_blocks(blocks)
            shard_ids = records[-1].astype(np.int64) + group["shard"][0].as_py() * span
            output_tables.append(
                pa.table(_pack_blocks(shard_ids, records[:-1], next_span))
            )
        return pa.concat_tables(output_tables, promote_options="permissive")

    return split_blocks
