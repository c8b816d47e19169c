"""Lookup tables from 64-bit hashes to rows of counts, stored as sorted arrays that tasks write and memory-map.

A table is hash-partitioned into shards, each small enough for one task to build. Within a shard, a directory maps the
upper 32 bits of a hash to a small sorted bucket, so each entry only stores the lower 32 bits. Most entries share one
of a few rows of small counts, so the rows are dictionary-encoded (Pauls and Klein, 2011).

Completed shards are concatenated into volumes. Each volume needs one file, one memory map and one vectorised search,
so readers of a large table avoid opening and searching a separate file per shard.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from numpy.lib import format as npy
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    GOLDEN_GAMMA,
    group_indices,
    mix64,
    downcast,
    sizes_to_offsets,
)
from footfall.llm.blocks import assign_shards
from footfall.session import get_shuffle_partitions
from footfall.sources.folders import Folder
from footfall.workspace import new_temp_path

BUCKET_ENTRIES = 8
VOLUME_SHARDS = 128
# Small enough for a batch's buckets to stay in the CPU cache between binary search steps.
HASH_BATCH_SIZE = 8192
# The arrays of an empty shard, in storage order.
EMPTY_SHARD = {"directory": [0, 0], "keys": [], "codes": [], "rows": []}


@dataclass(frozen=True)
class Volume:
    """The concatenated `arrays` of several shards, with each shard's offset into each array in `starts`."""

    arrays: dict[str, np.ndarray]
    starts: dict[str, np.ndarray]

    def search(
        self,
        hashes: np.ndarray,
        shard_indices: np.ndarray,
        num_shards: int,
        fields: int,
    ) -> np.ndarray:
        """Run a vectorised binary search within each hash's bucket. `shard_indices` are relative to this volume."""
        directory, keys, codes, rows = self.arrays.values()
        bucket_offset, key_offset, _, row_offset = (
            offsets[shard_indices] for offsets in self.starts.values()
        )
        buckets = bucket_offset + _assign_buckets(
            hashes,
            num_shards,
            self.starts["directory"][shard_indices + 1] - bucket_offset - 1,
        )
        low = key_offset + directory[buckets]
        high = key_offset + directory[buckets + 1] - 1
        query_keys = hashes.astype(keys.dtype)
        is_nonempty = low <= high
        np.minimum(low, high, out=low)
        for bit in reversed(range(int((high - low).max()).bit_length())):
            probes = np.minimum(low + (1 << bit), high)
            low += (probes - low) * (keys[probes] <= query_keys)
        counts = rows.reshape(-1, fields).take(
            row_offset // fields + codes[low], axis=0, mode="clip"
        )
        return counts * (is_nonempty & (keys[low] == query_keys))[:, None]


@dataclass(frozen=True)
class HashArrays:
    """A lookup table with `fields` counts per hash. `files` maps each non-empty volume to its file in `folder`."""

    folder: str
    files: dict[int, str]
    shards: int
    fields: int
    volume_shards: int

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return a count matrix with one row per field and one column per hash. Missing hashes get zeros."""
        counts = np.zeros((len(hashes), self.fields), np.int64)
        volume_ids, shard_indices = np.divmod(
            assign_shards(hashes, self.shards).view(np.int64), self.volume_shards
        )
        for volume_id, positions in group_indices(volume_ids):
            if volume := self._mapped.get(volume_id):
                for batch in np.array_split(
                    positions, math.ceil(len(positions) / HASH_BATCH_SIZE)
                ):
                    counts[batch] = volume.search(
                        hashes[batch], shard_indices[batch], self.shards, self.fields
                    )
        return counts.T

    @cached_property
    def _mapped(self) -> dict[int, Volume]:
        """Memory-mapped volumes by id. Pages are loaded on demand and shared by workers on the same machine."""
        folder = _mounted_path(self.folder) or SparkFiles.get(
            self.folder.rpartition("/")[2]
        )
        return {
            volume_id: _mmap_volume(f"{folder}/{filename}")
            for volume_id, filename in self.files.items()
        }


@contextmanager
def shard_folder(spark: SparkSession) -> Iterator[str]:
    """Yield the URI of a temporary folder for staging shard files, and remove the folder on exit."""
    temp_folder = _create_folder(spark, "shards")
    try:
        yield temp_folder.uri
    finally:
        temp_folder.remove()


def write_shard(
    folder: str,
    num_shards: int,
    hashes: np.ndarray,
    counts: np.ndarray,
    whole_hashes: bool = False,
) -> str:
    """Write one shard's distinct hashes and their `counts` (one column per hash), and return the file name.

    Each call creates a new file, so task retries are safe. Without `whole_hashes`, lookups of missing hashes have a
    false positive rate of about two in a billion.
    """
    num_buckets = len(hashes) // BUCKET_ENTRIES + 1
    buckets = _assign_buckets(hashes, num_shards, num_buckets)
    keys = hashes if whole_hashes else hashes.astype(np.uint32)
    sort_order = np.argsort(hashes if whole_hashes else (buckets << 32) | keys)

    row_hashes = np.zeros(len(hashes), np.uint64)
    for field in counts:
        row_hashes = mix64(row_hashes + GOLDEN_GAMMA) + field.astype(np.uint64)
    distinct_row_hashes = np.unique(row_hashes)
    codes = np.searchsorted(distinct_row_hashes, row_hashes)
    row_indices = np.empty(len(distinct_row_hashes), np.int64)
    row_indices[codes] = np.arange(len(codes))

    arrays = {
        "directory": downcast(
            sizes_to_offsets(np.bincount(buckets, minlength=num_buckets))
        ),
        "keys": keys[sort_order],
        "codes": downcast(codes)[sort_order],
        "rows": downcast(counts[:, row_indices].T.ravel()),
    }
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    filename = f"{uuid.uuid4().hex}.arrow"
    fs, path = _file_system(folder)
    with fs.open_output_stream(f"{path}/{filename}") as file, pa.ipc.new_file(
        file, batch.schema
    ) as writer:
        writer.write_batch(batch)
    return filename


def assemble_tables(
    shard_metadata: DataFrame,
    source_folder: str,
    num_shards: int,
    fields: Sequence[int],
) -> list[HashArrays]:
    """Merge the shards in `source_folder` into memory-mappable tables. `fields` gives each table's field count.

    `shard_metadata` has the columns `table` (zero-based), `shard` and `file`. Only one file name per volume is
    collected. Unless the shared folder is mounted on the workers, Spark copies the volumes once to each executor.
    """
    spark = shard_metadata.sparkSession
    shards_per_volume = VOLUME_SHARDS
    folder = _create_folder(spark, "volumes").uri

    def merge_shards(rows: pa.Table) -> pa.Table:
        shard_files = dict(zip(rows["shard"].to_pylist(), rows["file"].to_pylist()))
        shard_ids = range(rows["volume"][0].as_py() * shards_per_volume, num_shards)[
            :shards_per_volume
        ]
        filename = write_volume(
            folder, source_folder, [shard_files.get(shard_id) for shard_id in shard_ids]
        )
        return rows.select(["table", "volume"])[:1].append_column("file", [[filename]])

    assignments = shard_metadata.select(
        "table",
        "shard",
        "file",
        F.floor(F.col("shard") / shards_per_volume).alias("volume"),
    )
    # Fix the partition count so AQE does not coalesce volumes: the metadata is tiny compared with the work it drives.
    volumes = assignments.repartition(
        get_shuffle_partitions(spark), "table", "volume"
    ).groupBy("table", "volume")
    volume_files = volumes.applyInArrow(
        merge_shards, assignments.select("table", "volume", "file").schema.toNullable()
    ).collect()
    if not _mounted_path(folder):
        spark.sparkContext.addFile(folder, recursive=True)
    return [
        HashArrays(
            folder,
            {row.volume: row.file for row in volume_files if row.table == table_id},
            num_shards,
            num_fields,
            shards_per_volume,
        )
        for table_id, num_fields in enumerate(fields)
    ]


def write_volume(
    folder: str, source_folder: str, shard_files: Sequence[str | None]
) -> str:
    """Concatenate consecutive shards (None for an empty shard) into a new volume file, and return its name.

    Data is loaded one array of one shard at a time. Each array is written as two NumPy records: the shard offsets,
    then the concatenated values.
    """
    filename = f"{uuid.uuid4().hex}.volume"
    fs, path = _file_system(folder)
    with fs.open_output_stream(f"{path}/{filename}") as volume:
        for array_name in EMPTY_SHARD:
            sizes, dtypes = zip(
                *(
                    (len(part), part.dtype)
                    for part in _read_parts(source_folder, shard_files, array_name)
                )
            )
            dtype = np.result_type(*set(dtypes))
            npy.write_array(volume, sizes_to_offsets(sizes))
            npy.write_array_header_1_0(
                volume,
                {"descr": dtype.str, "fortran_order": False, "shape": (sum(sizes),)},
            )
            for part in _read_parts(source_folder, shard_files, array_name):
                volume.write(part.astype(dtype).tobytes())
            volume.write(bytes(-volume.tell() % npy.ARRAY_ALIGN))
    return filename


def _read_parts(
    source_folder: str, shard_files: Sequence[str | None], array_name: str
) -> Iterator[np.ndarray]:
    fs, path = _file_system(source_folder)
    options = pa.ipc.IpcReadOptions(
        included_fields=[list(EMPTY_SHARD).index(array_name)]
    )
    for filename in shard_files:
        if filename is None:
            yield np.array(EMPTY_SHARD[array_name], np.uint8)
            continue
        with fs.open_input_file(f"{path}/{filename}") as file:
            yield pa.ipc.open_file(file, options=options).get_batch(0)[
                array_name
            ].values.to_numpy()


def _mmap_volume(path: str) -> Volume:
    arrays, offsets = {}, {}
    with pa.memory_map(path) as file:
        for array_name in EMPTY_SHARD:
            offsets[array_name] = npy.read_array(file)
            npy.read_magic(file)
            (size,), _, dtype = npy.read_array_header_1_0(file)
            arrays[array_name] = np.frombuffer(
                file.read_buffer(size * dtype.itemsize), dtype
            )
            file.read(-file.tell() % npy.ARRAY_ALIGN)
    return Volume(arrays, offsets)


def _create_folder(spark: SparkSession, purpose: str) -> Folder:
    folder = Folder(spark, new_temp_path(spark, purpose))
    folder.create()
    return folder


def _file_system(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(_mounted_path(folder) or folder)


def _mounted_path(folder: str) -> str | None:
    parsed_uri = urlparse(folder)
    return parsed_uri.path if parsed_uri.scheme == "file" else None


def _assign_buckets(
    hashes: np.ndarray, num_shards: int, num_buckets: np.ndarray | int
) -> np.ndarray:
    """Assign each hash a bucket within its shard, using the part of its upper 32 bits not consumed by sharding."""
    return assign_shards(
        ((hashes >> 32) * np.uint64(num_shards)) << 32, num_buckets
    ).view(np.int64)
