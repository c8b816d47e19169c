"""Vectorized text utilities: batching, code point conversion, and word and shingle hashing."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from footfall.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    true_spans,
)

# Tasks process this many bytes of text at a time to bound memory use. Each row adds ROW_BYTES of overhead.
SLICE_BYTES = 2**18
ROW_BYTES = 64

LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def sanitize_text(column: Column | str = "text") -> Column:
    """Coerce the column to valid UTF-8 and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias("text")


def split_by_size(sizes: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Group rows of the given sizes into balanced slices of about `limit` bytes, without splitting any row."""
    ends = np.cumsum(sizes.fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES)
    total_bytes = ends.max(initial=1)
    slice_ids = (ends - 1) * round(total_bytes / limit) // total_bytes
    return [slice(*bounds) for bounds in pairwise(run_offsets(slice_ids).tolist())]


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a partition's batches so that each holds about `limit` bytes of `text`."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in split_by_size(pc.binary_length(batch["text"]), limit)
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    column: Column | str = "text",
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to batches of complete, non-null texts."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(texts[chunk])
            for texts in batches
            for chunk in split_by_size(pc.binary_length(texts), limit)
        )

    return F.arrow_udf(apply, return_type)(sanitize_text(column))


def to_utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of each text's bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def to_code_points(texts: list[str], suffix: str) -> Ragged:
    """Return the code points of each text with `suffix` appended."""
    joined = "".join(text + suffix for text in texts).encode("utf-32-le")
    return Ragged(
        np.frombuffer(joined, "<u4"),
        sizes_to_offsets([len(text) + len(suffix) for text in texts]),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (windows[positions] & LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    num_tail_chunks = (lengths[long_spans] - 1) // 8
    positions = np.repeat(starts[long_spans], num_tail_chunks) + 8 * concat_ranges(
        1, num_tail_chunks
    )
    tail_hashes = hash_chunks(
        positions, np.repeat(ends[long_spans], num_tail_chunks) - positions
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(num_tail_chunks)[:-1]
    )
    return hashes


def hash_words(texts: pa.Array) -> Ragged:
    """Lowercase ASCII letters, split each text on ASCII whitespace and hash the words."""
    texts = pc.ascii_lower(texts).cast(pa.large_string())
    padded = to_utf8_bytes(
        pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
        )
    )
    data = padded.values
    starts, ends = true_spans(
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )
    return Ragged(
        hash_spans(data, starts, ends), np.searchsorted(starts, padded.offsets)
    )


def hash_shingles(texts: pa.Array, shingle_size: int) -> Ragged:
    """Hash every n-gram of `shingle_size` words, keeping duplicates. Shorter texts yield one shingle, or none if blank."""
    words = hash_words(texts)
    starts = sizes_to_offsets(words.sizes + shingle_size - 1)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], words.sizes)] = words.values
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_size):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift + len(hashes)]
    counts = np.maximum(words.sizes - shingle_size + 1, np.minimum(words.sizes, 1))
    return Ragged(
        mix64(hashes[concat_ranges(starts[:-1], counts)]), sizes_to_offsets(counts)
    )
