"""Per-document shingle sets, sorted by ascending document frequency.

Each shingle is encoded as a token: a 56-bit hash plus a high byte that holds its log-scaled document frequency, so
rare shingles sort first. Shingles unique to one document would sort before all others and never match, so only their
count is kept. Most of a corpus is therefore dropped at the counting stage.
"""

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.arrays import Ragged, unique_counts, mix64, run_offsets
from footfall.llm.blocks import BLOCK_SCHEMA, SEND_BYTES, plan_shards, unpack_blocks
from footfall.llm.frames import checkpoint_to_table
from footfall.llm.text import hash_shingles, rebatch_by_text_size
from footfall.workspace import collect_aggregates

HASH_BITS = 56
HASH_MASK = 2**HASH_BITS - 1
# A document's set size is also shuffled as a token, with a high byte that makes it sort last.
SIZE_MARKER = 127 << HASH_BITS

# A shingle is frequent if it occurs in at least this many documents of one batch and accounts for at least
# 1 / MAX_FREQUENT_SHINGLES of all such occurrences. This caps their number, so the broadcast is at most 4 MB.
MIN_BATCH_FREQUENCY = 4
MAX_FREQUENT_SHINGLES = 2**19

RANKED_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "prefix": pa.int64(),
        "tokens": pa.list_(pa.int64()),
        "digest": pa.binary(),
        "anchor": pa.int64(),
    }
)


def build_ranked_sets(
    docs: DataFrame, shingle_size: int, threshold: Fraction, shard_bytes: int
) -> DataFrame:
    """Return the set `size`, shared `tokens` and number of those in the `prefix` for each unique `doc_id`.

    Equal sets have the same `digest`, and similar sets usually have the same `anchor` (minimum shared hash). A document
    with no shared shingle in its prefix cannot match any other, so its `digest`, `anchor` and `tokens` are null.

    Postings are shuffled by shingle to count document frequencies, then the shared ones are shuffled by document.
    To avoid skew, frequent shingles are counted in advance and shuffled by document from the start.
    """
    shards = plan_shards(docs, shard_bytes)
    frequent_bc = docs.sparkSession.sparkContext.broadcast(
        _find_frequent_tokens(docs, shingle_size)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_tokens = pa.array(frequent_bc.value)
        frequent_hashes = pa.array(frequent_bc.value & HASH_MASK)
        for batch in rebatch_by_text_size(batches, SEND_BYTES):
            sets = _build_shingle_sets(batch, shingle_size)
            batch_doc_ids = batch["doc_id"].to_numpy().view(np.uint64)
            tokens = pc.coalesce(
                frequent_tokens.take(pc.index_in(sets.values, frequent_hashes)),
                sets.values,
            ).to_numpy()
            tokens = np.insert(tokens, sets.offsets[1:], sets.sizes + SIZE_MARKER)
            doc_ids = np.repeat(batch_doc_ids, sets.sizes + 1)
            shard_keys = mix64(np.where(tokens > HASH_MASK, doc_ids, tokens))
            yield shards.send(shard_keys, np.vstack([tokens, doc_ids]))

    def rank_shingles(blocks: pa.Table) -> pa.Table:
        tokens, doc_ids = unpack_blocks(blocks["block"]).astype(np.uint64, copy=False)
        hashes, doc_freqs = unique_counts(tokens[tokens <= HASH_MASK])
        hashes = hashes[doc_freqs > 1]
        doc_freqs = doc_freqs[doc_freqs > 1]
        tokens = pc.coalesce(
            pc.take(
                _encode_tokens(hashes, doc_freqs), pc.index_in(tokens, pa.array(hashes))
            ),
            tokens,
        )
        postings = np.vstack([tokens.to_numpy(), doc_ids]).compress(
            tokens.to_numpy() > HASH_MASK, axis=1
        )
        return pa.table(shards.send(mix64(postings[1]), postings))

    def assemble_sets(blocks: pa.Table) -> pa.Table:
        tokens, doc_ids = unpack_blocks(blocks["block"]).view(np.int64)
        order = np.argsort(doc_ids, kind="stable")
        offsets = run_offsets(doc_ids[order])
        documents = zip(
            doc_ids[order[offsets[:-1]]].tolist(), Ragged(tokens[order], offsets)
        )
        return pa.Table.from_pylist(
            [_build_set_record(*document, threshold) for document in documents],
            RANKED_SETS_SCHEMA,
        )

    ranked = shards.receive(docs.mapInArrow(emit_postings, BLOCK_SCHEMA)).applyInArrow(
        rank_shingles, BLOCK_SCHEMA
    )
    return shards.receive(ranked).applyInArrow(
        assemble_sets, from_arrow_schema(RANKED_SETS_SCHEMA)
    )


def _build_set_record(doc_id: int, tokens: np.ndarray, threshold: Fraction) -> dict:
    tokens = np.sort(tokens)
    shared_tokens = tokens[:-1]
    size = int(tokens[-1]) - SIZE_MARKER
    # Sets that meet the threshold must share one of their first size - ceil(threshold * size) + 1 elements.
    prefix_len = min(len(shared_tokens) - math.ceil(threshold * size) + 1, size)
    if prefix_len <= 0:
        return {"doc_id": doc_id, "size": size, "prefix": 0}
    # A set with an unshared shingle cannot be an exact duplicate, even if its shared tokens match another set's.
    digest_input = tokens if len(shared_tokens) == size else np.array([doc_id])
    digest = hashlib.sha256(digest_input).digest()[:16]
    anchor = (shared_tokens & HASH_MASK).min()
    return {
        "doc_id": doc_id,
        "size": size,
        "prefix": prefix_len,
        "tokens": shared_tokens,
        "digest": digest,
        "anchor": anchor,
    }


def _find_frequent_tokens(docs: DataFrame, shingle_size: int) -> np.ndarray:
    """Return the tokens of the most frequent shingles.

    Counts exclude batches in which a shingle is rare. This can change the token order, but any order that is
    consistent across documents produces the same pairs.
    """

    def count_repeated_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, SEND_BYTES):
            hashes, doc_freqs = unique_counts(
                _build_shingle_sets(batch, shingle_size).values
            )
            is_frequent = doc_freqs >= MIN_BATCH_FREQUENCY
            yield pa.record_batch(
                {
                    "hash": hashes[is_frequent].view(np.int64),
                    "holders": doc_freqs[is_frequent],
                }
            )

    batch_counts = docs.select("text").mapInArrow(
        count_repeated_shingles, "hash long, holders long"
    )
    totals = checkpoint_to_table(
        batch_counts.groupBy("hash").agg(F.sum("holders").alias("holders"))
    )
    min_doc_freq = (
        collect_aggregates(totals, holders=F.sum("holders"))["holders"] or 0
    ) / MAX_FREQUENT_SHINGLES
    frequent = totals.where(F.col("holders") >= min_doc_freq).toArrow()
    return _encode_tokens(
        frequent["hash"].to_numpy().view(np.uint64), frequent["holders"].to_numpy()
    )


def _build_shingle_sets(batch: pa.RecordBatch, shingle_size: int) -> Ragged:
    """Return the distinct shingle hashes of each text."""
    hashed_chunks = (
        hash_shingles(chunk["text"], shingle_size)
        for chunk in rebatch_by_text_size([batch])
    )
    return Ragged.of(
        [
            unique_counts(shingles & HASH_MASK)[0]
            for chunk in hashed_chunks
            for shingles in chunk
        ]
    )


def _encode_tokens(hashes: np.ndarray, doc_freqs: np.ndarray) -> np.ndarray:
    return ((3 * np.log2(doc_freqs)).astype(np.uint64) << HASH_BITS) | hashes
