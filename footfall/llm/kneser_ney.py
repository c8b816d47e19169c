"""Text scoring with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Spark counts the words, then the highest-order n-grams, and derives each lower order from the one above it, with one
shuffle per order. Records are pre-aggregated before every shuffle and partitioned by the hash of the full n-gram, so
frequent words and contexts do not cause skew. No n-grams are pruned. Each reduce task writes its shard as sorted hash
arrays, which scoring memory-maps without needing a shuffle.

Texts are tokenised by splitting on ASCII whitespace, lowercasing A-Z and appending one end token.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    unique_counts,
    mix64,
    downcast,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    to_struct_array,
)
from footfall.llm.blocks import (
    BLOCK_SCHEMA,
    SEND_BYTES,
    SHARD_BYTES,
    Shards,
    plan_shards,
    unpack_blocks,
)
from footfall.llm.frames import checkpoint_to_table, with_struct_fields
from footfall.llm.hash_arrays import (
    HashArrays,
    assemble_tables,
    shard_folder,
    write_shard,
)
from footfall.llm.text import map_texts, rebatch_by_text_size, sanitize_text, hash_words
from footfall.workspace import collect_aggregates

END_HASH = GOLDEN_GAMMA
# Reserved word ids: 0 for out-of-vocabulary words, 1 for start-of-text padding.
START, FIRST_WORD = 1, 2
# A lower-order n-gram stores its own count plus four context statistics: the total count of its continuations, and
# the number of continuations with count 1, 2 and 3+.
LOWER_ORDER_FIELDS = 5
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

# Alongside its blocks, each completed shard emits a metadata row: its file name, its total count, and the number of
# n-grams with count 1, 2, 3, 4 and 5+.
SHARD_METADATA_TYPE = pa.struct(
    {
        "order": pa.int32(),
        "file": pa.string(),
        "total": pa.int64(),
        "tallies": pa.list_(pa.int64()),
    }
)
BLOCK_AND_METADATA_SCHEMA = f"{BLOCK_SCHEMA}, receipt struct<order: int, file: string, total: long, tallies: array<long>>"


@dataclass(frozen=True)
class NgramModel:
    """A fitted model. `words` holds each word's count and id; `tables` and `discounts` have one entry per order from 1.

    `empty_context` holds the context statistics for unigrams, like the last four fields of a lower-order n-gram.
    """

    words: HashArrays
    tokens: int
    types: int
    tables: list[HashArrays]
    discounts: list[np.ndarray]
    empty_context: tuple[int, int, int, int]


def fit_ngram_model(
    docs: DataFrame, order: int = 3, shard_bytes: int = SHARD_BYTES
) -> NgramModel:
    """Fit a model on all n-grams in `text`, without truncation. Duplicate rows all count; nulls are treated as empty.

    The model is stored in the shared folder. `shard_bytes` controls memory per task and does not affect scores.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    spark = docs.sparkSession
    texts = docs.select(sanitize_text())
    shards = plan_shards(texts, shard_bytes)
    words, num_tokens, vocab_size = _count_words(texts, shards)

    def emit_ngram_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, SEND_BYTES):
            _, token_ids, positions = _encode_tokens(batch["text"], words, order)
            ngrams = [token_ids[positions - lag] for lag in reversed(range(order))]
            yield _combine_and_pack(
                np.vstack([*ngrams, np.ones(len(positions), np.uint8)]), order, shards
            )

    with shard_folder(spark) as folder:
        rows = texts.mapInArrow(emit_ngram_counts, BLOCK_SCHEMA)
        for current_order in range(order, 0, -1):
            rows = shards.receive(rows).applyInArrow(
                _make_order_reducer(current_order, shards, folder),
                BLOCK_AND_METADATA_SCHEMA,
            )
        shard_metadata = checkpoint_to_table(
            rows.select("shard", "receipt.*")
        ).withColumn("table", F.col("order") - 1)
        tables = assemble_tables(
            shard_metadata,
            folder,
            shards.count,
            [*[LOWER_ORDER_FIELDS] * (order - 1), 1],
        )

    totals = np.zeros(order, np.int64)
    counts_of_counts = np.zeros((order, 5), np.int64)
    bin_sums = (F.sum(F.col("tallies")[i]) for i in range(5))
    for table_id, total, *bin_counts in (
        shard_metadata.groupBy("table").agg(F.sum("total"), *bin_sums).collect()
    ):
        totals[table_id], counts_of_counts[table_id] = total, bin_counts
    empty_context = totals[0], *counts_of_counts[0][:2], counts_of_counts[0][2:].sum()
    return NgramModel(
        words,
        num_tokens,
        vocab_size,
        tables,
        [estimate_discounts(row[:4]) for row in counts_of_counts],
        empty_context,
    )


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score each row's full `text` with the model and add the results as columns.

    `n_tokens` is the token count, and `n_known` counts tokens seen in training. `score` is the log10 probability, and
    `perplexity` is 10 ** (-score / n_tokens). `base_score` is the unigram log10 probability with add-0.5 smoothing.
    A null or empty text consists of just the end token. Duplicate rows are kept and get identical results. A model
    fitted on an empty corpus contains only the unknown word and scores every text 0. Empty input returns no rows.
    Existing columns are preserved unless they share a name with an output column.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        counts, token_ids, positions = _encode_tokens(
            texts, model.words, len(model.tables)
        )
        scores = counts.sums(
            np.log10(_token_probabilities(model, token_ids, positions))
        )
        return to_struct_array(
            n_tokens=counts.sizes,
            n_known=counts.sums(counts.values > 0).astype(np.int64),
            base_score=counts.sums(
                np.log10(
                    (counts.values + 0.5) / (model.tokens + 0.5 * (model.types + 1))
                )
            ),
            score=scores,
            perplexity=10 ** (-scores / counts.sizes),
        )

    schema = "n_tokens long, n_known long, base_score double, score double, perplexity double"
    return with_struct_fields(
        docs, map_texts(score_batch, schema, limit=SEND_BYTES // 2)
    )


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts 0, 1, 2 and 3+ from the number of n-grams with counts 1 to 4.

    Return `FALLBACK_DISCOUNTS` if the corpus is too small or too uniform for a valid estimate.
    """
    if counts_of_counts.all():
        counts = np.arange(1, 4)
        discounts = (
            counts
            - (counts + 1)
            * counts_of_counts[0]
            / (counts_of_counts[0] + 2 * counts_of_counts[1])
            * counts_of_counts[1:]
            / counts_of_counts[:-1]
        )
        if (discounts > 0).all():
            return np.append(0.0, discounts)
    return np.array(FALLBACK_DISCOUNTS)


def _count_words(texts: DataFrame, shards: Shards) -> tuple[HashArrays, int, int]:
    """Return the vocabulary table, the total token count and the vocabulary size."""

    def emit_word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, SEND_BYTES):
            hashes, counts = unique_counts(_token_hashes(batch["text"]).values)
            yield shards.send(hashes, np.vstack([hashes, counts.view(np.uint64)]))

    def write_vocab_shard(blocks: pa.Table) -> pa.Table:
        shard_id = blocks["shard"][0].as_py()
        records = unpack_blocks(blocks["block"]).astype(np.uint64)
        hashes, (_, counts) = _sum_by_hash(records[0], records, 1)
        # Assign smaller ids to frequent words for better compression.
        word_ids = np.empty_like(counts)
        word_ids[np.argsort(counts, kind="stable")[::-1]] = (
            np.arange(len(counts)) * shards.count + shard_id + FIRST_WORD
        )
        filename = write_shard(
            folder,
            shards.count,
            hashes,
            np.vstack([counts, word_ids]),
            whole_hashes=True,
        )
        return pa.Table.from_pylist(
            [
                {
                    "shard": shard_id,
                    "file": filename,
                    "tokens": int(counts.sum()),
                    "types": len(counts),
                }
            ]
        )

    with shard_folder(texts.sparkSession) as folder:
        grouped = shards.receive(texts.mapInArrow(emit_word_counts, BLOCK_SCHEMA))
        shard_metadata = checkpoint_to_table(
            grouped.applyInArrow(
                write_vocab_shard, "shard long, file string, tokens long, types long"
            )
        )
        (words,) = assemble_tables(
            shard_metadata.withColumn("table", F.lit(0)),
            folder,
            shards.count,
            fields=[2],
        )
    totals = collect_aggregates(
        shard_metadata, tokens=F.sum("tokens"), types=F.sum("types")
    )
    return words, totals["tokens"] or 0, totals["types"] or 0


def _make_order_reducer(
    order: int, shards: Shards, folder: str
) -> Callable[[pa.Table], pa.Table]:
    """Return a reducer that writes one shard of n-grams of this order and emits records for the next lower order."""

    def reduce_shard(rows: pa.Table) -> pa.Table:
        outputs = [rows.filter(rows["block"].is_null())]
        if blocks := rows["block"].drop_null():
            records = unpack_blocks(blocks)
            hashes, records = _sum_by_hash(
                _ngram_hashes(records[:order]), records, order
            )
            filename = write_shard(folder, shards.count, hashes, records[order:])
            counts = records[order]
            counts_of_counts = np.bincount(
                np.minimum(counts, 5).astype(np.intp), minlength=6
            )[1:]
            metadata = pa.array(
                [(order, filename, int(counts.sum()), counts_of_counts)],
                SHARD_METADATA_TYPE,
            )
            outputs.append(pa.table({"shard": rows["shard"][:1], "receipt": metadata}))
            if order > 1:
                outputs += (
                    pa.table(_combine_and_pack(lower_records, order - 1, shards))
                    for lower_records in _lower_order_records(records, order)
                )
        return pa.concat_tables(outputs, promote_options="permissive")

    return reduce_shard


def _lower_order_records(records: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield continuation counts for the suffixes of distinct n-grams, then context statistics for their prefixes."""
    *words, counts = records[: order + 1].compress(records[order] > 0, axis=1)
    zeros = np.zeros(len(counts), np.uint8)
    # A continuation count is the number of distinct preceding words. A text's start has none, so use the raw count.
    continuation_counts = np.where(words[1] == START, counts, 1)
    yield np.vstack([*words[1:], continuation_counts, zeros, zeros, zeros, zeros])
    yield np.vstack([*words[:-1], zeros, counts, counts == 1, counts == 2, counts > 2])


def _combine_and_pack(
    records: np.ndarray, order: int, shards: Shards
) -> pa.RecordBatch:
    """Pre-aggregate records and pack them for the shuffle, sorted by first word so that field compresses well."""
    hashes = _ngram_hashes(records[:order])
    hashes, sums = _sum_by_hash(
        hashes, records, order, by=(records[0].astype(np.uint64) << 32) | (hashes >> 32)
    )
    return shards.send(hashes, sums)


def _sum_by_hash(
    hashes: np.ndarray,
    records: np.ndarray,
    num_key_fields: int,
    by: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort records by hash (or `by`, if given) and merge adjacent records with equal hashes, summing non-key fields."""
    sort_order = np.argsort(hashes if by is None else by)
    run_starts = run_offsets(hashes[sort_order])[:-1]
    first_indices = sort_order[run_starts]
    cumsums = (
        np.cumsum(field[sort_order], dtype=np.uint64)[np.append(run_starts[1:], 0) - 1]
        for field in records[num_key_fields:]
    )
    totals = [downcast(np.diff(cumsum, prepend=np.uint64(0))) for cumsum in cumsums]
    return hashes[first_indices], np.vstack(
        [records[:num_key_fields].take(first_indices, axis=1), *totals]
    )


def _token_hashes(texts: pa.Array) -> Ragged:
    words = hash_words(texts)
    return Ragged(
        np.insert(words.values, words.offsets[1:], END_HASH),
        sizes_to_offsets(words.sizes + 1),
    )


def _encode_tokens(
    texts: pa.Array, words: HashArrays, order: int
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return each token's training count, the concatenated ids of the left-padded texts, and the token positions."""
    tokens = _token_hashes(texts)
    encoded = pa.array(tokens.values).dictionary_encode()
    counts, word_ids = words.lookup(encoded.dictionary.to_numpy())
    indices = encoded.indices.to_numpy()
    word_ids = downcast(word_ids)
    offsets = sizes_to_offsets(tokens.sizes + order - 1)
    positions = concat_ranges(offsets[:-1] + order - 1, tokens.sizes)
    token_ids = np.full(offsets[-1], START, word_ids.dtype)
    token_ids[positions] = word_ids[indices]
    return Ragged(counts[indices], tokens.offsets), token_ids, positions


def _extend_hashes(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64(hashes + words + GOLDEN_GAMMA)


def _ngram_hashes(words: np.ndarray) -> np.ndarray:
    return reduce(_extend_hashes, words, np.zeros(words.shape[1], np.uint64))


def _token_probabilities(
    model: NgramModel, token_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Compute token probabilities by interpolating a uniform distribution with each order whose context was seen."""
    probabilities = np.full(len(token_ids), 1 / (model.types + 1))
    hashes = np.zeros(len(token_ids), np.uint64)
    context_stats = model.empty_context
    for table, discounts in zip(model.tables, model.discounts):
        hashes = _extend_hashes(np.roll(hashes, 1), token_ids)
        counts, *next_context_stats = table.lookup(hashes)
        total, *counts_of_counts = context_stats
        backoff_mass = sum(
            discount * num_ngrams
            for discount, num_ngrams in zip(discounts[1:], counts_of_counts)
        )
        mass = (
            counts
            - discounts[np.minimum(counts, 3)]
            + np.roll(backoff_mass, 1) * probabilities
        )
        total = np.roll(total, 1)
        np.divide(mass, total, out=probabilities, where=total > 0)
        context_stats = next_context_stats
    return probabilities[positions]
