"""SentencePiece encoding and decoding that parallelises very large documents across tasks.

A segmentation is a path through a lattice, so it cannot be split at arbitrary offsets: the piece spanning a boundary
depends on text arbitrarily far away. Each chunk therefore first produces a transfer matrix from the candidate pieces
at its start to those at its end. A max-plus scan over a document's small matrices resolves the piece at every
boundary, and each chunk then backtraces its own part of the path. Single-chunk documents only need that last step.
The token ids match the output of the `sentencepiece` library on the full text, regardless of chunk size.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.frames import checkpoint_to_table, unique_column_name
from footfall.llm.max_plus import viterbi_path
from footfall.llm.piece_lattice import PieceModel
from footfall.llm.text import (
    map_texts,
    split_by_size,
    rebatch_by_text_size,
    sanitize_text,
)
from footfall.operators.skew import lookup

CHUNK_CHARS = 2**14
# Words repeat, so encoding text in large batches is much cheaper than in small ones.
ENCODE_BYTES = 2**22
DECODE_IDS = 2**18


def load_piece_model(model_file: str) -> PieceModel:
    """Load a model file on the submitting machine. The model is serialised to the executors with the tasks."""
    return PieceModel(Path(model_file).read_bytes())


def encode_texts(
    docs: DataFrame, model: PieceModel, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Add a `token_ids` column that encodes the full `text`. Null or empty text produces no tokens.

    Tie-breaking matches `sentencepiece`. Duplicate rows are preserved; each distinct long text is encoded only once.
    Empty input gives empty output. An existing `token_ids` is replaced; other columns are unchanged, including nulls.
    """
    if chunk_chars < 2 * model.longest:
        raise ValueError(f"A chunk must hold at least {2 * model.longest} characters.")

    def encode(texts: pa.Array) -> pa.Array:
        return model.encode(
            pa.array(map(model.normalise, texts.to_pylist()), pa.string())
        )

    is_long = F.coalesce(F.octet_length("text"), F.lit(0)) > chunk_chars
    short_docs = docs.where(~is_long).withColumn(
        "token_ids", map_texts(encode, "array<int>", limit=ENCODE_BYTES)
    )

    digest_col = unique_column_name(docs, "digest")
    ids_col = unique_column_name(docs, "scanned")
    long_docs = docs.where(is_long).withColumn(digest_col, F.unhex(F.sha2("text", 256)))
    # Chunking is cheap, so the scan and the backtrace each recompute the chunks instead of persisting them.
    chunks = _split_into_chunks(
        long_docs.select(F.col(digest_col).alias("digest"), sanitize_text()),
        model,
        chunk_chars,
    )
    encoded = _backtrace(
        chunks.join(checkpoint_to_table(_scan(chunks, model)), ["digest", "chunk"]),
        model,
    ).toDF(digest_col, ids_col)
    return short_docs.union(
        lookup(long_docs, encoded, [digest_col])
        .withColumn("token_ids", F.col(ids_col))
        .drop(digest_col, ids_col)
    )


def decode_tokens(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text. Null arrays, null ids and out-of-vocabulary ids produce no text.

    Encoding round-trips except for the model's normalisation; the whitespace marker U+2581 decodes to a space.
    """

    def decode(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                model.decode(ids[batch_slice])
                for batch_slice in split_by_size(ids.value_lengths(), DECODE_IDS)
            ]
        )

    return F.arrow_udf(decode, "string")(token_ids)


def _split_into_chunks(
    texts: DataFrame, model: PieceModel, chunk_chars: int
) -> DataFrame:
    """Split each distinct text into numbered chunks: `text[start:end]` plus the maximum piece length on each side."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            chunks = []
            for digest, text in zip(
                batch["digest"].to_pylist(),
                map(model.normalise, batch["text"].to_pylist()),
            ):
                for chunk_index, start in enumerate(
                    range(0, max(len(text), 1), chunk_chars)
                ):
                    window_start = max(start - model.longest, 0)
                    end = min(start + chunk_chars, len(text))
                    chunks.append(
                        (
                            digest,
                            chunk_index,
                            text[window_start : end + model.longest],
                            start - window_start,
                            end - window_start,
                        )
                    )
            yield pa.record_batch(
                list(map(pa.array, zip(*chunks))),
                ["digest", "chunk", "text", "start", "end"],
            )

    chunks = texts.mapInArrow(
        chunk_batches, "digest binary, chunk long, text string, start long, end long"
    )
    return chunks.dropDuplicates(["digest", "chunk"])


def _scan(chunks: DataFrame, model: PieceModel) -> DataFrame:
    """Resolve the state `before` and `after` each chunk. Only the matrices, not the text, are grouped by document."""

    def compute_transfer_matrices(
        texts: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        windows = zip(texts, starts, ends)
        matrices = [
            model.transfer_matrix(*(scalar.as_py() for scalar in window)).tolist()
            for window in windows
        ]
        return pa.array(matrices, pa.list_(pa.list_(pa.float64())))

    def resolve_boundary_states(document: pa.Table) -> pa.Table:
        document = document.sort_by("chunk")
        states = viterbi_path(
            [np.array(matrix) for matrix in document["matrix"].to_pylist()]
        )
        return pa.table(
            [document["digest"], document["chunk"], states[:-1], states[1:]],
            output_columns,
        )

    output_columns = ["digest", "chunk", "before", "after"]
    matrix = F.arrow_udf(compute_transfer_matrices, "array<array<double>>")(
        "text", "start", "end"
    )
    matrices = chunks.select("digest", "chunk", matrix.alias("matrix"))
    return matrices.groupBy("digest").applyInArrow(
        resolve_boundary_states, "digest binary, chunk long, before long, after long"
    )


def _backtrace(chunks: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each chunk between its boundary states and concatenate the ids per digest, in the narrowest type."""

    def trim_to_boundaries(chunk: dict) -> str:
        entry_states, exit_states = (
            model.states(chunk["text"], chunk[bound]) for bound in ("start", "end")
        )
        return chunk["text"][
            entry_states[chunk["before"]][0] : exit_states[chunk["after"]][0]
        ]

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, ENCODE_BYTES):
            ids = model.encode(
                pa.array(map(trim_to_boundaries, batch.to_pylist()), pa.string())
            )
            yield batch.select(["digest", "chunk"]).append_column("ids", ids).cast(
                schema
            )

    id_type = pa.int16() if len(model.scores) <= 2**15 else pa.int32()
    schema = pa.schema(
        {"digest": pa.binary(), "chunk": pa.int64(), "ids": pa.list_(id_type)}
    )
    encoded_chunks = chunks.mapInArrow(encode_chunks, from_arrow_schema(schema))
    return encoded_chunks.groupBy("digest").agg(
        F.flatten(F.array_sort(F.collect_list(F.struct("chunk", "ids")))["ids"])
    )
