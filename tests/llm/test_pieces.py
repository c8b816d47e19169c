import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from footfall.llm.max_plus import viterbi_path, product
from footfall.llm.pieces import decode_tokens, encode_texts
from footfall.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    encoded_documents,
    load_sentencepiece_model,
    read_table,
    get_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    with_extra_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    " " * 19,
    "=" * 17,
    "\n",
    ";\r",
    *"a aaaa the inter national - é 😀 𓀀 ▁ <s>".split(),
]


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


@pytest.mark.parametrize("length", range(1, 8))
def test_viterbi_path_matches_brute_force(length):
    rng = np.random.default_rng(length)
    sizes = rng.integers(1, 4, length + 1)
    matrices = [rng.normal(size=shape) for shape in itertools.pairwise(sizes)]

    def score_path(path: tuple) -> float:
        return sum(
            matrix[transition]
            for matrix, transition in zip(matrices, itertools.pairwise(path))
        )

    assert tuple(viterbi_path(matrices)) == max(
        itertools.product(*map(range, sizes)), key=score_path
    )


def test_max_plus_product_is_associative_and_infeasible_path_raises():
    a, b, c = np.random.default_rng(0).integers(-9, 9, (3, 4, 4)).astype(float)
    assert (product(product(a, b), c) == product(a, product(b, c))).all()
    with pytest.raises(ValueError, match="No path"):
        viterbi_path([np.array([[0, -np.inf]]), np.array([[-np.inf], [0]])])


def test_chunked_encoding_matches_full_text_encoding(spark, library):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 60))) for _ in range(150)]
    # In a run of one repeated character, the token at each chunk boundary depends on where the run starts.
    texts += [
        f"{prefix}{char * length}"
        for prefix in ("", "x")
        for char in "a= ."
        for length in (31, 63, 64, 65, 301)
    ]
    rows = collect_sorted_by_id(
        encode_texts(
            make_documents_df(spark, texts), load_sentencepiece_model(), chunk_chars=32
        )
    )
    assert [row.token_ids for row in rows] == library.encode(texts)


def test_edge_case_rows_round_trip(spark, library):
    model = load_sentencepiece_model()
    docs = with_extra_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS),
        "token_ids",
        "digest",
        "chunk",
        "scanned",
    )
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None)))
    rows = (
        encode_texts(docs, model)
        .withColumn("restored", decode_tokens("token_ids", model))
        .collect()
    )
    assert len(rows) == 3 * len(EDGE_CASE_TEXTS)
    for row in rows:
        assert row.token_ids == library.encode(row.text or "") and row.restored == (
            row.text or ""
        )
        assert row.digest == row.chunk == row.scanned == "extra"
    assert encode_texts(docs.limit(0), model).isEmpty()


def test_decodes_edge_case_token_ids(spark, library):
    word_ids = library.encode("word")
    cases = [None, [], [1, *word_ids, 2], [None, -1, 10**6, *word_ids], [230]]
    ids_df = spark.createDataFrame([(ids,) for ids in cases], "ids array<int>")
    assert [
        row[0]
        for row in ids_df.select(
            decode_tokens("ids", load_sentencepiece_model())
        ).collect()
    ] == ["", "", "word", "word", "�"]


def test_rejects_chunks_shorter_than_two_pieces(spark):
    with pytest.raises(ValueError, match="at least"):
        encode_texts(
            make_documents_df(spark, []), load_sentencepiece_model(), chunk_chars=8
        )


def test_corpus_encoding_matches_sentencepiece(spark, small_shop, library):
    texts = [
        row.text
        for row in collect_sorted_by_id(read_table(spark, small_shop, "documents"))
    ]
    rows = collect_sorted_by_id(encoded_documents(spark, small_shop))
    assert [row.token_ids for row in rows] == library.encode(texts) and all(
        row.round_trip for row in rows
    )
