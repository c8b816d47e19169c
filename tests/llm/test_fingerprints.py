from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import fingerprints
from footfall.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    weighted_fingerprint,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    split_words,
)


def generalised_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def test_variates_follow_expected_distributions_and_are_uncorrelated():
    terms = np.random.default_rng(0).integers(2**64, size=4000, dtype=np.uint64)
    r, c, b = (
        draw.ravel()
        for draw in fingerprints.draw_variates(terms, fingerprints.sample_seeds(64))
    )
    for limit in (0.2, 1, 2, 5):
        gamma_cdf = 1 - (1 + limit) * np.exp(-limit)
        assert [(r < limit).mean(), (c < limit).mean()] == pytest.approx(
            [gamma_cdf] * 2, abs=0.004
        )
        assert (b < limit / 5).mean() == pytest.approx(limit / 5, abs=0.004)
    assert np.corrcoef([r, c, b]) == pytest.approx(np.eye(3), abs=0.01)


def test_unit_weight_fast_path_matches_general_path():
    rng = np.random.default_rng(1)
    seeds = fingerprints.sample_seeds(128)
    terms = rng.integers(2**64, size=5000, dtype=np.uint64)
    weights = rng.choice([1, 1, 1, 2, 0.5], 5000)
    _, samples = fingerprints.min_cost_samples(np.tile(terms, (128, 1)), weights, seeds)
    assert fingerprints.minhash_signature(terms, weights, seeds) == "".join(
        f"{sample >> 48:04x}" for sample in samples
    )


def test_text_collision_rate_matches_weighted_jaccard_of_word_counts(spark):
    pairs = [
        (generate_text(1, 300), generate_text(2, 300)),
        ("a b " * 10, "a b " * 30),
        ("a a a a b", "a b b b b"),
        ("a", "b"),
    ]
    signatures = (
        fingerprint(side, width=1, samples=4096) for side in ("left", "right")
    )
    actual = (
        spark.createDataFrame(pairs, "left string, right string")
        .select(fingerprint_similarity(*signatures))
        .collect()
    )
    expected = [
        generalised_jaccard(*(Counter(split_words(text)) for text in pair))
        for pair in pairs
    ]
    assert [row[0] for row in actual] == pytest.approx(expected, abs=0.025)


def test_float_weight_collision_rate_matches_weighted_jaccard(spark):
    left = {"a": 0.2, "b": 7.5, "c": 1.0}
    right = {"a": 3.1, "b": 2.5, "c": 1.0, "d": 0.4}
    invalid_weights = {
        "v": None,
        "w": float("nan"),
        "x": float("inf"),
        "y": 0.0,
        "z": -1.0,
    }
    rows = [(left, right), (left, left | invalid_weights), (None, {})]
    weights_df = spark.createDataFrame(
        rows, "left map<string, double>, right map<string, double>"
    )
    actual = weights_df.select(
        fingerprint_similarity(
            *(weighted_fingerprint(side, 4096) for side in weights_df.columns)
        )
    ).collect()
    assert actual[0][0] == pytest.approx(
        generalised_jaccard(Counter(left), Counter(right)), abs=0.025
    )
    assert [row[0] for row in actual[1:]] == [1.0, 1.0]


def test_handles_edge_case_texts_and_duplicate_rows(spark):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS * 2)
    signatures = [
        row.print
        for row in collect_sorted_by_id(docs.withColumn("print", fingerprint("text")))
    ]
    assert signatures[: len(EDGE_CASE_TEXTS)] == signatures[len(EDGE_CASE_TEXTS) :]
    assert signatures[:3] == ["0" * 512] * 3 and signatures[3] == signatures[4]
    assert len(set(signatures)) == len(EDGE_CASE_TEXTS) - 3
    assert docs.limit(0).select(fingerprint("text")).isEmpty()


def test_long_text_is_not_truncated(spark):
    prefix = generate_text(1, 20_000)
    pair = spark.createDataFrame(
        [
            (
                f"{prefix} {generate_text(2, 20_000)}",
                f"{prefix} {generate_text(3, 20_000)}",
            )
        ],
        "a string, b string",
    )
    assert pair.select(
        fingerprint_similarity(fingerprint("a"), fingerprint("b"))
    ).first()[0] == pytest.approx(1 / 3, abs=0.13)


def test_handles_invalid_utf8_and_null_or_mismatched_fingerprints(spark):
    malformed = fingerprint(F.unhex(F.lit("61FF")).cast("string"))
    replaced = fingerprint(F.lit("a�"))
    cases = (
        fingerprint_similarity(malformed, replaced),
        fingerprint_similarity(malformed, F.lit(None).cast("string")),
        fingerprint_similarity(malformed, F.lit("0000")),
    )
    assert tuple(spark.range(1).select(*cases).first()) == (1.0, None, None)
