import math
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm.arrays import group_indices
from footfall.llm.blocks import assign_shards
from footfall.llm.hash_arrays import HashArrays, write_shard, write_volume
from footfall.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    fit_ngram_model,
    score_texts,
)
from footfall.llm.queries import document_perplexities
from footfall.workspace import get_shared_folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    with_extra_columns,
    split_words,
)

START, END = " start", " end"
TRAINING_TEXTS = (
    [generate_text(seed, seed % 40, 900) for seed in range(300)]
    + ["a b c d"] * 300
    + EDGE_CASE_TEXTS[:-1]
)


class ReferenceKneserNey:
    """Dictionary-based reference implementation of textbook interpolated modified Kneser-Ney."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.words = Counter(
            word for text in texts for word in [*split_words(text), END]
        )
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.following = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            counts_of_counts, lower_order_counts = Counter(counts.values()), Counter()
            self.discounts[length] = estimate_discounts(
                np.array([counts_of_counts[count] for count in (1, 2, 3, 4)])
            )
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == (START,) else 1
            counts = lower_order_counts

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = [*[START] * (self.order - 1), *split_words(text), END]
        return [
            tuple(tokens[end - self.order : end])
            for end in range(self.order, len(tokens) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:]) if ngram[1:] else 1 / (len(self.words) + 1)
        )
        next_word_counts = self.following.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not next_word_counts:
            return lower_order_prob
        count = next_word_counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in next_word_counts.values())
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_word_counts.values())


def test_estimates_discounts_with_fallback():
    assert estimate_discounts(np.array([100, 50, 20, 10])) == pytest.approx(
        [0, 0.5, 1.4, 2.0]
    )
    assert tuple(estimate_discounts(np.array([5, 0, 1, 1]))) == FALLBACK_DISCOUNTS
    assert tuple(estimate_discounts(np.array([100, 1, 50, 1]))) == FALLBACK_DISCOUNTS


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceKneserNey(TRAINING_TEXTS, 3)
    for context in [
        (START, START),
        (START, "a"),
        ("a", "b"),
        ("unseen", "a"),
        ("a", "unseen"),
    ]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.words, "unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "shard_bytes"), [(1, 10**6), (2, 10**6), (3, 6000), (4, 10**6)]
)
def test_scores_match_reference_model(spark, order, shard_bytes, monkeypatch):
    monkeypatch.setattr("footfall.llm.blocks.FAN_OUT", 12)
    monkeypatch.setattr("footfall.llm.hash_arrays.VOLUME_SHARDS", 5)
    texts = [
        *(generate_text(seed, 25, 1200) for seed in range(290, 310)),
        "A B c d",
        "a b c d",
        "</s> <s>",
        *EDGE_CASE_TEXTS[:-2],
    ]
    reference = ReferenceKneserNey(TRAINING_TEXTS, order)
    model = fit_ngram_model(
        make_documents_df(spark, TRAINING_TEXTS), order, shard_bytes
    )
    assert (model.tokens, model.types) == (
        reference.words.total(),
        len(reference.words),
    )
    docs = with_extra_columns(make_documents_df(spark, texts), "score", "shard")
    for text, row in zip(
        texts, collect_sorted_by_id(score_texts(docs, model)), strict=True
    ):
        counts = [reference.words[word] for word in [*split_words(text), END]]
        base_score = sum(
            math.log10((count + 0.5) / (model.tokens + 0.5 * (model.types + 1)))
            for count in counts
        )
        score = sum(
            math.log10(reference.probability(ngram)) for ngram in reference.ngrams(text)
        )
        assert (row.n_tokens, row.n_known, row.shard) == (
            len(counts),
            sum(map(bool, counts)),
            "extra",
        )
        assert (row.base_score, row.score, row.perplexity) == pytest.approx(
            (base_score, score, 10 ** (-score / len(counts)))
        )


def test_shards_are_compacted_into_one_file_per_table(spark):
    model = fit_ngram_model(make_documents_df(spark, TRAINING_TEXTS), shard_bytes=3000)
    assert (
        model.words.shards > 30
        and [len(table.files) for table in (model.words, *model.tables)] == [1] * 4
    )
    assert not list(Path(get_shared_folder(spark)).glob("footfall-shards-*"))


def test_handles_empty_training_corpus(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_ngram_model(empty_df)
    rows = collect_sorted_by_id(
        score_texts(make_documents_df(spark, [None, EDGE_CASE_TEXTS[-1]]), model)
    )
    assert [row[2:] for row in rows] == [
        (1, 0, 0.0, 0.0, 1.0),
        (30_001, 0, 0.0, 0.0, 1.0),
    ]
    assert score_texts(empty_df, model).isEmpty()


def test_fetches_model_when_folder_is_not_mounted_on_workers(spark, monkeypatch):
    docs = make_documents_df(spark, TRAINING_TEXTS[:50])
    mounted_scores = collect_sorted_by_id(score_texts(docs, fit_ngram_model(docs)))
    monkeypatch.setattr("footfall.llm.hash_arrays._mounted_path", lambda folder: None)
    assert (
        collect_sorted_by_id(score_texts(docs, fit_ngram_model(docs))) == mounted_scores
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, shop):
    totals = (
        document_perplexities(spark, shop)
        .filter("held_out")
        .agg(F.sum("score"), F.sum("base_score"))
        .first()
    )
    assert 0 > totals[0] > totals[1]


@pytest.mark.parametrize(
    ("entries", "whole_hashes"), [(2, False), (50_000, False), (50_000, True)]
)
def test_hash_array_lookup_returns_stored_counts_and_zero_for_missing_keys(
    tmp_path, entries, whole_hashes
):
    rng = np.random.default_rng(0)
    folder = tmp_path.as_uri()
    stored_keys, missing_keys = rng.integers(2**64, size=(2, entries), dtype=np.uint64)
    counts = np.vstack([rng.integers(1, 4, entries), rng.integers(2**40, size=entries)])
    shards = group_indices(assign_shards(stored_keys, 5))
    files = {
        shard: write_shard(
            folder, 5, stored_keys[indices], counts[:, indices], whole_hashes
        )
        for shard, indices in shards
    }
    volume_ids = {shard // 3 for shard in files}
    volumes = {
        volume_id: write_volume(
            folder, folder, [files.get(3 * volume_id + offset) for offset in range(3)]
        )
        for volume_id in volume_ids
    }
    table = HashArrays(folder, volumes, 5, fields=2, volume_shards=3)
    assert (table.lookup(stored_keys) == counts).all() and not table.lookup(
        missing_keys
    ).any()
