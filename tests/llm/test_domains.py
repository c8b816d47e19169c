"""Tests for the domain classifier. The toxic words and the texts containing them are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm.domains import fit_domain_classifier
from footfall.llm.queries import train_quality_classifier, read_table
from tests.llm.corpus import make_documents_df, generate_text

# The majority language has more toxic words than the minority language, and each occurs more often.
TOXIC_WORDS = {
    "major": [f"grub{number}x" for number in range(60)],
    "minor": [f"ñoz{number}x" for number in range(8)],
}


@pytest.fixture(scope="module")
def classifier(spark):
    """Fit a classifier on three non-toxic anagrams per toxic text, so the toxic word is the only signal."""
    texts, labels = [], []
    for seed, word in enumerate(TOXIC_WORDS["major"] * 10 + TOXIC_WORDS["minor"] * 6):
        texts += [
            f"{generate_text(seed, 20)} {variant}"
            for variant in [word, *[word[::-1]] * 3]
        ]
        labels += ["rude", *["polite"] * 3]
    labels_df = spark.createDataFrame(
        list(enumerate(labels)), "doc_id long, domain string"
    )
    return fit_domain_classifier(
        make_documents_df(spark, texts), labels_df, ["polite", "rude"]
    )


def score_toxicity(classifier, words: list[str]) -> np.ndarray:
    return classifier.classify(
        pa.array([f"{generate_text(9999, 20)} {word}" for word in words])
    )[1][:, 1]


@pytest.mark.parametrize("language", TOXIC_WORDS)
def test_detects_every_toxic_word_in_each_language(classifier, language):
    assert (score_toxicity(classifier, TOXIC_WORDS[language]) > 0.9).all()
    assert (
        score_toxicity(classifier, [word[::-1] for word in TOXIC_WORDS[language]]) < 0.1
    ).all()


def test_punctuation_and_case_do_not_hide_words_or_add_tokens(classifier):
    assert (
        score_toxicity(classifier, ["grub1x###", "so,grub2x.", "«grub3x»", "¡ÑOZ1X!"])
        > 0.9
    ).all()
    assert classifier.classify(pa.array(["so,grub2x. ###", ""]))[0].tolist() == [2, 0]


def test_held_out_toxic_recall_by_language(spark, shop):
    corpus, labels = (
        read_table(spark, str(Path(shop).with_name("sf0.1")), name)
        for name in ("documents", "labels")
    )
    languages, hits = [], []
    for fold in range(4):
        held_out = F.col("doc_id") % 4 == fold
        toxic_docs = corpus.join(
            labels.filter(held_out).filter("toxic = 1"), "doc_id"
        ).toArrow()
        _, posteriors = train_quality_classifier(
            corpus, labels.filter(~held_out)
        ).classify(toxic_docs["text"].combine_chunks())
        languages += toxic_docs["lang"].to_pylist()
        hits += list(posteriors.argmax(axis=1) == 2)
    recall = {
        lang: np.mean(hits, where=np.equal(languages, lang))
        for lang in ("de", "en", "es", "fr")
    }
    assert (
        recall["es"] > 0.5 and min(recall["de"], recall["en"], recall["fr"]) > 0.8
    ), recall
