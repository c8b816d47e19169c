import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall.llm.language import (
    MAX_LANGUAGES,
    NgramFeatures,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from footfall.llm.queries import predicted_languages, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    with_extra_columns,
)

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    ("The cat is on the mat.", "en"),
    ("It is the end", "en"),
    ("Die Katze ist schön!", "de"),
    ("zzz", None),
]


def count_char_ngrams(text: str) -> Counter:
    normalized = "  " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return Counter(
        normalized[end - length : end]
        for end in range(3, len(normalized) + 1)
        for length in (1, 2, 3)
    )


def test_scores_match_reference_naive_bayes(spark):
    counts = {
        "de": count_char_ngrams(EXAMPLES[2][0]),
        "en": count_char_ngrams(EXAMPLES[0][0]) + count_char_ngrams(EXAMPLES[1][0]),
    }
    vocab = counts["de"].keys() | counts["en"].keys()
    texts = ["ist", "is, 1 IS", "the Katze", "ö", "zzz"]
    model = fit_language_model(
        spark.createDataFrame(EXAMPLES, LABELLED_SCHEMA),
        NgramFeatures(longest=3, bits=20),
    )
    for text, row in zip(
        texts,
        collect_sorted_by_id(
            identify_languages(make_documents_df(spark, texts), model)
        ),
    ):
        scores, ngrams = {}, [
            ngram for ngram in count_char_ngrams(text).elements() if ngram in vocab
        ]
        for (lang, lang_counts), prior in zip(counts.items(), (1, 2)):
            likelihoods = [
                (lang_counts[ngram] + 0.1) / (lang_counts.total() + 0.1 * len(vocab))
                for ngram in ngrams
            ]
            scores[lang] = prior * math.prod(likelihoods) ** (1 / 3)
        assert row.lang_pred == max(scores, key=scores.get)
        assert row.score == pytest.approx(
            max(scores.values()) / sum(scores.values()), abs=1e-5
        )


def test_held_out_accuracy(spark, shop):
    held_out = (
        predicted_languages(spark, shop)
        .filter("held_out")
        .join(read_table(spark, shop, "documents"), "doc_id")
    )
    assert (
        held_out.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[
            0
        ]
        > 0.98
    )


def test_handles_edge_case_rows(spark):
    model = fit_language_model(
        spark.createDataFrame([*EXAMPLES, (None, "en"), ("", "de")], LABELLED_SCHEMA)
    )
    docs = with_extra_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS * 2), "score", "lang"
    )
    rows = collect_sorted_by_id(identify_languages(docs, model))
    results = [(row.lang_pred, row.score) for row in rows]
    assert results[: len(EDGE_CASE_TEXTS)] == results[len(EDGE_CASE_TEXTS) :]
    for row in rows:
        assert ((row.lang_pred, row.score) == ("und", 0)) == (
            not any(map(str.isalpha, row.text or ""))
        )
        assert 0 <= row.score <= 1 and row.fields == row["odd.name"] == "extra"
    filtered_rows = collect_sorted_by_id(
        filter_by_language_score(docs, model, least_score=0)
    )
    assert [row.doc_id for row in filtered_rows] == [
        row.doc_id for row in rows if row.lang_pred != "und"
    ]
    assert {row.score for row in filtered_rows} == {"extra"}
    assert identify_languages(docs.limit(0), model).isEmpty()


def test_tie_resolves_to_first_language_and_is_filtered_out(spark):
    model = fit_language_model(
        spark.createDataFrame([("la", "fr"), ("la", "es")], LABELLED_SCHEMA)
    )
    docs = make_documents_df(spark, ["la"])
    assert identify_languages(docs, model).first()[2:] == ("es", 0.5)
    assert filter_by_language_score(docs, model).isEmpty()


def test_empty_training_set_predicts_undetermined_language(spark):
    model = fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert identify_languages(make_documents_df(spark, ["text"]), model).first()[
        2:
    ] == ("und", 0.0)


def test_rejects_too_many_languages(spark):
    labelled = spark.createDataFrame(
        [("a", str(i)) for i in range(MAX_LANGUAGES + 1)], LABELLED_SCHEMA
    )
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(labelled)
