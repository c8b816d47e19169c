import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm.domains import fit_domain_classifier
from footfall.llm.mixing import assign_rates, fit_mixture, resample
from footfall.llm.queries import (
    QUALITY_WEIGHTS,
    mixing_rates,
    train_quality_classifier,
    read_table,
)
from footfall.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    with_extra_columns,
)

LABELS_SCHEMA = "doc_id long, domain string"
DOMAINS = ["law", "sport", "web"]
DOMAIN_KEYWORDS = {"law": "court", "sport": "goal", "web": "click"}
TRUE_DOMAINS = ["web", "web", "web", "web", "sport", "sport", "law"] * 60


@pytest.fixture(scope="module")
def docs(spark):
    """Build documents in which every fifth text omits its domain keyword, so its posteriors are uncertain."""
    texts = (
        f"{generate_text(seed, 20 + seed % 30)} {DOMAIN_KEYWORDS[domain] * bool(seed % 5)}"
        for seed, domain in enumerate(TRUE_DOMAINS)
    )
    return materialize(make_documents_df(spark, texts))


@pytest.fixture(scope="module")
def classifier(spark, docs):
    edge_case_labels = [
        (None, "law"),
        (1, None),
        (2, "other"),
        (3, "web"),
        (9999, "law"),
    ]
    return fit_domain_classifier(
        docs,
        spark.createDataFrame(
            [*enumerate(TRUE_DOMAINS), *edge_case_labels], LABELS_SCHEMA
        ),
        DOMAINS,
        sample_size=300,
    )


def columns(rates_df) -> list[np.ndarray]:
    return list(
        map(
            np.array,
            zip(*rates_df.select("n_tokens", "posteriors", "rate", "copies").collect()),
        )
    )


def test_expected_token_totals_match_targets(docs, classifier):
    mixture = fit_mixture(
        docs, classifier, {"law": 2, "sport": 2, "web": 1}, tokens=10_000
    )
    tokens, posteriors, rates, copies = columns(assign_rates(docs, mixture))
    assert (tokens * rates) @ posteriors == pytest.approx([4000, 4000, 2000], abs=10)
    assert (tokens * rates) @ posteriors == pytest.approx(mixture.expected)
    assert (tokens * copies) @ posteriors == pytest.approx([4000, 4000, 2000], rel=0.25)
    assert rates.min() >= 0 and (np.abs(copies - rates) < 1).all()


def test_infeasible_targets_yield_constrained_optimum(docs, classifier):
    mixture = fit_mixture(
        docs, classifier, {"law": 9, "sport": 1}, tokens=6000, max_rate=1.5
    )
    tokens, posteriors, rates, _ = columns(assign_rates(docs, mixture))
    gram_inv = np.linalg.inv((posteriors.T * tokens) @ posteriors)
    reference_rates = np.zeros(len(tokens))

    def residual(candidate_rates: np.ndarray) -> np.ndarray:
        return mixture.wanted - (tokens * candidate_rates) @ posteriors

    for _ in range(20_000):
        reference_rates = np.clip(
            reference_rates + posteriors @ gram_inv @ residual(reference_rates), 0, 1.5
        )
    assert (rates.min(), rates.max()) == (0, 1.5)
    assert residual(rates) @ gram_inv @ residual(rates) == pytest.approx(
        residual(reference_rates) @ gram_inv @ residual(reference_rates), rel=0.005
    )


def test_handles_edge_case_rows(spark, docs, classifier):
    edge_case_docs = with_extra_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS), "rate", "copies", "row"
    )
    edge_case_docs = materialize(
        edge_case_docs.union(edge_case_docs).union(
            edge_case_docs.withColumn("doc_id", F.lit(None))
        )
    )
    mixture = fit_mixture(
        docs.union(edge_case_docs.select("doc_id", "text")),
        classifier,
        dict.fromkeys(DOMAINS, 1),
        200_000,
    )
    rows = collect_sorted_by_id(assign_rates(edge_case_docs, mixture))
    assert (
        len(rows) == 3 * len(EDGE_CASE_TEXTS)
        and rows[0 : 2 * len(EDGE_CASE_TEXTS) : 2]
        == rows[1 : 2 * len(EDGE_CASE_TEXTS) : 2]
    )
    assert all(
        sum(row.posteriors) == pytest.approx(1) and (row.n_tokens or row.copies == 0)
        for row in rows
    )
    resampled = resample(edge_case_docs, mixture)
    assert resampled.columns == edge_case_docs.columns and resampled.filter(
        "rate = 'extra'"
    ).count() == sum(row.copies for row in rows)


def test_handles_missing_labels_and_empty_tables(spark, docs):
    partial_classifier = fit_domain_classifier(
        docs, spark.createDataFrame([(1, "web"), (6, "law")], LABELS_SCHEMA), DOMAINS
    )
    assert (
        fit_mixture(docs, partial_classifier, dict.fromkeys(DOMAINS, 1)).expected[1]
        == 0
    )
    untrained_classifier = fit_domain_classifier(
        docs, spark.createDataFrame([], LABELS_SCHEMA), DOMAINS
    )
    _, posteriors, rates, _ = columns(
        assign_rates(docs, fit_mixture(docs, untrained_classifier, {"law": 1}))
    )
    assert np.allclose(posteriors, 1 / 3) and np.ptp(rates) < 1e-9
    assert resample(
        docs.limit(0),
        fit_mixture(docs.limit(0), untrained_classifier, {"law": 1}, tokens=100),
    ).isEmpty()


@pytest.mark.parametrize(
    "weights", [{}, {"law": -1, "web": 2}, {"poetry": 1, "law": 1}]
)
def test_rejects_invalid_weights(docs, classifier, weights):
    with pytest.raises(ValueError, match="Weights"):
        fit_mixture(docs, classifier, weights)


def test_corpus_mixture_matches_quality_weights(spark, shop):
    agg_exprs = (
        F.sum(F.col("rate") * F.col("n_tokens") * F.col(f"p_{domain}"))
        for domain in QUALITY_WEIGHTS
    )
    totals = np.array(mixing_rates(spark, shop).agg(*agg_exprs).first())
    assert totals / totals.sum() == pytest.approx(
        list(QUALITY_WEIGHTS.values()), abs=0.002
    )


def test_quality_classifier_held_out_accuracy(spark, shop):
    corpus = read_table(spark, shop, "documents")
    labels = read_table(spark, shop, "labels")
    is_held_out = F.col("doc_id") % 4 == 0
    test_table = corpus.join(labels.filter(is_held_out), "doc_id").toArrow()
    _, posteriors = train_quality_classifier(
        corpus, labels.filter(~is_held_out)
    ).classify(test_table["text"].combine_chunks())
    true_labels = np.where(
        test_table["toxic"].to_numpy(), 2, 1 - test_table["quality"].to_numpy()
    )
    assert (posteriors.argmax(axis=1) == true_labels).mean() > 0.93
