"""All addresses and numbers in these tests are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from footfall.llm.pieces import decode_tokens
from footfall.llm.pii.rules import rule_spans
from footfall.llm.queries import load_sentencepiece_model, read_table
from footfall.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_extra_columns,
)

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def stage_results(spark, small_shop) -> dict[str, list]:
    """Collect the input and each stage's output for the sample corpus plus injected test and edge-case documents."""
    corpus = read_table(spark, small_shop, "documents")
    longest_text = corpus.filter("lang = 'en'").orderBy(F.desc("n_chars")).first().text
    clean_text = " ".join(re.findall("[a-z]+", longest_text)[::-1])
    injected_texts = [
        clean_text,
        clean_text,
        f"{clean_text} and the end",
        f"{clean_text[:900]} ann@example.org or +1 (202) 555-0143",
        *EDGE_CASE_TEXTS,
    ]
    rows = [(1000 + i, text, None, None, None) for i, text in enumerate(injected_texts)]
    rows += [rows[0], (None, clean_text[900:1500], None, None, None)]
    docs = with_extra_columns(
        corpus.union(spark.createDataFrame(rows, corpus.schema)),
        "score",
        "rate",
        "spans",
        "size",
    )
    results = {"input": docs.collect()}
    for name, stage in STAGES.items():
        docs = materialize(stage(spark, docs, small_shop))
        results[name] = docs.collect()
    return results


def ids(rows: list) -> list:
    return [row.doc_id for row in rows]


def test_all_stages_except_last_preserve_columns(stage_results):
    *upstream_results, _ = stage_results.values()
    assert len({tuple(rows[0].asDict()) for rows in upstream_results}) == 1
    assert {
        (row.score, row.rate, row.spans)
        for rows in stage_results.values()
        for row in rows
    } == {("extra",) * 3}


def test_language_id_drops_texts_without_letters_and_keeps_prose(stage_results):
    retained_ids = set(ids(stage_results["language_id"]))
    assert retained_ids >= {None, 1000, 1003} | {
        row.doc_id for row in stage_results["input"] if (row.n_chars or 0) > 100
    }
    assert not retained_ids & {1004, 1005, 1006, 1009}


def test_deduplication_keeps_one_document_per_group(stage_results):
    rows = stage_results["near_duplicates"]
    assert [ids(rows).count(doc_id) for doc_id in (1000, 1001, 1002, 1003, None)] == [
        1,
        0,
        0,
        1,
        1,
    ]
    assert len({row.text for row in rows}) == len(rows)


def test_redacts_only_pii(stage_results):
    before, after = (
        {row.doc_id: row for row in stage_results[name]}
        for name in ("near_duplicates", "personal_data")
    )
    assert before.keys() == after.keys() and after[1003].text.endswith(
        " [EMAIL] or [PHONE]"
    )
    for doc_id, row in after.items():
        assert not rule_spans(row.text) and row.n_chars == len(row.text)
        assert row.text == before[doc_id].text or re.search(
            r"\d\d|@", before[doc_id].text
        )


def test_mixing_downsamples_low_quality_and_toxic_documents_without_duplicates(
    spark, small_shop, stage_results
):
    input_ids = set(ids(stage_results["personal_data"]))
    retained_ids = ids(stage_results["mixing"])
    labels = [
        row
        for row in read_table(spark, small_shop, "labels").collect()
        if row.doc_id in input_ids
    ]
    clean_retained = [
        row.doc_id in retained_ids for row in labels if row.quality and not row.toxic
    ]
    flagged_retained = [
        row.doc_id in retained_ids for row in labels if row.toxic or not row.quality
    ]
    assert (
        len(set(retained_ids)) == len(retained_ids)
        and sum(clean_retained) >= 0.95 * len(clean_retained)
        and sum(flagged_retained) <= 0.6 * len(flagged_retained)
    )


@pytest.mark.parametrize(
    ("n_poor", "n_poor_kept"), [(20, 20), (200, pytest.approx(48, abs=15))]
)
def test_mixing_keeps_clean_text_when_toxic_text_is_rare(
    spark, tmp_path, n_poor, n_poor_kept
):
    # Each synthetic text ends in a keyword that identifies its quality and toxicity labels.
    doc_specs = (
        [("fine", 1, 0)] * 900 + [("junk", 0, 0)] * n_poor + [("rude", 1, 1)] * 5
    )
    docs = materialize(
        make_documents_df(
            spark,
            (
                f"{generate_text(seed, 30)} {spec[0]}"
                for seed, spec in enumerate(doc_specs)
            ),
        )
    )
    labels = [(doc_id, *spec[1:]) for doc_id, spec in enumerate(doc_specs)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    retained_keywords = [
        doc_specs[doc_id][0]
        for doc_id in ids(STAGES["mixing"](spark, docs, str(tmp_path)).collect())
    ]
    assert [
        retained_keywords.count(keyword) for keyword in ("fine", "junk", "rude")
    ] == [900, n_poor_kept, 5]


def test_all_retained_documents_are_encoded(stage_results):
    assert set(ids(stage_results["sentencepiece"])) == set(ids(stage_results["mixing"]))
    assert all(
        row.n_tokens == len(row.token_ids) > 0 for row in stage_results["sentencepiece"]
    )


def test_pipeline_output_decodes_to_redacted_text(spark, small_shop):
    rows = (
        corpus_pipeline.run(spark, small_shop)
        .withColumn("text", decode_tokens("token_ids", load_sentencepiece_model()))
        .collect()
    )
    assert len(rows) > 120 and all(
        len(row.text) == row.n_chars and "@" not in row.text for row in rows
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_table(spark, small_shop, name):
    assert STAGES[name](
        spark, read_table(spark, small_shop, "documents").limit(0), small_shop
    ).isEmpty()
