"""PII tagging for a corpus. Runs as a shuffle-free projection with a model of a few thousand weights."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from footfall.llm.pii import crf
from footfall.llm.pii.examples import Example
from footfall.llm.pii.features import (
    FEATURES,
    LABELS,
    Edge,
    label_nodes_from_spans,
    read,
)
from footfall.llm.pii.rules import PII_TYPES
from footfall.llm.text import map_texts

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_rule": pa.bool_(),
        }
    )
)

TaggedSpan = tuple[str, int, int, bool]


def fit_tagger(examples: Sequence[Example]) -> crf.Potentials:
    """Fit the CRF potentials on a bounded set of labelled texts. Rule matches are labelled automatically."""
    texts, spans = zip(*examples)
    batch = read(list(texts))
    labels = label_nodes_from_spans(batch.texts, batch.starts, batch.ends, list(spans))
    potentials = crf.Potentials(
        np.zeros((FEATURES, LABELS)), np.zeros((len(Edge), LABELS, LABELS))
    )
    crf.fit(batch.graph, np.where(batch.rules > 0, batch.rules, labels), potentials)
    return potentials


def find_personal_data(docs: DataFrame, tagger: crf.Potentials) -> DataFrame:
    """Add a `spans` column with the PII found in the full `text`, ordered by `PII_TYPES` and then by position.

    Each span has a `kind`, a `start` and an exclusive `end` in code points. Every rule match is included and flagged
    `by_rule`; the CRF only adds spans that do not overlap those. Label ties resolve to non-PII. Null or empty text
    has no spans. Duplicate rows are preserved and get identical results. Empty input gives empty output. An existing
    `spans` column is replaced; other columns are unchanged.
    """
    spans = map_texts(
        lambda texts: pa.array(tag(texts.to_pylist(), tagger), SPANS_TYPE),
        from_arrow_type(SPANS_TYPE),
    )
    return docs.withColumn("spans", spans)


def redact(docs: DataFrame, tagger: crf.Potentials) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a type placeholder such as `[EMAIL]`.

    Overlapping spans merge into one placeholder with the type of the first. Null text stays null, and empty input
    gives empty output. All rows and other columns are preserved.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        raw_texts = texts.to_pylist()
        return pa.array(
            map(_mask_spans, raw_texts, tag(raw_texts, tagger)), pa.string()
        )

    return docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), map_texts(redact_batch, "string"))
    )


def tag(texts: list[str], tagger: crf.Potentials) -> list[list[TaggedSpan]]:
    """Return the PII spans of each text, merging same-label tokens that are separated by a single space."""
    batch = read(texts)
    labels = crf.propagate_beliefs(batch.graph, tagger)[0].argmax(axis=1) * (
        batch.rules == 0
    )
    sources, targets, edge_types = batch.graph.edges
    continues_span = np.zeros(len(labels) + 1, bool)
    continues_span[
        targets[(edge_types == Edge.space) & (labels[sources] == labels[targets])]
    ] = True

    spans_by_text = [[(*span, True) for span in spans] for spans in batch.rule_spans]
    for first_node, last_node in zip(
        np.flatnonzero((labels > 0) & ~continues_span[:-1]),
        np.flatnonzero((labels > 0) & ~continues_span[1:]),
    ):
        span = (
            PII_TYPES[labels[first_node] - 1],
            int(batch.starts[first_node]),
            int(batch.ends[last_node]),
            False,
        )
        spans_by_text[batch.texts[first_node]].append(span)
    return [
        sorted(spans, key=lambda span: (PII_TYPES.index(span[0]), span[1]))
        for spans in spans_by_text
    ]


def _mask_spans(text: str, spans: list[TaggedSpan]) -> str:
    parts, cursor = [], 0
    for pii_type, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += text[cursor:start], f"[{pii_type.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
