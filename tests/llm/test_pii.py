"""All names, numbers, addresses and credentials in these tests are synthetic."""

import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.pii import crf, find_personal_data, fit_tagger, redact, seed_examples
from footfall.llm.pii.features import Edge, read
from footfall.llm.pii.rules import is_valid_match, rule_spans
from footfall.llm.pii.tagging import tag
from footfall.llm.queries import personal_data_report, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    with_extra_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    " ",
    "+1 ",
    "4111 1111 ",
    *"a B é 😀 @ @x.y . - _ + ( ) 1 1.2. 256 1111".split(),
]
FILLER_TEXT = f" {generate_text(1, 300)} "


@pytest.fixture(scope="module")
def tagger(spark, shop):
    return fit_tagger(seed_examples(read_table(spark, shop, "documents")))


def detect_pii(text: str, tagger: crf.Potentials) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end, _ in tag([text], tagger)[0]]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_rule_spans_match_reference_patterns_and_are_preserved(tagger, texts):
    for text, spans in zip(texts, tag(texts, tagger)):
        matches = [
            (kind, match)
            for kind, pattern in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text)
        ]
        expected = [
            (kind, *match.span())
            for kind, match in matches
            if is_valid_match(kind, match[0])
        ]
        assert [span[:3] for span in spans if span[3]] == expected
        assert spans == tag([text], tagger)[0]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("é😀 ann@mail.example.org.", [("email", 3, 23)]),
        ("192.0.2.255 192.0.2.256 0001.2.3.4", [("ip", 0, 11), ("ip", 24, 34)]),
        ("999.1.2.3.4 " + "9" * 5000 + ".1.1.1", []),
        (
            "4111-1111-1111-1111, 4111111111111112, 12345 4111111111111111",
            [("card", 0, 19)],
        ),
        ("+1 (202) 555-0143, +1 202, +1 202 555 0143 0143 0143", [("phone", 0, 17)]),
        ("a" * 300_000 + " @", []),
    ],
    ids=["email", "ip", "no retry", "card", "phone", "long run"],
)
def test_rule_spans_include_only_valid_matches(text, expected):
    assert rule_spans(text) == expected


def test_belief_propagation_is_exact_on_tree_and_approximate_on_cyclic_graph():
    rng = np.random.default_rng(0)
    potentials = crf.Potentials(
        rng.normal(size=(4, 3)), 0.5 * rng.normal(size=(2, 3, 3))
    )
    tree = [(0, 1, 0), (1, 2, 1), (3, 1, 0)]
    for edges, tolerance in ((tree, 1e-9), ([*tree, (2, 3, 1)], 0.02)):
        exact = np.zeros((4, 3))
        for labels in itertools.product(range(3), repeat=4):
            pairwise_score = sum(
                potentials.edges[edge_type, labels[a], labels[b]]
                for a, b, edge_type in edges
            )
            exact[range(4), labels] += np.exp(
                potentials.nodes[range(4), labels].sum() + pairwise_score
            )
        beliefs, _ = crf.propagate_beliefs(
            crf.Graph(np.arange(4)[None], np.array(edges).T), potentials
        )
        assert beliefs == pytest.approx(exact / exact[0].sum(), abs=tolerance)


@pytest.mark.parametrize(
    ("announced", "value", "mention", "kind"),
    [
        ("ask Dr. {} about it", "Quenby Harlow", "Harlow", "name"),
        ("my name is {}, and", "Ottilie", "OTTILIE", "name"),
        ("reach us under {} today", "+1 (202) 555-0143", "555-0143", "phone"),
        ("call me at {} today", "202-555-0178", "2025550178", "phone"),
        ("paid with {} today", "4111111111111111", "5111111111111111", "card"),
        (
            'set token = "{}" first',
            "0123456789abcdef0123",
            "0123456789abcdef0123",
            "secret",
        ),
        ("my name is {} and so on", "john smith", "smith", "name"),
        ("ask dr. {} about it", "harlow", "Harlow", "name"),
        ("name: {}, and", "山田太郎", "山田太郎", "name"),
        ("name: {}, and", "राम शर्मा", "शर्मा", "name"),
        ("password: {} works", "swordfish", "swordfish", "secret"),
        ("my password is {} now", "swordfish", "swordfish", "secret"),
    ],
)
def test_label_propagates_to_distant_mention_only_within_document(
    tagger, announced, value, mention, kind
):
    cue_text = announced.format(value)
    mention_text = f"then {mention} again"
    assert detect_pii(cue_text + FILLER_TEXT + mention_text, tagger) == [
        (kind, value),
        (kind, mention),
    ]
    assert detect_pii(mention_text + FILLER_TEXT + cue_text, tagger) == [
        (kind, mention),
        (kind, value),
    ]
    assert tag([cue_text, mention_text], tagger)[1] == []


def test_detects_lowercase_name_or_secret_from_single_mention(tagger):
    assert detect_pii("my name is john smith", tagger) == [("name", "john smith")]
    assert detect_pii("my name is john", tagger) == [("name", "john")]
    assert (
        detect_pii("password: swordfish", tagger)
        == detect_pii("password is swordfish", tagger)
        == [("secret", "swordfish")]
    )


def test_distinguishes_name_mentions_from_common_word(tagger):
    text = f"ask Dr. Brown now{FILLER_TEXT}a brown coat{FILLER_TEXT}then Brown again"
    assert detect_pii(text, tagger) == [("name", "Brown")] * 2


def test_ignores_prose_after_cue_word(tagger):
    text = "the name of the game, a name change, key points, the key is hidden, a password is required, call me later"
    assert (
        detect_pii(
            f"{text}, password reset, my dear friend, die Frau geht, then change points",
            tagger,
        )
        == []
    )


def test_repeated_mentions_share_label_with_linear_skip_edge_count(tagger):
    text = "ask Dr. Harlow now. " + "then Harlow left. " * 2000
    assert (read([text]).graph.edges[2] == Edge.skip).sum() == 2000
    assert detect_pii(text, tagger) == [("name", "Harlow")] * 2001


def test_crf_detects_adjacent_numbers_missed_by_rules(tagger):
    text = "use +1 (202) 555-0143 4111111111111111 now"
    assert detect_pii(text, tagger) == [
        ("card", "4111111111111111"),
        ("phone", "+1 (202) 555-0143"),
    ]


def test_no_false_positives_on_pii_like_text(tagger):
    text = "Dear Customer, order 4111111111111112 of 2024-05-17 ships. The Brown Fox (1999) is version 4.0. STOP!!"
    assert detect_pii(text, tagger) == []


def test_clean_documents_have_no_spans(spark, shop):
    report = (
        personal_data_report(spark, shop)
        .join(read_table(spark, shop, "documents"), "doc_id")
        .collect()
    )
    assert all(not row.spans for row in report if not re.search(r"\d\d|@", row.text))
    assert all(
        row.n_email == row.text.count("@") == row.spans.count("email") for row in report
    )
    assert all(
        "secret" in row.spans
        for row in report
        if re.search('token = "[0-9a-f]{40}"', row.text)
    )


def test_handles_edge_case_rows(spark, tagger):
    long_text = f"{generate_text(2, 30_000)} ann@example.org"
    docs = with_extra_columns(
        make_documents_df(
            spark,
            [
                *EDGE_CASE_TEXTS,
                long_text,
                long_text,
                "at +1 192.0.2.200 or ann@192.0.2.1",
            ],
        ),
        "spans",
    )
    assert [
        len(row.spans) for row in collect_sorted_by_id(find_personal_data(docs, tagger))
    ] == [0] * len(EDGE_CASE_TEXTS) + [1, 1, 4]
    redacted_rows = collect_sorted_by_id(redact(docs, tagger))
    redacted_text = long_text.replace("ann@example.org", "[EMAIL]")
    assert [row.text for row in redacted_rows] == [
        *EDGE_CASE_TEXTS,
        redacted_text,
        redacted_text,
        "at [PHONE] or [EMAIL]",
    ]
    assert {row.spans for row in redacted_rows} == {"extra"}


def test_fits_tagger_on_empty_corpus(spark):
    empty_df = make_documents_df(spark, [])
    tagger = fit_tagger(seed_examples(empty_df))
    assert detect_pii("ask Dr. Harlow", tagger) == [("name", "Harlow")]
    assert find_personal_data(empty_df, tagger).isEmpty()
