import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from footfall.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_copy_groups
from footfall.llm.set_filters import (
    OrderedSets,
    find_similar_set_pairs,
    compute_suffix_bound,
)
from tests.compare import assert_matches
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    with_extra_columns,
    split_words,
)


def make_shingles(text: str | None, width: int) -> frozenset:
    words = split_words(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(
    sets: list[frozenset], threshold: Fraction
) -> set[tuple[int, int]]:
    pairs = (
        (a, b, len(x & y), len(x) + len(y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
    )
    return {
        (a, b)
        for a, b, overlap, total_size in pairs
        if overlap and overlap >= threshold * (total_size - overlap)
    }


def make_skewed_corpus() -> list[str | None]:
    """Build a corpus with a large near-duplicate cluster, a chain of overlapping texts, exact duplicates and shared boilerplate."""
    rng = random.Random(0)
    base_words = generate_text(1, 80).split()
    boilerplate = generate_text(2, 40)
    near_duplicates = [
        " ".join(word if rng.random() > 0.015 else "changed" for word in base_words)
        for _ in range(120)
    ]
    chain = [
        " ".join(generate_text(3, 400).split()[start : start + 70])
        for start in range(0, 200, 8)
    ]
    boilerplate_texts = [
        f"{boilerplate} {generate_text(100 + number, number // 2)}"
        for number in range(60)
    ]
    texts = [
        *near_duplicates,
        *chain,
        *boilerplate_texts,
        *[generate_text(4, 30)] * 50,
        *EDGE_CASE_TEXTS * 2,
        EDGE_CASE_TEXTS[-1] + " more",
    ]
    rng.shuffle(texts)
    return texts


def make_ordered_sets(sets: list[frozenset], threshold: Fraction) -> OrderedSets:
    rows = [
        {
            "size": len(tokens),
            "prefix": int(len(tokens) * (1 - threshold)) + 1,
            "tokens": sorted(tokens),
        }
        for tokens in sets
    ]
    return OrderedSets(pa.array(rows))


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 5), Fraction(1, 2), Fraction(3, 4), Fraction(1)]
)
def test_filters_have_no_false_negatives(threshold):
    rng = random.Random(1)
    sets = [frozenset(rng.sample(range(14), rng.randint(1, 13))) for _ in range(150)]
    similar_pairs = brute_force_similar_pairs(sets, threshold)
    for split, expected in (
        (150, similar_pairs),
        (60, {(a, b) for a, b in similar_pairs if a < 60 <= b}),
    ):
        actual = sorted(
            zip(
                *find_similar_set_pairs(
                    make_ordered_sets(sets, threshold), split, threshold
                )
            )
        )
        assert actual == sorted((a, b, len(sets[a] & sets[b])) for a, b in expected)


def test_suffix_filter_rejects_mostly_disjoint_suffixes():
    sets = make_ordered_sets(
        [frozenset(range(20)), frozenset(range(18, 38))], Fraction(1)
    )
    assert compute_suffix_bound(sets, *np.array([[0], [1], [0], [20]])).tolist() == [2]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(2, 0.8, block_sets=8, block_tokens=500, shard_bytes=20_000),
    ],
)
def test_groups_match_brute_force(spark, join, monkeypatch):
    monkeypatch.setattr("footfall.llm.blocks.FAN_OUT", 12)
    texts = make_skewed_corpus()
    sets = [make_shingles(text, join.width) for text in texts]
    edges = brute_force_similar_pairs(sets, join.ratio)
    component_ids = list(range(len(texts)))
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    expected = [
        (
            doc_id,
            len(sets[doc_id]),
            component_ids[doc_id],
            sum(doc_id in edge for edge in edges),
        )
        for doc_id in range(len(texts))
    ]
    assert (
        list(
            map(
                tuple,
                collect_sorted_by_id(
                    find_similar_groups(make_documents_df(spark, texts), join)
                ),
            )
        )
        == expected
    )


def test_each_pair_of_distinct_sets_is_returned_once(spark):
    texts = make_skewed_corpus()
    sets = [make_shingles(text, 5) for text in texts]
    set_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    edges = [
        (a, b)
        for a, b in brute_force_similar_pairs(sets, Fraction(3, 4))
        if (set_ids[a], set_ids[b]) == (a, b)
    ]
    pairs, members = find_similar_pairs(
        make_documents_df(spark, texts), JaccardJoin(block_sets=8)
    )
    assert [row.set_id for row in collect_sorted_by_id(members)] == set_ids
    assert sorted(pairs.collect()) == sorted(
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in edges
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    # A Jaccard similarity of 3/4 is exactly at the threshold, and 2/3 is below it.
    rows = [
        (2**62, "a b c d e f g h"),
        (-5, "a b c d e f g"),
        (3, "a b c d e f"),
        (4, None),
        (5, None),
    ]
    rows += [
        (None, "a b c d e f g"),
        (None, "a b c d e f g"),
        (6, "x"),
        (6, "y"),
        (6, "y"),
    ]
    docs = with_extra_columns(
        spark.createDataFrame(rows, "doc_id long, text string"),
        "size",
        "component_id",
        "row",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row[:2] for row in collect_sorted_by_id(deduplicated)] == [
        *rows[1:5],
        (6, "y"),
        *rows[5:7],
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_similar_groups(make_documents_df(spark, [])).isEmpty()


def test_near_duplicate_groups_match_reference_sql(spark, shop):
    assert_matches(near_copy_groups(spark, shop), shop, NEAR_DUPLICATE_GROUPS_SQL)
