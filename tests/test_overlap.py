"""Check item co-occurrence and Jaccard similarity against brute-force pair counts."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, permutations

import pytest

from footfall.operators.overlap import overlaps
from footfall.operators.similarity import find_similar_pairs
from tests.builders import make_basket_items_df, collect_rows


def find_connected_components(edges) -> set[frozenset]:
    components = {}
    for a, b in edges:
        merged = frozenset({a, b, *components.get(a, ()), *components.get(b, ())})
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


@pytest.mark.parametrize("basket_limit", [2, 8, 100])
def test_top_partners_and_components_are_independent_of_basket_limit(
    spark, basket_limit
):
    rng = random.Random(6)
    items = ["", *map(str, range(90))]
    sizes = [*rng.choices(range(1, 6), k=60), 9, 12, 30, 35, 60]
    baskets = {f"v{n}": rng.sample(items, size) for n, size in enumerate(sizes)}
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in permutations(basket, 2)
    )
    partners = sorted(
        (item, -count, other)
        for (item, other), count in pair_counts.items()
        if count >= 2
    )
    expected = [
        (item, rank, other, -neg_count)
        for item in sorted(items)
        for rank, (_, neg_count, other) in enumerate(
            [row for row in partners if row[0] == item][:3], 1
        )
    ]

    result = overlaps(
        make_basket_items_df(spark, baskets), min_shared=2, basket_limit=basket_limit
    )
    assert (
        collect_rows(result.best_partners(3), "itemid", "rank", "partner", "shared")
        == expected
    )
    assert find_connected_components(
        collect_rows(result.links())
    ) == find_connected_components((item, other) for item, _, other in partners)


def test_large_baskets_are_not_expanded_into_all_pairs(spark):
    catalogue = [f"{n:05d}" for n in range(20_000)]
    result = overlaps(
        make_basket_items_df(spark, {"wholesaler": catalogue, "rival": catalogue}),
        min_shared=2,
    )
    assert result.blocks.count() == 1
    assert result.links().count() == len(catalogue) - 1
    assert collect_rows(result.best_partners(1).groupBy("partner").count()) == [
        ("00000", 19_999),
        ("00001", 1),
    ]


@pytest.mark.parametrize(
    "threshold, min_audience",
    [(Fraction(2, 5), 5), (Fraction(1, 3), 1), (Fraction(1), 1)],
)
def test_similar_pairs_match_brute_force_jaccard(spark, threshold, min_audience):
    rng, audiences = random.Random(7), {}
    for group in range(12):
        visitors = [f"v{n}" for n in rng.sample(range(150), rng.choice([2, 5, 12, 60]))]
        for variant in range(6):
            audiences[f"{group}-{variant}"] = {
                "crawler",
                *(visitor for visitor in visitors if rng.random() < 0.6),
            }
    eligible_items = sorted(
        item for item, audience in audiences.items() if len(audience) >= min_audience
    )
    jaccard = {
        (a, b): Fraction(
            len(audiences[a] & audiences[b]), len(audiences[a] | audiences[b])
        )
        for a, b in combinations(eligible_items, 2)
    }
    expected = [
        (*pair, float(similarity))
        for pair, similarity in jaccard.items()
        if similarity >= threshold
    ]

    basket_items_df = make_basket_items_df(spark, audiences).toDF("itemid", "visitorid")
    assert expected
    assert (
        collect_rows(
            find_similar_pairs(basket_items_df, float(threshold), min_audience)
        )
        == expected
    )
