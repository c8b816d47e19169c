"""Tests for frequent itemsets, association rules and sequences, using baskets small enough to check by hand."""

import pytest

from footfall.operators.patterns import (
    find_closed_itemsets,
    mine_frequent_sequences,
    support_to_min_count,
    match_rules,
    mine_patterns,
)
from tests.builders import at, make_basket_items_df, collect_rows, make_df

BASKETS = {"1": "ab", "2": "abc", "3": "a", None: "bc"}


@pytest.fixture(scope="module")
def patterns(spark):
    return mine_patterns(
        make_basket_items_df(spark, BASKETS), min_support=0.5, min_confidence=0.7
    )


def test_itemsets_and_rules(patterns):
    assert collect_rows(patterns.itemsets) == [
        (["a"], 3),
        (["a", "b"], 2),
        (["b"], 3),
        (["b", "c"], 2),
        (["c"], 2),
    ]
    assert collect_rows(patterns.rules) == [
        (["c"], "b", 0.5, 1.0, pytest.approx(4 / 3))
    ]


def test_closed_and_maximal_itemsets(patterns):
    closed_itemsets = collect_rows(
        find_closed_itemsets(patterns.itemsets), "items", "maximal"
    )
    assert closed_itemsets == [
        (["a"], False),
        (["a", "b"], True),
        (["b"], False),
        (["b", "c"], True),
    ]


def test_rules_match_baskets_containing_antecedent(spark, patterns):
    matches_df = match_rules(
        make_basket_items_df(spark, {"lacks": "cz", "has": "bc", "other": "ab"}),
        patterns.rules,
    )
    assert collect_rows(matches_df, "visitorid", "has_consequent") == [
        ("has", True),
        ("lacks", False),
    ]


def test_empty_baskets_count_in_support_denominator(spark):
    basket_items_df = make_basket_items_df(spark, BASKETS | {"4": [None]})
    assert collect_rows(mine_patterns(basket_items_df, 0.5, 0.7).itemsets) == [
        (["a"], 3),
        (["b"], 3),
    ]


def test_min_count_rounds_up_without_floating_point_error(spark):
    assert (
        support_to_min_count(0.07, 100),
        support_to_min_count(0.005, 201),
        support_to_min_count(0.5, 0),
    ) == (7, 2, 1)
    basket_items_df = make_basket_items_df(
        spark, {str(n): ["a" if n < 7 else f"own{n}"] for n in range(100)}
    )
    assert collect_rows(mine_patterns(basket_items_df, 0.07, 1.0).itemsets) == [
        (["a"], 7)
    ]


def test_items_with_same_timestamp_do_not_form_sequence(spark):
    times = {"a": 0, "b": 0, "c": 1}
    rows = [
        (visitor, item, at(seconds))
        for visitor in "12"
        for item, seconds in times.items()
    ]
    events_df = make_df(
        spark, rows, "visitorid string, itemid string, timestamp timestamp"
    )
    assert collect_rows(
        mine_frequent_sequences(events_df, min_count=2, max_length=3)
    ) == [(["a", "c"], 2), (["b", "c"], 2)]
