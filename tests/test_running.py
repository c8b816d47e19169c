"""Check skew-resistant window functions and rankings against plain Python reference implementations."""

import random

import pytest
from pyspark.sql import functions as F

from footfall.operators.ranking import top_k_with_position, rank_all, top_per_group
from footfall.operators.running import (
    with_running_aggregates,
    with_rolling_aggregates,
    with_previous,
)
from footfall.operators.skew import HOT_ROWS_SETTING
from footfall.session import session_settings
from tests.builders import at, sort_rows, collect_rows, make_df

SCHEMA = "key string, time timestamp, value bigint"


@pytest.fixture(scope="module")
def readings() -> list[tuple]:
    """Generate rows skewed towards one key, with duplicate timestamps and timestamps on block boundaries."""
    rng = random.Random(3)
    keys = rng.choices(["hot", None, "", "rare"], [20, 4, 4, 1], k=150)
    return [
        (
            key,
            at(300 * rng.randint(-6, 12) + rng.choice([0, -0.001])),
            rng.randint(0, 3),
        )
        for key in keys
    ]


@pytest.fixture(params=["0", "50", "1000"], ids=["all hot", "one hot", "none hot"])
def any_split(spark, request):
    with session_settings(spark, {HOT_ROWS_SETTING: request.param}):
        yield


@pytest.mark.usefixtures("any_split")
@pytest.mark.parametrize(
    "inclusive, backwards", [(False, False), (True, False), (False, True), (True, True)]
)
def test_running_sums(spark, readings, inclusive, backwards):
    def get_expected_sum(key, time):
        window_values = [
            value
            for other_key, other_time, value in readings
            if other_key == key
            and (inclusive if other_time == time else (other_time > time) == backwards)
        ]
        return sum(window_values) if window_values else None

    df = make_df(spark, [*readings, ("hot", None, 100)], SCHEMA)
    aggregates = {"total": (F.sum, F.col("value"))}
    result_df = with_running_aggregates(
        df, ["key"], "time", aggregates, inclusive=inclusive, backwards=backwards
    )
    assert collect_rows(result_df) == sort_rows(
        (key, time, value, get_expected_sum(key, time)) for key, time, value in readings
    )


@pytest.mark.usefixtures("any_split")
def test_previous_rows(spark, readings):
    def get_expected_previous(row):
        earlier = (
            other[1:]
            for other in readings
            if other[0] == row[0] and other[1:] < row[1:]
        )
        return max(earlier, default=(None, None))

    result_df = with_previous(
        make_df(spark, readings, SCHEMA), ["key"], ["time", "value"]
    )
    expected = sort_rows((*row, *get_expected_previous(row)) for row in set(readings))
    assert (
        collect_rows(
            result_df, "key", "time", "value", "previous.time", "previous.value"
        )
        == expected
    )


def test_previous_is_null_only_for_first_row(spark):
    result_df = with_previous(
        make_df(spark, [("a", at(0), None), ("a", at(1), 5)], SCHEMA),
        ["key"],
        ["time", "value"],
    )
    assert collect_rows(result_df, "time", "previous") == [
        (at(0), None),
        (at(1), {"time": at(0), "value": None}),
    ]


def test_rolling_sums_span_blocks_and_gaps(spark):
    steps = random.Random(4).sample(range(-120, 120), 150)
    steps_df = make_df(spark, [(step,) for step in steps], "step bigint")
    result_df = with_rolling_aggregates(
        steps_df, [], F.col("step"), 2, {"total": (F.sum, F.col("step"))}
    )
    assert collect_rows(result_df) == sorted(
        (step, sum(s for s in steps if 0 <= step - s <= 2)) for step in steps
    )


def test_ranks_are_consecutive_across_partitions(spark, readings):
    rows = sort_rows(set(readings))
    expected = [
        (*row, sum(other[0] == row[0] for other in rows[: n + 1]))
        for n, row in enumerate(rows)
    ]
    df = make_df(spark, set(readings), SCHEMA)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_rows(rank_all(df, ["key"], ["time", "value"])) == expected
    assert collect_rows(top_per_group(df, ["key"], ["time", "value"], 2)) == [
        row for row in expected if row[3] <= 2
    ]


def test_top_k_returns_first_rows_with_positions(spark):
    assert collect_rows(top_k_with_position(spark.range(9), [F.desc("id")], 2)) == [
        (1, 8),
        (2, 7),
    ]
