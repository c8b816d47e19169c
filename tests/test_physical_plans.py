"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from footfall.analytics import baskets, items, traffic, visits
from footfall.functions.funnel import all_not_null
from footfall.plans.serving import serve_recent_rates
from footfall.sources import tables
from footfall.sources.exports import build_export_inventory
from footfall.sources.topic import decode
from tests.builders import make_events_df, get_physical_plan


def count_plan_operators(operator: str, df) -> int:
    return len(
        re.findall(rf"^\(\d+\) {operator}\b", get_physical_plan(df), re.MULTILINE)
    )


@pytest.fixture
def events(spark, small_shop):
    return tables.raw_events(spark, small_shop)


@pytest.mark.parametrize(
    "analysis",
    [items.abandonment, items.most_abandoned, traffic.conversion, visits.sessions],
)
def test_plan_has_one_scan_and_one_shuffle(events, analysis):
    result_df = analysis(events)
    assert (
        count_plan_operators("Scan", result_df),
        count_plan_operators("Exchange", result_df),
    ) == (1, 1)


@pytest.mark.usefixtures("many_hot_keys")
@pytest.mark.parametrize("analysis", [visits.sessions])
def test_hot_keys_do_not_add_archive_scans_to_plan(events, analysis):
    result_df = analysis(events)
    assert (
        count_plan_operators("Scan", result_df) == 3
        and get_physical_plan(result_df).count("raw_events.parquet") == 1
    )


def test_session_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    def get_max_events_per_partition(n_events: int) -> int:
        sessions_df = visits.sessions(
            make_events_df(
                spark, [(n, f"v{n // 2}", "view", "i") for n in range(n_events)]
            )
        )
        return max(
            count
            for _, count in sessions_df.groupBy(F.spark_partition_id())
            .sum("n_events")
            .collect()
        )

    monkeypatch.setattr(visits, "EVENTS_PER_TASK", 400, raising=False)
    for tasks_per_core in (1, 4):
        assert (
            get_max_events_per_partition(
                400 * tasks_per_core * spark.sparkContext.defaultParallelism
            )
            <= 600
        )


def test_top_items_applies_group_limit_before_and_after_shuffle(events):
    top_items_df = items.top_items(items.item_counts(events))
    assert count_plan_operators("WindowGroupLimit", top_items_df) == 2
    assert "ReadSchema: struct<itemid:string,event:string>" in get_physical_plan(
        top_items_df
    )


def test_filters_are_pushed_down_to_scan(spark, small_shop, events):
    assert "EqualTo(event,transaction)" in get_physical_plan(
        baskets.visitor_baskets(events)
    )
    assert "GreaterThanOrEqual(window_start," in get_physical_plan(
        serve_recent_rates(spark, small_shop)
    )


def test_json_is_parsed_once(spark, small_shop):
    decoded_df = decode(tables.event_messages(spark, small_shop)).filter(
        all_not_null("visitorid", "event_ts")
    )
    for result_df in (
        decoded_df,
        build_export_inventory(tables.event_files(spark, small_shop)),
    ):
        assert get_physical_plan(result_df).count("from_json") == 1
        assert count_plan_operators("Exchange", result_df) == 0
