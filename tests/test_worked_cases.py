"""Small synthetic test cases with hand-calculated expected results."""

import pytest

from footfall.analytics import audits, baskets, dashboard, items, visits
from footfall.analytics.attribution import attribution
from footfall.jobs.repair import repair_rates
from footfall.sources.views import EVENT_RATE
from footfall.streaming import speed
from footfall.streaming.runner import await_queries
from tests.builders import at, make_events_df, payload, collect_rows, make_df

HOUR, DAY = 3600, 86400


def test_trending_requires_increase_over_historical_baseline(spark):
    daily_visitors = {
        "steady": [20, 20, 20],
        "falling": [30, 15, 14],
        "rising": [2, 4, 11],
    }
    views = [
        (day * DAY, str(visitor), "view", item)
        for item, counts in daily_visitors.items()
        for day, count in enumerate(counts)
        for visitor in range(count)
    ]
    assert collect_rows(items.trending(make_events_df(spark, views))) == [
        (at(DAY).date(), 1, "rising", 4, 2.0, 2 / 3**0.5),
        (at(2 * DAY).date(), 1, "rising", 11, 3.0, 4.0),
    ]


def test_sessions_are_attributed_to_landing_item(spark):
    events = [
        (0, "v", "view", "a"),
        (1800, "v", "transaction", "b"),
        (3601, "v", "view", "a"),
    ]
    assert collect_rows(visits.landing_item_stats(make_events_df(spark, events))) == [
        ("a", 2, 1, 0, 1, 50.0)
    ]


def test_only_gaps_longer_than_one_minute_are_reported(spark):
    windows = [(at(start), at(start + 10)) for start in (0, 70, 150)]
    rates_df = make_df(spark, windows, "window_start timestamp, window_end timestamp")
    assert collect_rows(dashboard.silences(rates_df)) == [(at(80), at(150), 70.0)]


def test_live_windows_count_misspelled_event_type_separately(inbox, store, streams):
    inbox.deliver(payload(1), payload(1), payload(9), payload(10, event="veiw"))
    await_queries(speed.start_window_counts(inbox.stream(), store, streams))
    assert collect_rows(store.read(speed.LIVE_WINDOW_COUNTS)) == [
        ("veiw", at(10), at(20), 1),
        ("view", at(0), at(10), 2),
    ]


def test_field_profile_counts_each_json_type_separately(spark, inbox):
    inbox.deliver('{"itemid": 1}', '{"itemid": 1.5}', '{"itemid": "1"}')
    profile_df = audits.field_census(inbox.topic.read(spark))
    assert collect_rows(profile_df, "field", "kind", "n_messages") == [
        ("itemid", "number", 2),
        ("itemid", "string", 1),
    ]


def test_ids_with_commas_produce_distinct_itemset_keys(spark):
    itemsets_df = make_df(
        spark,
        [(["a", "b"], 3), (["a,b"], 2), (["a\\", "b"], 1)],
        "items array<string>, freq int",
    )
    keyed_df = baskets.keyed_itemsets(itemsets_df)
    assert collect_rows(keyed_df, "freq", "items") == [
        (1, r"a\\,b"),
        (2, r"a\,b"),
        (3, "a,b"),
    ]
    assert collect_rows(dashboard.itemset_panel(keyed_df), "position", "items") == [
        (1, "a,b"),
        (2, "a,b"),
        (3, r"a\,b"),
    ]


def test_purchases_are_attributed_to_views_in_seven_day_lookback(spark):
    views = [
        (-7 * DAY - 1, "v", "view", "too old"),
        (-7 * DAY, "v", "view", "a"),
        (-5, "v", "view", "a"),
    ]
    views += [
        (0, "v", "view", "b"),
        (0, "v", "view", "b"),
        (0, "v", "view", "c"),
        (1, "v", "view", "too late"),
    ]
    purchases = [
        (0, "v", "transaction", "x"),
        (0, "v", "transaction", "y"),
        (0, "direct", "transaction", "x"),
    ]
    credits = collect_rows(attribution(make_events_df(spark, views + purchases)))
    assert credits == [
        (None, 1, 1, 1.0),
        ("a", 2, 0, 1.0),
        ("b", 0, 0, 0.5),
        ("c", 0, 2, 0.5),
    ]


def test_repair_rates_is_idempotent(spark, store):
    live_rates = [
        (at(start), at(start + 10), views, 0, 0)
        for start, views in {0: 1, 10: 5, 20: None, 40: 7}.items()
    ]
    store.replace(EVENT_RATE, make_df(spark, live_rates, EVENT_RATE.schema))
    events_df = make_events_df(
        spark, [(seconds, "v", "view", "i") for seconds in (9.999, 10, 20, 30)]
    )
    first_run, second_run = (
        collect_rows(repair_rates(events_df, store), "window_start", "n_view", "status")
        for _ in range(2)
    )
    assert [row[2] for row in first_run] == [
        "confirmed",
        "corrected",
        "corrected",
        "inserted",
        "untouched",
    ]
    assert [row[1:] for row in second_run] == [
        *[(1, "confirmed")] * 4,
        (7, "untouched"),
    ]
