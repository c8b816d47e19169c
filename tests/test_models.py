"""Tests for model accuracy on held-out events and for leakage of future data."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from footfall.models.cart_purchase import build_cart_examples
from footfall.models.forecast import forecast_week
from footfall.plans import learning
from footfall.plans.sql import load_sql
from footfall.schemas import FUNNEL_EVENTS
from footfall.sources.tables import raw_events
from tests.builders import at, make_events_df, collect_rows
from tests.compare import assert_matches, run_duckdb_query

ACTIONS_SUBQUERY = f"({load_sql('parts/actions')})"


def query_duckdb(data_dir: str, sql: str) -> pd.DataFrame:
    return run_duckdb_query(data_dir, sql).to_pandas()


@pytest.mark.usefixtures("many_hot_keys")
def test_cart_features_exclude_simultaneous_and_future_events(spark):
    past_events = [
        (-700 * n, "v", "addtocart" if n % 3 else "transaction", "i")
        for n in range(1, 9)
    ]
    cart_event = (0, "v", "addtocart", "i")
    excluded_events = [
        (second, visitor, "transaction", item)
        for second in (0, 5)
        for visitor in "vw"
        for item in "ij"
    ]

    def compute_features(rows):
        return collect_rows(
            build_cart_examples(make_events_df(spark, rows)).where(
                F.col("carted_at") == at(0)
            ),
            "features",
        )

    history_features = [np.log1p(6), np.log1p(2), 3 / 8]
    assert (
        compute_features([*past_events, cart_event, *excluded_events])
        == compute_features([*past_events, cart_event])
        == [(pytest.approx(history_features * 2),)]
    )


def compute_min_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest within-cluster sum of squares over random restarts of k-means (Lloyd's algorithm)."""
    rng, inertias = np.random.default_rng(0), []
    points, weights = np.unique(points, axis=0, return_counts=True)
    for _ in range(30):
        centroids = rng.choice(points, k, replace=False, p=weights / weights.sum())
        for _ in range(30):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    np.average(points, axis=0, weights=weights * (labels == label))
                    for label in set(labels)
                ]
            )
        inertias.append(squared_distances.min(axis=1) @ weights)
    return min(inertias)


def test_segments_have_low_inertia_and_assign_visitors_to_nearest_centroid(
    spark, any_shop
):
    segments_df = learning.visitor_segments(spark, any_shop)
    counts_sql = f'SELECT visitorid, n_view, addtocart, "transaction" FROM ({load_sql("visitor_profiles")})'
    assert_matches(segments_df.drop("segment"), any_shop, counts_sql)

    visitors_pdf = segments_df.toPandas()
    points = np.log1p(visitors_pdf[["n_view", "addtocart", "transaction"]])
    centroids = points.groupby(visitors_pdf["segment"]).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == visitors_pdf["segment"]).mean() >= 0.98
    inertia = squared_distances[visitors_pdf.index, visitors_pdf["segment"]].sum()
    assert inertia <= 1.1 * compute_min_inertia(points.to_numpy(), k=5)
    if len(points) >= 500:
        assert inertia <= 0.3 * points.var(ddof=0).sum() * len(points)


def test_forecast_outperforms_seasonal_naive_baseline(spark, any_shop):
    sql = "SELECT event, date_trunc('hour', \"timestamp\") AS hour, count(*) AS count FROM raw_events GROUP BY ALL"
    counts = Counter(
        {
            (event, hour): count
            for event, hour, count in query_duckdb(any_shop, sql).itertuples(
                index=False
            )
        }
    )
    rows = collect_rows(learning.traffic_forecast(spark, any_shop))
    assert len({row[:2] for row in rows}) == len(rows) == 3 * 168
    assert all(
        actual == counts[event, hour] and forecast >= 0
        for event, hour, actual, forecast in rows
    )
    for event_type in FUNNEL_EVENTS:
        hours, actual, forecast = zip(
            *(row[1:] for row in rows if row[0] == event_type)
        )
        baseline = [counts[event_type, hour - pd.Timedelta(weeks=1)] for hour in hours]
        if sum(actual) >= 2000:
            assert (np.subtract(actual, forecast) ** 2).sum() <= 0.9 * (
                np.subtract(actual, baseline) ** 2
            ).sum()


def test_forecast_extrapolates_linear_trend(spark):
    seconds_per_week = 7 * 86400
    view_events = [
        (3600 - weeks_ago * seconds_per_week, "v", "view", "i")
        for weeks_ago in range(1, 6)
        for _ in range(100 - 10 * weeks_ago)
    ]
    cart_events = [(-seconds_per_week, "v", "addtocart", "i")] * 7 + [
        (-2880 * seconds_per_week, "v", "addtocart", "i")
    ]
    forecast_df = (
        forecast_week(make_events_df(spark, view_events + cart_events), at(0))
        .where("forecast > 1e-9")
        .drop("actual")
    )
    assert collect_rows(forecast_df) == [
        ("addtocart", at(0), pytest.approx(7)),
        ("view", at(3600), pytest.approx(100, abs=1)),
    ]
