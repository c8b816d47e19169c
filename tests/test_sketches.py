"""Check that each approximate result is within its stated error bound of the exact result."""

import pandas as pd

from footfall.plans import estimates, live
from footfall.plans.sql import load_sql
from tests.compare import run_duckdb_query

MESSAGES_SUBQUERY = f"({load_sql('parts/messages')})"


def join_with_exact_results(
    approx_df, data_dir: str, sql: str, join_keys: list[str]
) -> pd.DataFrame:
    """Join approximate and exact results, adding `_exact` to exact columns whose names overlap."""
    exact_pdf = run_duckdb_query(data_dir, sql).to_pandas()
    joined_pdf = (
        approx_df.toArrow()
        .to_pandas()
        .merge(exact_pdf, "outer", join_keys, suffixes=("", "_exact"), validate="1:1")
    )
    assert len(joined_pdf) and joined_pdf.notna().all(axis=None)
    return joined_pdf


def assert_close_to_exact(joined_pdf: pd.DataFrame, column: str) -> None:
    exact = joined_pdf[f"{column}_exact"]
    assert ((joined_pdf[column] - exact).abs() <= (0.05 * exact).clip(lower=2)).all()
    assert (joined_pdf[column] >= 1).all()


def test_item_reach(spark, any_shop):
    sql = """
        SELECT event, itemid, count(*) AS total_count, count(DISTINCT visitorid) AS visitors FROM raw_events
        WHERE event IN ('view', 'addtocart', 'transaction') AND itemid IS NOT NULL AND visitorid IS NOT NULL
        GROUP BY ALL
    """
    joined_pdf = join_with_exact_results(
        estimates.approx_item_reach(spark, any_shop), any_shop, sql, ["event", "itemid"]
    )
    assert joined_pdf["total_count"].equals(joined_pdf["total_count_exact"])
    assert_close_to_exact(joined_pdf, "visitors")


def test_rolling_visitors(spark, any_shop):
    sql = """
        WITH seen AS (SELECT DISTINCT "timestamp"::DATE AS seen_on, visitorid FROM raw_events WHERE visitorid NOTNULL)
        SELECT day, count(DISTINCT visitorid) FILTER (day = seen_on) AS visitors_1d,
            count(DISTINCT visitorid) FILTER (day - seen_on < 7) AS visitors_7d,
            count(DISTINCT visitorid) AS visitors_28d
        FROM (SELECT DISTINCT seen_on AS day FROM seen) JOIN seen ON day - seen_on BETWEEN 0 AND 27
        GROUP BY day
    """
    joined_pdf = join_with_exact_results(
        estimates.approx_rolling_visitors(spark, any_shop), any_shop, sql, ["day"]
    )
    for window_days in (1, 7, 28):
        assert_close_to_exact(joined_pdf, f"visitors_{window_days}d")


def test_active_visitors(spark, any_shop):
    sql = f"""
        SELECT date_trunc('minute', event_ts) AS window_start, count(*) AS n_messages,
            count(DISTINCT visitorid) AS visitors
        FROM {MESSAGES_SUBQUERY} WHERE visitorid IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
    """
    joined_pdf = join_with_exact_results(
        live.stream_active_visitors(spark, any_shop), any_shop, sql, ["window_start"]
    )
    assert joined_pdf["n_messages"].equals(joined_pdf["n_messages_exact"])
    assert_close_to_exact(joined_pdf, "visitors")


def test_arrival_delays(spark, any_shop):
    sql = f"""
        SELECT date_trunc('hour', arrived_at) AS arrival_hour, list(epoch_us(arrived_at) // 1000 - millis) AS delays
        FROM {MESSAGES_SUBQUERY} WHERE millis IS NOT NULL GROUP BY ALL
    """
    joined_pdf = join_with_exact_results(
        estimates.approx_arrival_delay(spark, any_shop), any_shop, sql, ["arrival_hour"]
    )
    for row in joined_pdf.to_dict("records"):
        delays, n_delays = sorted(row["delays"]), len(row["delays"])
        assert (row["n_messages"], row["max_ms"]) == (n_delays, delays[-1])
        for percentile in (50, 95, 99):
            ranks = [
                rank
                for rank, delay in enumerate(delays, 1)
                if delay == row[f"p{percentile}_ms"]
            ]
            assert (
                min(abs(rank - n_delays * percentile / 100) for rank in ranks)
                <= 1 + 0.002 * n_delays
            )


def test_heavy_hitters(spark, any_shop):
    sql = "SELECT itemid FROM raw_events WHERE event = 'view' AND itemid IS NOT NULL"
    exact = run_duckdb_query(any_shop, sql).to_pandas()["itemid"].value_counts()
    approx = (
        estimates.approx_heavy_items(spark, any_shop)
        .toPandas()
        .set_index("itemid")["views"]
    )
    tolerance = 0.001 * exact.sum()
    assert (
        set(exact[exact >= 2 * tolerance].index)
        <= set(approx.index)
        <= set(exact[exact >= tolerance].index)
    )
    assert (approx - exact[approx.index]).abs().max() <= tolerance
