"""Tests that every plan with a SQL definition returns the same result as that reference query."""

from importlib.resources import files

import pytest

from footfall.plans.catalogue import PLANS
from footfall.plans.sql import load_sql
from tests.compare import assert_matches

SQL_DEFINITION_NAMES = sorted(
    path.stem for path in files("footfall.plans.sql").iterdir() if path.suffix == ".sql"
)

# Columns that hold a random ID, the run timestamp or JSON whose formatting may vary. Other tests cover them.
NONDETERMINISTIC_COLUMNS = {
    "archive_replay": ["payload"],
    "conversion_rate": ["batch_timestamp"],
    "publish_event_files": ["payload", "timestamp"],
    "speed_event_counts": ["id", "time_stamp"],
}


def assert_plan_matches(spark, plan_name: str, data_dir: str) -> None:
    result_df = PLANS[plan_name](spark, data_dir).drop(
        *NONDETERMINISTIC_COLUMNS.get(plan_name, [])
    )
    assert_matches(result_df, data_dir, load_sql(plan_name))


@pytest.mark.parametrize("name", SQL_DEFINITION_NAMES)
def test_plan_matches_sql_on_sample_data(spark, small_shop, name):
    assert_plan_matches(spark, name, small_shop)


@pytest.mark.parametrize("name", SQL_DEFINITION_NAMES)
@pytest.mark.usefixtures("many_hot_keys")
def test_plan_matches_sql_on_edge_cases(spark, odd_shop, name):
    assert_plan_matches(spark, name, odd_shop)


@pytest.mark.parametrize("name", SQL_DEFINITION_NAMES)
def test_plan_matches_sql_on_empty_tables(spark, empty_shop, name):
    assert_plan_matches(spark, name, empty_shop)


@pytest.mark.parametrize("name", sorted(set(PLANS) - set(SQL_DEFINITION_NAMES)))
def test_plan_without_sql_definition_handles_empty_tables(spark, empty_shop, name):
    fixed_row_counts = {
        "traffic_forecast": 504,
        "live_topic_run": 3,
        "external_store_publish": 8,
    }
    assert len(PLANS[name](spark, empty_shop).collect()) == fixed_row_counts.get(
        name, 0
    )
