import os
from pathlib import Path

import pytest

from footfall.operators.skew import HOT_ROWS_SETTING
from footfall.session import build_session, session_settings
from footfall.sources.archive import Archive
from footfall.sources.stores import ParquetViews
from footfall.streaming.runner import StreamRunner
from tests.builders import FakeTopic
from tests.odd_shop import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in UTC+5:45 to expose any day or hour that is not computed in UTC."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("footfall tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd_shop"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty_shop"))


@pytest.fixture(params=["shop", "odd_shop"])
def any_shop(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_hot_keys(spark):
    """Lower the hot-key threshold so that small tables exercise both the skewed and non-skewed code paths."""
    with session_settings(spark, {HOT_ROWS_SETTING: "5"}):
        yield


@pytest.fixture
def inbox(spark, tmp_path) -> FakeTopic:
    return FakeTopic(spark, tmp_path / "topic")


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    return Archive(spark, str(tmp_path / "archive"))


@pytest.fixture
def store(spark, tmp_path) -> ParquetViews:
    return ParquetViews(spark, str(tmp_path / "views"))


@pytest.fixture
def streams(tmp_path) -> StreamRunner:
    return StreamRunner(str(tmp_path / "checkpoints"), drain=True, state_partitions=2)
