"""Builders for small synthetic test inputs. Times are given in seconds after `START`."""

import json
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.schemas import ARCHIVE_SCHEMA
from footfall.sources.topic import FolderTopic

START = datetime(2025, 4, 28, tzinfo=UTC)
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
MESSAGE_ARROW_SCHEMA = pa.schema(
    {"msg_offset": pa.int64(), "arrived_at": TIMESTAMP_TYPE, "payload": pa.string()}
)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def to_epoch_millis(time: datetime) -> int:
    return round(time.timestamp() * 1000)


def payload(
    seconds: float | None, visitor="v", event="view", item="i", **fields
) -> str:
    epoch_millis = None if seconds is None else to_epoch_millis(at(seconds))
    return json.dumps(
        {
            "timestamp": epoch_millis,
            "visitorid": visitor,
            "event": event,
            "itemid": item,
            **fields,
        }
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame through Arrow, so scanning it needs no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def make_events_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the archive schema from (seconds, visitor, event, item) tuples."""
    events = [
        (item, visitor, event, None, None if seconds is None else at(seconds))
        for seconds, visitor, event, item in rows
    ]
    return make_df(spark, events, ARCHIVE_SCHEMA)


def make_basket_items_df(spark: SparkSession, baskets: dict) -> DataFrame:
    """Create a (`visitorid`, `itemid`) DataFrame from a mapping of visitors to items."""
    rows = [(visitor, item) for visitor, items in baskets.items() for item in items]
    return make_df(spark, rows, "visitorid string, itemid string")


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows sorted with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples ordered by `sort_rows`, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> list[int]:
    """Execute `df` and return each shuffle's row count to three significant digits, last shuffle first."""
    df.collect()
    counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", get_physical_plan(df)
    )
    return [round(float(count)) for count in counts]


def write_rows(path: Path, schema: pa.Schema, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


class FakeTopic:
    """A file-backed topic that tests publish messages to, one file per batch."""

    def __init__(self, spark: SparkSession, folder: Path):
        folder.mkdir()
        self.spark = spark
        self.folder = folder
        self.topic = FolderTopic(str(folder))
        self.n_delivered = 0

    def deliver(self, *payloads: str | None) -> None:
        """Write the messages to one file in reverse order, so consumers must rely on offsets rather than row order."""
        rows = [
            (offset, START, text)
            for offset, text in enumerate(payloads, self.n_delivered)
        ]
        # Write then rename, so a running stream never reads a partial file.
        write_rows(self.folder / "_incoming", MESSAGE_ARROW_SCHEMA, reversed(rows))
        (self.folder / "_incoming").rename(self.folder / f"{self.n_delivered}.parquet")
        self.n_delivered += len(payloads)

    def stream(self) -> DataFrame:
        return self.topic.stream(self.spark, "tests")
