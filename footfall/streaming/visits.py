"""Streaming sessionization using Spark's session windows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.analytics.visits import SESSION_GAP
from footfall.functions.funnel import is_event, all_not_null
from footfall.functions.times import to_interval_string
from footfall.schemas import CART, PURCHASE
from footfall.sources.folders import Folder
from footfall.sources.stores import ParquetViews
from footfall.sources.views import View
from footfall.streaming.events import parse_watermarked_events
from footfall.streaming.ingest import STORAGE_TRIGGER
from footfall.streaming.runner import StreamRunner, await_queries

STREAM_NAME = "sessions"
SESSION_SCHEMA = (
    "visitorid string, session_start timestamp, session_end timestamp, outcome string"
)
OPEN_SESSIONS = View(
    "open_sessions", SESSION_SCHEMA, key=("visitorid", "session_start")
)
CARTED_BIT, BOUGHT_BIT = 1, 2


def start_sessions(
    messages: DataFrame, path: str, streams: StreamRunner, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Append each session to the table at `path` once the watermark closes it.

    Each task pre-aggregates its events into sessions before the shuffle, so even a hot key such as
    a crawler sends only a few rows to its state partition.
    """
    step_bit = (
        F.when(is_event(PURCHASE), BOUGHT_BIT)
        .when(is_event(CART), CARTED_BIT)
        .otherwise(0)
    )
    event_micros = F.unix_micros("timestamp")
    sessions = (
        parse_watermarked_events(messages, streams)
        .filter(all_not_null("visitorid"))
        .groupBy("visitorid", F.session_window("timestamp", to_interval_string(gap)))
        .agg(
            F.min(event_micros).alias("first"),
            F.max(event_micros).alias("last"),
            F.bit_or(step_bit).alias("steps"),
        )
    )
    return streams.to_folder(
        _to_session_schema(sessions), STREAM_NAME, STORAGE_TRIGGER, path
    )


def store_sessions(
    messages: DataFrame, path: str, streams: StreamRunner, gap: timedelta = SESSION_GAP
) -> None:
    """Run `start_sessions` until it drains or is stopped, then write a snapshot of the open sessions.

    Open sessions also remain in the state store, so a later run can extend them.
    """
    spark = messages.sparkSession
    await_queries(start_sessions(messages, path, streams, gap))
    checkpoint = Folder(spark, streams.checkpoint(STREAM_NAME))
    if (checkpoint / "commits").has("[0-9]*"):
        state = spark.read.format("statestore").load(checkpoint.path).select("value.*")
        ParquetViews(spark, path).replace(OPEN_SESSIONS, _to_session_schema(state))


def read_all_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read the closed and open sessions at `path`, dropping open-session snapshots that have since been closed."""
    closed = spark.read.schema(SESSION_SCHEMA).parquet(path)
    if not (Folder(spark, path) / OPEN_SESSIONS.name).exists():
        return closed
    latest_closed = closed.groupBy("visitorid").agg(
        F.max("session_end").alias("closed_until")
    )
    open_snapshot = (
        ParquetViews(spark, path)
        .read(OPEN_SESSIONS)
        .join(latest_closed, "visitorid", "left")
    )
    still_open = open_snapshot.filter(
        F.isnull("closed_until") | (F.col("closed_until") < F.col("session_start"))
    )
    return closed.union(still_open.drop("closed_until"))


def _to_session_schema(sessions: DataFrame) -> DataFrame:
    """Project query output or state store rows to `SESSION_SCHEMA`. In both, the last three columns are the aggregates."""
    *_, start_micros, end_micros, step_mask = (
        sessions[index] for index in range(len(sessions.columns))
    )
    return sessions.select(
        "visitorid",
        F.timestamp_micros(start_micros).alias("session_start"),
        F.timestamp_micros(end_micros).alias("session_end"),
        F.when(step_mask >= BOUGHT_BIT, "bought")
        .when(step_mask == CARTED_BIT, "carted")
        .otherwise("browsed")
        .alias("outcome"),
    )
