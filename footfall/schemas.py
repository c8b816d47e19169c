"""Schemas and event names shared by all jobs."""

from pyspark.sql import DataFrame, SparkSession

VIEW = "view"
CART = "addtocart"
PURCHASE = "transaction"
FUNNEL_EVENTS = (VIEW, CART, PURCHASE)

ARCHIVE_SCHEMA = "itemid string, visitorid string, event string, transactionid double, timestamp timestamp"
DATED_ARCHIVE_SCHEMA = f"{ARCHIVE_SCHEMA}, event_date date"
ARCHIVE_COLUMNS = ("itemid", "visitorid", "event", "transactionid", "timestamp")

MESSAGE_SCHEMA = "msg_offset bigint, arrived_at timestamp, payload string"
EXPORT_SCHEMA = "file_name string, content string"

# The tracker stores `ts` without a time zone. Declaring it as `timestamp` makes the Parquet reader treat it as UTC.
TRACKER_SCHEMA = (
    "event_id bigint, ts timestamp, user_id bigint, event_type string, props string"
)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` tells the optimizer it is empty, so reading it launches no tasks."""
    return spark.createDataFrame([], schema).limit(0)
