"""Conversion of a general-purpose tracker's event log to the archive schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.payloads import parse_json_strict, translate
from footfall.schemas import CART, PURCHASE, VIEW

# Maps the tracker's funnel event types to their names in the archive.
TRACKER_EVENT_MAPPING = {"view": VIEW, "click": CART, "purchase": PURCHASE}


def parse_tracker_events(tracker_df: DataFrame) -> DataFrame:
    """Extract funnel events from a log in `TRACKER_SCHEMA`. The item ID is field `k` of the JSON in `props`."""
    event = translate(F.col("event_type"), TRACKER_EVENT_MAPPING)
    return tracker_df.filter(F.col("event_type").isin(*TRACKER_EVENT_MAPPING)).select(
        parse_json_strict("props", "struct<k:string>")["k"].alias("itemid"),
        F.col("user_id").cast("string").alias("visitorid"),
        event.alias("event"),
        F.when(event == PURCHASE, F.col("event_id").cast("double")).alias(
            "transactionid"
        ),
        F.timestamp_millis(F.unix_millis("ts")).alias("timestamp"),
    )
