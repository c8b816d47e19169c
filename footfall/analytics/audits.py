"""Data quality and data loss audits for the topic and the archive."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.funnel import is_funnel_event, is_event, all_not_null
from footfall.functions.payloads import MILLIS_PATTERN, parse_json_strict, translate
from footfall.functions.times import DAY, HOUR, floor_time, utc_day
from footfall.operators.running import with_running_aggregates
from footfall.schemas import ARCHIVE_COLUMNS, PURCHASE
from footfall.sources.topic import decode
from footfall.workspace import materialize

# Maps Spark variant types to JSON type names; all other variant types are numbers.
JSON_KINDS = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def field_census(messages: DataFrame) -> DataFrame:
    """Profile payloads by top-level `field` and JSON type (`kind`), with counts and first and last arrival times.

    This exposes schema drift that the declared schema would ignore, such as misspelt, new or retyped fields.
    """
    fields = messages.select(
        "arrived_at", F.explode(parse_json_strict("payload", "map<string, variant>"))
    )
    variant_type = F.substring_index(
        F.coalesce(F.schema_of_variant("value"), F.lit("VOID")), "<", 1
    )
    json_type = F.coalesce(translate(variant_type, JSON_KINDS), F.lit("number"))
    return fields.groupBy(F.col("key").alias("field"), json_type.alias("kind")).agg(
        F.count("*").alias("n_messages"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )


def narrow_schema_losses(messages: DataFrame) -> DataFrame:
    """Return the values a consumer would lose by parsing `timestamp` as bigint and `transactionid` as int.

    Fields are read as strings to preserve their numeric format. The timestamp is also read as a
    variant to detect whether it was quoted.
    """
    fields = parse_json_strict(
        "payload", "struct<timestamp:variant, transactionid:string>"
    )
    timestamp = F.col("fields.timestamp")
    order_id = F.col("fields.transactionid")
    timestamp_str = timestamp.try_cast("string")
    order_id_double = parse_json_strict("payload", "struct<transactionid:double>")[
        "transactionid"
    ]
    timestamp_error = F.when(
        (F.schema_of_variant(timestamp) == "STRING")
        & timestamp_str.rlike(MILLIS_PATTERN),
        "quoted",
    )
    order_id_error = F.when(order_id.rlike("[.eE]"), "float").when(
        order_id.isNotNull() & order_id.try_cast("int").isNull(), "overflow"
    )
    losses = F.stack(
        F.lit(2),
        *(F.lit("timestamp"), timestamp_error, timestamp_str.try_cast("double")),
        *(
            F.lit("transactionid"),
            order_id_error,
            F.when(order_id_error.isNotNull(), order_id_double),
        ),
    )
    return (
        messages.withColumn("fields", fields)
        .select("msg_offset", losses.alias("field", "cause", "value"))
        .filter(all_not_null("cause", "value"))
    )


def lateness(
    messages: DataFrame,
    limits: Sequence[int] = (10, 20, 60, 600),
    trigger: timedelta = timedelta(seconds=30),
) -> DataFrame:
    """Count the messages a stream would drop per arrival hour, for each watermark delay in `limits` (seconds).

    As in streaming, a message is late if it lags the maximum event time of all earlier triggers
    by at least the delay.
    """
    event_times = materialize(
        decode(messages)
        .filter(all_not_null("timestamp"))
        .select(
            floor_time("arrived_at", HOUR).alias("arrival_hour"),
            floor_time("arrived_at", trigger).alias("trigger"),
            "timestamp",
        )
    )
    triggers = event_times.groupBy("trigger").agg(F.max("timestamp").alias("newest"))
    high_watermarks = with_running_aggregates(
        triggers, [], "trigger", {"mark": (F.max, F.col("newest"))}, block=DAY
    )
    lag_ms = F.col("mark") - F.col("timestamp")
    counts_by_limit = [
        F.struct(
            F.lit(limit).alias("limit_seconds"),
            F.count("*").alias("n_messages"),
            F.count_if(lag_ms >= limit * 1000).alias("n_late"),
        )
        for limit in limits
    ]
    return (
        event_times.join(materialize(high_watermarks), "trigger")
        .groupBy("arrival_hour")
        .agg(F.array(*counts_by_limit).alias("outcomes"))
        .select("arrival_hour", F.inline("outcomes"))
    )


def dedup_losses(messages: DataFrame) -> DataFrame:
    """Count the messages that deduplication keeps, drops as true duplicates, and loses, per event type.

    Deduplication keeps one message per visitor and millisecond. A dropped message is lost if it is
    the first with its item and event for that key. Both groupings are counted in one pass over the payloads.
    """
    dedup_key = ["visitorid", "timestamp"]
    full_key = [*dedup_key, "itemid", "kind"]
    groups = (
        decode(messages)
        .withColumn("kind", F.col("event"))
        .groupingSets([dedup_key, full_key], *full_key)
        .agg(
            F.min_by("event", "msg_offset").alias("event"),
            F.count("*").alias("copies"),
            (F.grouping("itemid") == 0).alias("is_variant"),
        )
    )
    n_messages = F.sum(F.when(F.col("is_variant"), F.col("copies")))
    n_distinct = F.count_if("is_variant")
    n_kept = F.count_if(~F.col("is_variant"))
    return groups.groupBy("event").agg(
        n_messages.alias("n_messages"),
        n_kept.alias("n_kept"),
        (n_messages - n_distinct).alias("n_repeats"),
        (n_distinct - n_kept).alias("n_lost"),
    )


def quality_by_day(events: DataFrame) -> DataFrame:
    """Count duplicates and rows with missing values, non-numeric ids or unknown events per UTC day of the archive."""
    numeric_pattern = r"\A[0-9]+\z"
    checks = {
        "no_visitor": F.isnull("visitorid"),
        "no_item": F.isnull("itemid"),
        "odd_id": ~F.col("visitorid").rlike(numeric_pattern)
        | ~F.col("itemid").rlike(numeric_pattern),
        "other_event": F.isnull("event") | ~is_funnel_event(),
        "no_order": is_event(PURCHASE)
        & (F.isnull("transactionid") | F.isnan("transactionid")),
    }
    row_count = F.col("count")
    return (
        events.groupBy(*ARCHIVE_COLUMNS)
        .count()
        .groupBy(utc_day("timestamp").alias("day"))
        .agg(
            F.sum(row_count).alias("n_rows"),
            *(
                F.sum(F.when(is_invalid, row_count).otherwise(0)).alias(name)
                for name, is_invalid in checks.items()
            ),
            F.sum(row_count - 1).alias("repeats"),
        )
    )


def reconcile_events(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Count events per hour found only in the archive, only in the topic, or in both, keyed by visitor and timestamp."""
    archive_events = events.select(
        "visitorid", "timestamp", F.lit(True).alias("archived")
    )
    topic_events = decode(messages).select("visitorid", "event_ts", F.lit(False))
    in_archive = F.col("in_archive")
    in_topic = F.col("in_topic")
    return (
        archive_events.union(topic_events)
        .filter(all_not_null("visitorid", "timestamp"))
        .groupBy("visitorid", "timestamp")
        .agg(
            F.bool_or("archived").alias("in_archive"),
            F.bool_or(~F.col("archived")).alias("in_topic"),
        )
        .groupBy(floor_time("timestamp", HOUR).alias("hour_start"))
        .agg(
            F.count_if(in_archive & in_topic).alias("in_both"),
            F.count_if(~in_topic).alias("only_archive"),
            F.count_if(~in_archive).alias("only_topic"),
        )
    )
