"""Per-item totals maintained incrementally, without recomputing the full history.

Two strategies are supported: merge each new archive load into the stored totals, or combine the
latest batch counts with the topic's live counts at read time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.funnel import all_not_null
from footfall.functions.times import from_micros
from footfall.sources.views import View, ViewStore
from footfall.streaming.events import deduplicate_events
from footfall.streaming.runner import StreamRunner
from footfall.streaming.speed import WINDOW_TRIGGER
from footfall.workspace import materialize, collect_aggregates

ITEM_KEY = ("event", "itemid")

ITEM_TOTALS = View(
    "item_totals",
    "event string, itemid string, total_count bigint, first_ts timestamp, last_ts timestamp, last_load int",
    key=ITEM_KEY,
)
APPLIED_LOADS = View("applied_loads", "load int, applied_at timestamp", key=("load",))

# `mark` is the high watermark: the latest archived timestamp in epoch microseconds, or NO_WATERMARK if there is none.
BATCH_COUNTS = View(
    "batch_item_counts",
    "event string, itemid string, total_count bigint, mark bigint",
    key=ITEM_KEY,
)
BATCH_WATERMARK = View("batch_item_mark", "mark bigint", key=("mark",))
LIVE_COUNTS = View(
    "live_item_counts",
    "timestamp timestamp, event string, itemid string, count bigint",
    key=("timestamp", *ITEM_KEY),
    time="timestamp",
)
NO_WATERMARK = 0


def apply_load(events: DataFrame, load_number: int, store: ViewStore) -> bool:
    """Merge the `events` of load `load_number` (1, 2, ...) into the totals; return False if it was already applied.

    `APPLIED_LOADS` is written last. If the job fails before then, the retry is idempotent: it
    skips rows whose `last_load` shows that they already include this load.
    """
    store.create(ITEM_TOTALS)
    store.create(APPLIED_LOADS)
    last_applied = store.read(APPLIED_LOADS).agg(F.max("load")).first()[0] or 0
    if load_number <= last_applied:
        return False
    if load_number > last_applied + 1:
        raise ValueError(
            f"Load {load_number} was offered, but load {last_applied + 1} must come first"
        )

    load_totals = (
        events.filter(all_not_null(*ITEM_KEY))
        .groupBy(*ITEM_KEY)
        .agg(
            F.count("*").alias("added"),
            F.min("timestamp").alias("earliest"),
            F.max("timestamp").alias("latest"),
        )
    )
    merged_totals = (
        load_totals.join(store.read(ITEM_TOTALS), list(ITEM_KEY), "left")
        .filter(~F.col("last_load").eqNullSafe(load_number))
        .select(
            *ITEM_KEY,
            (F.coalesce("total_count", F.lit(0)) + F.col("added")).alias("total_count"),
            F.least("first_ts", "earliest").alias("first_ts"),
            F.greatest("last_ts", "latest").alias("last_ts"),
            F.lit(load_number).alias("last_load"),
        )
    )
    store.upsert(ITEM_TOTALS, merged_totals)
    store.upsert(
        APPLIED_LOADS,
        events.sparkSession.sql("SELECT ? AS load, now() AS applied_at", [load_number]),
    )
    return True


def refresh_batch_counts(events: DataFrame, store: ViewStore) -> None:
    """Store the archive's item counts and their high watermark."""
    counts = materialize(
        events.groupBy(*ITEM_KEY).agg(
            F.count("*").alias("total_count"), F.max("timestamp").alias("latest")
        )
    )
    watermark = (
        collect_aggregates(counts, mark=F.unix_micros(F.max("latest")))["mark"]
        or NO_WATERMARK
    )
    store.replace(
        BATCH_COUNTS,
        counts.filter(all_not_null(*ITEM_KEY)).withColumn("mark", F.lit(watermark)),
    )
    store.replace(
        BATCH_WATERMARK, events.sparkSession.sql("SELECT ? AS mark", [watermark])
    )


def start_live_counts(
    messages: DataFrame, store: ViewStore, streams: StreamRunner
) -> StreamingQuery:
    """Count the topic's events per item and timestamp. The stream ignores the batch watermark, so refreshes do not affect it."""
    counts = (
        deduplicate_events(messages, streams)
        .filter(all_not_null("timestamp", *ITEM_KEY))
        .groupBy("timestamp", *ITEM_KEY)
        .count()
    )
    return streams.to_view(counts, WINDOW_TRIGGER, store, LIVE_COUNTS)


def merged_counts(store: ViewStore) -> DataFrame:
    """Merge batch and live counts, using only live counts after the batch watermark to avoid double counting."""
    batch_counts = store.read(BATCH_COUNTS)
    # The watermark stored with the counts is always consistent with them. Fall back to BATCH_WATERMARK if they are empty.
    watermark = (batch_counts.first() or store.read(BATCH_WATERMARK).first())["mark"]
    live_counts = (
        store.read(LIVE_COUNTS, since=from_micros(watermark + 1))
        .groupBy(*ITEM_KEY)
        .agg(F.sum("count").alias("speed_count"))
    )
    return (
        batch_counts.select(*ITEM_KEY, F.col("total_count").alias("batch_count"))
        .join(live_counts, list(ITEM_KEY), "full")
        .fillna(0)
        .withColumn("total_count", F.col("batch_count") + F.col("speed_count"))
    )
