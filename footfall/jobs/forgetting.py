"""Data retention and visitor erasure jobs for the archive.

Both jobs write a new archive whose files contain none of the deleted rows, and never modify the source. Stop ingestion,
run the job, point the other jobs at the new archive, then delete the source. The retained rows and the job's metadata
table are committed atomically, so an interrupted job is safe to retry and rerunning a completed job is a no-op.
"""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.funnel import all_not_null
from footfall.functions.times import DAY, utc_day
from footfall.operators.skew import lookup
from footfall.sources.archive import Archive
from footfall.workspace import materialize

EXPIRED_COUNTS = "expired_counts"
ERASURE_RECEIPTS = "erasure_receipts"
DAILY_KEY = ["day", "event", "itemid"]


def apply_retention(
    source: Archive, target: Archive, as_of: date, days_kept: int = 28
) -> None:
    """Roll up rows dated more than `days_kept` UTC days before `as_of` into daily counts; retain the rest, including null timestamps."""
    events = source.read()
    is_expired = (
        F.col("timestamp") < datetime.combine(as_of, time(), UTC) - days_kept * DAY
    ).eqNullSafe(True)
    _write_successor_archive(
        source,
        target,
        events.filter(~is_expired),
        EXPIRED_COUNTS,
        _daily_counts(events.filter(is_expired)),
    )


def all_time_counts(archive: Archive) -> DataFrame:
    """Return all-time row counts by `day`, `event` and `itemid`, with an `expired` flag for rolled-up rows."""
    counts = _daily_counts(archive.read()).withColumn("expired", F.lit(False))
    metadata_tables = archive.notes()
    if EXPIRED_COUNTS not in metadata_tables:
        return counts
    return counts.union(
        metadata_tables[EXPIRED_COUNTS]
        .groupBy(*DAILY_KEY)
        .agg(F.sum("total_count"), F.lit(True))
    )


def erase_visitors(source: Archive, target: Archive, requests: DataFrame) -> None:
    """Copy the archive, excluding rows whose `visitorid` is in `requests`, which may be arbitrarily large.

    The erasure receipt records the number of requesting visitors and deleted rows, but no visitor ids.
    """
    events = source.read()
    visitor_ids = materialize(
        requests.filter(all_not_null("visitorid")).select("visitorid").distinct()
    )
    erased_counts = (
        events.groupBy("visitorid").count().join(visitor_ids, "visitorid", "right")
    )
    receipt = erased_counts.agg(
        F.count("*").alias("n_requests"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_erased"),
        F.current_timestamp().alias("erased_at"),
    )
    _write_successor_archive(
        source,
        target,
        lookup(events, visitor_ids, ["visitorid"], "left_anti"),
        ERASURE_RECEIPTS,
        receipt,
    )


def _daily_counts(events: DataFrame) -> DataFrame:
    return (
        events.withColumn("day", utc_day("timestamp"))
        .groupBy(*DAILY_KEY)
        .agg(F.count("*").alias("total_count"))
    )


def _write_successor_archive(
    source: Archive,
    target: Archive,
    retained_events: DataFrame,
    table_name: str,
    metadata: DataFrame,
) -> None:
    """Write the retained events, the source's metadata tables and the new `metadata`, unless a previous run already did."""
    if target.folder.uri == source.folder.uri:
        raise ValueError("The successor needs a folder of its own")
    if table_name in target.notes():
        return
    if target.folder.exists() and not target.read().isEmpty():
        raise FileExistsError(f"{target.folder.path} already holds other events")
    metadata_tables = source.notes()
    target.append(
        retained_events,
        **metadata_tables
        | {
            table_name: (
                metadata_tables[table_name].union(metadata)
                if table_name in metadata_tables
                else metadata
            )
        },
    )
