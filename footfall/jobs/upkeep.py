"""Archive maintenance jobs: compaction and backfill."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.funnel import all_not_null
from footfall.functions.times import utc_day
from footfall.operators.skew import lookup
from footfall.schemas import ARCHIVE_COLUMNS
from footfall.sources.archive import Archive
from footfall.sources.exports import parse_export_events
from footfall.workspace import materialize


def compact(
    events: DataFrame, output_path: str, max_rows_per_file: int = 20_000_000
) -> None:
    """Deduplicate `events` and write them to a new archive partitioned by `event_date`.

    Range partitioning by time balances the tasks: a high-volume day is split across many tasks, while a
    low-volume day gets a single file. Each file is sorted so that time filters can skip most of its data.
    """
    sort_cols = ("event_date", "timestamp", "visitorid", "itemid")
    (
        events.distinct()
        .withColumn("event_date", utc_day("timestamp"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .write.partitionBy("event_date")
        .option("maxRecordsPerFile", max_rows_per_file)
        .parquet(output_path)
    )


def missing_events(export_files: DataFrame, archived_events: DataFrame) -> DataFrame:
    """Return exported events whose (`visitorid`, `timestamp`) key is not in the archive.

    For duplicate keys, the first event by file name and position is kept. Candidate keys are looked up with a semi
    join, so a small backfill only scans the archive, whereas a direct anti join would shuffle all of it.
    """
    join_keys = ["visitorid", "timestamp"]
    first_event = F.min(
        F.struct("file_name", "position", "itemid", "event", "transactionid")
    )
    candidates = materialize(
        parse_export_events(export_files)
        .filter(all_not_null(*join_keys))
        .groupBy(*join_keys)
        .agg(first_event.alias("first"))
        .select(*join_keys, "first.itemid", "first.event", "first.transactionid")
    )
    existing_keys = lookup(
        archived_events.select(*join_keys),
        candidates.select(*join_keys),
        join_keys,
        "left_semi",
    ).distinct()
    return candidates.join(existing_keys, join_keys, "left_anti").select(
        *ARCHIVE_COLUMNS
    )


def backfill(export_files: DataFrame, archive: Archive) -> DataFrame:
    """Append the exported events missing from the archive and return them. This operation is idempotent."""
    return archive.append(missing_events(export_files, archive.read()))
