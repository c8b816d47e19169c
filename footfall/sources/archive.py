"""The append-only Parquet archive of raw events."""

from collections import defaultdict
from collections.abc import Iterable
from datetime import UTC, date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import DAY, utc_day
from footfall.schemas import (
    ARCHIVE_COLUMNS,
    ARCHIVE_SCHEMA,
    DATED_ARCHIVE_SCHEMA,
    create_empty_df,
)
from footfall.sources.folders import (
    Folder,
    read_parquet_stream,
    build_exclusion_glob,
    write_marked,
)

# Matches historical data in the archive root, excluding the job-managed folders.
HISTORY_GLOB = build_exclusion_glob("loads", "streamed")


class Archive:
    """A Parquet file or folder of historical events, plus the data appended by jobs.

    Streaming ingestion appends to `streamed/`, and each batch load has its own folder in `loads/`.
    They are separate because readers of a streaming sink see only the files in its commit log:
    streaming into the root folder would hide the historical data there. A load can include
    notes: small metadata tables in `_notes/`, which become visible only once the load is complete.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.streamed = self.folder / "streamed"
        self.loads = self.folder / "loads"
        self.note_folder = self.folder / "_notes"

    def read(self, day: date | None = None) -> DataFrame:
        """Read all events, or a single UTC day using partition pruning.

        Files are listed eagerly, so all DataFrames derived from the result see the same snapshot.
        """
        scans = self._scans(day)
        return _union_events(
            scans if day is None else (_filter_by_day(scan, day) for scan in scans)
        )

    def stream(self, **options: str) -> DataFrame:
        """Read all events as a stream. Batch loads added while it runs are picked up on restart."""
        if not self.folder.exists():
            raise FileNotFoundError(f"There is no archive at {self.folder.path}")
        if self.folder.is_file():
            return read_parquet_stream(
                self.spark, self.folder.path, ARCHIVE_SCHEMA, **options
            )
        # A checkpoint requires the same sources on every start, so missing sources use a glob that matches nothing.
        loads_glob = self.loads.glob_of(self._complete_loads())
        streamed_path = (
            self.streamed.path if self.streamed.exists() else self.streamed.glob_of([])
        )
        streams = [
            read_parquet_stream(
                self.spark, self._history(), DATED_ARCHIVE_SCHEMA, **options
            ),
            read_parquet_stream(
                self.spark,
                loads_glob,
                ARCHIVE_SCHEMA,
                recursiveFileLookup="true",
                **options,
            ),
            read_parquet_stream(
                self.spark, streamed_path, DATED_ARCHIVE_SCHEMA, **options
            ),
        ]
        return _union_events(streams)

    def append(self, events: DataFrame, **notes: DataFrame) -> DataFrame:
        """Append a batch load partitioned by day and return the stored rows. The load is visible only once complete."""
        existing_ids = self.loads.names("[0-9]*") + self.note_folder.names("[0-9]*")
        load_id = f"{max(map(int, existing_ids), default=0) + 1:06d}"
        for name, note_df in notes.items():
            write_marked(note_df, f"{self.note_folder.path}/{load_id}/{name}")
        write_marked(
            events.select(*ARCHIVE_COLUMNS),
            f"{self.loads.path}/{load_id}",
            event_date=utc_day("timestamp"),
        )
        return self._scan(f"{self.loads.path}/{load_id}", recursiveFileLookup="true")

    def notes(self) -> dict[str, DataFrame]:
        """Return the metadata tables of all completed loads, keyed by name."""
        paths_by_name = defaultdict(list)
        for load_id in self._complete_loads():
            for name in (self.note_folder / load_id).names():
                paths_by_name[name].append(f"{self.note_folder.path}/{load_id}/{name}")
        return {
            name: self.spark.read.parquet(*paths)
            for name, paths in paths_by_name.items()
        }

    def _scan(self, *paths: str, **options: str) -> DataFrame:
        return self.spark.read.schema(ARCHIVE_SCHEMA).options(**options).parquet(*paths)

    def _scans(self, day: date | None) -> list[DataFrame]:
        """Return separate scans for historical, batch and streamed data, since their folder layouts differ."""
        if self.folder.is_file() or not (self.streamed.exists() or self.loads.exists()):
            return [self._scan(self.folder.path)]
        scans, loads = [], [self.loads / load_id for load_id in self._complete_loads()]
        if self.folder.has(HISTORY_GLOB):
            scans.append(self._scan(self._history(), basePath=self.folder.path))
        if day is not None:
            loads = [
                load / f"event_date={day}" if load.has("event_date=*") else load
                for load in loads
            ]
        if paths := [load.path for load in loads if load.exists()]:
            scans.append(self._scan(*paths, recursiveFileLookup="true"))
        if self.streamed.exists():
            scans.append(self._scan(self.streamed.path))
        return scans or [create_empty_df(self.spark, ARCHIVE_SCHEMA)]

    def _complete_loads(self) -> list[str]:
        return self.loads.names("*/_SUCCESS")

    def _history(self) -> str:
        """Return the historical data glob, or the root path if a streaming sink wrote it, so its commit log is used."""
        return (
            self.folder.path
            if self.folder.has("_spark_metadata")
            else f"{self.folder.path}/{HISTORY_GLOB}"
        )


def _union_events(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, (df.select(*ARCHIVE_COLUMNS) for df in dfs))


def _filter_by_day(events: DataFrame, day: date) -> DataFrame:
    start = datetime.combine(day, time(), UTC)
    if "event_date" in events.columns:
        events = events.filter(F.col("event_date") == day)
    return events.filter(
        (F.col("timestamp") >= start) & (F.col("timestamp") < start + DAY)
    )
