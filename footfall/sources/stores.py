"""Parquet-backed storage for keyed views, and a factory that selects a Parquet or Cassandra store."""

import json
from dataclasses import asdict
from datetime import datetime
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import DAY, EPOCH, time_bucket
from footfall.operators.keyed import latest_per_key
from footfall.schemas import create_empty_df
from footfall.sources.cassandra import CassandraViews
from footfall.sources.folders import Folder, write_marked
from footfall.sources.views import View, ViewStore


class ParquetViews:
    """Stores views as Parquet under `root/<view>/generation=<g>/write=<w>/`. Assumes one writer per view.

    Replacing a view starts a new generation whose base is write 0. Each upsert appends the next write,
    which contains only the upserted rows. Files are immutable, and a write is visible only once it has a
    `_SUCCESS` marker, so a failed job leaves the view unchanged and concurrent readers are unaffected.

    The view is compacted into a new generation every `fold_after` upserts to keep reads fast. If it has
    a time column, write 0 is partitioned by day. Compaction rewrites only the partitions affected by
    upserts and references the rest in a manifest, so its cost does not grow with the view's history.
    """

    def __init__(self, spark: SparkSession, root: str, fold_after: int = 100):
        self.spark = spark
        self.root = Folder(spark, root)
        self.fold_after = fold_after

    def create(self, view: View) -> None:
        definition = json.dumps(asdict(view))
        definition_file = self.root / f"{view.name}/_view.json"
        if not definition_file.exists():
            definition_file.write_text(definition)
        elif definition_file.read_text() != definition:
            raise ValueError(
                f"View {view.name} exists with other columns or another key; see {definition_file.path}"
            )

    def replace(self, view: View, df: DataFrame) -> None:
        self.create(view)
        self._start_generation(view, view.conform_whole(df), kept=[])

    def upsert(self, view: View, df: DataFrame) -> None:
        self.create(view)
        generation = _Generation(self.root / view.name)
        write_number = (
            max(_list_partition_values(generation.folder, "write=*"), default=0) + 1
        )
        write_marked(view.conform(df), f"{generation.folder.path}/write={write_number}")
        if write_number >= self.fold_after:
            self._fold(view, generation)

    def read(self, view: View, since: datetime | None = None) -> DataFrame:
        if not (self.root / view.name).exists():
            raise FileNotFoundError(f"There is no view {view.name} in {self.root.path}")
        generation = _Generation(self.root / view.name)
        if since is None:
            return generation.read(view, generation.bases(view))
        first_day = (since - EPOCH) // DAY
        recent_paths = [
            path
            for path in generation.bases(view)
            if _parse_partition_value(path) >= first_day
        ]
        return generation.read(view, recent_paths).filter(F.col(view.time) >= since)

    def superseded(self) -> list[str]:
        """Return the paths that new reads no longer reference, for a retention job to expire."""
        paths = []
        for name in self.root.names("*/_view.json"):
            current = _Generation(self.root / name)
            kept = [f"{current.home.path}/{path}/" for path in current.kept()]
            for number in _list_partition_values(current.home, "generation=*"):
                paths += (
                    _find_unreferenced_paths(
                        current.home / f"generation={number}", kept
                    )
                    if number < current.number
                    else []
                )
        return paths

    def _fold(self, view: View, generation: "_Generation") -> None:
        base_paths, kept = generation.bases(view), []
        if view.time:
            day_rows = (
                generation.upserts(view)
                .select(time_bucket(view.time, DAY))
                .distinct()
                .collect()
            )
            updated_days = {day for (day,) in day_rows}
            kept = [
                path
                for path in base_paths
                if _parse_partition_value(path) not in updated_days
            ]
        self._start_generation(
            view, generation.read(view, sorted(set(base_paths) - set(kept))), kept
        )

    def _start_generation(self, view: View, df: DataFrame, kept: list[str]) -> None:
        view_dir = self.root / view.name
        generation_dir = (
            view_dir
            / f"generation={max(_list_partition_values(view_dir, 'generation=*'), default=0) + 1}"
        )
        (generation_dir / "_kept.json").write_text(json.dumps(kept))
        partition_columns = {"day": time_bucket(view.time, DAY)} if view.time else {}
        write_marked(df, f"{generation_dir.path}/write=0", **partition_columns)


class _Generation:
    """The latest committed generation of a view. Generation 0 is the empty view and has no write 0."""

    def __init__(self, view_dir: Folder):
        newest_first = reversed(_list_partition_values(view_dir, "generation=*"))
        self.number = next(
            (
                n
                for n in newest_first
                if (view_dir / f"generation={n}/write=0/_SUCCESS").exists()
            ),
            0,
        )
        self.home, self.folder = view_dir, view_dir / f"generation={self.number}"

    def kept(self) -> list[str]:
        """Return the day partitions from earlier generations that this generation still references."""
        return (
            json.loads((self.folder / "_kept.json").read_text()) if self.number else []
        )

    def bases(self, view: View) -> list[str]:
        """Return the paths of the base data that upserts apply to, relative to the view directory."""
        base_path = f"generation={self.number}/write=0"
        if view.time:
            return self.kept() + [
                f"{base_path}/{day}" for day in (self.home / base_path).names("day=*")
            ]
        return [base_path] if self.number else []

    def upserts(self, view: View) -> DataFrame | None:
        """Read all committed upserts with their `write` number, or return None if there are none."""
        paths = [
            f"{self.folder.path}/write={n}"
            for n in _list_partition_values(self.folder, "write=*/_SUCCESS")
            if n
        ]
        reader = self.home.spark.read.schema(view.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths) if paths else None

    def read(self, view: View, base_paths: list[str]) -> DataFrame:
        """Read the base data at `base_paths` and merge in all committed upserts."""
        spark = self.home.spark
        paths = [f"{self.home.path}/{path}" for path in base_paths]
        base_df = (
            spark.read.schema(view.schema).parquet(*paths)
            if paths
            else create_empty_df(spark, view.schema)
        )
        if (upserts_df := self.upserts(view)) is None:
            return base_df
        combined_df = base_df.withColumn("write", F.lit(0)).union(upserts_df)
        return latest_per_key(combined_df, view.key, view.version or "write").drop(
            "write"
        )


def _find_unreferenced_paths(folder: Folder, kept: list[str]) -> list[str]:
    """Return the highest-level directories at or below `folder` that contain none of the `kept` paths."""
    referenced_paths = [path for path in kept if path.startswith(f"{folder.path}/")]
    if not referenced_paths:
        return [folder.path]
    return [
        path
        for name in folder.names("*=*")
        for path in _find_unreferenced_paths(folder / name, referenced_paths)
    ]


def _parse_partition_value(name: str) -> int:
    return int(name.rpartition("=")[2])


def _list_partition_values(folder: Folder, pattern: str) -> list[int]:
    return sorted(map(_parse_partition_value, folder.names(pattern)))


def open_view_store(spark: SparkSession, location: str) -> ViewStore:
    """Open a view store from a `cassandra://host:port/keyspace` URL or a Parquet directory path."""
    url = urlsplit(location)
    if url.scheme != "cassandra":
        return ParquetViews(spark, location)
    options = {"port": url.port, "keyspace": url.path.strip("/")}
    return CassandraViews(
        spark, url.hostname, **{name: value for name, value in options.items() if value}
    )
