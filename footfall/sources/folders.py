"""Helpers for folder listings, small text files and file streams on any file system that Spark supports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


class Folder:
    """A path on a Hadoop-compatible file system. `folder / name` returns the child path `name`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not use Hadoop's default file system."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._location).isFile()

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by the current run."""
        self._files.delete(self._location, True)

    def move_to(self, target: "Folder") -> None:
        if not self._files.rename(self._location, target._location):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def has(self, pattern: str) -> bool:
        """Return whether any entry matches the glob pattern."""
        return bool(self._matches(pattern))

    def glob_of(self, names: Sequence[str]) -> str:
        """Build a glob that matches exactly the named entries."""
        return f"{self.path}/{{{','.join(names) or 'none'}}}"

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching a glob. `*/x` returns the subfolders that contain `x`."""
        depth = pattern.count("/") + 1
        return sorted(
            status.getPath().toString().split("/")[-depth]
            for status in self._matches(pattern)
        )

    def read_text(self) -> str:
        stream = self._files.open(self._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file. Fails if the file already exists."""
        stream = self._files.create(self._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _matches(self, pattern: str) -> Sequence:
        return self._files.globStatus((self / pattern)._location) or []


def build_exclusion_glob(*excluded_names: str) -> str:
    """Build a glob that matches every name except hidden names and exact matches of `excluded_names`.

    Globs cannot negate a whole name, so match proper prefixes of the excluded names and names that diverge from them.
    """
    prefixes = sorted(
        {name[:length] for name in excluded_names for length in range(len(name) + 1)}
    )
    patterns = [
        prefix for prefix in prefixes if prefix and prefix not in excluded_names
    ]
    for prefix in prefixes:
        excluded_chars = "".join(
            sorted(
                {
                    name[len(prefix) :][:1]
                    for name in excluded_names
                    if name.startswith(prefix)
                }
            )
        )
        excluded_chars += "" if prefix else "_."
        patterns.append(
            f"{prefix}[^{excluded_chars}]*" if excluded_chars else f"{prefix}?*"
        )
    return f"{{{','.join(patterns)}}}"


def write_marked(rows: DataFrame, path: str, **partitions: Column) -> None:
    """Write a new Parquet folder with a `_SUCCESS` marker on completion, even if the cluster disables markers.

    Output is partitioned by `partitions`, if given. Small partitions get one file; large ones are split across tasks.
    """
    if partitions:
        rows = rows.withColumns(partitions).hint("rebalance", *partitions)
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.partitionBy(*partitions).parquet(path)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Stream a Parquet folder, glob or single file. Spark's file source accepts a single file only as a glob."""
    if Folder(spark, path).is_file():
        parent, _, name = path.rpartition("/")
        path = Folder(spark, parent or ".").glob_of([name])
    return spark.readStream.schema(schema).options(**options).parquet(path)
