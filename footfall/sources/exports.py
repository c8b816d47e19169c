"""Read and parse export files, each a single-line or multiline JSON array of events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.funnel import FUNNEL_COLUMNS
from footfall.functions.payloads import (
    epoch_millis,
    parse_object_array,
    split_json_array,
)


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under `path` as one row with its `file_name` (the full path) and entire `content`."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content")
    )


def parse_export_events(files: DataFrame) -> DataFrame:
    """Parse all readable files into events with the archive columns, plus `file_name` and `position`."""
    elements = files.select(
        "file_name",
        F.posexplode(parse_object_array("content")).alias("position", "element"),
    )
    events = elements.select("file_name", "position", "element.*")
    return events.withColumn(
        "timestamp", F.timestamp_millis(epoch_millis(F.col("timestamp")))
    )


def extract_export_payloads(files: DataFrame) -> DataFrame:
    """Explode all readable files into one JSON `payload` per array element, with `file_name` and `position`."""
    is_readable = parse_object_array("content", "struct<event:string>").isNotNull()
    payloads = F.when(is_readable, split_json_array("content"))
    return files.select(
        "file_name", F.posexplode(payloads).alias("position", "payload")
    )


def build_export_inventory(files: DataFrame) -> DataFrame:
    """Report whether each file is readable, along with its event counts and time range.

    A file is readable if it is one complete JSON array of objects. No shuffle is required.
    """
    elements = F.col("elements")
    timestamps_ms = F.transform(elements["timestamp"], epoch_millis)

    def count_elements(array):
        return F.coalesce(F.array_size(array), F.lit(0)).cast("bigint")

    def filter_by_event(event: str):
        return F.filter(elements["event"], lambda value: value == event)

    return files.select(
        "file_name", parse_object_array("content").alias("elements")
    ).select(
        "file_name",
        elements.isNotNull().alias("readable"),
        count_elements(elements).alias("n_events"),
        *(
            count_elements(filter_by_event(event)).alias(column)
            for column, event in FUNNEL_COLUMNS.items()
        ),
        F.timestamp_millis(F.array_min(timestamps_ms)).alias("first_ts"),
        F.timestamp_millis(F.array_max(timestamps_ms)).alias("last_ts"),
    )
