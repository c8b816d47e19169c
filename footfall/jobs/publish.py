"""Publishing export files to the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.payloads import set_json_timestamp
from footfall.functions.times import clock_millis
from footfall.session import get_shuffle_partitions
from footfall.sources.exports import extract_export_payloads
from footfall.sources.topic import Topic


def publish(export_files: DataFrame, topic: Topic) -> None:
    """Publish one message per event in each readable file, timestamped with its own send time.

    Events are partitioned and sorted by hash. This spreads a large file across all tasks, and each
    visitor's events across the run, since those sent in the same millisecond would count as duplicates.
    """
    shuffle_key = F.xxhash64("file_name", "position")
    payloads = extract_export_payloads(export_files).repartition(
        get_shuffle_partitions(export_files.sparkSession), shuffle_key
    )
    timestamped_payload = set_json_timestamp(F.col("payload"), clock_millis())
    topic.send(
        payloads.sortWithinPartitions(shuffle_key).withColumn(
            "payload", timestamped_payload
        )
    )
