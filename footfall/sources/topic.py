"""Message topics backed by Kafka or by a directory of Parquet files.

Both support streaming and batch reads, which return the columns `msg_offset`, `arrived_at` and `payload`.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.payloads import PAYLOAD_TYPE, epoch_millis, parse_json_strict
from footfall.schemas import MESSAGE_SCHEMA
from footfall.sources.folders import Folder, read_parquet_stream, write_marked


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. `options` are passed to Spark's Kafka connector and override its defaults."""

    servers: str
    name: str = "event_message"
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self, consumer_group: str) -> dict[str, str]:
        """Return the source options. A consumer starts at the latest offset unless it resumes from a checkpoint."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest",
            "groupIdPrefix": consumer_group,
            **self.options,
        }

    def stream(self, spark: SparkSession, consumer_group: str) -> DataFrame:
        return self.from_records(
            spark.readStream.format("kafka")
            .options(**self.source_options(consumer_group))
            .load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages retained by the brokers as a batch DataFrame."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            **self.options,
        }
        return self.from_records(spark.read.format("kafka").options(**options).load())

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def send(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Publish each row's `payload`. Not idempotent: retrying a delivery produces duplicates."""
        self.to_records(messages).write.format("kafka").options(
            **self.sink_options()
        ).mode("append").save()

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        return records.select(
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("arrived_at"),
            F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
        )

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        """Convert messages to Kafka records, omitting the key so high-volume visitors cause no partition skew."""
        return messages.select(F.col("payload").cast("binary").alias("value"))


@dataclass(frozen=True)
class FolderTopic:
    """A topic in a Parquet file or directory. `options` are passed to the file source, e.g. `maxFilesPerTrigger`."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession, consumer_group: str) -> DataFrame:
        """Stream the messages. `consumer_group` is ignored: each reader tracks progress in its own checkpoint."""
        return read_parquet_stream(spark, self.path, MESSAGE_SCHEMA, **self.options)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages as a batch DataFrame."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def send(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Append each row's `payload` and any extra columns, assigning offsets above all existing ones.

        Messages are written to a staging directory and then moved into place. Retries with the same
        `delivery_id` are idempotent: they only move the remaining files. Concurrent writers are not supported.
        """
        spark = messages.sparkSession
        topic_dir = Folder(spark, self.path)
        staging_dir = topic_dir / f"_deliveries/{delivery_id or uuid.uuid4()}"
        if not staging_dir.has("*/_SUCCESS"):
            topic_dir.create()
            offset = self.read(spark).agg(F.max("msg_offset") + 1).first()[0] or 0
            metadata = {
                "msg_offset": F.monotonically_increasing_id() + offset,
                "arrived_at": F.current_timestamp(),
            }
            write_marked(
                messages.withColumns(metadata), f"{staging_dir.path}/{uuid.uuid4()}"
            )
        committed_dir = staging_dir / staging_dir.names("*/_SUCCESS")[0]
        for name in committed_dir.names("part-*"):
            (committed_dir / name).move_to(topic_dir / name)


Topic = KafkaTopic | FolderTopic


def open_topic(location: str) -> Topic:
    """Open a topic from a `kafka://host:port/name` URL or a directory path; either may end in `?option=value&...`."""
    address, _, query = location.partition("?")
    url = urlsplit(address)
    options = dict(parse_qsl(query))
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, url.path.strip("/") or KafkaTopic.name, options)
    return FolderTopic(address, options)


def decode(messages: DataFrame) -> DataFrame:
    """Parse each message's `payload` into columns. Accepts a batch or streaming DataFrame.

    The new columns are `itemid`, `visitorid`, `event`, `transactionid`, `timestamp` (epoch
    milliseconds), `event_ts` (the same value as a timestamp) and `well_formed`, which is false unless
    the payload is a JSON object. A missing or invalid field becomes null without affecting the others.
    """
    # The generator blocks predicate pushdown, so downstream filters do not parse the JSON again.
    parsed_df = messages.withColumn(
        "_fields", F.explode(F.array(parse_json_strict("payload", PAYLOAD_TYPE)))
    )
    return (
        parsed_df.select(
            *messages.columns,
            "_fields.*",
            F.col("_fields").isNotNull().alias("well_formed"),
        )
        .withColumn("timestamp", epoch_millis(F.col("timestamp")))
        .withColumn("event_ts", F.timestamp_millis("timestamp"))
    )
