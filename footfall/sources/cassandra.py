"""Keyed views stored as Cassandra tables. Requires the Spark Cassandra Connector on the classpath."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.views import View
from footfall.workspace import materialize

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"
# Cassandra rejects empty partition keys, so this prefix escapes them, along with any key that already starts with it.
KEY_ESCAPE = "\x1b"
MAX_KEY_BYTES = 65_535


class CassandraViews:
    """A keyspace with one table per view. The first key column is the partition key; the rest are clustering keys."""

    def __init__(
        self,
        spark: SparkSession,
        host: str,
        port: int = 9042,
        keyspace: str = "event_data_view",
        replicas: int = 1,
    ):
        self.spark = spark
        self.keyspace = keyspace
        self.replicas = replicas
        self.connection = {
            "spark.cassandra.connection.host": host,
            "spark.cassandra.connection.port": str(port),
        }
        self._created: set[View] = set()

    def statements(self, view: View) -> list[str]:
        """Return the CQL to create the keyspace and table. Spark DDL cannot declare UUID columns."""
        types = {
            column: "text" if dtype == "string" else dtype
            for column, dtype in view.types.items()
        }
        columns = ", ".join(
            f'"{name}" {dtype}'
            for name, dtype in (types | dict.fromkeys(view.uuids, "uuid")).items()
        )
        primary_key = ", ".join(f'"{column}"' for column in view.key)
        replication = {"class": "SimpleStrategy", "replication_factor": self.replicas}
        return [
            f'CREATE KEYSPACE IF NOT EXISTS "{self.keyspace}" WITH replication = {replication}',
            f'CREATE TABLE IF NOT EXISTS "{self.keyspace}"."{view.name}" ({columns}, PRIMARY KEY ({primary_key}))',
        ]

    def execute(self, statement: str) -> None:
        """Execute CQL through the connector's connection, using the Spark session's credentials."""
        conf = self.spark.sparkContext.getConf().setAll(list(self.connection.items()))
        connector = (
            self.spark._jvm.com.datastax.spark.connector.cql.CassandraConnector.apply(
                conf._jconf
            )
        )
        session = connector.openSession()
        try:
            session.execute(statement)
        finally:
            session.close()

    def create(self, view: View) -> None:
        if view not in self._created:
            for statement in self.statements(view):
                self.execute(statement)
            self._created.add(view)

    def replace(self, view: View, df: DataFrame) -> None:
        """Overwrite the view, validating and materializing `df` before the table is truncated."""
        self.create(view)
        validated = materialize(_escape_and_validate_keys(view, view.conform_whole(df)))
        validated.write.save(
            format=CASSANDRA_FORMAT,
            mode="overwrite",
            **self._options(view),
            **{"confirm.truncate": "true"},
        )

    def upsert(self, view: View, df: DataFrame) -> None:
        if view.version:
            raise ValueError(
                f"Cassandra orders writes by time, so it cannot hold the versioned view {view.name}"
            )
        self.create(view)
        _escape_and_validate_keys(view, view.conform(df)).write.save(
            format=CASSANDRA_FORMAT, mode="append", **self._options(view)
        )

    def read(self, view: View, since: datetime | None = None) -> DataFrame:
        df = self.spark.read.load(
            format=CASSANDRA_FORMAT, **self._options(view)
        ).select(*view.types)
        partition_key = view.key[0]
        if view.types[partition_key] == "string":
            df = df.withColumn(
                partition_key, F.regexp_replace(partition_key, f"^{KEY_ESCAPE}", "")
            )
        return df if since is None else df.filter(F.col(view.time) >= since)

    def _options(self, view: View) -> dict[str, str]:
        return {"keyspace": self.keyspace, "table": view.name, **self.connection}


def _escape_and_validate_keys(view: View, df: DataFrame) -> DataFrame:
    """Escape the partition key, and fail on any key that exceeds Cassandra's size limit."""
    for name in (name for name in view.key if view.types[name] == "string"):
        key = (
            F.regexp_replace(name, rf"\A(?={KEY_ESCAPE}|\z)", KEY_ESCAPE)
            if name == view.key[0]
            else F.col(name)
        )
        length_error = F.raise_error(f"View {view.name}: key column {name} is too long")
        df = df.withColumn(
            name,
            F.when(F.octet_length(key) <= MAX_KEY_BYTES, key).otherwise(length_error),
        )
    return df
