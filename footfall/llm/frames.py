"""DataFrame utilities shared by several operators."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import session_settings, get_unset_defaults
from footfall.workspace import materialize


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 8 MB for the rest of the session, unless already configured.

    Spark's default allows 10,000 texts per batch, and the JVM and the worker each hold several copies of a batch.
    """
    for key, value in get_unset_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
    ).items():
        spark.conf.set(key, value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which shuffle files are deleted after each action instead of at a later GC."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def checkpoint_to_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as a table in the shared directory and clean up its shuffle files."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it is not a substring of any existing column name."""
    while any(name in column.lower() for column in df.columns):
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a top-level column, replacing any existing column with the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def hashed_sample(df: DataFrame, sample_size: int, key_col: str) -> DataFrame:
    """Sample up to `sample_size` rows with the smallest key hashes. The result is independent of partitioning.

    A limit alone would gather `sample_size` rows from every partition, so the input is first filtered down to a small
    multiple of `sample_size`.
    """
    normalized_hash = F.shiftrightunsigned(F.xxhash64(key_col), 1) / 2.0**63
    return (
        df.filter(normalized_hash <= (2 * sample_size + 50) / max(df.count(), 1))
        .orderBy(normalized_hash, *df.columns)
        .limit(sample_size)
    )


def has_duplicate_keys(df: DataFrame, key_col: str) -> bool:
    """Return whether any non-null key occurs more than once."""
    return (
        not df.groupBy(key_col)
        .agg(F.count(key_col).alias("rows"))
        .filter(F.col("rows") > 1)
        .isEmpty()
    )


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Deduplicate a two-column (ID, value) DataFrame, keeping the maximum value per ID and dropping null IDs.

    If there are no duplicates, only the IDs are shuffled.
    """
    key_col, value_col = df.columns
    df = df.filter(F.col(key_col).isNotNull())
    return (
        df.groupBy(key_col).agg(F.max(value_col).alias(value_col))
        if has_duplicate_keys(df, key_col)
        else df
    )
