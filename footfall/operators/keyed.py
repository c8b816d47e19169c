"""Operators on tables that have one row per key."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import from_micros


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `version_col`, including any null values in it."""
    value_cols = [column for column in df.columns if column not in keys]
    latest = df.groupBy(*keys).agg(
        *(F.max_by(column, version_col).alias(column) for column in value_cols)
    )
    return latest.select(*df.columns)


def collect_timestamp(df: DataFrame, aggregate: Column) -> datetime | None:
    """Collect a global timestamp aggregate to the driver, so that filters using it can be pushed down to scans."""
    micros = df.agg(F.unix_micros(aggregate)).first()[0]
    return None if micros is None else from_micros(micros)


def get_max_timestamp(df: DataFrame, column: str) -> datetime | None:
    """Return the maximum timestamp in `column`."""
    return collect_timestamp(df, F.max(column))


def merge_series(series: Sequence[DataFrame], join_key: str) -> DataFrame:
    """Full outer join the series on `join_key`, giving one row per key with nulls where a series has no value."""
    return reduce(lambda merged, df: merged.join(df, join_key, "full"), series)
