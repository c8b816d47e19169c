"""The keyed views that the jobs publish and the dashboard reads."""

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class View:
    """Definition of a table with one row per key.

    Upserts are last-write-wins by default. If `version` names a column, the row with the
    highest version is kept instead, regardless of write order.

    A time-series view sets a `time` column, which must be determined by the key, so that a store can
    skip old day partitions. `uuids` lists the string columns to store as UUIDs where that type is supported.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    version: str | None = None
    time: str | None = None
    uuids: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(","))

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast `df` to the view's schema. A null key or an invalid cast fails the job."""
        return df.select(
            *(
                self._checked(column, dtype).alias(column)
                for column, dtype in self.types.items()
            )
        )

    def conform_whole(self, df: DataFrame) -> DataFrame:
        """Apply `conform` to the view's full contents, and also fail the job on duplicate keys."""
        value_columns = (
            F.first(column).alias(column)
            for column in self.types
            if column not in self.key
        )
        grouped_df = (
            self.conform(df)
            .groupBy(*self.key)
            .agg(F.count("*").alias("_copies"), *value_columns)
        )
        uniqueness_check = F.when(F.col("_copies") == 1, True).otherwise(
            self._error("a key is repeated")
        )
        return grouped_df.filter(uniqueness_check).select(*self.types)

    def _checked(self, column: str, dtype: str) -> Column:
        value = F.col(column)
        on_null = (
            self._error(f"key column {column} is null")
            if column in (*self.key, self.time)
            else F.lit(None)
        )
        cast_value = F.coalesce(
            value.try_cast(dtype), self._error(f"{column} does not fit {dtype}")
        )
        return F.when(value.isNotNull(), cast_value).otherwise(on_null)

    def _error(self, message: str) -> Column:
        return F.raise_error(f"View {self.name}: {message}")


class ViewStore(Protocol):
    """A storage backend for views."""

    def create(self, view: View) -> None:
        """Create an empty view if it does not exist."""

    def replace(self, view: View, df: DataFrame) -> None:
        """Overwrite the view with `df`, creating the view if needed."""

    def upsert(self, view: View, df: DataFrame) -> None:
        """Upsert `df` by key, creating the view if needed."""

    def read(self, view: View, since: datetime | None = None) -> DataFrame:
        """Read the view's current rows, optionally only those whose `time` is at or after `since`."""


REAL_TIME_VIEW = View(
    "real_time_view",
    "id string, event string, count int, time_stamp timestamp",
    key=("id",),
    time="time_stamp",
    uuids=("id",),
)
EVENT_RATE = View(
    "real_time_event_rate",
    "window_start timestamp, window_end timestamp, n_view int, addtocart int, transaction int",
    key=("window_start",),
    time="window_start",
)
VERSIONED_EVENT_RATE = View(
    "versioned_event_rate",
    f"{EVENT_RATE.schema}, write_id bigint",
    key=EVENT_RATE.key,
    version="write_id",
    time=EVENT_RATE.time,
)
TOP_ITEMS = View(
    "top10_items",
    "event string, itemid string, total_count int, rank int",
    key=("event", "rank", "itemid"),
)
TOP_ABANDONED = View(
    "top_abandoned_items",
    "itemid string, addtocart int, transaction int, abandoned_count int, abandon_rate double",
    key=("itemid",),
)
WINDOW_COUNTS = View(
    "event_counts_30s",
    "event string, window_start timestamp, window_end timestamp, count int",
    key=("event", "window_start"),
    time="window_start",
)
CONVERSION = View(
    "conversion_rate",
    "batch_timestamp timestamp, n_view bigint, addtocart bigint, transaction bigint, "
    "view_to_cart_rate double, cart_to_transaction_rate double, view_to_transaction_rate double",
    key=("batch_timestamp",),
)
ITEMSETS = View("frequent_itemsets", "items string, freq int", key=("items",))
RULES = View(
    "association_rules",
    "antecedent string, consequent string, confidence double, lift double",
    key=("antecedent", "consequent"),
)
DASHBOARD_VIEWS = (
    REAL_TIME_VIEW,
    EVENT_RATE,
    TOP_ITEMS,
    TOP_ABANDONED,
    WINDOW_COUNTS,
    CONVERSION,
    ITEMSETS,
    RULES,
)
