"""Reconciliation of the live event rate view against the archive."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.analytics.traffic import funnel_by_window
from footfall.functions.funnel import FUNNEL_COLUMNS
from footfall.sources.views import EVENT_RATE, ViewStore
from footfall.streaming.speed import RATE_WINDOW
from footfall.workspace import materialize


def repair_rates(events: DataFrame, store: ViewStore) -> DataFrame:
    """Recompute each window present in `events` and upsert the differences. `events` must cover complete windows.

    Returns the view as read back from the store, with a `status` per window: `inserted`, `corrected`, `confirmed`,
    or `untouched` if it was not recomputed.
    """
    store.create(EVENT_RATE)
    live_rates = store.read(EVENT_RATE).select(
        "window_start", F.struct("*").alias("live")
    )
    counts_match = reduce(
        and_, (F.col(column) == F.col("live")[column] for column in FUNNEL_COLUMNS)
    )
    status = (
        F.when(F.isnull("live"), "inserted")
        .when(counts_match, "confirmed")
        .otherwise("corrected")
    )
    is_stored = (status == "confirmed") & F.col("live.window_end").eqNullSafe(
        F.col("window_end")
    )
    recomputed = funnel_by_window(events, RATE_WINDOW).join(
        live_rates, "window_start", "left"
    )
    reconciled = materialize(
        recomputed.withColumns({"status": status, "is_stored": is_stored}).drop("live")
    )
    store.upsert(EVENT_RATE, reconciled.filter(~F.col("is_stored")))
    repaired = store.read(EVENT_RATE).join(
        reconciled.select("window_start", "status"), "window_start", "left"
    )
    return repaired.fillna("untouched", "status")
