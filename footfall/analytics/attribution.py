"""Attribution of purchases to item page views."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.analytics.carts import PAIR, traceable
from footfall.functions.funnel import is_event
from footfall.functions.times import DAY, to_micros
from footfall.operators.running import with_running_aggregates
from footfall.operators.skew import lookup
from footfall.schemas import PURCHASE, VIEW
from footfall.workspace import materialize

# Credit is added at the start of a path's window and subtracted at the end. Decimals make the two cancel exactly.
CREDIT_TYPE = "decimal(38, 24)"


def attribution(events: DataFrame, lookback: timedelta = 7 * DAY) -> DataFrame:
    """Compute `first_touch`, `last_touch` and `linear_credit` purchase attribution per item.

    A purchase's path consists of the buyer's views in the `lookback` window up to the purchase, ordered by time and
    item. Each view gets an equal share of the linear credit. Purchases with no path are attributed to the null item.

    Purchases are never joined to their views. Running aggregates give each path's length and endpoints, and a running
    sum of the active paths' shares gives each view's credit. Even a hot key, such as a crawler with purchases, only
    requires sorting its events.
    """
    events = traceable(events)
    purchases = events.filter(is_event(PURCHASE)).groupBy(
        "visitorid", F.col("timestamp").alias("bought_at")
    )
    orders = materialize(purchases.agg(F.count_distinct("itemid").alias("purchases")))
    buyer_views = lookup(
        events.filter(is_event(VIEW)),
        orders.select("visitorid").distinct(),
        ["visitorid"],
    )
    views = materialize(buyer_views.select(*PAIR, "timestamp").distinct())
    paths = materialize(_attribution_paths(orders, views, lookback))

    zero, has_path = F.lit(0), F.col("length") > 0
    attributed = paths.filter(has_path)
    direct = paths.filter(~has_path)
    credits = (
        _view_credits(attributed, views, lookback)
        .select("itemid", zero, zero, "credit")
        .union(attributed.select("first", "purchases", zero, zero))
        .union(attributed.select("last", zero, "purchases", zero))
        .union(direct.select(F.lit(None), "purchases", "purchases", "purchases"))
        .toDF("itemid", "first_touch", "last_touch", "linear_credit")
    )
    return credits.groupBy("itemid").agg(
        *(F.sum(name).alias(name) for name in credits.columns[1:])
    )


def _window_boundaries(
    orders: DataFrame, start_offset: int, end_offset: int
) -> DataFrame:
    """Explode each order into a start row (`sign` 1) and an end row (`sign` -1) at the given microsecond offsets."""

    def make_boundary(offset: int, sign: int) -> Column:
        timestamp = F.timestamp_micros(F.unix_micros("bought_at") + offset)
        return F.struct(timestamp.alias("timestamp"), F.lit(sign).alias("sign"))

    return orders.select(
        "*",
        F.inline(
            F.array(make_boundary(start_offset, 1), make_boundary(end_offset, -1))
        ),
    )


def _attribution_paths(
    orders: DataFrame, views: DataFrame, lookback: timedelta
) -> DataFrame:
    """Add the `length` of each order's path and, if it is not empty, its `first` and `last` item."""
    timeline = _window_boundaries(orders, -to_micros(lookback) - 1, 0).unionByName(
        views, allowMissingColumns=True
    )
    is_view = F.isnull("sign")
    view = F.when(is_view, F.struct("timestamp", "itemid"))
    running_aggs = {"n_views": (F.sum, is_view.cast("bigint")), "latest": (F.max, view)}
    running_counts = materialize(
        with_running_aggregates(
            timeline, ["visitorid"], "timestamp", running_aggs, inclusive=True
        )
    )
    return (
        with_running_aggregates(
            running_counts,
            ["visitorid"],
            "timestamp",
            {"next": (F.min, view)},
            backwards=True,
        )
        .filter(~is_view)
        .groupBy(*orders.columns)
        .agg(
            F.sum(-F.col("sign") * F.col("n_views")).alias("length"),
            F.max_by("next.itemid", "sign").alias("first"),
            F.min_by("latest.itemid", "sign").alias("last"),
        )
    )


def _view_credits(paths: DataFrame, views: DataFrame, lookback: timedelta) -> DataFrame:
    """Return the views on at least one attribution path, with their summed shares as `credit`."""
    credit_delta = (F.col("sign") * F.col("purchases") / F.col("length")).cast(
        CREDIT_TYPE
    )
    deltas = _window_boundaries(paths, -to_micros(lookback), 1).select(
        "visitorid", "timestamp", credit_delta.alias("change")
    )
    timeline = deltas.unionByName(views, allowMissingColumns=True)
    cumulative = with_running_aggregates(
        timeline,
        ["visitorid"],
        "timestamp",
        {"credit": (F.sum, F.col("change"))},
        inclusive=True,
    )
    return cumulative.filter(F.isnull("change") & (F.col("credit") > 0)).withColumn(
        "credit", F.col("credit").cast("double")
    )
