"""Streaming jobs for add-to-cart events: abandonment detection and cross-sell offers."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.analytics.baskets import Mining, mine_basket_patterns, top_offers
from footfall.analytics.carts import PAIR
from footfall.functions.funnel import is_event, all_not_null
from footfall.functions.payloads import may_contain
from footfall.functions.times import to_interval_string, to_micros
from footfall.schemas import CART, PURCHASE
from footfall.sources.topic import decode
from footfall.sources.views import View, ViewStore
from footfall.streaming.events import parse_watermarked_events
from footfall.streaming.runner import StreamRunner

CART_TRIGGER = timedelta(seconds=10)
CART_TIMEOUT = timedelta(minutes=30)
SLOTS_PER_TIMEOUT = 15

CART_OUTCOMES = View(
    "cart_outcomes",
    "visitorid string, itemid string, carted_at timestamp, due_at timestamp, bought_at timestamp",
    key=("visitorid", "itemid", "carted_at"),
    time="carted_at",
)
ITEM_OFFERS = View(
    "item_offers", "itemid string, offer string, confidence double", key=("itemid",)
)
OFFER_SCHEMA = "msg_offset bigint, visitorid string, itemid string, offer string, confidence double"


def start_cart_outcomes(
    messages: DataFrame,
    store: ViewStore,
    streams: StreamRunner,
    timeout: timedelta = CART_TIMEOUT,
) -> StreamingQuery:
    """Upsert each add-to-cart event with its deadline and the first purchase by that deadline, if any.

    A stream-stream join would match every add-to-cart event to every purchase within the timeout. Instead,
    state has one row per visitor, item and short time slot, holding the slot's events and only the first
    purchase in the following `timeout`. A high-volume visitor therefore has many small state rows, which
    are evicted as the watermark passes them. Each micro-batch writes only the carts that changed.
    """
    slide = timeout / SLOTS_PER_TIMEOUT
    event_micros = F.unix_micros("timestamp")
    in_slot = event_micros - F.unix_micros("window.start") < to_micros(slide)
    action = F.struct(
        event_micros.alias("time"), "trigger", is_event(PURCHASE).alias("is_purchase")
    )
    slots_df = (
        parse_watermarked_events(
            messages.filter(may_contain(F.col("payload"), CART, PURCHASE)), streams
        )
        .filter(is_event(CART, PURCHASE) & all_not_null(*PAIR))
        .withColumn("trigger", F.current_timestamp())
        .withColumn(
            "window",
            F.window(
                "timestamp",
                to_interval_string(slide + timeout),
                to_interval_string(slide),
            ),
        )
        .filter(is_event(PURCHASE) | in_slot)
        .groupBy(*PAIR, "window")
        .agg(
            F.collect_set(F.when(in_slot, action)).alias("actions"),
            F.min(F.when(~in_slot, action)).alias("later"),
        )
        .withColumn("this_trigger", F.current_timestamp())
    )
    return streams.to_view(
        slots_df,
        CART_TRIGGER,
        store,
        CART_OUTCOMES,
        lambda df: _get_changed_carts(df, timeout),
    )


def _get_changed_carts(slots_df: DataFrame, timeout: timedelta) -> DataFrame:
    """Return the carts whose add-to-cart event or first purchase within `timeout` arrived in this micro-batch."""
    time_desc = Window.partitionBy(*PAIR, "window").orderBy(F.desc("time"))
    slot_purchase = F.min(
        F.when(F.col("is_purchase"), F.struct("time", "trigger", "is_purchase"))
    ).over(time_desc)
    deadline = F.col("time") + to_micros(timeout)
    return (
        slots_df.select(*PAIR, "window", "later", "this_trigger", F.inline("actions"))
        .withColumn("next", F.coalesce(slot_purchase, "later"))
        .withColumn("purchase", F.when(F.col("next.time") <= deadline, F.col("next")))
        .filter(
            ~F.col("is_purchase")
            & F.col("this_trigger").isin(F.col("trigger"), F.col("purchase.trigger"))
        )
        .select(*PAIR, *map(F.timestamp_micros, ("time", deadline, "purchase.time")))
        .toDF(*CART_OUTCOMES.types)
    )


def get_resolved_carts(outcomes: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the carts that were purchased, or `abandoned` because they timed out before `as_of`.

    Without `as_of`, the input is treated as complete and every pending cart counts as abandoned.
    """
    if as_of is not None:
        outcomes = outcomes.filter(F.isnotnull("bought_at") | (F.col("due_at") < as_of))
    return outcomes.drop("due_at").withColumn("abandoned", F.isnull("bought_at"))


def abandoned_carts(outcomes: DataFrame) -> DataFrame:
    """Return the carts that have timed out without a purchase, most recent first."""
    resolved_df = get_resolved_carts(outcomes, datetime.now(UTC))
    return (
        resolved_df.filter("abandoned")
        .select(*PAIR, "carted_at")
        .orderBy(F.desc("carted_at"))
    )


def refresh_offers(
    events: DataFrame, store: ViewStore, mining_config: Mining = Mining()
) -> None:
    """Mine association rules from archived `events` and store each item's top offer for `start_offers`."""
    store.replace(
        ITEM_OFFERS, top_offers(mine_basket_patterns(events, mining_config).rules)
    )


def start_offers(
    messages: DataFrame, store: ViewStore, path: str, streams: StreamRunner
) -> StreamingQuery:
    """Append a cross-sell offer to the table at `path` for each add-to-cart event whose item has one stored."""
    offers_df = (
        decode(messages.filter(may_contain(F.col("payload"), CART)))
        .filter(is_event(CART))
        .join(store.read(ITEM_OFFERS), "itemid")
        .select("msg_offset", *PAIR, "offer", "confidence")
    )
    return streams.to_folder(offers_df, "offers", CART_TRIGGER, path)
