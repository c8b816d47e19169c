"""Batch subcommands that write to the views, the archive or the topic."""

import logging
from argparse import Namespace

from pyspark.sql import SparkSession

from footfall.analytics.baskets import Mining
from footfall.cli.options import MINING_OPTIONS, Command
from footfall.jobs import batch_views, forgetting, item_totals, system, upkeep
from footfall.jobs.publish import publish
from footfall.jobs.repair import repair_rates
from footfall.schemas import TRACKER_SCHEMA
from footfall.sources.archive import Archive
from footfall.sources.exports import read_exports
from footfall.sources.stores import open_view_store
from footfall.sources.tracker import parse_tracker_events
from footfall.streaming.carts import refresh_offers
from footfall.streaming.runner import StreamRunner

log = logging.getLogger(__name__)


def _mining_config(args: Namespace) -> Mining:
    return Mining(min_support=args.min_support, min_confidence=args.min_confidence)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the five batch views from the archive."""
    events = Archive(spark, args.archive).read()
    store = open_view_store(spark, args.views)
    batch_views.refresh_batch_views(
        events, store, _mining_config(args), args.keep_conversion_history
    )


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Ingest the topic backlog, then rebuild the top items view."""
    system.catch_up(
        args.topic,
        Archive(spark, args.archive),
        open_view_store(spark, args.views),
        StreamRunner(args.checkpoints),
    )


def window_counts(spark: SparkSession, args: Namespace) -> None:
    """Upsert the archive's event counts per 30-second window."""
    batch_views.load_window_counts(
        Archive(spark, args.archive).read(), open_view_store(spark, args.views)
    )


def count_items(spark: SparkSession, args: Namespace) -> None:
    """Store the archive's item counts as the baseline for the item-counts live view."""
    item_totals.refresh_batch_counts(
        Archive(spark, args.archive).read(), open_view_store(spark, args.views)
    )


def add_load(spark: SparkSession, args: Namespace) -> None:
    """Merge a numbered incremental load into the stored item totals."""
    if not item_totals.apply_load(
        Archive(spark, args.events).read(),
        args.number,
        open_view_store(spark, args.views),
    ):
        log.info("Load %d was applied before; the totals are unchanged", args.number)


def mine_offers(spark: SparkSession, args: Namespace) -> None:
    """Store each item's top cross-sell recommendation for the offers stream."""
    refresh_offers(
        Archive(spark, args.archive).read(),
        open_view_store(spark, args.views),
        _mining_config(args),
    )


def publish_exports(spark: SparkSession, args: Namespace) -> None:
    """Publish events from export files to the topic, timestamped with the current time."""
    publish(read_exports(spark, args.exports), args.topic)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill exported events that are missing from the archive."""
    added_events = upkeep.backfill(
        read_exports(spark, args.exports), Archive(spark, args.archive)
    )
    log.info("Added %d events", added_events.count())


def import_tracker(spark: SparkSession, args: Namespace) -> None:
    """Import events from an external tracker into the archive."""
    tracker_log = spark.read.schema(TRACKER_SCHEMA).parquet(args.tracker_log)
    log.info(
        "Added %d events",
        Archive(spark, args.archive).append(parse_tracker_events(tracker_log)).count(),
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated copy of the archive, partitioned by day."""
    upkeep.compact(Archive(spark, args.archive).read(), args.target)


def expire(spark: SparkSession, args: Namespace) -> None:
    """Write a new archive with expired rows rolled up into daily counts."""
    forgetting.apply_retention(
        Archive(spark, args.archive),
        Archive(spark, args.target),
        args.as_of,
        args.days_kept,
    )


def erase(spark: SparkSession, args: Namespace) -> None:
    """Write a new archive excluding visitors who requested erasure."""
    forgetting.erase_visitors(
        Archive(spark, args.archive),
        Archive(spark, args.target),
        spark.read.parquet(args.requests),
    )


def repair(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the event rate view against the archive."""
    repaired = repair_rates(
        Archive(spark, args.archive).read(args.day), open_view_store(spark, args.views)
    )
    log.info(
        "Windows by status: %s", dict(repaired.groupBy("status").count().collect())
    )


def set_up(spark: SparkSession, args: Namespace) -> None:
    """Create all dashboard views and populate them from the archive and the topic backlog."""
    archive = Archive(spark, args.archive)
    store = open_view_store(spark, args.views)
    system.set_up_views(args.topic, archive, store, StreamRunner(args.checkpoints))


COMMANDS = [
    Command("set-up", set_up, ["--topic", "--archive", "--views", "--checkpoints"]),
    Command(
        "refresh",
        refresh,
        ["--archive", "--views", *MINING_OPTIONS, "--keep-conversion-history"],
    ),
    Command("catch-up", catch_up, ["--topic", "--archive", "--views", "--checkpoints"]),
    Command("window-counts", window_counts, ["--archive", "--views"]),
    Command("count-items", count_items, ["--archive", "--views"]),
    Command("add-load", add_load, ["--events", "--number", "--views"]),
    Command("mine-offers", mine_offers, ["--archive", "--views", *MINING_OPTIONS]),
    Command("publish", publish_exports, ["--exports", "--topic"]),
    Command("backfill", backfill, ["--exports", "--archive"]),
    Command("import", import_tracker, ["--tracker-log", "--archive"]),
    Command("compact", compact, ["--archive", "--target"]),
    Command("expire", expire, ["--archive", "--target", "--as-of", "--days-kept"]),
    Command("erase", erase, ["--archive", "--target", "--requests"]),
    Command("repair", repair, ["--archive", "--views", "--day"]),
]
