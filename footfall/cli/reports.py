"""Reporting subcommands that print a preview or write the full result to Parquet."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import audits, dashboard, sketches
from footfall.cli.options import Command
from footfall.jobs.batch_views import run_sql_query
from footfall.jobs.item_totals import merged_counts
from footfall.models.reports import read_reports
from footfall.plans.catalogue import PLANS
from footfall.sources import views
from footfall.sources.archive import Archive
from footfall.sources.stores import ParquetViews, open_view_store
from footfall.streaming import carts, speed
from footfall.streaming.visits import read_all_sessions

PREVIEW_ROWS = 50

# Maps each dashboard panel to its source view and query.
PANELS = {
    "latest-counts": (views.REAL_TIME_VIEW, dashboard.latest_counts),
    "daily-increase": (views.REAL_TIME_VIEW, dashboard.daily_increase),
    "rate-series": (views.EVENT_RATE, dashboard.rate_series),
    "recent-rates": (views.EVENT_RATE, dashboard.recent_rates),
    "rate-rollups": (views.EVENT_RATE, dashboard.rate_rollups),
    "silences": (views.EVENT_RATE, dashboard.silences),
    "top-items": (views.TOP_ITEMS, dashboard.top_items_panels),
    "abandoned-items": (views.TOP_ABANDONED, dashboard.abandoned_chart),
    "conversion": (views.CONVERSION, dashboard.conversion_gauges),
    "itemsets": (views.ITEMSETS, dashboard.itemset_panel),
    "rules": (views.RULES, dashboard.rule_panel),
    "abandoned-carts": (carts.CART_OUTCOMES, carts.abandoned_carts),
    "live-top-items": (speed.LIVE_TOP_ITEMS, dashboard.latest_window),
    "live-conversion": (speed.LIVE_CONVERSION, dashboard.recent_rates),
    "live-visitors": (speed.LIVE_VISITORS, dashboard.recent_rates),
}
TOPIC_AUDITS = {
    "fields": audits.field_census,
    "narrow-schema": audits.narrow_schema_losses,
    "lateness": audits.lateness,
    "delays": sketches.arrival_delays,
    "duplicates": audits.dedup_losses,
}


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(PREVIEW_ROWS, truncate=60)


def panel(spark: SparkSession, args: Namespace) -> None:
    """Run a dashboard panel's query."""
    view, query = PANELS[args.name]
    _write_or_show(query(open_view_store(spark, args.views).read(view)), args)


def item_counts(spark: SparkSession, args: Namespace) -> None:
    """Merge the stored batch and live item counts."""
    _write_or_show(merged_counts(open_view_store(spark, args.views)), args)


def visits(spark: SparkSession, args: Namespace) -> None:
    """Read the table written by the sessions command."""
    _write_or_show(read_all_sessions(spark, args.sessions), args)


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List superseded Parquet view directories that are no longer read."""
    for path in ParquetViews(spark, args.views).superseded():
        print(path)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against the archive."""
    _write_or_show(
        run_sql_query(Archive(spark, args.archive).read(), args.question), args
    )


def audit(spark: SparkSession, args: Namespace) -> None:
    """Run a data quality audit on the topic's messages."""
    _write_or_show(TOPIC_AUDITS[args.name](args.topic.read(spark)), args)


def plan(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined plan against a data directory."""
    _write_or_show(PLANS[args.name](spark, args.tables), args)


def reports(spark: SparkSession, args: Namespace) -> None:
    """List holdout evaluation metrics for each run of a model's plan."""
    _write_or_show(read_reports(spark, args.model), args)


COMMANDS = [
    Command(
        "panel",
        panel,
        ["--views", "--output"],
        menu={name: query for name, (_, query) in PANELS.items()},
    ),
    Command("item-counts", item_counts, ["--views", "--output"]),
    Command("visits", visits, ["--sessions", "--output"]),
    Command("superseded", superseded, ["--views"]),
    Command("sql", sql, ["question", "--archive", "--output"]),
    Command("audit", audit, ["--topic", "--output"], menu=TOPIC_AUDITS),
    Command("plan", plan, ["--tables", "--output"], menu=PLANS),
    Command("reports", reports, ["model", "--output"]),
]
