"""Orchestration of ingestion, the batch layer and the speed layer."""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql.streaming import StreamingQuery

from footfall.analytics.items import item_counts, top_items
from footfall.jobs.batch_views import load_window_counts, refresh_batch_views
from footfall.sources.archive import Archive
from footfall.sources.topic import Topic
from footfall.sources.views import DASHBOARD_VIEWS, TOP_ITEMS, ViewStore
from footfall.streaming.ingest import start_ingest
from footfall.streaming.runner import StreamRunner, await_queries
from footfall.streaming.speed import start_speed_layer

# Separate consumer groups let ingestion and the live views each consume every message independently.
INGEST_GROUP = "batch_layer"
SPEED_GROUP = "speed_layer"


def start_live(
    topic: Topic, archive: Archive, store: ViewStore, streams: StreamRunner
) -> Iterator[StreamingQuery]:
    """Yield the ingestion query and both live view queries, starting them lazily on iteration."""
    yield start_ingest(topic.stream(archive.spark, INGEST_GROUP), archive, streams)
    yield from start_speed_layer(
        topic.stream(archive.spark, SPEED_GROUP), store, streams
    )


def catch_up(
    topic: Topic, archive: Archive, store: ViewStore, streams: StreamRunner
) -> None:
    """Ingest the topic backlog, then rebuild the top items view from the full archive."""
    await_queries(
        start_ingest(
            topic.stream(archive.spark, INGEST_GROUP),
            archive,
            replace(streams, drain=True),
        )
    )
    store.replace(TOP_ITEMS, top_items(item_counts(archive.read())))


def set_up_views(
    topic: Topic, archive: Archive, store: ViewStore, streams: StreamRunner
) -> None:
    """Create all dashboard views in `store` and populate them from the archive and the topic backlog."""
    for view in DASHBOARD_VIEWS:
        store.create(view)
    events = archive.read()
    refresh_batch_views(events, store)
    load_window_counts(events, store)
    await_queries(
        start_speed_layer(
            topic.stream(archive.spark, SPEED_GROUP),
            store,
            replace(streams, drain=True),
        )
    )
