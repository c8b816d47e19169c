"""Tests for streaming ingest, validation and replay across restarts. All messages are synthetic."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from footfall.plans.intake import raw_ingest
from footfall.sources.topic import FolderTopic, decode
from footfall.streaming.events import build_dedup_group_columns
from footfall.streaming.ingest import (
    read_accepted_events,
    read_quarantined_messages,
    start_ingest,
    start_replay,
    start_validation,
)
from footfall.streaming.monitor import format_progress
from footfall.streaming.runner import LostCheckpointError, await_queries
from tests.builders import (
    at,
    make_events_df,
    to_epoch_millis,
    payload,
    collect_rows,
    write_rows,
)
from tests.odd_shop import SCHEMAS


def test_dedup_keeps_lowest_offset_among_many_duplicates(inbox, archive, streams):
    inbox.deliver(
        payload(0, item="z first"),
        *(payload(0, item=f"copy {n}") for n in range(25_000)),
    )
    inbox.deliver(payload(0, item="other file"))
    await_queries(start_ingest(inbox.stream(), archive, streams))
    assert collect_rows(archive.read(), "itemid") == [("z first",)]


def test_restart_restores_dedup_state_and_watermark(inbox, archive, streams):
    inbox.deliver(payload(100, item="first run"), payload(None, item="untimed"))
    await_queries(start_ingest(inbox.stream(), archive, streams))
    inbox.deliver(
        payload(100, item="copy"),
        payload(None, item="untimed copy"),
        payload(80, item="late"),
        payload(80.001, item="just in time"),
    )
    resumed_query = start_ingest(inbox.stream(), archive, streams)
    await_queries(resumed_query)
    await_queries(start_ingest(inbox.stream(), archive, streams))

    assert collect_rows(archive.read(), "itemid") == [
        ("first run",),
        ("just in time",),
        ("untimed",),
    ]
    assert "read 4 rows" in format_progress(resumed_query.recentProgress[0])
    assert "dropped 1 as late" in format_progress(resumed_query.recentProgress[0])


def test_dedup_state_is_bounded_by_watermark(inbox, archive, streams):
    inbox.deliver(*(payload(second) for second in range(500)))
    query = start_ingest(inbox.stream(), archive, streams)
    await_queries(query)
    state = query.lastProgress.stateOperators[0]
    assert (state.numRowsTotal, state.numShufflePartitions) == (
        20,
        streams.state_partitions,
    )
    assert "rocksdbPutCount" in state.customMetrics


def test_raw_ingest_uses_rocksdb_state_store_even_for_small_topic(
    spark, odd_shop, streams, monkeypatch
):
    monkeypatch.setattr("footfall.plans.intake.new_streams", lambda _: streams)
    raw_ingest(spark, odd_shop)
    assert (
        "RocksDBStateStoreProvider"
        in Path(streams.checkpoint("ingest"), "offsets", "0").read_text()
    )


def test_future_events_are_stored_once_without_making_other_events_late(
    inbox, archive, streams
):
    future_seconds = [16, 17, 18, 19, 20, 10**9]
    for batch in (future_seconds, [5, *future_seconds]):
        inbox.deliver(*map(payload, batch))
        await_queries(
            start_ingest(
                inbox.stream(),
                archive,
                replace(streams, max_lead=timedelta(seconds=15)),
            )
        )
    assert collect_rows(archive.read(), "timestamp") == [
        (at(second),) for second in (5, *future_seconds)
    ]


def test_dedup_groups_stay_small_with_skewed_and_null_timestamps(spark):
    timestamp_col = F.when(
        F.col("id") % 2 == 0, to_epoch_millis(at(0)) + F.col("id") * 6
    )
    events_df = spark.range(600_000).select(
        F.col("id").cast("string").alias("visitorid"), timestamp_col.alias("timestamp")
    )
    assert (
        events_df.groupBy(*build_dedup_group_columns(8).values())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 800
    )


def test_output_files_per_trigger_is_configurable(inbox, archive, streams):
    inbox.deliver(*(payload(second) for second in range(200)))
    await_queries(
        start_ingest(
            inbox.stream(),
            archive,
            replace(streams, state_partitions=6, output_files=2),
        )
    )
    assert (len(archive.read().inputFiles()), archive.read().count()) == (2, 200)


def test_ingest_raises_when_checkpoint_is_lost(inbox, archive, streams, tmp_path):
    inbox.deliver(payload(0))
    await_queries(start_ingest(inbox.stream(), archive, streams))
    with pytest.raises(LostCheckpointError):
        start_ingest(
            inbox.stream(),
            archive,
            replace(streams, checkpoints=str(tmp_path / "elsewhere")),
        )


def test_each_message_is_accepted_or_quarantined_once_across_restarts(
    spark, inbox, streams, tmp_path
):
    path = str(tmp_path / "screened")
    for batch in (
        [payload(0), "{"],
        [payload(None), payload(1, item=""), payload(2)],
        [],
    ):
        inbox.deliver(*batch)
        await_queries(start_validation(inbox.stream(), path, streams))
    reasons = collect_rows(
        read_quarantined_messages(spark, path), "msg_offset", "reason"
    )
    assert reasons == [(1, "malformed"), (2, "bad_time"), (3, "no_item")]
    assert collect_rows(read_accepted_events(spark, path), "msg_offset") == [(0,), (4,)]


def test_replay_publishes_each_event_once_as_archive_grows(
    spark, inbox, archive, streams, tmp_path
):
    topic = FolderTopic(str(tmp_path / "replayed"))
    make_events_df(spark, [(0, "v", "view", "history")]).write.parquet(
        archive.folder.path
    )
    await_queries(start_replay(archive, topic, streams))

    archive.append(make_events_df(spark, [(1, "v", "view", "loaded")]))
    inbox.deliver(payload(2, item="streamed"))
    await_queries(start_ingest(inbox.stream(), archive, streams))
    await_queries(start_replay(archive, topic, streams))
    await_queries(start_replay(archive, topic, streams))

    assert collect_rows(archive.read(), "itemid") == [
        ("history",),
        ("loaded",),
        ("streamed",),
    ]
    assert collect_rows(
        decode(topic.read(spark)), "itemid", "event_ts"
    ) == collect_rows(archive.read(), "itemid", "timestamp")
    assert len(set(collect_rows(topic.read(spark), "msg_offset"))) == 3


def test_non_hidden_history_files_are_read_and_replayed_alongside_new_data(
    spark, inbox, archive, streams, tmp_path
):
    file_names = [
        "shop-events",
        "legacy",
        "s",
        "load",
        "loads2",
        "streamed-old",
        "part-0",
    ]
    for name in [*file_names, "_hidden", ".hidden"]:
        write_rows(
            Path(archive.folder.path, name),
            SCHEMAS["raw_events"],
            [(name, "v", "view", None, at(0))],
        )
    topic = FolderTopic(str(tmp_path / "replayed"))
    await_queries(start_replay(archive, topic, streams))
    archive.append(make_events_df(spark, [(1, "v", "view", "loaded")]))
    inbox.deliver(payload(2, item="ingested"))
    await_queries(start_ingest(inbox.stream(), archive, streams))
    await_queries(start_replay(archive, topic, streams))

    expected = sorted((name,) for name in [*file_names, "loaded", "ingested"])
    assert (
        collect_rows(archive.read(), "itemid")
        == collect_rows(decode(topic.read(spark)), "itemid")
        == expected
    )
