"""Tests for topics and event publishing. Host names and messages are synthetic."""

import json
import time

import pytest
from pyspark.sql import functions as F

from footfall.jobs.publish import publish
from footfall.schemas import EXPORT_SCHEMA
from footfall.sources.exports import read_exports
from footfall.sources.folders import Folder
from footfall.sources.topic import FolderTopic, KafkaTopic, decode, open_topic
from tests.builders import START, payload, collect_rows, make_df


def test_open_topic_parses_kafka_and_folder_locations():
    assert open_topic("kafka://a.example:9092,b.example:9092") == KafkaTopic(
        "a.example:9092,b.example:9092"
    )
    assert open_topic("kafka://a.example/clicks?minPartitions=8") == KafkaTopic(
        "a.example", "clicks", {"minPartitions": "8"}
    )
    assert open_topic("/data/topic?maxFilesPerTrigger=2") == FolderTopic(
        "/data/topic", {"maxFilesPerTrigger": "2"}
    )


def test_kafka_source_defaults_to_latest_offset_and_own_consumer_group():
    options = KafkaTopic("a.example").source_options("speed_layer")
    assert (options["startingOffsets"], options["groupIdPrefix"]) == (
        "latest",
        "speed_layer",
    )
    replay_topic = KafkaTopic("a.example", options={"startingOffsets": "earliest"})
    assert replay_topic.source_options("speed_layer")["startingOffsets"] == "earliest"


def test_kafka_records_round_trip_and_tolerate_invalid_utf8(spark):
    text = json.dumps({"itemid": "é"}, ensure_ascii=False)
    records = [(0, START, text.encode()), (1, START, b"\xff\xfe"), (2, START, None)]
    messages_df = KafkaTopic.from_records(
        make_df(spark, records, "offset bigint, timestamp timestamp, value binary")
    )
    assert collect_rows(decode(messages_df), "msg_offset", "itemid") == [
        (0, "é"),
        (1, None),
        (2, None),
    ]
    assert collect_rows(
        KafkaTopic.to_records(messages_df.filter("msg_offset = 0"))
    ) == [(text.encode(),)]


def test_publish_preserves_fields_and_sets_timestamp_to_send_time(spark, tmp_path):
    events = [
        json.loads(payload(0, item=item, referrer={"timestamp": 1}))
        for item in ("a", "b")
    ]
    exports_dir = tmp_path / "exports"
    topic = FolderTopic(str(tmp_path / "topic"))
    exports_dir.mkdir()
    (exports_dir / "many lines.json").write_text(json.dumps(events, indent=2))
    (exports_dir / "cut off.json").write_text(json.dumps(events)[:-5])

    start_ms = int(time.time() * 1000)
    publish(read_exports(spark, str(exports_dir)), topic)
    sent = [
        json.loads(text)
        for _, text in collect_rows(decode(topic.read(spark)), "itemid", "payload")
    ]
    assert all(
        start_ms <= message["timestamp"] <= time.time() * 1000 for message in sent
    )
    assert [message | {"timestamp": 0} for message in sent] == [
        event | {"timestamp": 0} for event in events
    ]


def test_publish_rarely_assigns_duplicate_timestamps_per_visitor(spark, tmp_path):
    events = [{"visitorid": n // 2} for n in range(40_000)]
    topic = FolderTopic(str(tmp_path))
    publish(make_df(spark, [("a.json", json.dumps(events))], EXPORT_SCHEMA), topic)
    assert decode(topic.read(spark)).select(
        "visitorid", "timestamp"
    ).distinct().count() > 0.95 * len(events)


def test_offsets_are_unique_and_increase_across_sends(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for text in "ab":
        topic.send(spark.range(500).select(F.lit(text).alias("payload")))
    offsets, payloads = zip(*collect_rows(topic.read(spark), "msg_offset", "payload"))
    assert len(set(offsets)) == 1000 and "".join(payloads) == "a" * 500 + "b" * 500


def test_retrying_interrupted_send_delivers_exactly_once(spark, tmp_path, monkeypatch):
    topic = FolderTopic(str(tmp_path))
    original_move_to = Folder.move_to
    messages_df = spark.range(0, 9, 1, 3).select(
        F.col("id").cast("string").alias("payload")
    )

    def move_then_fail(file, target):
        original_move_to(file, target)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_to", move_then_fail)
        topic.send(messages_df, "first")
    for _ in range(2):
        topic.send(messages_df, "first")
    assert collect_rows(topic.read(spark), "payload") == collect_rows(messages_df)
