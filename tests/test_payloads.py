"""Tests for message decoding and encoding. All payloads, including the corrupted ones, are synthetic."""

import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from footfall.functions.payloads import (
    encode_event,
    may_contain,
    parse_object_array,
    set_json_timestamp,
    to_exact_bigint,
)
from footfall.functions.times import HOUR, floor_time, utc_day, utc_week
from footfall.plans import intake
from footfall.schemas import ARCHIVE_SCHEMA
from footfall.sources.topic import decode
from tests.builders import at, to_epoch_millis, collect_rows, make_df, write_rows
from tests.odd_shop import MALFORMED_PAYLOADS, INVALID_TIMESTAMPS, ITEM_IDS, SCHEMAS


def decode_payloads(spark, payloads, *columns: str) -> list[tuple]:
    messages_df = make_df(
        spark, enumerate(payloads), "msg_offset bigint, payload string"
    )
    return [
        row[1:] for row in collect_rows(decode(messages_df), "msg_offset", *columns)
    ]


def test_quoted_and_unquoted_numbers_decode_identically(spark):
    unquoted = {"timestamp": to_epoch_millis(at(1.5)), "visitorid": 7, "itemid": 90}
    quoted = {name: str(value) for name, value in unquoted.items()}
    rows = decode_payloads(
        spark, map(json.dumps, (unquoted, quoted)), "event_ts", "visitorid", "itemid"
    )
    assert rows == [(at(1.5), "7", "90")] * 2


def test_decode_requires_exactly_one_complete_json_object(spark):
    suffixes = [
        "{}",
        ", {}",
        "}",
        "]",
        "}]",
        "]]",
        "]}]",
        ', "more": 1',
        '}, {"more": 1',
    ]
    payloads = [
        *MALFORMED_PAYLOADS,
        "{'event': 'view'}",
        *('{"event": "view"}' + suffix for suffix in suffixes),
    ]
    assert set(decode_payloads(spark, payloads, "well_formed", "event")) == {
        (False, None)
    }


def test_json_truncated_at_any_position_is_rejected(spark):
    event = {"transactionid": "x", "event": "view", "client": {"tags": [{}]}}
    message = json.dumps(event)
    export = json.dumps([event, event])
    assert decode_payloads(
        spark,
        (message[:end] for end in range(len(message) + 1)),
        "well_formed",
        "event",
    ) == [
        *[(False, None)] * len(message),
        (True, "view"),
    ]
    files_df = make_df(
        spark, [(export[:end],) for end in range(len(export) + 1)], "content string"
    )
    assert collect_rows(files_df.filter(parse_object_array("content").isNotNull())) == [
        (export,)
    ]


def test_very_long_unquoted_id_is_preserved(spark):
    digits = "9" * 5000
    assert decode_payloads(
        spark, [f'{{"itemid": {digits}, "event": "view"}}'], "itemid", "event"
    ) == [(digits, "view")]


def test_invalid_field_does_not_affect_other_fields(spark):
    payloads = [
        json.dumps({"timestamp": time, "transactionid": {"a": 1}, "event": "view"})
        for time in INVALID_TIMESTAMPS
    ]
    rows = decode_payloads(
        spark, payloads, "well_formed", "event_ts", "transactionid", "event"
    )
    assert set(rows) == {(True, None, None, "view")}


def test_nested_and_misspelled_fields_are_ignored(spark):
    payload = json.dumps({"itemId": 1, "client": {"itemid": 2, "event": "view"}})
    assert decode_payloads(spark, [payload], "well_formed", "itemid", "event") == [
        (True, None, None)
    ]


def test_prefilter_keeps_unicode_escaped_matches(spark):
    payloads = [
        '{"event": "addtocart"}',
        '{"event": "\\u0061ddtocart"}',
        '{"event": "view"}',
        None,
    ]
    messages_df = make_df(
        spark, enumerate(payloads), "msg_offset bigint, payload string"
    )
    filtered_df = decode(messages_df.filter(may_contain(F.col("payload"), "addtocart")))
    assert collect_rows(filtered_df, "msg_offset", "event") == [
        (0, "addtocart"),
        (1, "addtocart"),
    ]


@pytest.mark.parametrize(
    "number, whole",
    [
        (4000.0, 4000),
        (2.0**53 - 1, 2**53 - 1),
        (2.0**53, None),
        (2.5, None),
        (float("nan"), None),
    ],
)
def test_to_exact_bigint_accepts_only_safe_integers(spark, number, whole):
    assert spark.range(1).select(to_exact_bigint(F.lit(number))).first()[0] == whole


def test_events_round_trip_through_json(spark):
    events_df = make_df(
        spark, [(item, item, item, 5e9, at(0.001)) for item in ITEM_IDS], ARCHIVE_SCHEMA
    )
    decoded_df = decode(events_df.select(encode_event().alias("payload")))
    assert collect_rows(
        decoded_df, "itemid", "visitorid", "event", "transactionid", "event_ts"
    ) == collect_rows(events_df)


def test_set_json_timestamp_changes_only_top_level_timestamp(spark):
    objects = [
        {},
        {"itemid": 10**2000},
        {
            "timestamp": "old",
            "a": 4000.0,
            "b": 4000,
            "c": "4000",
            "d": None,
            'e"\n': [1, {"timestamp": 2}],
            "f": True,
        },
    ]
    json_df = make_df(spark, enumerate(map(json.dumps, objects)), "n int, text string")
    updated_rows = collect_rows(
        json_df.select("n", set_json_timestamp(F.col("text"), F.lit(17)))
    )
    for original, (_, text) in zip(objects, updated_rows):
        assert json.dumps(json.loads(text), sort_keys=True) == json.dumps(
            original | {"timestamp": 17}, sort_keys=True
        )


def test_ingestion_rejects_json_with_trailing_content(spark, tmp_path):
    suffixes = [",null] junk", ',{"itemid":1}] junk', ',[{"itemid":1}]] junk']
    messages = [
        (offset, at(0), '{"event":"view"}' + suffix)
        for offset, suffix in enumerate(suffixes)
    ]
    files = [(suffix, '[{"event":"view"}]' + suffix) for suffix in suffixes]
    for name, rows in {"event_messages": messages, "event_files": files}.items():
        write_rows(tmp_path / f"{name}.parquet", SCHEMAS[name], rows)
    assert (
        collect_rows(intake.parse_messages(spark, str(tmp_path)), "event")
        == [(None,)] * 3
    )
    assert (
        collect_rows(intake.message_quarantine(spark, str(tmp_path)), "reason")
        == [("malformed",)] * 3
    )
    assert (
        collect_rows(intake.event_file_scan(spark, str(tmp_path)), "readable")
        == [(False,)] * 3
    )
    assert intake.publish_event_files(spark, str(tmp_path)).isEmpty()


def test_unquoted_decimal_ids_are_preserved_verbatim(spark):
    payload = (
        r'{"note": "\"itemid\": 1.5,", "itemid" : 12345678.0, "visitorid":1.50e3 }'
    )
    assert decode_payloads(
        spark, [payload, '{"itemid": 01.5}'], "itemid", "visitorid"
    ) == [("12345678.0", "1.50e3"), (None, None)]


def test_publish_preserves_non_timestamp_fields_verbatim(spark, tmp_path):
    fields = [
        '"event":"view","itemid":1,"c":{"a":1,"a":2}',
        '"price":0.12345678901234567890123,"far":[1e400,-0],"itemid":12345678.0',
        r'"note":"\"timestamp\":1},[7\\","inner":{"timestamp":[{}]}',
    ]
    old_timestamps = [
        '"timestamp":5',
        r'"ti\u006Destamp":{"a":[1,2]}',
        '"timestamp":null,"timestamp":"x"',
    ]
    content = (
        "["
        + ",".join(
            f"{{{timestamp},{fragment}}}"
            for timestamp, fragment in zip(old_timestamps, fields)
        )
        + "]"
    )
    write_rows(
        tmp_path / "event_files.parquet", SCHEMAS["event_files"], [("a.json", content)]
    )
    sent = collect_rows(
        intake.publish_event_files(spark, str(tmp_path)),
        "position",
        "payload",
        "timestamp",
    )
    assert [text for _, text, _ in sent] == [
        f'{{{fragment},"timestamp":{row[2]}}}' for fragment, row in zip(fields, sent)
    ]
    assert len(sent) == 3


def test_time_buckets_use_utc_and_round_down_before_epoch(spark):
    times_df = make_df(
        spark, [(datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),)], "time timestamp"
    )
    buckets_df = times_df.select(
        floor_time("time", HOUR).alias("hour"), utc_day("time"), utc_week("time")
    )
    assert collect_rows(buckets_df.toDF("hour", "day", "week")) == [
        (datetime(1969, 12, 31, 23, tzinfo=UTC), date(1969, 12, 31), date(1969, 12, 29))
    ]
