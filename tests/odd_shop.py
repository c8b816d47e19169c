"""Generate two synthetic test datasets: one with edge-case and deliberately malformed rows, and one empty.

IDs and timestamps are sampled from small pools, so ties, duplicates and boundary values are common.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa

from tests.builders import (
    TIMESTAMP_TYPE,
    MESSAGE_ARROW_SCHEMA,
    at,
    to_epoch_millis,
    write_rows,
)

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
SCHEMAS = {
    "raw_events": pa.schema(
        {
            "itemid": TEXT,
            "visitorid": TEXT,
            "event": TEXT,
            "transactionid": pa.float64(),
            "timestamp": TIMESTAMP_TYPE,
        }
    ),
    "event_messages": MESSAGE_ARROW_SCHEMA,
    "event_files": pa.schema({"file_name": TEXT, "content": TEXT}),
    "count_snapshots": pa.schema(
        {"id": TEXT, "event": TEXT, "count": INT, "time_stamp": TIMESTAMP_TYPE}
    ),
    "rate_writes": pa.schema(
        {"write_id": LONG, "window_start": TIMESTAMP_TYPE, "window_end": TIMESTAMP_TYPE}
        | dict.fromkeys(["n_view", "addtocart", "transaction"], INT)
    ),
    "events": pa.schema(
        {
            "event_id": LONG,
            "ts": pa.timestamp("us"),
            "user_id": LONG,
            "event_type": TEXT,
            "props": TEXT,
        }
    ),
}
SCHEMAS["recent_rate_writes"] = SCHEMAS["rate_writes"]

ITEM_IDS = [
    None,
    "",
    "7",
    "07",
    "7 ",
    "7.0",
    "10",
    "x",
    "X",
    "é",
    "～",
    "\U0001f6d2",
    'a"b\\',
    "9\n",
]
VISITOR_IDS = [None, "", "1 ", "é", *map(str, range(120))]
EVENT_TYPES = [
    *["view"] * 8,
    *["addtocart"] * 3,
    *["transaction"] * 3,
    None,
    "",
    "View",
    "wishlist",
]
TRANSACTION_IDS = [
    None,
    None,
    1.0,
    2.0,
    3.0,
    0.0,
    -4.0,
    2.5,
    5e9,
    2.0**53,
    float("nan"),
    float("inf"),
]
DAY_OFFSETS = [-15, -14, -14, -13, -8, -7, -7, -1, 0]
SECOND_OFFSETS = [
    -0.001,
    0,
    0.001,
    10,
    29.999,
    30,
    60,
    1800,
    1800.001,
    3580,
    3600,
    3600.001,
    5400,
    86399.999,
]
PRE_EPOCH_TIMESTAMP = datetime(1969, 12, 31, 23, 59, 59, 999999, UTC)
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2025-04-28",
    0,
    "0",
    -5,
    17458000000000000,
    1745800000000.5,
    "12\n",
    True,
]
# Epoch seconds parsed as milliseconds give a valid timestamp in January 1970.
EDGE_CASE_TIMESTAMPS = [*INVALID_TIMESTAMPS, 1745800000]
JSON_TRANSACTION_IDS = [
    None,
    4000,
    4000.0,
    2.5,
    2**31 - 1,
    2**31,
    -(2**31),
    -(2**31) - 1,
    1e20,
    "4000",
    "4.5",
    "NaN",
    [1],
]
NON_OBJECT_PAYLOADS = [None, "", " ", "ping", "17", "null", "[]", '[{"event": "view"}]']
MALFORMED_PAYLOADS = [*NON_OBJECT_PAYLOADS, '{"event": "vi', '{"event": "view"} x']
MALFORMED_FILE_CONTENTS = [
    None,
    "",
    "failed",
    "{}",
    "[1]",
    "[null]",
    '[{"event": "view"}, 2]',
    '[{"event": "view"}',
    "[{}] x",
]


def write_empty_tables(output_dir: Path) -> str:
    for name, schema in SCHEMAS.items():
        write_rows(output_dir / f"{name}.parquet", schema, [])
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write each table as a directory of three Parquet files, with rows in random order."""
    rng = random.Random(seed)
    tables = {
        "raw_events": _generate_raw_events(rng),
        "event_messages": _generate_messages(rng),
        "event_files": _files(rng),
        "count_snapshots": _generate_snapshots(rng),
        "rate_writes": _generate_rate_writes(rng),
        "events": _generate_tracker_log(rng),
        "recent_rate_writes": _generate_rate_writes(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            write_rows(
                output_dir / f"{name}.parquet" / f"{part}.parquet",
                SCHEMAS[name],
                rows[part::3],
            )
    return str(output_dir)


def _random_timestamp(rng: random.Random) -> datetime:
    return at(rng.choice(DAY_OFFSETS) * 86400 + rng.choice(SECOND_OFFSETS))


def _generate_raw_events(rng: random.Random) -> list[tuple]:
    rows = []
    for visitor_id in VISITOR_IDS:
        item_ids = rng.sample(ITEM_IDS, rng.randint(1, 4))
        for _ in range(rng.randint(1, 25)):
            event_time = rng.choices(
                [_random_timestamp(rng), None, datetime(1970, 1, 21, tzinfo=UTC)],
                [30, 1, 1],
            )[0]
            rows.append(
                (
                    rng.choice(item_ids),
                    visitor_id,
                    rng.choice(EVENT_TYPES),
                    rng.choice(TRANSACTION_IDS),
                    event_time,
                )
            )
    for visitor_id, n_timestamps in (("robot", 31), ("almost robot", 30)):
        rows += [
            (rng.choice(ITEM_IDS), visitor_id, "view", None, at(second - 7200))
            for second in range(n_timestamps)
        ]
    rows += [
        ("7", "0", "view", None, event_time)
        for event_time in (PRE_EPOCH_TIMESTAMP, at(0.000999))
    ]
    cart_removals = [
        ("7", visitor_id, "removefromcart", None, None)
        for visitor_id in (None, "", "1", "1")
    ]
    return rows + rng.sample(rows, 60) + cart_removals + [(None,) * 5] * 2


def _generate_json_event(rng: random.Random, event_time: datetime) -> dict:
    event = {
        "timestamp": rng.choices(
            [
                to_epoch_millis(event_time),
                str(to_epoch_millis(event_time)),
                rng.choice(EDGE_CASE_TIMESTAMPS),
            ],
            [8, 1, 1],
        )[0],
        "visitorid": rng.choice([*VISITOR_IDS[:12], *range(12)]),
        "event": rng.choice(EVENT_TYPES),
        "itemid": rng.choice([*ITEM_IDS, *[7] * 12]),
        "transactionid": rng.choice(JSON_TRANSACTION_IDS),
        "itemId": 5,
        "client": {"event": "transaction", "timestamp": 1},
    }
    return dict(rng.sample(list(event.items()), rng.choice([5, 7, 7, 7, 7])))


def _generate_messages(rng: random.Random) -> list[tuple]:
    messages = []
    for _ in range(700):
        event_time = at(rng.choice(SECOND_OFFSETS[:-1]))
        payload = json.dumps(
            _generate_json_event(rng, event_time),
            indent=rng.choice([None, 1]),
            ensure_ascii=rng.random() < 0.5,
        )
        messages.append(
            (
                event_time
                + timedelta(seconds=rng.choice([-2, 0, 0.0005, 10, 20, 30, 600, 3600])),
                payload,
            )
        )
    messages += rng.sample(messages, 40) + [
        (at(rng.choice(SECOND_OFFSETS)), payload)
        for payload in [*MALFORMED_PAYLOADS, "{}"]
    ]
    messages.sort(key=lambda message: message[0])
    return [(3 * offset, *message) for offset, message in enumerate(messages)]


def _files(rng: random.Random) -> list[tuple]:
    contents = [
        json.dumps(
            [
                _generate_json_event(rng, _random_timestamp(rng))
                for _ in range(n_events)
            ],
            indent=rng.choice([None, 1]),
        )
        for n_events in (0, 1, 40, 150, 150)
    ]
    return [
        (f"{rng.choice('aZé')}{n}.json", content)
        for n, content in enumerate([*contents, "[{}]", *MALFORMED_FILE_CONTENTS])
    ]


def _generate_snapshots(rng: random.Random) -> list[tuple]:
    counts = [None, 0, 5, 5, 90, 2**31 - 1]
    return [
        (f"id{n}", rng.choice(EVENT_TYPES), rng.choice(counts), _random_timestamp(rng))
        for n in range(400)
    ]


def _generate_rate_writes(rng: random.Random) -> list[tuple]:
    window_starts = [
        at(rng.choice([-86400, -3600, 0]) + 10 * rng.randint(-35, 3))
        for _ in range(300)
    ]
    counts = [None, None, 0, 3, 2**31 - 1]
    return [
        (2 * n, start, start + timedelta(seconds=10), *rng.choices(counts, k=3))
        for n, start in enumerate(window_starts)
    ]


def _generate_tracker_log(rng: random.Random) -> list[tuple]:
    timestamps = [
        None,
        datetime(2024, 3, 31, 2, 30, 0, 999999),
        datetime(2024, 1, 1),
        PRE_EPOCH_TIMESTAMP.replace(tzinfo=None),
    ]
    event_types = ["view", "click", "purchase", "signup", "Click", None]
    json_objects = [
        "{}",
        '{"k": 5}',
        '{"k": "é "}',
        '{"k": null}',
        '{"K": 1}',
        '{"a": {"k": 1}}',
    ]
    props = [None, "", *json_objects, '[{"k": 1}]', '{"k": 1']
    return [
        (
            n // 2,
            *map(rng.choice, (timestamps, [None, 0, -3, 2**40], event_types, props)),
        )
        for n in range(120)
    ]
