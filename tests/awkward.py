"""A small synthetic dataset covering the edge cases that the schemas allow.

Each column is sampled from a few values, so ties, duplicates and nulls are common. Timestamps
cluster around the 64-bit limits, the calendar limits, and day and week boundaries.
"""

import json
import math
import random
from pathlib import Path

from tests.builders import append_events, append_messages, to_epoch_ms
from tonearm.functions.clock import DAY_MS, MIN_TIMESTAMP_MS, HOUR_MS, MAX_TIMESTAMP_MS
from tonearm.schemas import EVENT_KINDS, EventKind

LEAST_LONG, GREATEST_LONG = -(2**63), 2**63 - 1

_BASE_TIMESTAMPS_MS = [
    to_epoch_ms(day) for day in ("2025-12-22", "2025-12-29", "2026-01-01", "2026-02-02")
]
_OFFSETS_MS = [
    0,
    1,
    999,
    1_000,
    5_000,
    5_001,
    600_000,
    600_001,
    1_800_000,
    1_800_001,
    DAY_MS,
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    -999,
    -1_000,
    -1_500,
    LEAST_LONG,
    GREATEST_LONG,
    1_767_225_600,
]
_EDGE_CASE_TIMESTAMPS += [
    MIN_TIMESTAMP_MS,
    MIN_TIMESTAMP_MS - 1,
    MAX_TIMESTAMP_MS,
    MAX_TIMESTAMP_MS + 1,
]
# The last two sort differently by code point than by UTF-16 code unit.
_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "é",
    'x|"\\\t',
    "～",
    "\U0001f3b5",
]

_FIELD_VALUES = {
    "sessionId": [None, 1, 1, 1, 2, -3, GREATEST_LONG],
    "userId": [None, None, 0, 1, 1, 1, 1, 2, -5, 2**32 - 1, 2**32],
    "itemInSession": [None, 0, 0, 1, -1],
    "level": [None, "free", "free", "paid", "paid", "Paid", "trial", ""],
    "registration": [
        *_EDGE_CASE_TIMESTAMPS,
        *_BASE_TIMESTAMPS_MS,
        *_BASE_TIMESTAMPS_MS,
    ],
    "success": [None, True, False, False, False],
    "page": [
        None,
        "Play",
        "Play",
        "Play",
        "play",
        "Advert",
        "Upgrade",
        "Confirm Upgrade",
    ],
    "status": [None, 200, 399, 400, 499, 500, 599, 600, -1, 65_535, 65_536],
    "duration": [None, 0.0, -0.0, -1.0, 1.5, 180.25] * 30 + [math.nan, math.inf],
    "lon": [None, 0.0, -0.0, -73.5, math.nan],
    "lat": [None, 40.25],
    "city": [None, "", "a"],
    "state": [None, "QA", "qa"],
    "zip": [None, "007"],
    "artist": [None, "", "a", "～", "\U0001f3b5"],
}
_MALFORMED_PAYLOADS = [None, b"", b" \r\n\t", b"null", b"[]", b"{}", b"7", b"\xff\xfe"]
_MALFORMED_PAYLOADS += [b"gateway error", b'{"ts":1,"userId":', b'[{"userId":1}]']
_MALFORMED_PAYLOADS += [b'{"userId":1,"city":"\xff"}']
_WRONG_TYPE_FIELDS = [
    {"ts": "12"},
    {"userId": 1.5},
    {"sessionId": 2**63},
    {"lat": "1"},
    {"zip": 123},
]
_WRONG_TYPE_FIELDS += [
    {"success": 1},
    {"userid": 4},
    {"extra": {"ts": [1]}},
    {"lon": 7},
    {"tags": []},
]


def _make_random_event(rng: random.Random, kind: EventKind) -> dict:
    event = {
        name: rng.choice(_FIELD_VALUES.get(name, _EDGE_CASE_STRINGS))
        for name in kind.schema.names
    }
    jittered_ts = rng.choice(_BASE_TIMESTAMPS_MS) + rng.choice([-1, 1]) * rng.choice(
        _OFFSETS_MS
    )
    return event | {
        "ts": rng.choice(_EDGE_CASE_TIMESTAMPS) if rng.random() < 0.1 else jittered_ts
    }


def make_edge_case_events(kind: EventKind, size: int = 600) -> list[dict]:
    rng = random.Random(kind.table)
    rows = [_make_random_event(rng, kind) for _ in range(size)]
    return rows + rng.sample(rows, size // 10)


def make_edge_case_messages(kind: EventKind, size: int = 400) -> list[dict]:
    """Generate messages in arrival order, spanning about two weeks."""
    rng = random.Random(kind.topic)
    offsets, rows = {0: -70, 1: 0, 7: 2**40}, []
    for i in range(size):
        arrived_ms = to_epoch_ms("2026-02-12") + i // 8 * 6 * HOUR_MS
        event = _make_random_event(rng, kind)
        if rng.random() < 0.7:
            event["ts"] = arrived_ms + rng.choice(
                [-DAY_MS - 1, -DAY_MS, 0, DAY_MS, DAY_MS + 1]
            )
        if rng.random() < 0.15:
            event |= rng.choice(_WRONG_TYPE_FIELDS)
        fields = {
            name: value for name, value in event.items() if _is_json_compliant(value)
        }
        payload = json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choice([1, 1, 1, 1, 2, 5, 63, 64, 65, 10_000_000])
        rows.append(
            {
                "partition_id": partition,
                "msg_offset": offsets[partition],
                "arrived_at": arrived_ms * 1000 + (i % 8 == 7),
                "value": (
                    rng.choice(_MALFORMED_PAYLOADS) if rng.random() < 0.1 else payload
                ),
            }
        )
    return rows


def _is_json_compliant(value: object) -> bool:
    return not isinstance(value, float) or math.isfinite(value)


def write_edge_case_tables(
    data_dir: str | Path, batch_index: int = 0, num_batches: int = 1
) -> None:
    """Write all eight tables, either in full or as one of `num_batches` consecutive batches."""

    def slice_batch(rows: list[dict]) -> list[dict]:
        return rows[
            len(rows)
            * batch_index
            // num_batches : len(rows)
            * (batch_index + 1)
            // num_batches
        ]

    for kind in EVENT_KINDS:
        append_events(data_dir, kind, slice_batch(make_edge_case_events(kind)))
        append_messages(data_dir, kind, slice_batch(make_edge_case_messages(kind)))
