"""A small dataset of edge cases: ties, window boundaries, nulls, duplicates and hot keys.

All data, including the corrupted messages, is synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from event_refinery.contract.reservations import (
    CONFIRMED,
    EVENT_TYPES,
    HOLD_CREATED,
    REJECTED,
    TOPIC,
)
from tests.builders import (
    ABSENT,
    compact,
    make_event,
    to_iso,
    make_bronze_row,
    make_event_row,
    make_uuid,
)

_HOLDERS = ["ana", "ana", "ana", "Ana", "ana ", "bo", "é", "é", 'q"\\\x1f', "7", "🎟"]
_MALFORMED_MESSAGES = [
    None,
    "",
    " ",
    "{",
    "[]",
    "null",
    "7",
    '{"eventId":NaN}',
    "{}",
    '"eventId":1}',
]
_EDGE_CASE_VALUES = [
    ABSENT,
    None,
    "",
    1,
    1.0,
    "1",
    True,
    [],
    {},
    "2025-05-10",
    "2025-05-10T10:00:00+02:00",
]


def _skewed_id(rng, first_id, count):
    """Pick one of ``count`` IDs, returning the hot key ``first_id`` about a third of the time."""
    return first_id if rng.random() < 1 / 3 else first_id + rng.randrange(count)


def _random_timestamp(rng, start_day, num_days):
    """Pick a timestamp within 1 microsecond of a coarse grid, so ties and window boundaries are common."""
    return datetime(2025, 5, start_day, tzinfo=UTC) + timedelta(
        hours=6 * rng.randrange(4 * num_days),
        minutes=rng.choice([-5, 0, 0, 1, 5, 10, 15, 20, 30, 60]),
        microseconds=rng.choice([0, 0, 0, 0, 1, -1]),
    )


def _truncate_to_millis(timestamp):
    return timestamp - timedelta(microseconds=timestamp.microsecond % 1000)


def _make_event_content(event_number):
    """Build an event seeded by ``event_number``, so uncorrupted duplicates have identical content."""
    rng = random.Random(event_number)
    event_type = rng.choice(
        [*EVENT_TYPES, HOLD_CREATED, HOLD_CREATED, CONFIRMED, REJECTED]
    )
    occurred_at = (
        _random_timestamp(rng, 7, 3)
        if event_number < 400
        else _random_timestamp(rng, 10, 2)
    )
    payload = (
        {"holdId": make_uuid(_skewed_id(rng, 5000, 150))}
        if event_type != REJECTED
        else {}
    )
    if event_type == HOLD_CREATED:
        payload["expiresAt"] = to_iso(
            occurred_at + timedelta(minutes=rng.choice([-20, 0, 5, 15, 9000]))
        )
    resource_id = make_uuid(_skewed_id(rng, 9000, 14))
    holder_ref = rng.choice(_HOLDERS)
    return make_event(
        event_number,
        event_type,
        payload,
        occurredAt=to_iso(occurred_at),
        resourceId=resource_id,
        holderRef=holder_ref,
    )


def _make_event_row(rng, event_number):
    event = _make_event_content(event_number)
    occurred_at = datetime.fromisoformat(event["occurredAt"])
    expires_at = event["payload"].get("expiresAt")
    event_json = compact(event, sort_keys=True)
    return make_event_row(
        event_number,
        event["eventType"],
        occurred_at,
        resourceId=event["resourceId"],
        holderRef=event["holderRef"],
        holdId=event["payload"].get("holdId") if rng.random() < 0.95 else None,
        expiresAt=(
            datetime.fromisoformat(expires_at)
            if expires_at and rng.random() < 0.9
            else None
        ),
        canonical_json=rng.choice(
            [event_json] * 12
            + [event_json.replace(":00Z", ":00.000Z"), "[]", "lost", '{"x":1}']
        ),
        key=event["resourceId"],
        timestamp=_truncate_to_millis(
            occurred_at + timedelta(minutes=rng.choice([-5, 0, 0, 1, 5, 15, 400]))
        ),
    )


def _make_bronze_row(rng, offset, start_day, num_days):
    event = _make_event_content(
        _skewed_id(rng, 450, 150) if rng.random() < 0.7 else rng.randrange(60)
    )
    key = rng.choice(
        [event["resourceId"]] * 20
        + [event["resourceId"].upper(), "", None, make_uuid(1)]
    )
    match rng.randrange(14):
        case 0:
            event[rng.choice(list(event))] = rng.choice(_EDGE_CASE_VALUES)
        case 1:
            event["payload"][rng.choice([*event["payload"], "reason", "new"])] = (
                rng.choice(_EDGE_CASE_VALUES[1:])
            )
        case 2:
            event["payload"]["holdId"] = make_uuid(5000 + rng.randrange(150))
        case 3:
            event["occurredAt"] = event["occurredAt"].replace(":00Z", ":00.000000001Z")
        case 4:
            event["eventId"] = "{" + event["eventId"].upper() + "}"
        case 5:
            event[rng.choice(["extra", "EventId", "a.b", ""])] = rng.choice(
                _EDGE_CASE_VALUES
            )
    event = {name: value for name, value in event.items() if value is not ABSENT}
    value = rng.choice(
        [compact(event)] * 10
        + [json.dumps(event), compact(event) + "}", rng.choice(_MALFORMED_MESSAGES)]
    )
    return make_bronze_row(
        value,
        offset,
        key=key,
        topic=rng.choice([TOPIC] * 6 + [TOPIC + ".replay"]),
        partition=rng.choice([0, 0, 2, 10, start_day]),
        timestamp=(
            _truncate_to_millis(_random_timestamp(rng, start_day, num_days))
            if rng.random() < 0.95
            else None
        ),
    )


def _to_topic_record(row):
    encoded = {
        name: None if row[name] is None else row[name].encode()
        for name in ("key", "value")
    }
    return row | encoded | {"timestampType": 0}


def _to_quarantine_row(rng, row):
    quarantine_key = f"{row['topic']}:{row['partition']}:{row['offset']}"
    reason = rng.choice(["invalid_json"] * 3 + ["Invalid_json", "conflicting_event_id"])
    return row | {"quarantine_key": quarantine_key, "quarantine_reason": reason}


def generate_tables(seed=1):
    """Generate rows for the four tables, keyed by the parameter names of ``write_dataset``."""
    rng = random.Random(seed)
    offsets = sorted(
        {
            start + rng.randrange(400)
            for start in (0, 2**18 - 200, 2**40)
            for _ in range(330)
        }
    )
    bronze_rows = [_make_bronze_row(rng, offset, 10, 2) for offset in offsets]

    reused_offset_rows = [
        row | {"value": rng.choice([None, "{}"])} for row in bronze_rows[-60:-40]
    ]
    missed_rows = [_make_bronze_row(rng, offset, 12, 1) for offset in range(1000, 1010)]
    new_rows = [_make_bronze_row(rng, 2**41 + offset, 12, 1) for offset in range(150)]
    new_rows[75:] = [
        row | {"timestamp": datetime(2025, 5, 12, 9, tzinfo=UTC)}
        for row in new_rows[75:]
    ]
    topic_records = [
        _to_topic_record(row)
        for row in bronze_rows[-40:] + reused_offset_rows + missed_rows + new_rows
    ]
    topic_records[-1] |= {
        "topic": TOPIC,
        "key": b"\xff",
        "value": b'{"a":"\xe9\xf0\x9f"}',
    }

    rejected_rows = bronze_rows[:30] + [
        _make_bronze_row(rng, 5000 + offset, 10, 2) for offset in range(120)
    ]
    return {
        "topic": topic_records,
        "bronze": rng.sample(bronze_rows, len(bronze_rows))
        + rng.choices(bronze_rows, k=60)
        + [bronze_rows[100]] * 40,
        "events": [_make_event_row(rng, event_number) for event_number in range(400)],
        "quarantine": [_to_quarantine_row(rng, row) for row in rejected_rows],
    }
