"""Tests for each strict validation rule. The invalid messages are synthetic test data."""

import json
from dataclasses import replace
from datetime import timedelta

from event_refinery.contract.reservations import (
    EVENT_TYPE,
    EVENT_TYPES,
    EXPIRED,
    HOLD_CREATED,
    HOLD_ID,
    REJECTED,
    RESERVATIONS,
)
from event_refinery.contract.rules import Integer
from event_refinery.operators.strict_validation import validate_strictly
from event_refinery.schemas import BRONZE, EVENT
from tests.builders import (
    ABSENT,
    HOLD,
    RESOURCE_ID,
    at,
    make_bronze_df,
    collect_column,
    compact,
    make_event,
    make_df,
    message,
    make_bronze_row,
    collect_rows,
    make_uuid,
)

NAIVE_TIMESTAMP = "2025-05-10T12:00:00"

INVALID_MESSAGE_BY_ERROR = {
    "invalid_raw_value_type": None,
    "invalid_json": message()[:-1],
    "json_not_object": f"[{message()}]",
    "missing_event_id": message(eventId=ABSENT),
    "invalid_event_id_type": message(eventId=10**31),
    "invalid_event_id": message(eventId="first"),
    "missing_event_type": message(eventType=ABSENT),
    "invalid_event_type_type": message(eventType=None),
    "unsupported_event_type": message(eventType=REJECTED.lower()),
    "missing_event_version": message(eventVersion=ABSENT),
    "invalid_event_version_type": message(eventVersion=1.0),
    "unsupported_event_version": message(eventVersion=2**32 + 1),
    "missing_occurred_at": message(occurredAt=ABSENT),
    "invalid_occurred_at_type": message(occurredAt=1746878400),
    "occurred_at_not_utc": message(occurredAt=NAIVE_TIMESTAMP),
    "invalid_occurred_at": message(occurredAt="2025-04-31T12:00:00Z"),
    "missing_resource_id": message(resourceId=ABSENT),
    "invalid_resource_id_type": message(resourceId=[RESOURCE_ID]),
    "invalid_resource_id": message(resourceId=""),
    "resource_key_mismatch": message(resourceId=make_uuid(2)),
    "occurred_at_after_kafka_timestamp": message(
        occurredAt="2025-05-10T12:05:00.000000001Z"
    ),
    "missing_holder_ref": message(holderRef=ABSENT),
    "invalid_holder_ref_type": message(holderRef=7),
    "empty_holder_ref": message(holderRef=" \xa0"),
    "missing_payload": message(payload=ABSENT),
    "invalid_payload_type": message(payload="{}"),
    "missing_holdId": message(inside={"holdId": None}),
    "invalid_holdId_type": message(inside={"holdId": True}),
    "invalid_holdId": message(inside={"holdId": HOLD + " "}),
    "missing_expires_at": message(1, HOLD_CREATED, {"expiresAt": ABSENT}),
    "invalid_expires_at_type": message(1, HOLD_CREATED, {"expiresAt": None}),
    "expires_at_not_utc": message(
        1, HOLD_CREATED, {"expiresAt": NAIVE_TIMESTAMP + "+01:00"}
    ),
    "invalid_expires_at": message(
        1, HOLD_CREATED, {"expiresAt": "0000-05-10T12:00:00Z"}
    ),
    "missing_scheduled_expires_at": message(1, EXPIRED, {"scheduledExpiresAt": ABSENT}),
    "invalid_scheduled_expires_at_type": message(
        1, EXPIRED, {"scheduledExpiresAt": {}}
    ),
    "scheduled_expires_at_not_utc": message(
        1, EXPIRED, {"scheduledExpiresAt": NAIVE_TIMESTAMP}
    ),
    "invalid_scheduled_expires_at": message(
        1, EXPIRED, {"scheduledExpiresAt": "later"}
    ),
    "invalid_rejection_reason": message(1, REJECTED, {"reason": ABSENT}),
    "missing_requested_units": message(1, REJECTED, {"requestedUnits": ABSENT}),
    "invalid_requested_units_type": message(1, REJECTED, {"requestedUnits": "1"}),
    "invalid_requested_units": message(1, REJECTED, {"requestedUnits": 10**20}),
    "missing_available_units": message(1, REJECTED, {"availableUnits": ABSENT}),
    "invalid_available_units_type": message(1, REJECTED, {"availableUnits": -1e45}),
    "available_units_out_of_range": message(
        1, REJECTED, {"availableUnits": -(10**2000)}
    ),
    "invalid_available_units": message(1, REJECTED, {"availableUnits": 2**31 - 1}),
}


def collect_validation_errors(bronze_df, contract=RESERVATIONS):
    return collect_column(validate_strictly(bronze_df, contract), "validation_error")


def test_each_rule_reports_its_error_and_nulls_event_columns(spark):
    rows = [
        make_bronze_row(value, offset)
        for offset, value in enumerate(INVALID_MESSAGE_BY_ERROR.values())
    ]
    rows.append(make_bronze_row(message(), len(rows), timestamp=None))
    validated_rows = collect_rows(validate_strictly(make_df(spark, rows)), "offset")

    assert [row["validation_error"] for row in validated_rows] == [
        *INVALID_MESSAGE_BY_ERROR,
        "missing_kafka_timestamp",
    ]
    assert len(validated_rows) == 46
    for raw_row, row in zip(rows, validated_rows):
        assert {name: row[name] for name in BRONZE.names} == raw_row
        assert not row["valid"]
        assert all(row[name] is None for name in set(EVENT.names) - set(BRONZE.names))


def test_reports_first_error_when_multiple_rules_fail(spark):
    rows = [
        make_bronze_row(message(eventId="x", eventType=ABSENT), 0),
        make_bronze_row(message(), 1, key=None, timestamp=None),
        make_bronze_row(message(holderRef=""), 2, timestamp=None),
        make_bronze_row(
            message(1, HOLD_CREATED, {"holdId": "x", "expiresAt": ABSENT}), 3
        ),
    ]
    assert collect_validation_errors(make_df(spark, rows)) == [
        "invalid_event_id",
        "resource_key_mismatch",
        "missing_kafka_timestamp",
        "invalid_holdId",
    ]


def test_canonical_json_is_sorted_and_compact_for_all_event_types(spark):
    events = [
        make_event(kind=event_type, holderRef=holder_ref)
        for event_type in EVENT_TYPES
        for holder_ref in (" é ", '"\\\x1f\n')
    ]
    validated_df = validate_strictly(make_bronze_df(spark, map(compact, events)))
    assert collect_column(validated_df, "canonical_json") == [
        compact(event, sort_keys=True) for event in events
    ]
    assert validated_df.select(*EVENT.names).dtypes == make_df(spark, [], EVENT).dtypes


def test_canonical_json_normalizes_formatting_and_preserves_nanoseconds(spark):
    equivalent_messages = [
        message(),
        json.dumps(make_event(), indent=2, sort_keys=True) + "\n",
        message(
            eventId=f"urn:uuid:{make_uuid(1).upper()}",
            resourceId=RESOURCE_ID.replace("-", ""),
        ),
        message(occurredAt="2025-05-10T12:00:00.000000000-00:00"),
        message(
            trace={"eventId": 7}, inside={"reason": "ignored", "expiresAt": "never"}
        ),
        message().replace("ana", "\\u0061na"),
    ]
    different_message = message(occurredAt="2025-05-10T12:00:00.000000001Z")
    *equivalent_json, different_json = collect_column(
        validate_strictly(
            make_bronze_df(spark, [*equivalent_messages, different_message])
        ),
        "canonical_json",
    )
    assert set(equivalent_json) == {compact(make_event(), sort_keys=True)}
    assert "12:00:00.000000001Z" in different_json


def test_columns_truncate_to_microseconds_and_ignore_fields_of_other_event_types(spark):
    payload = {"availableUnits": -(2**31), "holdId": HOLD}
    raw_message = message(
        1, REJECTED, payload, occurredAt="2025-05-10T12:00:00.123456999Z"
    )
    (row,) = collect_rows(validate_strictly(make_bronze_df(spark, [raw_message])))
    assert (row["occurredAt"], row["availableUnits"], row["holdId"]) == (
        at(0, 123456),
        -(2**31),
        None,
    )


def test_clock_tolerance_is_inclusive_configurable_and_allows_old_events(spark):
    timestamps = [
        "1900-01-01T00:00:00Z",
        "2025-05-10T12:05:00Z",
        "2025-05-10T13:00:00Z",
        "2025-05-10T13:00:00.000000001Z",
    ]
    bronze_df = make_bronze_df(
        spark, [message(occurredAt=timestamp) for timestamp in timestamps]
    )
    skew_error = "occurred_at_after_kafka_timestamp"
    assert collect_validation_errors(bronze_df) == [None, None, skew_error, skew_error]
    assert collect_validation_errors(
        bronze_df, RESERVATIONS.with_clock_tolerance(timedelta(hours=1))
    ) == [None, None, None, skew_error]


def test_large_and_deeply_nested_messages_are_validated_without_failing_job(spark):
    def make_nested_message(depth):
        return message(holderRef="@").replace(
            '"@"', '{"a":' * depth + "1" + "}" * depth
        )

    values = [
        message(holderRef="x" * 3_000_000),
        message(holderRef="\n\\" * 200_000),
        make_nested_message(990),
        make_nested_message(50_000),
    ]
    assert collect_validation_errors(make_bronze_df(spark, values)) == [
        None,
        None,
        "invalid_holder_ref_type",
        "invalid_json",
    ]


def test_unknown_fields_may_have_very_long_names(spark):
    names = ["n" * 60_000, "😀\n" * 40_000]
    valid_messages = [
        message(**{name: value, f"other {name}": value})
        for name in names
        for value in (1, 1.5)
    ]
    bad_escape_message = valid_messages[1].replace('n":1.5', '\\x":1.5')
    assert collect_validation_errors(
        make_bronze_df(spark, [*valid_messages, bad_escape_message])
    ) == [None] * 4 + ["invalid_json"]


def test_contract_can_be_extended_with_new_event_type(spark):
    minutes_rule = Integer(
        "payload.minutes",
        missing="no_minutes",
        mistyped="bad_minutes",
        ranges=((1, 60, "too_long"),),
    )
    event_type_rule = replace(EVENT_TYPE, allowed=(*EVENT_TYPES, "EXTENDED"))
    contract = replace(
        RESERVATIONS,
        envelope=tuple(
            event_type_rule if rule == EVENT_TYPE else rule
            for rule in RESERVATIONS.envelope
        ),
        payloads=(*RESERVATIONS.payloads, ("EXTENDED", (HOLD_ID, minutes_rule))),
    )
    values = [
        message(eventType="EXTENDED", inside={"minutes": value})
        for value in (10, 61, "10", ABSENT)
    ]
    assert collect_validation_errors(
        make_bronze_df(spark, [*values, message()]), contract
    ) == [
        None,
        "too_long",
        "bad_minutes",
        "no_minutes",
        None,
    ]
