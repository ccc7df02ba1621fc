"""Tests for the lenient validator and the Bronze inspection report. The invalid messages are synthetic."""

from event_refinery.contract.reservations import REJECTED
from event_refinery.operators.basic_validation import validate_leniently
from event_refinery.plans.log_health import bronze_inspection
from tests.builders import (
    ABSENT,
    NOON,
    make_bronze_df,
    collect_column,
    message,
    collect_rows,
    make_uuid,
)

DEFECTS = [
    ("invalid_json", None),
    ("invalid_json", ""),
    ("invalid_json", message(score=float("nan"))),
    ("invalid_json", message().replace("ana", "a\x01a")[:-1]),
    ("invalid_json", message().replace(":", ":\x01", 1)),
    ("missing_event_id", f"[{message()}]"),
    ("missing_event_id", "null"),
    ("missing_event_id", message().replace("ana", "a\x01\na")),
    ("missing_event_id", message(eventId="  ", eventType=None)),
    ("missing_event_type", message(eventType=None)),
    ("unsupported_event_type", message(eventType=REJECTED + " ")),
    ("unsupported_event_version", message(eventVersion=ABSENT)),
    ("unsupported_event_version", message()[:-1] + ',"eventVersion":"1"}'),
    ("invalid_occurred_at", message(occurredAt="12:00:00")),
    ("missing_resource_id", message(resourceId="")),
    ("missing_holder_ref", message(holderRef=" ")),
    ("missing_payload", message(payload=[])),
    ("missing_payload", message()[:-1] + ',"payload":3}'),
    ("missing_hold_id", message(payload={})),
    ("missing_hold_id", message()[:-2] + ',"holdId":null}}'),
]


def test_each_defect_reports_expected_validation_error(spark):
    expected_errors, values = zip(*DEFECTS)
    assert collect_column(
        validate_leniently(make_bronze_df(spark, values)), "validation_error"
    ) == list(expected_errors)


def test_accepts_messages_that_only_fail_strict_validation(spark):
    values = [
        message() + " and more",
        message().replace('"', "'"),
        message(eventId="e-1", resourceId="r", holderRef="\t"),
        message(occurredAt="2025-05-10 14:00:00+02:00"),
        message(1, REJECTED, payload={}),
    ]
    rows = collect_rows(validate_leniently(make_bronze_df(spark, values)))
    assert {(row["valid"], row["occurredAt"]) for row in rows} == {(True, NOON)}


def test_non_string_values_in_string_fields_become_compact_json(spark):
    values = [
        message(eventId=7),
        message(eventId="@").replace('"@"', '{ "b": [1, true], "a": null }'),
    ]
    assert collect_column(
        validate_leniently(make_bronze_df(spark, values)), "eventId"
    ) == ["7", '{"b":[1,true],"a":null}']


def test_numbers_in_string_fields_preserve_digits_beyond_double_precision(spark):
    numbers = [
        "1e999",
        "-1234567890.0123456789",
        "1.5",
        "9" * 30,
        '[0.5,1E-400,"1e999",{"a":2.00000000000000001}]',
    ]
    values = [
        message(note='"1e999', holderRef="@").replace('"@"', number)
        for number in numbers
    ]
    assert (
        collect_column(validate_leniently(make_bronze_df(spark, values)), "holderRef")
        == numbers
    )


def test_invalid_rows_preserve_fields_unless_json_is_malformed(spark):
    bronze_df = make_bronze_df(spark, [message(eventVersion=2), message()[:-9]])
    parsed_row, truncated_row = collect_rows(validate_leniently(bronze_df), "offset")
    assert (
        parsed_row["eventId"],
        parsed_row["eventVersion"],
        parsed_row["occurredAt"],
    ) == (make_uuid(1), 2, NOON)
    assert (
        truncated_row["eventId"],
        truncated_row["eventVersion"],
        truncated_row["occurredAt"],
    ) == (None, None, None)


def test_bronze_inspection_is_sorted_by_partition_and_offset(spark, sample_data):
    positions = [
        (row["partition"], row["offset"])
        for row in collect_rows(bronze_inspection(spark, sample_data))
    ]
    assert positions == sorted(positions)
