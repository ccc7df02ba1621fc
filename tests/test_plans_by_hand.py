"""Check each report against hand-computed results on small synthetic inputs covering ties, nulls and boundaries."""

import hashlib
from datetime import date

import pytest

from event_refinery.contract.reservations import (
    CONFIRMED,
    CONFLICT_REASON,
    EXPIRED,
    HOLD_CREATED,
    REJECTED,
    RELEASED,
    TOPIC,
)
from event_refinery.plans import jobs, log_health, metrics, reservations, validation
from tests.builders import (
    ABSENT,
    HOLD,
    NOON,
    RESOURCE_ID,
    at,
    compact,
    to_iso,
    message,
    make_bronze_row,
    make_topic_record,
    collect_rows,
    make_event_row,
    make_uuid,
    write_dataset,
)

OTHER_RESOURCE_ID = make_uuid(9002)
MICROS_PER_MINUTE = 60_000_000


@pytest.fixture
def run(spark, tmp_path):
    """Run a plan on the given tables and return the selected columns as sorted tuples, nulls first."""

    def run_plan(plan, columns, **tables):
        result_rows = collect_rows(plan(spark, write_dataset(tmp_path, **tables)))
        rows = [tuple(row[name] for name in columns.split()) for row in result_rows]
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_plan


def make_bronze_rows(*values):
    return [make_bronze_row(value, offset) for offset, value in enumerate(values)]


def history(*events):
    """Build event rows, numbered from 0, from (type, minutes after noon, optional field overrides) tuples."""
    return [
        make_event_row(n, event_type, at(minutes), **dict(*overrides))
        for n, (event_type, minutes, *overrides) in enumerate(events)
    ]


def make_hold_fields(number, **overrides):
    return {"holdId": make_uuid(number), **overrides}


def make_quarantine_row(value, offset, reason, **overrides):
    return (
        make_bronze_row(
            value,
            offset,
            quarantine_key=f"{TOPIC}:0:{offset}",
            quarantine_reason=reason,
        )
        | overrides
    )


def test_envelope_checks(run):
    bronze = make_bronze_rows(
        None,
        "[]",
        message(eventId=None, eventType=ABSENT),
        message(holderRef=" "),
        message(payload={}),
    )
    errors = [
        "invalid_raw_value_type",
        "json_not_object",
        "invalid_event_id_type",
        "empty_holder_ref",
        None,
    ]
    assert run(
        validation.envelope_checks, "offset envelope_error", bronze=bronze
    ) == list(enumerate(errors))


def test_key_consistency(run):
    keys = [f"{{{RESOURCE_ID.upper()}}}", f" {RESOURCE_ID}", None, OTHER_RESOURCE_ID]
    bronze = [
        make_bronze_row(message(eventVersion=2), offset, key=key)
        for offset, key in enumerate(keys)
    ]
    actual = run(
        validation.key_consistency,
        "offset key_error",
        bronze=[*bronze, make_bronze_row(message(resourceId=7), 9)],
    )
    assert actual == list(enumerate([None] + ["resource_key_mismatch"] * 3))


def test_future_event_policy(run):
    times = [
        "2025-05-10T12:05:00Z",
        "2025-05-10T12:05:00.000000001Z",
        "2025-05-10T11:59:00Z",
        "2025-05-10",
    ]
    bronze = [
        *make_bronze_rows(*(message(occurredAt=time) for time in times)),
        make_bronze_row(message(), 4, timestamp=None),
    ]
    assert run(
        validation.future_event_policy, "offset ahead_micros clock_error", bronze=bronze
    ) == [
        (0, 5 * MICROS_PER_MINUTE, None),
        (1, 5 * MICROS_PER_MINUTE, "occurred_at_after_kafka_timestamp"),
        (2, -MICROS_PER_MINUTE, None),
        (4, None, "missing_kafka_timestamp"),
    ]


def test_payload_checks(run):
    rejections = [
        message(1, REJECTED, {"availableUnits": count})
        for count in (-(2**31), -(2**31) - 1, 1, 0.0)
    ]
    bronze = make_bronze_rows(
        *rejections,
        message(inside={"availableUnits": 5}),
        message(1, HOLD_CREATED, {"expiresAt": ABSENT}),
    )
    assert run(
        validation.payload_checks,
        "offset holdId availableUnits payload_error",
        bronze=bronze,
    ) == [
        (0, None, -(2**31), None),
        (1, None, None, "available_units_out_of_range"),
        (2, None, None, "invalid_available_units"),
        (3, None, None, "invalid_available_units_type"),
        (4, HOLD, None, None),
        (5, None, None, "missing_expires_at"),
    ]


def test_uuid_normalization(run):
    bronze = make_bronze_rows(
        message(
            eventId=f"urn:uuid:{make_uuid(1).upper()}", resourceId=f"URN:{RESOURCE_ID}"
        ),
        message() + "x",
    )
    actual = run(
        validation.uuid_normalization,
        "offset key_uuid event_uuid resource_uuid hold_uuid",
        bronze=bronze,
    )
    assert actual == [
        (0, RESOURCE_ID, make_uuid(1), None, HOLD),
        (1, RESOURCE_ID, None, None, None),
    ]


def test_instant_normalization(run):
    payload = {"expiresAt": None, "scheduledExpiresAt": "2025-05-10T12:00:00"}
    bronze = make_bronze_rows(
        message(inside=payload, occurredAt="2025-05-10T12:00:00.0000012-00:00"), "{}"
    )
    assert run(
        validation.instant_normalization,
        "field instant extra_nanos canonical_text error",
        bronze=bronze,
    ) == [
        ("expires_at", None, None, None, "invalid_expires_at_type"),
        ("occurred_at", at(0, 1), 200, "2025-05-10T12:00:00.000001200Z", None),
        ("scheduled_expires_at", None, None, None, "scheduled_expires_at_not_utc"),
    ]


def test_canonical_content(run):
    bronze = make_bronze_rows(
        message(holderRef='é"\x1f', occurredAt="2025-05-10T12:00:00.5+00:00", extra=1),
        "{",
    )
    expected_json = (
        f'{{"eventId":"{make_uuid(1)}","eventType":"RESERVATION_CONFIRMED","eventVersion":1,"holderRef":"é\\"\\u001f",'
        f'"occurredAt":"2025-05-10T12:00:00.500000Z","payload":{{"holdId":"{HOLD}"}},"resourceId":"{RESOURCE_ID}"}}'
    )
    assert (
        run(validation.canonical_content, "canonical_json", bronze=bronze * 2)
        == [(expected_json,)] * 2
    )


def test_bronze_inspection(run):
    without_id = ['{"in":{"eventId":"x"}}', '{"eventId":"x"', None]
    bronze = make_bronze_rows(
        message(eventId=" A ") + "!", '{"eventId":[1, 2]}', *without_id
    )
    actual = run(log_health.bronze_inspection, "offset event_id", bronze=bronze)
    assert actual == list(enumerate([" A ", "[1,2]", None, None, None]))


def test_offset_gaps(run):
    bronze = [make_bronze_row(None, offset) for offset in (5, 6, 6, 8, 2**40)] + [
        make_bronze_row(None, 7, partition=1)
    ]
    actual = run(
        log_health.offset_gaps,
        "partition first_missing last_missing missing",
        bronze=bronze,
    )
    assert actual == [(0, 7, 7, 1), (0, 9, 2**40 - 1, 2**40 - 9)]


def test_landing_audit(run):
    topic = [
        make_topic_record(value, offset)
        for offset, value in enumerate([b"\xff", None, None, b"a", b"a", b"a"])
    ]
    bronze = [*make_bronze_rows("�", None, ""), make_bronze_row("a", 4, timestamp=None)]
    statuses = ["landed", "landed", "differs", "missed", "differs", "pending"]
    actual = run(
        log_health.landing_audit,
        "offset status",
        topic=[*topic, make_topic_record(b"a", topic="x")],
        bronze=bronze * 2,
    )
    assert actual == list(enumerate(statuses))


def test_consumer_lag(run):
    topic = [
        make_topic_record(b"old", 5),
        make_topic_record("é".encode(), 9, timestamp=at(3)),
        make_topic_record(None, 20, timestamp=None),
    ]
    tables = {
        "topic": [*topic, make_topic_record(b"abc", 0, partition=1)],
        "bronze": [
            make_bronze_row("", 5),
            make_bronze_row("", 99, topic="other"),
            make_bronze_row("", 7, partition=2),
        ],
    }
    columns = "partition landed_offset end_offset pending_records pending_bytes oldest_pending"
    actual = run(log_health.consumer_lag, columns, **tables)
    assert actual == [
        (0, 5, 20, 2, 2, at(3)),
        (1, None, 0, 1, 3, NOON),
        (2, 7, None, 0, 0, None),
    ]


def test_partition_load_profile(run):
    rows = [("b", at(2)), ("B", None), (None, at(1))]
    bronze = [
        make_bronze_row("é", offset, key=key, timestamp=time)
        for offset, (key, time) in enumerate(rows)
    ]
    bronze.append(make_bronze_row(None, partition=1, key=None))
    columns = "partition records topic_share value_bytes top_key top_key_records time_reversals"
    actual = run(log_health.partition_load_profile, columns, bronze=bronze * 2)
    assert actual == [(0, 3, 0.75, 6, "B", 1, 1), (1, 1, 0.25, 0, None, 0, 0)]


def test_window_count_reconciliation(run):
    bronze = make_bronze_rows(
        message(1),
        message(eventId=make_uuid(1).upper()),
        message(1, occurredAt=to_iso(at(0, -1))),
    )
    columns = "window_start basic_events curated_events difference"
    assert run(metrics.window_count_reconciliation, columns, bronze=bronze * 2) == [
        (at(-5), 1, 0, 1),
        (NOON, 2, 1, 1),
    ]


def test_watermark_delay_sizing(run):
    arrivals = [
        (at(0), 0),
        (at(-999), 0.5),
        (at(-5), 1),
        (at(-15, 1), 1),
        (at(-60), 2000),
    ]
    events = [
        make_event_row(n, CONFIRMED, time, timestamp=at(minute))
        for n, (time, minute) in enumerate(arrivals)
    ]
    actual = run(
        metrics.watermark_delay_sizing,
        "delay_minutes dropped dropped_share",
        events=events,
    )
    assert actual == [
        (1, 3, 0.6),
        (5, 3, 0.6),
        (15, 1, 0.2),
        (60, 1, 0.2),
        (360, 0, 0.0),
    ]


def test_dedup_memory_sizing(run):
    arrivals = [(0, at(60)), (1, at(0)), (1, at(15, -1000)), (2, at(0)), (3, at(0))]
    bronze = [
        make_bronze_row(message(number), offset, timestamp=time)
        for offset, (number, time) in enumerate(arrivals)
    ]
    events = history((CONFIRMED, 0))
    actual = run(
        metrics.dedup_memory_sizing,
        "memory_minutes at_risk_share",
        bronze=bronze,
        events=events,
    )
    assert actual == [
        (1, 0.5),
        (15, 0.25),
        (60, 0.25),
        (360, 0.0),
        (1440, 0.0),
        (10080, 0.0),
    ]


def test_hold_lifecycle(run):
    events = history(
        (RELEASED, 1, make_hold_fields(1)),
        (CONFIRMED, 1, make_hold_fields(1)),
        (HOLD_CREATED, 2, make_hold_fields(1, holderRef="bo", expiresAt=at(9))),
        (HOLD_CREATED, 0, make_hold_fields(2, expiresAt=at(1))),
        (EXPIRED, 3, make_hold_fields(3)),
        (REJECTED, 3),
    )
    columns = "holdId holderRef created_at expires_at ended_at status event_count"
    assert run(reservations.hold_lifecycle, columns, events=events) == [
        (make_uuid(1), "bo", at(2), at(9), at(1), "released", 3),
        (make_uuid(2), "ana", at(0), at(1), None, "open", 1),
        (make_uuid(3), "ana", None, None, at(3), "expired", 1),
    ]


def test_lifecycle_anomalies(run):
    events = history(
        (HOLD_CREATED, 0, make_hold_fields(1, expiresAt=at(0))),
        (CONFIRMED, 0, make_hold_fields(1)),
        (HOLD_CREATED, 5, make_hold_fields(2, expiresAt=at(3))),
        (HOLD_CREATED, 6, make_hold_fields(2, holderRef="Ana")),
        (CONFIRMED, 4, make_hold_fields(2)),
        (CONFIRMED, 1, make_hold_fields(3)),
        (EXPIRED, 2, make_hold_fields(3, resourceId=OTHER_RESOURCE_ID)),
    )
    hold_2_anomalies = [
        "confirmed_after_expiry",
        "ended_before_creation",
        "holder_changed",
        "repeated_creation",
    ]
    hold_3_anomalies = ["no_creation", "repeated_ending", "resource_changed"]
    actual = run(reservations.lifecycle_anomalies, "holdId anomaly", events=events)
    assert actual == [(make_uuid(2), name) for name in hold_2_anomalies] + [
        (make_uuid(3), name) for name in hold_3_anomalies
    ]


def test_resource_daily_funnel(run):
    creation_events = [
        (HOLD_CREATED, 719, make_hold_fields(number)) for number in (1, 2)
    ]
    events = history(
        *creation_events,
        (CONFIRMED, 721, make_hold_fields(1)),
        (EXPIRED, 0, make_hold_fields(3)),
        *[(REJECTED, 0)] * 2,
        (REJECTED, 720),
    )
    columns = "day holds rejections confirmed expired still_open confirmation_rate rejection_rate"
    actual = run(reservations.resource_daily_funnel, columns, events=events)
    assert actual == [
        (date(2025, 5, 10), 2, 2, 1, 0, 1, 0.5, 0.5),
        (date(2025, 5, 11), 0, 1, 0, 0, 0, None, 1.0),
    ]


def test_peak_open_holds(run):
    intervals = [(0, 99), (10, 30), (20, 40), (30, 50), (25, 25)]
    creation_events = [
        (HOLD_CREATED, start, make_hold_fields(number, expiresAt=at(end)))
        for number, (start, end) in enumerate(intervals)
    ]
    events = history(*creation_events, (RELEASED, 10, make_hold_fields(0)))
    assert run(
        reservations.peak_open_holds, "holds peak_open peak_at", events=events
    ) == [(4, 2, at(20))]


def test_sold_out_episodes(run):
    tied_events = [
        (REJECTED, 999, {"holderRef": "bo"}),
        (HOLD_CREATED, 999),
        (REJECTED, 999),
    ]
    events = history((REJECTED, 0), (RELEASED, 1), (REJECTED, 2), *tied_events)
    columns = "first_event_id last_rejected_at rejections holders reopened_at"
    actual = run(reservations.sold_out_episodes, columns, events=events)
    assert actual == [
        (make_uuid(0), at(999), 3, 2, at(999)),
        (make_uuid(5), at(999), 1, 1, None),
    ]


def test_rejection_recovery(run):
    other_user_hold = (HOLD_CREATED, 1, {"holderRef": "Ana"})
    events = history(
        (REJECTED, 0),
        (HOLD_CREATED, 0),
        other_user_hold,
        (REJECTED, 2),
        *[(HOLD_CREATED, 2)] * 2,
    )
    actual = run(
        reservations.rejection_recovery,
        "eventId recovery_event_id wait_micros",
        events=events,
    )
    assert actual == [
        (make_uuid(0), make_uuid(4), 2 * MICROS_PER_MINUTE),
        (make_uuid(3), None, None),
    ]


def test_top_resources_per_hour(run):
    attempts = [
        (REJECTED, 59, {"resourceId": make_uuid(number)})
        for number in [*range(12), 11, 11, 11, 11]
    ]
    events = history(*attempts, (CONFIRMED, 0), (HOLD_CREATED, 60))
    columns = "hour_start demand_rank resourceId share_of_hour"
    assert run(reservations.top_resources_per_hour, columns, events=events) == [
        (NOON, 1, make_uuid(11), 5 / 16),
        *((NOON, 2 + number, make_uuid(number), 1 / 16) for number in range(9)),
        (at(60), 1, RESOURCE_ID, 1.0),
    ]


def test_window_volume_spikes(run):
    events = history(
        *[(CONFIRMED, 4.9)] * 12, (REJECTED, 60), (REJECTED, 61), (REJECTED, 125)
    )
    columns = "window_start event_count baseline_mean baseline_stddev z_score"
    assert run(reservations.window_volume_spikes, columns, events=events) == [
        (NOON, 12, 0.0, 0.0, None),
        (at(60), 2, 1.0, pytest.approx(11**0.5), pytest.approx(11**-0.5)),
        (at(125), 1, 0.0, 0.0, None),
    ]


def test_sliding_rejection_rate(run):
    events = history((REJECTED, 0), (HOLD_CREATED, 5), (REJECTED, 20), (CONFIRMED, 999))
    actual = run(
        jobs.stream_sliding_rejection_rate,
        "window_start window_end attempts rejection_rate",
        events=events,
    )
    assert actual == [
        (at(-10), at(5), 1, 1.0),
        (at(-5), at(10), 2, 0.5),
        (at(0), at(15), 2, 0.5),
    ]


def test_quality_monitor(run):
    bronze = make_bronze_rows(
        message(), "{", message(occurredAt="2099-01-01T00:00:00Z")
    )
    later_rows = [
        make_bronze_row("{", 3 + n, timestamp=time)
        for n, time in enumerate([None, at(5), at(10)])
    ]
    columns = "window_start records invalid malformed invalid_rate"
    assert run(
        jobs.stream_quality_monitor, columns, bronze=bronze + bronze[:1] + later_rows
    ) == [(NOON, 4, 2, 1, 0.5)]


def test_curation_quarantine(run):
    tables = {
        "bronze": make_bronze_rows("{", "{", message(0, holderRef="bo"), message(0))
        * 2,
        "events": history((CONFIRMED, 0)),
        "quarantine": [make_quarantine_row("earlier", 0, "as_stored")],
    }
    actual = run(
        jobs.event_curation_quarantine, "offset eventId quarantine_reason", **tables
    )
    assert actual == [
        (0, None, "as_stored"),
        (1, None, "invalid_json"),
        (2, make_uuid(0), CONFLICT_REASON),
    ]
