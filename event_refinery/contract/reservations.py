"""Version 1 of the reservation event contract.

Defines the producer's field names and event types, and the reason codes stored in the quarantine
table. Consumers match on the codes, so the exact strings are part of the contract.
"""

from datetime import timedelta

from event_refinery.contract.rules import (
    Choice,
    ClockRule,
    EventContract,
    Instant,
    Integer,
    KeyRule,
    Object,
    Text,
    Uuid,
)

TOPIC = "reservation.events.v1"
VERSION = 1

HOLD_CREATED = "RESERVATION_HOLD_CREATED"
CONFIRMED = "RESERVATION_CONFIRMED"
RELEASED = "RESERVATION_RELEASED"
EXPIRED = "RESERVATION_EXPIRED"
REJECTED = "RESERVATION_REJECTED"

EVENT_TYPES = (HOLD_CREATED, CONFIRMED, RELEASED, EXPIRED, REJECTED)
ATTEMPT_EVENT_TYPES = (HOLD_CREATED, REJECTED)
TERMINAL_EVENT_TYPES = (CONFIRMED, RELEASED, EXPIRED)

EVENT_ID = Uuid(
    "eventId",
    missing="missing_event_id",
    mistyped="invalid_event_id_type",
    malformed="invalid_event_id",
)
EVENT_TYPE = Choice(
    "eventType",
    allowed=EVENT_TYPES,
    missing="missing_event_type",
    mistyped="invalid_event_type_type",
    unsupported="unsupported_event_type",
)
EVENT_VERSION = Integer(
    "eventVersion",
    sql_type="int",
    missing="missing_event_version",
    mistyped="invalid_event_version_type",
    ranges=((VERSION, VERSION, "unsupported_event_version"),),
)
OCCURRED_AT = Instant(
    "occurredAt",
    missing="missing_occurred_at",
    mistyped="invalid_occurred_at_type",
    not_utc="occurred_at_not_utc",
    malformed="invalid_occurred_at",
)
RESOURCE_ID = Uuid(
    "resourceId",
    missing="missing_resource_id",
    mistyped="invalid_resource_id_type",
    malformed="invalid_resource_id",
)
RESOURCE_KEY = KeyRule(RESOURCE_ID, mismatch="resource_key_mismatch")
PRODUCER_CLOCK = ClockRule(
    OCCURRED_AT,
    tolerance=timedelta(minutes=5),
    no_broker_time="missing_kafka_timestamp",
    too_far_ahead="occurred_at_after_kafka_timestamp",
)
HOLDER_REF = Text(
    "holderRef",
    missing="missing_holder_ref",
    mistyped="invalid_holder_ref_type",
    blank="empty_holder_ref",
)
PAYLOAD = Object("payload", missing="missing_payload", mistyped="invalid_payload_type")

HOLD_ID = Uuid(
    "payload.holdId",
    null_is_missing=True,
    missing="missing_holdId",
    mistyped="invalid_holdId_type",
    malformed="invalid_holdId",
)
EXPIRES_AT = Instant(
    "payload.expiresAt",
    missing="missing_expires_at",
    mistyped="invalid_expires_at_type",
    not_utc="expires_at_not_utc",
    malformed="invalid_expires_at",
)
SCHEDULED_EXPIRES_AT = Instant(
    "payload.scheduledExpiresAt",
    missing="missing_scheduled_expires_at",
    mistyped="invalid_scheduled_expires_at_type",
    not_utc="scheduled_expires_at_not_utc",
    malformed="invalid_scheduled_expires_at",
)
REASON = Choice(
    "payload.reason",
    allowed=("INSUFFICIENT_AVAILABILITY",),
    missing="invalid_rejection_reason",
    mistyped="invalid_rejection_reason",
    unsupported="invalid_rejection_reason",
)
REQUESTED_UNITS = Integer(
    "payload.requestedUnits",
    missing="missing_requested_units",
    mistyped="invalid_requested_units_type",
    ranges=((1, 1, "invalid_requested_units"),),
)
AVAILABLE_UNITS = Integer(
    "payload.availableUnits",
    missing="missing_available_units",
    mistyped="invalid_available_units_type",
    ranges=(
        (-(2**31), 2**31 - 1, "available_units_out_of_range"),
        (-(2**31), 0, "invalid_available_units"),
    ),
)

RESERVATIONS = EventContract(
    no_message="invalid_raw_value_type",
    malformed="invalid_json",
    not_an_object="json_not_object",
    envelope=(
        EVENT_ID,
        EVENT_TYPE,
        EVENT_VERSION,
        OCCURRED_AT,
        RESOURCE_ID,
        RESOURCE_KEY,
        PRODUCER_CLOCK,
        HOLDER_REF,
        PAYLOAD,
    ),
    type_field=EVENT_TYPE,
    payloads=(
        (HOLD_CREATED, (HOLD_ID, EXPIRES_AT)),
        (CONFIRMED, (HOLD_ID,)),
        (RELEASED, (HOLD_ID,)),
        (EXPIRED, (HOLD_ID, SCHEDULED_EXPIRES_AT)),
        (REJECTED, (REASON, REQUESTED_UNITS, AVAILABLE_UNITS)),
    ),
)

# Quarantine reason for a valid message that reuses an event id with different content.
CONFLICT_REASON = "conflicting_event_id"
