"""Lenient validation that checks whether an event is complete enough to count in the window metrics.

Ids are not normalised, any parseable date is accepted, and the message key and broker timestamp are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from event_refinery.contract.reservations import (
    EVENT_ID,
    EVENT_TYPE,
    EVENT_TYPES,
    EVENT_VERSION,
    HOLD_ID,
    HOLDER_REF,
    OCCURRED_AT,
    PAYLOAD,
    REJECTED,
    RESERVATIONS,
    RESOURCE_ID,
    VERSION,
)
from event_refinery.functions.branches import first_match, let
from event_refinery.functions.instants import parse_loose_instant
from event_refinery.functions.json_fields import (
    PARSED_COLUMN,
    Message,
    Step,
    apply_steps,
    build_parse_steps,
)
from event_refinery.functions.reuse import built_once
from event_refinery.functions.text import is_blank
from event_refinery.operators.messages import block_filter_pushdown
from event_refinery.schemas import INVALID_ROW

_ENVELOPE_FIELDS = (
    "eventId",
    "eventType",
    "eventVersion",
    "occurredAt",
    "resourceId",
    "holderRef",
)


def _parse_envelope_fields(message: Message) -> dict[str, Column]:
    text_fields = (EVENT_ID, EVENT_TYPE, RESOURCE_ID, HOLDER_REF, HOLD_ID)
    raw_timestamp = message.any_text(OCCURRED_AT)
    return {field.name: message.any_text(field) for field in text_fields} | {
        "eventVersion": message.text(EVENT_VERSION).try_cast("int"),
        "occurredAt": (
            raw_timestamp.try_cast("timestamp")
            if message.usual
            else let(raw_timestamp, parse_loose_instant)
        ),
        "has_payload": message.text(PAYLOAD).isNotNull(),
        "is_well_formed": message.is_well_formed,
    }


def _first_error(parsed: Column) -> Column:
    # The ten basic reason codes, in order of precedence.
    return first_match(
        [
            (~parsed.is_well_formed, "invalid_json"),
            (is_blank(parsed.eventId), "missing_event_id"),
            (is_blank(parsed.eventType), "missing_event_type"),
            (~parsed.eventType.isin(*EVENT_TYPES), "unsupported_event_type"),
            (~parsed.eventVersion.eqNullSafe(VERSION), "unsupported_event_version"),
            (parsed.occurredAt.isNull(), "invalid_occurred_at"),
            (is_blank(parsed.resourceId), "missing_resource_id"),
            (is_blank(parsed.holderRef), "missing_holder_ref"),
            (~parsed.has_payload, "missing_payload"),
            (
                (parsed.eventType != REJECTED) & is_blank(parsed.holdId),
                "missing_hold_id",
            ),
        ]
    )


@built_once
def _validation_steps() -> list[Step]:
    parsed = col(PARSED_COLUMN)
    output_cols = {name: parsed[name] for name in _ENVELOPE_FIELDS} | {
        "validation_error": _first_error(parsed)
    }
    return [
        *build_parse_steps(
            "value", RESERVATIONS.fields, _parse_envelope_fields, strict=False
        ),
        output_cols,
    ]


def validate_leniently(bronze: DataFrame) -> DataFrame:
    """Append the six envelope fields, ``validation_error`` and ``valid`` to each row.

    Invalid rows keep any fields that could be parsed. Supports batch and streaming DataFrames.
    """
    added_cols = [*_ENVELOPE_FIELDS, "validation_error"]
    validated = apply_steps(bronze, _validation_steps()).select(
        *bronze.columns, *added_cols
    )
    return block_filter_pushdown(validated, *added_cols).withColumn(
        "valid", col("validation_error").isNull()
    )


def countable_events(bronze: DataFrame) -> DataFrame:
    """Return the rows that pass :func:`validate_leniently`, with their envelope fields."""
    return validate_leniently(bronze).filter("valid").drop("valid", "validation_error")


def invalid_rows(bronze: DataFrame) -> DataFrame:
    """Return the id, reason code and full raw message of each row that fails :func:`validate_leniently`."""
    return validate_leniently(bronze).filter(~col("valid")).select(*INVALID_ROW.names)


def with_raw_event_id(bronze: DataFrame) -> DataFrame:
    """Append only ``eventId``, parsed as in :func:`validate_leniently`, without trimming or validation."""
    steps = build_parse_steps(
        "value",
        RESERVATIONS.fields,
        lambda message: {"eventId": message.any_text(EVENT_ID)},
        strict=False,
    )
    return apply_steps(bronze, steps).select(
        *bronze.columns, f"{PARSED_COLUMN}.eventId"
    )
