"""Normalise the UUIDs and timestamps in raw messages, regardless of other validation errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, when

from event_refinery.contract.reservations import (
    EVENT_ID,
    EXPIRES_AT,
    HOLD_ID,
    OCCURRED_AT,
    RESOURCE_ID,
    SCHEDULED_EXPIRES_AT,
)
from event_refinery.contract.rules import Instant
from event_refinery.functions.uuids import normalize_uuid
from event_refinery.operators.messages import block_filter_pushdown, with_parsed_fields
from event_refinery.schemas import POSITION_COLUMNS

_TIMESTAMP_FIELDS = {
    "occurred_at": OCCURRED_AT,
    "expires_at": EXPIRES_AT,
    "scheduled_expires_at": SCHEDULED_EXPIRES_AT,
}


def normalize_uuids(bronze: DataFrame) -> DataFrame:
    """Normalise each row's key and three ids, returning null for missing or invalid UUIDs."""
    return with_parsed_fields(bronze, EVENT_ID, RESOURCE_ID, HOLD_ID).select(
        *POSITION_COLUMNS,
        normalize_uuid(col("key")).alias("key_uuid"),
        EVENT_ID.value.alias("event_uuid"),
        RESOURCE_ID.value.alias("resource_uuid"),
        HOLD_ID.value.alias("hold_uuid"),
    )


def claimed_event_ids(rows: DataFrame, *kept: str) -> DataFrame:
    """Return the normalised ``eventId`` and ``kept`` columns of rows with an id, including invalid rows."""
    event_ids_df = with_parsed_fields(rows, EVENT_ID).select(
        EVENT_ID.value.alias("eventId"), *kept
    )
    return block_filter_pushdown(event_ids_df, "eventId").filter(isnotnull("eventId"))


def _timestamp_parse_result(field_name: str, field: Instant) -> Column:
    is_parsed = field.value.isNotNull()
    parse_result = struct(
        lit(field_name).alias("field"),
        field.value.alias("instant"),
        when(is_parsed, field.extra_nanos).alias("extra_nanos"),
        when(is_parsed, field.canonical_text).alias("canonical_text"),
        field.error().alias("error"),
    )
    return when(~field.defect.eqNullSafe(field.missing), parse_result)


def normalize_instants(bronze: DataFrame) -> DataFrame:
    """Return one row per timestamp field present in each message.

    Each row has the parsed timestamp, truncated nanoseconds and canonical text, or an error.
    """
    parse_results = array(
        *(_timestamp_parse_result(*item) for item in _TIMESTAMP_FIELDS.items())
    )
    parsed_df = with_parsed_fields(bronze, *_TIMESTAMP_FIELDS.values())
    return parsed_df.select(*POSITION_COLUMNS, inline(parse_results)).filter(
        isnotnull("field")
    )
