"""Validate Bronze rows against the full event contract or one group of its rules.

Every operator here is a projection: it needs no shuffle, supports both batch and streaming input,
and validates each row independently. Invalid data never raises an exception.
"""

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, when

from event_refinery.contract.reservations import (
    PRODUCER_CLOCK,
    RESERVATIONS,
    RESOURCE_KEY,
)
from event_refinery.contract.rules import EventContract, Field, Object
from event_refinery.functions.branches import first_match
from event_refinery.functions.reuse import built_once
from event_refinery.functions.text import concat_parts, json_object
from event_refinery.operators.messages import (
    block_filter_pushdown,
    shape_error,
    with_parsed_fields,
)
from event_refinery.schemas import POSITION_COLUMNS


def _dispatch_by_event_type(
    contract: EventContract, build_expr: Callable[[tuple[Field, ...]], Column]
) -> Column:
    """Apply ``build_expr`` to the payload fields of the message's event type."""
    types_by_payload = defaultdict(list)
    for event_type, fields in contract.payloads:
        types_by_payload[fields].append(event_type)
    type_col = contract.type_field.value
    return first_match(
        (type_col.isin(event_types), build_expr(fields))
        for fields, event_types in types_by_payload.items()
    )


@built_once
def _envelope_error(contract: EventContract) -> Column:
    return coalesce(
        shape_error(), *(field.error() for field in contract.envelope_fields)
    )


@built_once
def _payload_error(contract: EventContract) -> Column:
    return _dispatch_by_event_type(
        contract, lambda fields: coalesce(*(field.error() for field in fields))
    )


@built_once
def _first_error(contract: EventContract) -> Column:
    errors = [rule.error() for rule in contract.envelope]
    return coalesce(shape_error(), *errors, _payload_error(contract))


@built_once
def _canonical_json(contract: EventContract) -> Column:
    """Serialise a valid message's contract fields as canonical JSON, independent of producer formatting."""

    def build_json_object(fields: tuple[Field, ...]) -> Column:
        parts = {
            field.name: (
                [_dispatch_by_event_type(contract, build_json_object)]
                if isinstance(field, Object)
                else field.canonical_json
            )
            for field in fields
        }
        return concat_parts(json_object(parts))

    return build_json_object(contract.envelope_fields)


def _payload_columns(contract: EventContract, is_valid: Column) -> list[Column]:
    return [
        when(is_valid & contract.applies(field), field.value).alias(field.name)
        for field in contract.payload_fields
    ]


@built_once
def _event_columns(contract: EventContract) -> list[Column]:
    is_valid = col("valid")
    envelope_cols = [
        when(is_valid, field.value).alias(field.name)
        for field in contract.envelope_fields
        if not isinstance(field, Object)
    ]
    canonical_json = when(is_valid, col("_content")).alias("canonical_json")
    return [*envelope_cols, *_payload_columns(contract, is_valid), canonical_json]


def validate_strictly(
    bronze: DataFrame, contract: EventContract = RESERVATIONS, **extra_cols: Column
) -> DataFrame:
    """Add the typed event columns, ``canonical_json``, ``valid`` and ``validation_error`` to each row.

    ``validation_error`` is the first rule the row violates; all event columns are null for invalid
    rows. ``extra_cols`` are appended last and may reference any contract field's ``value`` without
    reparsing, even for invalid rows.
    """
    validated_df = with_parsed_fields(
        bronze, *contract.fields, contract=contract
    ).withColumns(
        {
            "validation_error": _first_error(contract),
            "_content": _canonical_json(contract),
        }
    )
    return (
        block_filter_pushdown(validated_df, "validation_error")
        .withColumn("valid", col("validation_error").isNull())
        .select(
            *bronze.columns,
            *_event_columns(contract),
            "valid",
            "validation_error",
            *(column.alias(name) for name, column in extra_cols.items()),
        )
    )


def valid_publications(
    bronze: DataFrame, contract: EventContract = RESERVATIONS
) -> DataFrame:
    """Return the rows that satisfy the contract, with their typed event columns and ``canonical_json``."""
    return (
        validate_strictly(bronze, contract)
        .filter("valid")
        .drop("valid", "validation_error")
    )


def check_envelopes(
    bronze: DataFrame, contract: EventContract = RESERVATIONS
) -> DataFrame:
    """Return each row's first JSON structure or envelope field error, ignoring key and broker time."""
    return with_parsed_fields(
        bronze, *contract.envelope_fields, contract=contract
    ).select(*POSITION_COLUMNS, _envelope_error(contract).alias("envelope_error"))


def check_payloads(
    bronze: DataFrame, contract: EventContract = RESERVATIONS
) -> DataFrame:
    """Return the typed payload columns or first payload error for each row with a valid envelope."""
    validated_df = with_parsed_fields(
        bronze, *contract.fields, contract=contract
    ).withColumns(
        {
            "envelope_error": _envelope_error(contract),
            "payload_error": _payload_error(contract),
        }
    )
    return (
        block_filter_pushdown(validated_df, "envelope_error", "payload_error")
        .filter(col("envelope_error").isNull())
        .select(
            *POSITION_COLUMNS,
            contract.type_field.value.alias(contract.type_field.name),
            *_payload_columns(contract, col("payload_error").isNull()),
            "payload_error",
        )
    )


def check_keys(bronze: DataFrame) -> DataFrame:
    """Check that the record key matches the resource id, for each row that has a resource id."""
    resource_field = RESOURCE_KEY.subject
    validated_df = with_parsed_fields(bronze, resource_field).select(
        *POSITION_COLUMNS,
        "key",
        resource_field.value.alias(resource_field.name),
        RESOURCE_KEY.error().alias("key_error"),
    )
    return block_filter_pushdown(validated_df, resource_field.name, "key_error").filter(
        isnotnull(resource_field.name)
    )


def check_clocks(bronze: DataFrame) -> DataFrame:
    """Measure how far each valid event time is ahead of broker time, and flag excessive clock skew."""
    time_field = PRODUCER_CLOCK.subject
    validated_df = with_parsed_fields(bronze, time_field).select(
        *POSITION_COLUMNS,
        "timestamp",
        time_field.value.alias(time_field.name),
        PRODUCER_CLOCK.ahead_micros().alias("ahead_micros"),
        PRODUCER_CLOCK.error().alias("clock_error"),
    )
    return block_filter_pushdown(
        validated_df, time_field.name, "ahead_micros", "clock_error"
    ).filter(isnotnull(time_field.name))
