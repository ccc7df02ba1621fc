"""Schemas of the core tables, and the column groups that identify and order their rows."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A publication is one Kafka record, uniquely identified by its position. When an event is published
# more than once, deduplication keeps the first record in PUBLICATION_ORDER.
POSITION_COLUMNS = ("topic", "partition", "offset")
PUBLICATION_ORDER = ("timestamp", *POSITION_COLUMNS)

_KAFKA_METADATA_FIELDS = {
    "topic": StringType(),
    "partition": IntegerType(),
    "offset": LongType(),
    "timestamp": TimestampType(),
}

TOPIC_RECORD = build_schema(
    key=BinaryType(),
    value=BinaryType(),
    **_KAFKA_METADATA_FIELDS,
    timestampType=IntegerType(),
)

BRONZE = build_schema(key=StringType(), value=StringType(), **_KAFKA_METADATA_FIELDS)

EVENT = build_schema(
    eventId=StringType(),
    eventType=StringType(),
    eventVersion=IntegerType(),
    occurredAt=TimestampType(),
    resourceId=StringType(),
    holderRef=StringType(),
    holdId=StringType(),
    expiresAt=TimestampType(),
    scheduledExpiresAt=TimestampType(),
    reason=StringType(),
    requestedUnits=LongType(),
    availableUnits=LongType(),
    canonical_json=StringType(),
    key=StringType(),
    **_KAFKA_METADATA_FIELDS,
)

QUARANTINE = build_schema(
    key=StringType(),
    value=StringType(),
    **_KAFKA_METADATA_FIELDS,
    eventId=StringType(),
    quarantine_key=StringType(),
    quarantine_reason=StringType(),
)

WINDOW_METRICS = build_schema(
    window_start=TimestampType(),
    window_end=TimestampType(),
    event_type=StringType(),
    event_count=LongType(),
    distinct_users=LongType(),
)

INVALID_ROW = build_schema(
    eventId=StringType(), validation_error=StringType(), value=StringType()
)
