"""Builders for test messages, rows and datasets. All IDs, users and timestamps are synthetic."""

import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from event_refinery import schemas
from event_refinery.contract.reservations import (
    CONFIRMED,
    EXPIRED,
    HOLD_CREATED,
    REJECTED,
    RELEASED,
    TOPIC,
)

NOON = datetime(2025, 5, 10, 12, tzinfo=UTC)

# Sentinel: a field set to this value is omitted.
ABSENT = object()


def at(minutes=0.0, microseconds=0):
    """Return a timestamp relative to ``NOON``."""
    return NOON + timedelta(minutes=minutes, microseconds=microseconds)


def to_iso(timestamp):
    return timestamp.isoformat().replace("+00:00", "Z")


def make_uuid(number):
    """Return a UUID that contains hex letters and sorts by ``number``."""
    return str(uuid.UUID(int=(0xABCDEF << 104) + number))


RESOURCE_ID = make_uuid(9001)
HOLD = make_uuid(5001)

PAYLOADS = {
    HOLD_CREATED: {"holdId": HOLD, "expiresAt": to_iso(at(15))},
    CONFIRMED: {"holdId": HOLD},
    RELEASED: {"holdId": HOLD},
    EXPIRED: {"holdId": HOLD, "scheduledExpiresAt": to_iso(at(15))},
    REJECTED: {
        "reason": "INSUFFICIENT_AVAILABILITY",
        "requestedUnits": 1,
        "availableUnits": 0,
    },
}


def _drop_absent_fields(fields):
    return {name: value for name, value in fields.items() if value is not ABSENT}


def make_event(event_number=1, kind=CONFIRMED, inside=None, **changes):
    """Build a valid event dict; ``changes`` overrides envelope fields and ``inside`` overrides payload fields."""
    envelope = {
        "eventId": make_uuid(event_number),
        "eventType": kind,
        "eventVersion": 1,
        "occurredAt": to_iso(NOON),
        "resourceId": RESOURCE_ID,
        "holderRef": "ana",
        "payload": _drop_absent_fields(PAYLOADS[kind] | (inside or {})),
    }
    return _drop_absent_fields(envelope | changes)


def compact(document, **options):
    return json.dumps(document, separators=(",", ":"), ensure_ascii=False, **options)


def message(*arguments, **changes):
    """Build an event with :func:`make_event` and serialize it to JSON."""
    return compact(make_event(*arguments, **changes))


def make_bronze_row(value, offset=0, **changes):
    """Build a Bronze row."""
    row = {
        "key": RESOURCE_ID,
        "value": value,
        "topic": TOPIC,
        "partition": 0,
        "offset": offset,
    }
    return row | {"timestamp": NOON} | changes


def make_topic_record(value, offset=0, **changes):
    """Build a raw Kafka record."""
    return (
        make_bronze_row(value, offset, key=RESOURCE_ID.encode(), timestampType=0)
        | changes
    )


def make_event_row(event_number, kind, occurred_at, **changes):
    """Build a row for the event table."""
    row = make_bronze_row(None, event_number, timestamp=occurred_at) | {
        "eventId": make_uuid(event_number),
        "eventType": kind,
        "eventVersion": 1,
        "occurredAt": occurred_at,
        "resourceId": RESOURCE_ID,
        "holderRef": "ana",
        "holdId": None if kind == REJECTED else HOLD,
        "canonical_json": compact(
            make_event(event_number, kind, occurredAt=to_iso(occurred_at)),
            sort_keys=True,
        ),
    }
    return row | changes


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema=schemas.BRONZE):
    """Create a DataFrame from dicts, filling missing columns with nulls."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_bronze_df(spark, values):
    """Create a Bronze DataFrame from ``values``, with sequential offsets starting at 0."""
    return make_df(
        spark, (make_bronze_row(value, offset) for offset, value in enumerate(values))
    )


def collect_rows(df, *order_by):
    """Collect a small DataFrame as dicts with timezone-aware timestamps."""
    rows = df.toArrow().to_pylist()
    return sorted(rows, key=lambda row: [row[column] for column in order_by])


def collect_column(df, column, order_by="offset"):
    return [row[column] for row in collect_rows(df, order_by)]


def commit(table, rows):
    """Append ``rows`` to ``table`` as one file."""
    table.append(make_df(table.spark, rows, table.schema).coalesce(1))


def count_batches(checkpoint):
    """Count the micro-batches committed to ``checkpoint``."""
    return len(list(Path(urlparse(checkpoint).path, "commits").glob("[0-9]*")))


def delete_checkpoint_commit(checkpoint, batch_id):
    """Delete a batch's commit file to simulate a crash between the sink write and the checkpoint commit."""
    for filename in (str(batch_id), f".{batch_id}.crc"):
        Path(urlparse(checkpoint).path, "commits", filename).unlink(
            missing_ok=filename.endswith("crc")
        )


def write_dataset(dataset_dir, topic=(), bronze=(), events=(), quarantine=()):
    """Write the four tables of a dataset to ``dataset_dir`` and return its path."""
    pq.write_table(
        _to_arrow_table(topic, schemas.TOPIC_RECORD),
        dataset_dir / "topic_records.parquet",
    )
    pq.write_table(
        _to_arrow_table(bronze, schemas.BRONZE), dataset_dir / "bronze_records.parquet"
    )
    pq.write_table(
        _to_arrow_table(events, schemas.EVENT), dataset_dir / "event_history.parquet"
    )
    pq.write_table(
        _to_arrow_table(quarantine, schemas.QUARANTINE),
        dataset_dir / "quarantine_history.parquet",
    )
    return str(dataset_dir)
