"""Convert raw records to Bronze rows and list them for inspection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from event_refinery.contract.reservations import TOPIC
from event_refinery.functions.text import utf8_text
from event_refinery.operators.basic_validation import with_raw_event_id
from event_refinery.schemas import BRONZE, POSITION_COLUMNS


def filter_by_topic(records: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Return the records whose topic exactly matches ``topic``."""
    return records.filter(col("topic") == topic)


def to_bronze(records: DataFrame) -> DataFrame:
    """Convert Kafka-format records to the Bronze schema. Key and value are decoded as UTF-8 but not parsed."""
    decoded = records.withColumns(
        {name: utf8_text(col(name)) for name in ("key", "value")}
    )
    return decoded.select(*(col(field.name).cast(field.dataType) for field in BRONZE))


def list_in_log_order(bronze: DataFrame) -> DataFrame:
    """Return all Bronze records with their raw event ids, sorted by partition and offset.

    Ids are extracted after the sort, which preserves the order and avoids parsing in its sampling pass.
    """
    # The last sort key lets range partitioning split up even a single, heavily duplicated row.
    ordered = bronze.select(*POSITION_COLUMNS, "key", "value").orderBy(
        "partition", "offset", spark_partition_id()
    )
    return with_raw_event_id(ordered).select(
        *POSITION_COLUMNS, "key", col("eventId").alias("event_id"), "value"
    )
