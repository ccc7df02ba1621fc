"""Deduplicate a stream of publications by event id. Content is not compared.

Streaming deduplication has no map-side step, so millions of retries of one message would all be
shuffled to a single task. To avoid this skew, each operator runs in two passes: first by id and
salt, which distributes the duplicates and keeps at most one per salt, then by id alone.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    lit,
    spark_partition_id,
)

from event_refinery.functions.periods import HOUR
from event_refinery.operators.joins import SALT, salt
from event_refinery.operators.watermarks import (
    CLOCK,
    Watermark,
    set_watermark,
    with_clock,
)
from event_refinery.schemas import POSITION_COLUMNS

# Processing-time TTL for first-pass state when there is no event time.
# The system clock must not move backwards by more than this.
THINNING_MEMORY = HOUR


def _pre_deduplicate(publications: DataFrame) -> DataFrame:
    """Deduplicate by id and salt. This only reduces load, so state is evicted as soon as the watermark allows."""
    salted = publications.withColumn(
        SALT, salt(*POSITION_COLUMNS, spark_partition_id())
    )
    return salted.dropDuplicatesWithinWatermark(["eventId", SALT]).drop(SALT)


def deduplicate_by_event_id(publications: DataFrame) -> DataFrame:
    """Deduplicate by event id for the lifetime of the checkpoint. State grows by one row per id.

    If the stream has a watermarked ``CLOCK``, late rows are dropped before their ids enter the state.
    """
    if CLOCK in publications.columns:
        return _pre_deduplicate(publications).dropDuplicates(["eventId"])
    watermarked = set_watermark(
        publications.withColumn(CLOCK, current_timestamp()), THINNING_MEMORY
    )
    return _pre_deduplicate(watermarked).drop(CLOCK).dropDuplicates(["eventId"])


def deduplicate_within_watermark(
    publications: DataFrame, ttl: timedelta = HOUR, watermark: Watermark = set_watermark
) -> DataFrame:
    """Deduplicate by event id, keeping each id in state for at least ``ttl`` of broker time.

    State holds only recent ids. Rows that arrive more than ``ttl`` out of order are dropped.
    """
    watermarked = watermark(with_clock(publications, "timestamp"), ttl)
    return (
        _pre_deduplicate(watermarked)
        .dropDuplicatesWithinWatermark(["eventId"])
        .drop(CLOCK)
    )


def count_dedup_input_output(input_df: DataFrame, output_df: DataFrame) -> DataFrame:
    """Count the rows per event id before (``copies``) and after (``times_passed``) deduplication."""
    combined = input_df.select("eventId", lit(False).alias("passed")).union(
        output_df.select("eventId", lit(True))
    )
    return combined.groupBy("eventId").agg(
        count_if(~col("passed")).alias("copies"),
        count_if("passed").alias("times_passed"),
    )
