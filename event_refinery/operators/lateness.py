"""Publish delay metrics for tuning watermarks and streaming state retention."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    struct,
    try_divide,
)

from event_refinery.functions.periods import (
    DAY,
    MINUTE,
    to_micros,
    micros_between,
    period_index,
    period_start,
    utc_date,
)
from event_refinery.operators.joins import broadcast_if_small
from event_refinery.operators.ordering import CHUNK, with_max_before
from event_refinery.operators.sketches import merge_group

# A KLL sketch of this size has a rank error of about 0.02%.
_SKETCH_SIZE = 16_384
_QUANTILES = {"p50_micros": 0.5, "p95_micros": 0.95, "p99_micros": 0.99}


def delay_quantiles(events: DataFrame) -> DataFrame:
    """Compute the min, max and approximate quantiles of publish delay per publication day and event type.

    The sketch stores 64-bit integers, so each estimate is an observed value, even for delays of centuries.
    """
    delay = micros_between("occurredAt", "timestamp")
    ranks = array(*map(lit, _QUANTILES.values()))
    keys = [utc_date("timestamp").alias("day"), col("eventType").alias("event_type")]
    partial_stats = events.groupBy(*keys, merge_group()).agg(
        count("*").alias("events"),
        F.min(delay).alias("min_micros"),
        kll_sketch_agg_bigint(delay, _SKETCH_SIZE).alias("sketch"),
        F.max(delay).alias("max_micros"),
    )
    merged_sketch = kll_merge_agg_bigint("sketch", _SKETCH_SIZE)
    stats = partial_stats.groupBy("day", "event_type").agg(
        F.sum("events").alias("events"),
        F.min("min_micros").alias("min_micros"),
        kll_sketch_get_quantile_bigint(merged_sketch, ranks).alias("estimates"),
        F.max("max_micros").alias("max_micros"),
    )
    estimates = [
        col("estimates")[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return stats.select(
        "day", "event_type", "events", "min_micros", *estimates, "max_micros"
    )


def count_drops_per_watermark_delay(
    events: DataFrame, delay_minutes: Sequence[int] = (1, 5, 15, 60, 360)
) -> DataFrame:
    """Count the events each watermark delay would drop, assuming one micro-batch per minute of broker time."""
    arrivals = events.select(
        period_start("timestamp", MINUTE).alias("minute"), "occurredAt"
    )
    max_per_minute = (
        arrivals.groupBy("minute")
        .agg(F.max("occurredAt").alias("newest"))
        .withColumn(CHUNK, period_index("minute", DAY))
    )
    prior_max_times = with_max_before(
        max_per_minute, [], ["minute"], "frontier", col("newest")
    )
    lateness = micros_between("occurredAt", "frontier")
    drop_counts = [
        struct(
            lit(delay).alias("delay_minutes"),
            count("*").alias("events"),
            count_if(lateness >= to_micros(delay * MINUTE)).alias("dropped"),
        )
        for delay in delay_minutes
    ]
    return (
        arrivals.join(
            broadcast_if_small(prior_max_times.select("minute", "frontier")),
            "minute",
            "left",
        )
        .agg(array(*drop_counts).alias("losses"))
        .select(inline("losses"))
        .withColumn("dropped_share", try_divide("dropped", "events"))
    )


def count_duplicates_per_dedup_ttl(
    valid_df: DataFrame,
    events: DataFrame,
    ttl_minutes: Sequence[int] = (1, 15, 60, 360, 1440, 10080),
) -> DataFrame:
    """For each state TTL, count the event ids that deduplication might emit more than once.

    An id is at risk if its valid publications and stored event span at least the TTL in broker time.
    """
    timestamps = valid_df.select("eventId", "timestamp").union(
        events.select("eventId", "timestamp")
    )
    spans = timestamps.groupBy("eventId").agg(
        micros_between(F.min("timestamp"), F.max("timestamp")).alias("span")
    )
    counts = [
        struct(
            lit(ttl).alias("memory_minutes"),
            count("*").alias("events"),
            count_if(col("span") >= to_micros(ttl * MINUTE)).alias("at_risk"),
        )
        for ttl in ttl_minutes
    ]
    return (
        spans.agg(array(*counts).alias("counts"))
        .select(inline("counts"))
        .withColumn("at_risk_share", try_divide("at_risk", "events"))
    )
