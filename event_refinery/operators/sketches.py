"""Fixed-size, mergeable sketches for distinct users per period and heavy-hitter keys."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from event_refinery.functions.periods import DAY, HOUR, period_start

# 2**12 HyperLogLog registers give a relative standard error of 1.6%.
_REGISTER_BITS = 12

# With this many counters, a frequent-items sketch has a maximum error of 0.03% of the row count.
_TRACKED_KEYS = 10_000
_MERGE_GROUPS = 512


def merge_group() -> Column:
    """Return a grouping key for a two-stage merge, so no single task merges all of a scan's sketches."""
    return spark_partition_id() % _MERGE_GROUPS


def summarize_users_hourly(events: DataFrame) -> DataFrame:
    """Compute the event count and a HyperLogLog sketch of users per hour and event type."""
    # Hash first, because the sketch ignores empty strings.
    user_sketch = hll_sketch_agg(xxhash64("holderRef"), _REGISTER_BITS)
    return events.groupBy(
        period_start("occurredAt", HOUR).alias("hour_start"),
        col("eventType").alias("event_type"),
    ).agg(count("*").alias("event_count"), user_sketch.alias("users"))


def roll_up_users(hourly_df: DataFrame) -> DataFrame:
    """Roll up events and estimated distinct users per hour, day and all time, by type and for ``ALL`` types."""

    def build_period(grain: str, start: Column) -> Column:
        return struct(lit(grain).alias("grain"), start.alias("period_start"))

    periods = array(
        build_period("hour", col("hour_start")),
        build_period("day", period_start("hour_start", DAY)),
        build_period("all", lit(None).cast("timestamp")),
    )
    return (
        hourly_df.select("*", inline(periods))
        .withColumn("event_type", explode(array("event_type", lit("ALL"))))
        .groupBy("grain", "period_start", "event_type")
        .agg(
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("distinct_users"),
        )
    )


def find_heavy_keys(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every ``key`` that accounts for at least ``min_share`` of the rows with a non-null key.

    The result is approximate and may include keys just below ``min_share``.
    """
    threshold = 0.9 * min_share
    max_tracked_keys = lit(max(_TRACKED_KEYS, math.ceil(100 / min_share)))
    sketches_df = (
        df.filter(isnotnull("key"))
        .groupBy(merge_group())
        .agg(
            call_function(
                "approx_top_k_accumulate", col("key"), max_tracked_keys
            ).alias("sketch"),
            count("*").alias("records"),
        )
    )
    # Group by a constant so that empty input returns no rows; a global aggregate would fail.
    merged_df = sketches_df.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked_keys).alias(
            "sketch"
        ),
        F.sum("records").alias("total_records"),
    )
    top_keys = call_function("approx_top_k_estimate", col("sketch"), max_tracked_keys)
    return merged_df.select(
        inline(top_keys).alias("key", "estimated_records"), "total_records"
    ).filter(col("estimated_records") >= col("total_records") * threshold)
