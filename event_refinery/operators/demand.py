"""Resource demand metrics: sold-out episodes, recoveries after rejection, rankings and volume spikes."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    greatest,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    when,
)

from event_refinery.contract.reservations import ATTEMPT_EVENT_TYPES, REJECTED
from event_refinery.functions.periods import (
    HOUR,
    to_micros,
    micros_between,
    period_start,
)
from event_refinery.operators.ordering import with_balanced_chunks, with_min_after


def filter_attempts(events: DataFrame) -> DataFrame:
    """Filter events to reservation attempts: hold creations and rejections."""
    return events.filter(col("eventType").isin(*ATTEMPT_EVENT_TYPES))


def _rejections_with_next_hold(
    events: DataFrame, keys: list[str], order: list[str]
) -> DataFrame:
    """Return each rejection with ``next_hold``, the next hold creation with the same ``keys``."""
    attempts = filter_attempts(events).select(
        "eventId",
        "resourceId",
        "holderRef",
        "occurredAt",
        (col("eventType") == REJECTED).alias("rejected"),
    )
    creation = when(~col("rejected"), struct("occurredAt", "eventId"))
    chunked = with_balanced_chunks(attempts, keys, order)
    return with_min_after(chunked, keys, order, "next_hold", creation).filter(
        "rejected"
    )


def find_sold_out_episodes(events: DataFrame) -> DataFrame:
    """Find runs of consecutive rejections per resource. Only a hold creation ends a run."""
    rejections = _rejections_with_next_hold(
        events, ["resourceId"], ["occurredAt", "eventId"]
    )
    # Rejections belong to the same run if and only if they share the same next hold.
    episodes = rejections.groupBy("resourceId", "next_hold").agg(
        F.min(struct("occurredAt", "eventId")).alias("first"),
        F.max("occurredAt").alias("last_rejected_at"),
        F.count("*").alias("rejections"),
        count_distinct("holderRef").alias("holders"),
    )
    return episodes.select(
        "resourceId",
        col("first.eventId").alias("first_event_id"),
        col("first.occurredAt").alias("started_at"),
        "last_rejected_at",
        "rejections",
        "holders",
        col("next_hold.occurredAt").alias("reopened_at"),
    )


def find_recoveries(events: DataFrame) -> DataFrame:
    """For each rejection, find the first strictly later hold by the same user on the same resource."""
    # Creations sort before rejections with the same timestamp, so they do not count as recoveries.
    order = ["occurredAt", "rejected", "eventId"]
    return _rejections_with_next_hold(
        events, ["resourceId", "holderRef"], order
    ).select(
        "eventId",
        "resourceId",
        col("occurredAt").alias("rejected_at"),
        col("next_hold.eventId").alias("recovery_event_id"),
        micros_between("occurredAt", "next_hold.occurredAt").alias("wait_micros"),
    )


def rank_resources_by_demand(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` resources per hour by attempt count, with their share of the hourly total."""
    hourly = filter_attempts(events).withColumn(
        "hour_start", period_start("occurredAt", HOUR)
    )
    counts = hourly.groupBy("hour_start", "resourceId").agg(
        F.count("*").alias("attempts")
    )
    # Spark applies the rank limit before the shuffle; a total in the same window would prevent it.
    rank_window = Window.partitionBy("hour_start").orderBy(
        desc("attempts"), "resourceId"
    )
    top_resources = counts.withColumn(
        "demand_rank", row_number().over(rank_window)
    ).filter(col("demand_rank") <= top_n)
    totals = hourly.groupBy("hour_start").agg(F.count("*").alias("total"))
    return top_resources.join(totals, "hour_start").select(
        "hour_start",
        "demand_rank",
        "resourceId",
        "attempts",
        (col("attempts") / col("total")).alias("share_of_hour"),
    )


def score_volume_spikes(
    events: DataFrame,
    window_duration: timedelta = timedelta(minutes=5),
    baseline_windows: int = 12,
) -> DataFrame:
    """Compute the z-score of each resource's event count per window against the preceding windows.

    Empty windows count as zero. They add nothing to either sum, so no rows are generated for them.
    """
    counts = events.groupBy(
        "resourceId", period_start("occurredAt", window_duration).alias("window_start")
    ).agg(F.count("*").alias("event_count"))

    # After aggregation, a resource has one row per window regardless of its event volume.
    trailing_window = (
        Window.partitionBy("resourceId")
        .orderBy(unix_micros("window_start"))
        .rangeBetween(-baseline_windows * to_micros(window_duration), -1)
    )
    count = col("event_count")
    baseline_stats = counts.withColumns(
        {
            "total": F.sum(count).over(trailing_window),
            "squares": F.sum(count.cast("double") * count).over(trailing_window),
            "highest": F.max(count).over(trailing_window),
        }
    ).fillna(0, ["total", "squares", "highest"])

    total = col("total")
    is_constant = col("highest") * baseline_windows == total
    scaled_variance = col("squares") * baseline_windows - total.cast("double") * total
    mean = total / baseline_windows
    stddev = when(is_constant, 0.0).otherwise(
        sqrt(greatest(scaled_variance, lit(1))) / baseline_windows
    )
    return baseline_stats.select(
        *counts.columns,
        mean.alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        try_divide(count - mean, stddev).alias("z_score"),
    )
