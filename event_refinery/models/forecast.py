"""Forecast next-day demand per resource and hour.

Each resource's average daily volume is distributed over the day using its own hourly profile,
smoothed towards the global profile: the more attempts a resource has, the more weight its own
profile gets. The smoothing weight is tuned by backtesting on the last observed day.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
)

from event_refinery.functions.periods import DAY, HOUR, to_micros, micros_between
from event_refinery.lineage import materialize
from event_refinery.operators.demand import filter_attempts

_HOURS = 24

# Candidate weights for the global hourly profile, as pseudo-counts of attempts.
_SMOOTHING_WEIGHTS = (1, 3, 10, 30, 100, 300, 1000)


def _hourly_counts(events: DataFrame, cutoff: datetime, days: int) -> DataFrame:
    """Count attempts by hour of day, returning 24 rows per active resource.

    ``known`` covers the lookback window, ``earlier`` excludes its last day, and ``actual`` covers the forecast day.
    """
    event_time = col("occurredAt")
    elapsed_micros = micros_between(lit(cutoff - days * DAY), event_time)
    counts = (
        filter_attempts(events)
        .filter((event_time >= cutoff - days * DAY) & (event_time < cutoff + DAY))
        .groupBy(
            "resourceId",
            (floor(elapsed_micros / to_micros(HOUR)) % _HOURS)
            .cast("int")
            .alias("hour"),
        )
        .agg(
            struct(
                count_if(event_time < cutoff - DAY).alias("earlier"),
                count_if(event_time < cutoff).alias("known"),
                count_if(event_time >= cutoff).alias("actual"),
            ).alias("counts")
        )
    )
    resources = counts.groupBy("resourceId").agg(
        map_from_entries(collect_list(struct("hour", "counts"))).alias("by_hour"),
        F.sum("counts.earlier").alias("earlier_total"),
        F.sum("counts.known").alias("known_total"),
    )
    return (
        resources.filter(col("known_total") > 0)
        .withColumn("hour", explode(sequence(lit(0), lit(_HOURS - 1))))
        .withColumn("counts", col("by_hour")[col("hour")])
        .select("resourceId", "hour", "counts.*", "earlier_total", "known_total")
        .fillna(0)
    )


def _global_hourly_profiles(counts: DataFrame) -> dict[str, Column]:
    """Return the global share of daily attempts at each ``hour``, for the ``earlier`` and ``known`` periods.

    Resources are weighted by the square root of their volume, so that no high-volume resource dominates.
    """
    periods = ("earlier", "known")
    weights = [
        F.sum(try_divide(name, sqrt(f"{name}_total"))).alias(name) for name in periods
    ]
    by_hour = {
        row.hour: row
        for row in counts.groupBy("hour").agg(*weights).fillna(0).collect()
    }

    def build_profile(period: str) -> Column:
        smoothed = [
            1 + (by_hour[hour][period] if by_hour else 0) for hour in range(_HOURS)
        ]
        return lit([weight / sum(smoothed) for weight in smoothed])[col("hour")]

    return {period: build_profile(period) for period in periods}


def _expected_attempts(
    period: str, days: int, profile: Column, smoothing_weight: int
) -> Column:
    total = col(f"{period}_total")
    return (
        total
        / days
        * (col(period) + smoothing_weight * profile)
        / (total + smoothing_weight)
    )


def forecast_next_day(events: DataFrame, cutoff: datetime, days: int = 3) -> DataFrame:
    """Forecast the 24 hours from ``cutoff`` for each resource with attempts in the preceding ``days``.

    ``actual`` is the observed count. It is included for evaluation and does not affect ``forecast``.
    """
    if days < 2:
        raise ValueError(
            "A forecast needs at least two days: one to learn from, one to tune on"
        )
    counts = materialize(_hourly_counts(events, cutoff, days))
    counts = counts.withColumns(
        {
            f"{name}_share": share
            for name, share in _global_hourly_profiles(counts).items()
        }
    )

    holdout = col("known") - col("earlier")
    residuals = [
        _expected_attempts("earlier", days - 1, col("earlier_share"), weight) - holdout
        for weight in _SMOOTHING_WEIGHTS
    ]
    squared_errors = counts.agg(
        *(coalesce(F.sum(residual * residual), lit(0)) for residual in residuals)
    ).first()
    _, best_weight = min(zip(squared_errors, _SMOOTHING_WEIGHTS))

    hour_start = timestamp_micros(
        unix_micros(lit(cutoff)) + col("hour") * to_micros(HOUR)
    )
    return counts.select(
        "resourceId",
        hour_start.alias("hour_start"),
        "actual",
        _expected_attempts("known", days, col("known_share"), best_weight).alias(
            "forecast"
        ),
    )
