"""Append-only tables derived from a stream: the job that writes them and common transformations.

Each transformation takes a stream of curated events or Bronze rows and returns a stream in which
every row is final. All of them use partial aggregation before the shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    session_window,
)

from event_refinery.contract.reservations import (
    CONFIRMED,
    HOLD_CREATED,
    REJECTED,
    RESERVATIONS,
)
from event_refinery.functions.periods import (
    HOUR,
    MINUTE,
    to_interval_string,
    micros_between,
    period_index,
)
from event_refinery.operators.basic_validation import countable_events
from event_refinery.operators.deduplication import (
    deduplicate_by_event_id,
    deduplicate_within_watermark,
)
from event_refinery.operators.demand import filter_attempts
from event_refinery.operators.joins import salt
from event_refinery.operators.strict_validation import (
    valid_publications,
    validate_strictly,
)
from event_refinery.operators.watermarks import (
    CLOCK,
    Watermark,
    from_clock,
    set_watermark,
    with_clock,
)
from event_refinery.operators.window_metrics import FIVE_MINUTES, Windowing
from event_refinery.schemas import PUBLICATION_ORDER
from event_refinery.sources.tables import Table
from event_refinery.streaming.event_time import EventTimeJob


@dataclass(frozen=True, kw_only=True)
class DerivedTableJob(EventTimeJob):
    """Append each row of ``derive(source, watermark=...)`` exactly once to the table at ``location``."""

    derive: Callable[..., DataFrame]
    location: str

    @cached_property
    def table(self) -> Table:
        schema = self.output(self.source.read_or_empty(), set_watermark).schema
        return Table(self.spark, self.location, schema, self.source.format)

    def output(self, df: DataFrame, watermark: Watermark) -> DataFrame:
        return self.derive(df, watermark=watermark)


def resource_window_metrics(
    events: DataFrame,
    windowing: Windowing = FIVE_MINUTES,
    watermark: Watermark = set_watermark,
) -> DataFrame:
    """Compute exact event and distinct user counts per closed window, resource and event type.

    Users are counted by a second aggregation, so state holds one row per user instead of a set per group.
    """
    keys = ["resourceId", "event_type"]
    user_counts = (
        windowing.watermarked(
            events.withColumnRenamed("eventType", "event_type"), watermark
        )
        .groupBy(*windowing.stream_keys(), *keys, "holderRef")
        .agg(F.count("*").alias("events"))
    )
    return windowing.with_bounds(
        user_counts.groupBy("window", "window_start", *keys).agg(
            F.sum("events").alias("event_count"), F.count("*").alias("distinct_users")
        )
    )


def rejection_rates(
    events: DataFrame,
    span: timedelta = 15 * MINUTE,
    refresh: Windowing = FIVE_MINUTES,
    watermark: Watermark = set_watermark,
) -> DataFrame:
    """Compute each resource's rejection rate over windows of length ``span`` that slide by ``refresh``."""
    window = F.window(
        CLOCK, to_interval_string(span), to_interval_string(refresh.length)
    )
    counts = (
        watermark(
            with_clock(filter_attempts(events), "occurredAt", refresh.length),
            refresh.lateness,
        )
        .groupBy("resourceId", window)
        .agg(
            F.count("*").alias("attempts"),
            count_if(col("eventType") == REJECTED).alias("rejections"),
        )
    )
    return counts.select(
        "resourceId",
        from_clock("window.start", refresh.length).alias("window_start"),
        from_clock("window.end", refresh.length).alias("window_end"),
        "attempts",
        "rejections",
        (col("rejections") / col("attempts")).alias("rejection_rate"),
    )


def holder_sessions(
    events: DataFrame,
    idle: timedelta = 30 * MINUTE,
    lateness: timedelta = 5 * MINUTE,
    watermark: Watermark = set_watermark,
) -> DataFrame:
    """Return each user's closed sessions. An inactivity gap longer than ``idle`` starts a new session."""
    event_type = col("eventType")
    counts = {
        "event_count": F.count("*"),
        "holds": count_if(event_type == HOLD_CREATED),
        "confirmations": count_if(event_type == CONFIRMED),
        "rejections": count_if(event_type == REJECTED),
    }
    return (
        watermark(with_clock(events, "occurredAt"), lateness)
        .groupBy("holderRef", session_window(CLOCK, to_interval_string(idle)))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .select(
            "holderRef",
            from_clock("session_window.start").alias("session_start"),
            from_clock("session_window.end").alias("session_end"),
            *counts,
        )
    )


def hold_confirmations(
    events: DataFrame,
    max_wait: timedelta = HOUR,
    lateness: timedelta = 5 * MINUTE,
    salts: int = 4,
    watermark: Watermark = set_watermark,
) -> DataFrame:
    """Join each hold creation to every confirmation of that hold that follows within ``max_wait``.

    The time bound lets Spark evict state on both sides. To reduce skew, the join key includes the time
    period and one salt per side. Each event gets one of ``salts`` values based on its id and is
    replicated for every salt value of the other side, so each pair matches exactly once.
    """

    def build_join_side(
        event_type: str, alias: str, other_alias: str, period: Column
    ) -> DataFrame:
        salted = (
            events.filter(col("eventType") == event_type)
            .select(
                "*",
                period.alias("period"),
                salt("eventId", buckets=salts).alias(f"{alias}_salt"),
            )
            .withColumn(f"{other_alias}_salt", explode(lit(list(range(salts)))))
        )
        return watermark(with_clock(salted, "occurredAt"), lateness).alias(alias)

    period_idx = period_index("occurredAt", max_wait)
    creations = build_join_side(HOLD_CREATED, "created", "confirmed", period_idx)
    confirmations = build_join_side(
        CONFIRMED, "confirmed", "created", explode(array(period_idx - 1, period_idx))
    )

    wait_micros = micros_between("created.occurredAt", "confirmed.occurredAt")
    join_keys = ("holdId", "period", "created_salt", "confirmed_salt")
    created_at = col(f"created.{CLOCK}")
    join_conditions = [
        *(col(f"created.{key}") == col(f"confirmed.{key}") for key in join_keys),
        col(f"confirmed.{CLOCK}").between(created_at, created_at + lit(max_wait)),
    ]
    return creations.join(confirmations, join_conditions).select(
        "created.holdId",
        col("created.eventId").alias("created_event_id"),
        col("confirmed.eventId").alias("confirmed_event_id"),
        "created.resourceId",
        wait_micros.alias("wait_micros"),
        (col("confirmed.occurredAt") <= col("created.expiresAt")).alias("on_time"),
    )


def violation_rates(
    bronze: DataFrame,
    windowing: Windowing = FIVE_MINUTES,
    watermark: Watermark = set_watermark,
) -> DataFrame:
    """Compute the contract violation rate per topic and closed broker-time window."""
    validated = validate_strictly(bronze.filter(isnotnull("timestamp")))
    counts = (
        windowing.watermarked(validated, watermark, "timestamp")
        .groupBy(*windowing.stream_keys(), "topic")
        .agg(
            F.count("*").alias("records"),
            F.count("validation_error").alias("invalid"),
            count_if(col("validation_error") == RESERVATIONS.malformed).alias(
                "malformed"
            ),
        )
    )
    return windowing.with_bounds(counts).withColumn(
        "invalid_rate", col("invalid") / col("records")
    )


def first_sightings(
    bronze: DataFrame, watermark: Watermark = set_watermark
) -> DataFrame:
    """Deduplicate leniently validated publications by raw event id. No row is late, so ``watermark`` is unused."""
    return deduplicate_by_event_id(
        countable_events(bronze).select("eventId", *PUBLICATION_ORDER)
    )


def recent_sightings(
    bronze: DataFrame, memory: timedelta = HOUR, watermark: Watermark = set_watermark
) -> DataFrame:
    """Deduplicate valid publications by event id, retaining state for roughly the ``memory`` duration."""
    valid = valid_publications(bronze).select("eventId", *PUBLICATION_ORDER)
    return deduplicate_within_watermark(valid, memory, watermark)
