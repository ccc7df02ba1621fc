"""Hold lifecycles and per-resource metrics derived from curated events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from event_refinery.contract.reservations import (
    CONFIRMED,
    TERMINAL_EVENT_TYPES,
    EXPIRED,
    HOLD_CREATED,
    REJECTED,
    RELEASED,
)
from event_refinery.functions.periods import utc_date
from event_refinery.operators.ordering import CHUNK, with_balanced_chunks

FUNNEL_COUNTS = (
    "holds",
    "rejections",
    "confirmed",
    "released",
    "expired",
    "still_open",
)


def _is_creation() -> Column:
    return col("eventType") == HOLD_CREATED


def _is_terminal_event() -> Column:
    return col("eventType").isin(*TERMINAL_EVENT_TYPES)


def summarize_holds(events: DataFrame, **aggregations: Column) -> DataFrame:
    """Return each hold's first ``opening`` and ``ending`` events, plus any extra ``aggregations``.

    Uses only aggregates, so a hold's events are never collected in a single task.
    """
    # Creations sort before all other events, so the minimum is the creation if the hold has one.
    opening_event = struct(
        (~_is_creation()).alias("stand_in"),
        "occurredAt",
        "eventId",
        "resourceId",
        "holderRef",
        "expiresAt",
    )
    terminal_event = when(
        _is_terminal_event(), struct("occurredAt", "eventId", "eventType")
    )
    return (
        events.filter(isnotnull("holdId"))
        .groupBy("holdId")
        .agg(
            F.min(opening_event).alias("opening"),
            F.min(terminal_event).alias("ending"),
            *(aggregation.alias(name) for name, aggregation in aggregations.items()),
        )
    )


def merge_holds(holds: DataFrame) -> DataFrame:
    """Merge partial :func:`summarize_holds` results into one summary per hold."""
    return holds.groupBy("holdId").agg(
        F.min("opening").alias("opening"), F.min("ending").alias("ending")
    )


def _select_lifecycle_columns(holds: DataFrame, *extra_columns: str) -> DataFrame:
    has_creation = ~col("opening.stand_in")
    terminal_type = col("ending.eventType")
    status = (
        when(terminal_type == CONFIRMED, "confirmed")
        .when(terminal_type == RELEASED, "released")
        .when(terminal_type == EXPIRED, "expired")
        .otherwise("open")
    )
    return holds.select(
        "holdId",
        "opening.resourceId",
        "opening.holderRef",
        when(has_creation, col("opening.occurredAt")).alias("created_at"),
        when(has_creation, col("opening.expiresAt")).alias("expires_at"),
        col("ending.occurredAt").alias("ended_at"),
        status.alias("status"),
        *extra_columns,
    )


def _aggregate_lifecycles(events: DataFrame, **aggregations: Column) -> DataFrame:
    return _select_lifecycle_columns(
        summarize_holds(events, event_count=count("*"), **aggregations),
        "event_count",
        *aggregations,
    )


def build_hold_lifecycles(events: DataFrame) -> DataFrame:
    """Build one row per hold from its first creation and first terminal event, by event time.

    A hold without a terminal event is ``open``, even past its expiry time. A hold without a creation
    takes its resource and holder from its first event.
    """
    return _aggregate_lifecycles(events)


def find_anomalies(events: DataFrame) -> DataFrame:
    """Find invalid event sequences, returning one row per hold and anomaly type."""
    holds = _aggregate_lifecycles(
        events,
        creations=count_if(_is_creation()),
        endings=count_if(_is_terminal_event()),
        holder_changed=F.min("holderRef") != F.max("holderRef"),
        resource_changed=F.min("resourceId") != F.max("resourceId"),
    )
    ended_at = col("ended_at")
    anomaly_conditions = {
        "no_creation": col("creations") == 0,
        "repeated_creation": col("creations") > 1,
        "repeated_ending": col("endings") > 1,
        "ended_before_creation": ended_at < col("created_at"),
        "confirmed_after_expiry": (col("status") == "confirmed")
        & (ended_at > col("expires_at")),
        "holder_changed": col("holder_changed"),
        "resource_changed": col("resource_changed"),
    }
    anomalies = array(
        *(when(condition, name) for name, condition in anomaly_conditions.items())
    )
    return holds.select(
        "holdId", explode(anomalies).alias("anomaly"), "resourceId", "event_count"
    ).filter(isnotnull("anomaly"))


def build_funnel_entries(holds: DataFrame, events: DataFrame) -> DataFrame:
    """Build a row of 0/1 funnel counts for each summarized hold with a creation and each rejection in ``events``."""
    hold_entries = _select_lifecycle_columns(holds).select(
        "resourceId", utc_date("created_at").alias("day"), "status"
    )
    rejection_entries = events.filter(col("eventType") == REJECTED).select(
        "resourceId",
        utc_date("occurredAt").alias("day"),
        lit("rejected").alias("status"),
    )
    status = col("status")
    conditions = {
        "holds": status != "rejected",
        "rejections": status == "rejected",
        "confirmed": status == "confirmed",
        "released": status == "released",
        "expired": status == "expired",
        "still_open": status == "open",
    }
    entries = hold_entries.filter(isnotnull("day")).unionByName(rejection_entries)
    return entries.select(
        "resourceId",
        "day",
        *(conditions[name].cast("long").alias(name) for name in FUNNEL_COUNTS),
    )


def add_funnels(entries: DataFrame) -> DataFrame:
    """Sum the funnel counts per resource and day, and compute confirmation and rejection rates."""
    counts = entries.groupBy("resourceId", "day").agg(
        *(F.sum(name).alias(name) for name in FUNNEL_COUNTS)
    )
    return counts.withColumns(
        {
            "confirmation_rate": try_divide("confirmed", "holds"),
            "rejection_rate": try_divide(
                "rejections", col("holds") + col("rejections")
            ),
        }
    )


def daily_funnel(events: DataFrame) -> DataFrame:
    """Aggregate rejections, holds and hold outcomes per resource and UTC day."""
    return add_funnels(build_funnel_entries(summarize_holds(events), events))


def with_change_type(funnel: DataFrame, previous_funnel: DataFrame) -> DataFrame:
    """Add ``change``: ``inserted``, ``updated`` or ``unchanged`` relative to ``previous_funnel``."""
    counts = array(*FUNNEL_COUNTS)
    old_counts = col("was")
    joined = funnel.join(
        previous_funnel.select("resourceId", "day", counts.alias("was")),
        ["resourceId", "day"],
        "left",
    )
    change = (
        when(old_counts.isNull(), "inserted")
        .when(old_counts != counts, "updated")
        .otherwise("unchanged")
    )
    return joined.select(*funnel.columns, change.alias("change"))


def peak_concurrency(holds: DataFrame) -> DataFrame:
    """Return the peak number of concurrent holds per resource and when it was first reached.

    A hold is open from its creation until its terminal event, or until its expiry time if it has none.
    """
    end = coalesce("ended_at", "expires_at")
    endpoints = array(
        struct(col("created_at").alias("at"), lit(1).alias("step")),
        struct(end.alias("at"), lit(-1).alias("step")),
    )
    # Ends sort before starts at the same timestamp, so back-to-back holds do not count as overlapping.
    deltas = holds.filter(end > col("created_at")).select(
        "resourceId", inline(endpoints), F.hash("holdId").alias("tie")
    )
    chunked = with_balanced_chunks(deltas, ["resourceId"], ["at", "step", "tie"])

    def find_earliest_peak(concurrency: Column, time_column: str) -> Column:
        return F.min(
            struct((-concurrency).alias("depth"), col(time_column).alias("at"))
        ).alias("peak")

    cumulative_window = (
        Window.partitionBy("resourceId", CHUNK)
        .orderBy("at", "step")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    chunk_stats = (
        chunked.withColumn("level", F.sum("step").over(cumulative_window))
        .groupBy("resourceId", CHUNK)
        .agg(
            count_if(col("step") > 0).alias("holds"),
            F.sum("step").alias("net"),
            find_earliest_peak(col("level"), "at"),
        )
    )
    open_at_chunk_start = F.sum("net").over(
        Window.partitionBy("resourceId").orderBy(CHUNK)
    ) - col("net")
    return (
        chunk_stats.withColumn("level", open_at_chunk_start - col("peak.depth"))
        .groupBy("resourceId")
        .agg(F.sum("holds").alias("holds"), find_earliest_peak(col("level"), "peak.at"))
        .select(
            "resourceId",
            "holds",
            (-col("peak.depth")).alias("peak_open"),
            col("peak.at").alias("peak_at"),
        )
    )
