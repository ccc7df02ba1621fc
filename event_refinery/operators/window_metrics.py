"""Event counts and distinct users per tumbling event-time window, for batch and streaming input."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, col, count, window

from event_refinery.functions.periods import (
    to_interval_string,
    period_start,
    add_duration,
)
from event_refinery.operators.curation import get_first_publications
from event_refinery.operators.deduplication import deduplicate_by_event_id
from event_refinery.operators.watermarks import (
    CLOCK,
    Watermark,
    set_watermark,
    with_clock,
)

# The relative standard error of the distinct user estimates.
USER_COUNT_ERROR = 0.05


@dataclass(frozen=True)
class Windowing:
    """Tumbling windows of ``length`` that close once event time passes their end by ``lateness``."""

    length: timedelta = timedelta(minutes=5)
    lateness: timedelta = timedelta(minutes=5)

    def start(self, time_col: str = "occurredAt") -> Column:
        """Return the ``window_start`` of the window containing ``time_col``."""
        return period_start(time_col, self.length).alias("window_start")

    def watermarked(
        self, df: DataFrame, watermark: Watermark, time_col: str = "occurredAt"
    ) -> DataFrame:
        """Add ``window_start`` and a ``watermark`` based on ``time_col`` to a streaming DataFrame."""
        return watermark(
            with_clock(df.select("*", self.start(time_col)), time_col, self.length),
            self.lateness,
        )

    def stream_keys(self) -> list[Column | str]:
        """Return the grouping keys for :meth:`watermarked` rows, so each window is emitted when it closes."""
        return [window(CLOCK, to_interval_string(self.length)), "window_start"]

    def with_bounds(self, windows: DataFrame) -> DataFrame:
        """Return the aggregated ``windows`` with ``window_start`` and ``window_end`` as the first columns."""
        other_cols = [
            name for name in windows.columns if name not in ("window", "window_start")
        ]
        return windows.select(
            "window_start",
            add_duration("window_start", self.length).alias("window_end"),
            *other_cols
        )


FIVE_MINUTES = Windowing()


def _count_per_window(events: DataFrame, *window_keys: Column | str) -> DataFrame:
    return events.groupBy(*window_keys, col("eventType").alias("event_type")).agg(
        count("*").alias("event_count"),
        approx_count_distinct("holderRef", USER_COUNT_ERROR).alias("distinct_users"),
    )


def compute_batch_window_metrics(
    events: DataFrame, windowing: Windowing = FIVE_MINUTES
) -> DataFrame:
    """Compute metrics for all windows, keeping the first publication per id so reruns are deterministic."""
    deduplicated_df = get_first_publications(
        events, "occurredAt", "eventType", "holderRef"
    )
    return windowing.with_bounds(_count_per_window(deduplicated_df, windowing.start()))


def compute_stream_window_metrics(
    events: DataFrame,
    windowing: Windowing = FIVE_MINUTES,
    watermark: Watermark = set_watermark,
) -> DataFrame:
    """Emit metrics for each window when it closes. Rows at or before the watermark are not counted."""
    deduplicated_df = deduplicate_by_event_id(windowing.watermarked(events, watermark))
    return windowing.with_bounds(
        _count_per_window(deduplicated_df, *windowing.stream_keys())
    )


def count_events(events: DataFrame, windowing: Windowing = FIVE_MINUTES) -> DataFrame:
    """Compute ``event_count`` per ``window_start`` and ``event_type`` from already deduplicated events."""
    grouped = events.groupBy(windowing.start(), col("eventType").alias("event_type"))
    return grouped.agg(count("*").alias("event_count"))


def reconcile_counts(
    countable_df: DataFrame, valid_df: DataFrame, windowing: Windowing = FIVE_MINUTES
) -> DataFrame:
    """Compare counts of distinct raw ids passing lenient validation and curated events, per window and type."""
    raw_ids_df = countable_df.select(
        "eventId",
        "eventType",
        period_start("occurredAt", windowing.length).alias("occurredAt"),
    ).distinct()
    curated_df = get_first_publications(valid_df, "occurredAt", "eventType")
    return (
        count_events(raw_ids_df, windowing)
        .withColumnRenamed("event_count", "basic_events")
        .join(
            count_events(curated_df, windowing).withColumnRenamed(
                "event_count", "curated_events"
            ),
            ["window_start", "event_type"],
            "full",
        )
        .fillna(0, ["basic_events", "curated_events"])
        .withColumn("difference", col("basic_events") - col("curated_events"))
    )
