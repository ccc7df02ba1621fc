"""Streaming job that aggregates Bronze into one row per closed window and event type."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from event_refinery.operators.basic_validation import countable_events, invalid_rows
from event_refinery.operators.messages import repartition_if_few_splits
from event_refinery.operators.watermarks import Watermark
from event_refinery.operators.window_metrics import (
    FIVE_MINUTES,
    Windowing,
    compute_stream_window_metrics,
)
from event_refinery.schemas import INVALID_ROW
from event_refinery.sources.tables import Table
from event_refinery.streaming.event_time import EventTimeJob


@dataclass(frozen=True, kw_only=True)
class WindowMetricsJob(EventTimeJob):
    """Count Bronze events that pass basic validation per window and type, deduplicated by event ID.

    A side stream writes all invalid rows to ``invalid``, which defaults to a table next to ``windows``.
    Open windows, deduplication state and the watermark are restored after a restart.
    """

    windows: Table
    invalid: Table | None = None
    windowing: Windowing = FIVE_MINUTES

    @property
    def table(self) -> Table:
        return self.windows

    @property
    def side_table(self) -> Table:
        default_path = f"{self.windows.path.rstrip('/')}_invalid_rows"
        return self.invalid or replace(
            self.windows, path=default_path, schema=INVALID_ROW
        )

    @property
    def output_checkpoint(self) -> str:
        return f"{self.checkpoint}/windows"

    def output(self, df: DataFrame, watermark: Watermark) -> DataFrame:
        return compute_stream_window_metrics(
            countable_events(df), self.windowing, watermark
        )

    def writers(self) -> list[DataStreamWriter]:
        bronze_df = repartition_if_few_splits(
            self.source.read_stream(self.max_per_trigger), self.source.read()
        )
        side_writer = self.side_table.stream_writer(
            invalid_rows(bronze_df), f"{self.checkpoint}/invalid_rows"
        )
        return [*super().writers(), side_writer]
