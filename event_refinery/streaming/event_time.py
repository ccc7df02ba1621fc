"""Watermarked jobs that can read a large table in rate-limited batches without dropping rows.

Files are not ordered by event time, so one batch could advance the watermark past rows in unread files.
Each watermark therefore has a second input, a directory of *ticks* (synthetic timestamp rows) in the checkpoint:

- While the initial snapshot is read, the empty tick stream has its own watermark. A query uses the minimum
  of its watermarks, so no row is late and no window closes.
- Then one tick with the snapshot's maximum event time is written. From then on ticks share the data's
  watermark, which advances to exactly where it would be had the snapshot been read in a single batch.
"""

import logging
from abc import abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import TimestampType

from event_refinery.operators.messages import repartition_if_few_splits
from event_refinery.operators.watermarks import CLOCK, Watermark, set_watermark
from event_refinery.schemas import BRONZE, build_schema
from event_refinery.sources.locations import Location
from event_refinery.sources.tables import Table
from event_refinery.streaming.job import StreamJob, monitor_queries

logger = logging.getLogger(__name__)

_TICK = "_tick"
_TICK_SCHEMA = build_schema(**dict.fromkeys((CLOCK, _TICK), TimestampType()))


@dataclass(frozen=True, kw_only=True)
class EventTimeJob(StreamJob):
    """A job that appends each row of :meth:`output` exactly once to its ``table``.

    If the output has a watermark, ``max_per_trigger`` applies only to the snapshot available when the job first
    runs with a limit. The result matches reading that snapshot in one batch, regardless of restarts. Later
    batches read all available data, since splitting a commit would make some of its rows late.
    """

    @property
    @abstractmethod
    def table(self) -> Table:
        """The output table."""

    @abstractmethod
    def output(self, df: DataFrame, watermark: Watermark) -> DataFrame:
        """Transform source rows into output rows. Every event-time watermark must be set through ``watermark``."""

    @property
    def output_checkpoint(self) -> str:
        return self.checkpoint

    def prepare(self, keep_going: Callable[[], bool]) -> None:
        """Process the initial snapshot if it must be read in rate-limited batches."""
        Location(self.spark, self._ticks.path).ensure_folder()
        if self._ticks.is_committed() or (
            self.max_per_trigger is None and not self._snapshot_begun.exists()
        ):
            return
        if (last_tick := self._last_tick()) is None:
            return
        self._snapshot_begun.ensure_folder()
        logger.info(
            "%s reads its snapshot with the watermark held; later batches have no limit",
            self.name,
        )
        with self.started(
            [self._output_writer(self.max_per_trigger, hold=True)], available_now=True
        ) as (query,):
            monitor_queries([query], lambda: keep_going() and query.isActive)
            if query.isActive or query.exception():
                return
        self._ticks.append(last_tick)

    def writers(self) -> list[DataStreamWriter]:
        return [
            self._output_writer(
                None if self._snapshot_begun.exists() else self.max_per_trigger,
                hold=False,
            )
        ]

    @property
    def _snapshot_begun(self) -> Location:
        return Location(self.spark, f"{self.checkpoint}/snapshot_begun")

    @property
    def _ticks(self) -> Table:
        return Table(self.spark, f"{self.checkpoint}/ticks", _TICK_SCHEMA)

    def _last_tick(self) -> DataFrame | None:
        """Return a tick at the maximum event time of the slowest watermarked input, or None without a watermark."""
        max_times = []

        def capture_max_time(df: DataFrame, _lateness: timedelta) -> DataFrame:
            max_times.append(df.agg(F.max(CLOCK).alias(CLOCK)))
            return df

        self.output(repartition_if_few_splits(self.source.read()), capture_max_time)
        if not max_times:
            return None
        tick_time = (
            reduce(lambda acc, df: acc.union(df), max_times)
            .orderBy(asc_nulls_first(CLOCK))
            .limit(1)
        )
        return tick_time.dropna().withColumn(_TICK, col(CLOCK))

    def _output_writer(self, max_files: int | None, hold: bool) -> DataStreamWriter:
        ticks = self.spark.readStream.schema(_TICK_SCHEMA).parquet(self._ticks.path)

        def apply_watermark(df: DataFrame, lateness: timedelta) -> DataFrame:
            if hold:
                combined = set_watermark(df, lateness).unionByName(
                    set_watermark(ticks, lateness), True
                )
            else:
                combined = set_watermark(df.unionByName(ticks, True), lateness)
            # Reference the event-time column so the filter is not pushed down below the watermark.
            return combined.filter(~col(CLOCK).eqNullSafe(col(_TICK))).drop(_TICK)

        stream = self.source.read_stream(max_files)
        if self.source.schema == BRONZE:
            stream = repartition_if_few_splits(stream, self.source.read())
        return self.table.stream_writer(
            self.output(stream, apply_watermark), self.output_checkpoint
        )
