"""Base classes for streaming jobs: source polling, query lifecycle and failure handling."""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from event_refinery.functions.json_fields import allow_duplicate_keys
from event_refinery.functions.periods import MINUTE, to_interval_string
from event_refinery.sources.tables import Table
from event_refinery.streaming.settings import defaults, preferred_settings

logger = logging.getLogger(__name__)

_SOURCE_POLL_SECONDS = 1.0
_QUERY_POLL_SECONDS = 0.2
_RESTART_PAUSE_SECONDS = 1.0
_LATE_ROW_LOG_SECONDS = 20.0


@dataclass(frozen=True, kw_only=True)
class StreamJob(ABC):
    """One or more streaming queries over ``source`` that start, stop and fail together.

    ``checkpoint`` holds the job's progress and state and must be kept with its output tables.
    ``max_per_trigger`` limits the number of files per batch (records for a Kafka source), and
    ``batch_interval`` is the minimum time between batch starts. State is stored in RocksDB.
    """

    source: Table
    checkpoint: str
    max_per_trigger: int | None = None
    batch_interval: timedelta = timedelta(0)

    # Job-specific Spark defaults, applied on top of the shared ones.
    settings: ClassVar[dict[str, str]] = {}

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    @property
    def name(self) -> str:
        return type(self).__name__

    @abstractmethod
    def writers(self) -> list[DataStreamWriter]:
        """Return the job's stream writers, ready to start."""

    def prepare(self, keep_going: Callable[[], bool]) -> None:
        """Run setup before the queries start. Long-running work stops early if ``keep_going`` returns False."""

    def wait_for_source(self, keep_waiting: Callable[[], bool]) -> bool:
        """Block until the source has a commit or ``keep_waiting`` returns False. Return whether it has a commit."""
        while not self.source.is_committed():
            if not keep_waiting():
                return False
            logger.info("%s is waiting for the first commit to its source", self.name)
            time.sleep(_SOURCE_POLL_SECONDS)
        return True

    @contextmanager
    def started(
        self, writers: Sequence[DataStreamWriter], available_now: bool
    ) -> Iterator[list[StreamingQuery]]:
        """Start ``writers`` with the job's settings and trigger, and stop the queries on exit."""
        trigger = (
            {"availableNow": True}
            if available_now
            else {"processingTime": to_interval_string(self.batch_interval)}
        )
        queries = []
        try:
            with defaults(
                self.spark,
                preferred_settings(self.spark, self.checkpoint) | self.settings,
            ):
                for writer in writers:
                    queries.append(writer.trigger(**trigger).start())
            yield queries
        finally:
            for query in queries:
                query.stop()

    @contextmanager
    def running(
        self, available_now: bool = False, keep_going: Callable[[], bool] = lambda: True
    ) -> Iterator[list[StreamingQuery]]:
        """Start the job's queries and stop them on exit. Fails if the source has no commit.

        With ``available_now``, the queries terminate after processing the data available at startup.
        """
        try:
            allow_duplicate_keys(self.spark)
            self.prepare(keep_going)
            with self.started(self.writers(), available_now) as queries:
                logger.info("%s started on checkpoint %s", self.name, self.checkpoint)
                yield queries
        except Exception:
            logger.exception("%s failed", self.name)
            raise

    def run(
        self, keep_going: Callable[[], bool] = lambda: True, restarts: int = 0
    ) -> None:
        """Wait for the source, then process it until a query stops or ``keep_going`` returns False.

        After a query failure the job restarts, up to ``restarts`` consecutive times. The count resets
        if the failed query processed rows since the last restart.
        """
        restarts_left = restarts
        while self.wait_for_source(keep_going) and keep_going():
            queries = []
            try:
                with self.running(keep_going=keep_going) as queries:
                    monitor_queries(
                        queries,
                        lambda: keep_going()
                        and all(query.isActive for query in queries),
                    )
                return
            except StreamingQueryException:
                if any(
                    query.exception() and has_processed_rows(query) for query in queries
                ):
                    restarts_left = restarts
                if restarts_left == 0:
                    raise
                restarts_left -= 1
                logger.warning(
                    "Restarting %s; %d restarts are left", self.name, restarts_left
                )
                time.sleep(_RESTART_PAUSE_SECONDS)

    def run_available(self, patience: timedelta = MINUTE) -> None:
        """Wait for the source with ``patience`` as the timeout, then process all data new since the checkpoint."""
        deadline = time.monotonic() + patience.total_seconds()
        self.wait_for_source(lambda: time.monotonic() < deadline)
        with self.running(available_now=True) as queries:
            monitor_queries(queries, lambda: any(query.isActive for query in queries))


@dataclass(frozen=True, kw_only=True)
class ForeachBatchJob(StreamJob):
    """A job that processes each micro-batch as a static DataFrame. Spark replays incomplete batches."""

    # The source columns to read. Spark cannot push column pruning through ``process``.
    columns: ClassVar[tuple[str, ...]] = ("*",)

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, even after a partial failure."""

    def writers(self) -> list[DataStreamWriter]:
        stream = self.source.read_stream(self.max_per_trigger).select(*self.columns)
        writer = stream.writeStream.foreachBatch(self.process)
        return [writer.option("checkpointLocation", self.checkpoint)]


def has_processed_rows(query: StreamingQuery) -> bool:
    """Return whether any recently completed batch of ``query`` had input rows."""
    return any(progress.numInputRows for progress in query.recentProgress)


def monitor_queries(
    queries: Sequence[StreamingQuery], keep_waiting: Callable[[], bool]
) -> None:
    """Block while ``keep_waiting()`` is true, log counts of dropped late rows, and raise as soon as a query fails."""
    last_logged_batch = {}
    next_log_time = time.monotonic() + _LATE_ROW_LOG_SECONDS
    while keep_waiting() and _first_query_exception(queries) is None:
        for query in queries:
            query.awaitTermination(_QUERY_POLL_SECONDS)
        if time.monotonic() > next_log_time:
            _log_late_rows(queries, last_logged_batch)
            next_log_time = time.monotonic() + _LATE_ROW_LOG_SECONDS
    _log_late_rows(queries, last_logged_batch)
    if (error := _first_query_exception(queries)) is not None:
        raise error


def _log_late_rows(
    queries: Sequence[StreamingQuery], last_logged_batch: dict[str, int]
) -> None:
    for query in queries:
        for progress in query.recentProgress:
            late_count = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if late_count and progress.batchId > last_logged_batch.get(query.id, -1):
                last_logged_batch[query.id] = progress.batchId
                sink = progress.sink.description
                logger.warning(
                    "Batch %d dropped %d late rows on the way to %s",
                    progress.batchId,
                    late_count,
                    sink,
                )


def _first_query_exception(
    queries: Sequence[StreamingQuery],
) -> StreamingQueryException | None:
    return next(filter(None, (query.exception() for query in queries)), None)
