"""Jobs that upsert rows instead of finalizing them, so tables stay correct with arbitrarily late events."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from event_refinery.lineage import materialize, temporary_checkpoints
from event_refinery.operators.curation import get_first_publications
from event_refinery.operators.messages import repartition_if_few_splits
from event_refinery.operators.strict_validation import valid_publications
from event_refinery.operators.window_metrics import (
    FIVE_MINUTES,
    Windowing,
    count_events,
)
from event_refinery.schemas import build_schema
from event_refinery.sources.keyed import BucketedTable
from event_refinery.sources.tables import (
    Table,
    IncompatibleWriterError,
    is_new_checkpoint,
)
from event_refinery.sources.upserts import UpsertTable, with_batch_id
from event_refinery.streaming.job import ForeachBatchJob

WINDOW_COUNT = build_schema(
    window_start=TimestampType(),
    event_type=StringType(),
    event_count=LongType(),
    added_events=LongType(),
)

HOLD_STATE = build_schema(
    holdId=StringType(),
    last_event_id=StringType(),
    last_event_type=StringType(),
    last_occurred_at=TimestampType(),
    resourceId=StringType(),
    holderRef=StringType(),
    event_count=LongType(),
)

_BOOTSTRAP_BATCH_ID = -1


@dataclass(frozen=True, kw_only=True)
class UpsertJob(ForeachBatchJob):
    """A job that upserts rows of ``schema`` by ``keys`` into the table at ``location``."""

    schema: ClassVar[StructType]
    keys: ClassVar[tuple[str, ...]]
    is_live: ClassVar[str] = "true"

    location: str

    @property
    def table(self) -> UpsertTable:
        # Delta does not support bucketing, so use plain Parquet when the source is Delta.
        file_format = "orc" if self.source.format == "orc" else "parquet"
        versions = BucketedTable(
            self.spark,
            self.location,
            with_batch_id(self.schema),
            self.keys,
            file_format,
        )
        return UpsertTable(versions, self.is_live)

    def prepare(self, keep_going: Callable[[], bool]) -> None:
        if (
            is_new_checkpoint(self.spark, self.checkpoint)
            and self.table.has_streamed_rows()
        ):
            raise IncompatibleWriterError(
                f"{self.location} has rows, but not from the checkpoint {self.checkpoint}"
            )


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "event_type").agg(
        F.sum("event_count").alias("event_count"),
        F.sum("added_events").alias("added_events"),
    )


@dataclass(frozen=True, kw_only=True)
class WindowCountJob(UpsertJob):
    """Maintain exact counts per window and event type for the Bronze events that curation accepts.

    Counted event ids are tracked in a table in the checkpoint, so the job does not depend on the
    curation job's progress. On a new checkpoint, the counts are bootstrapped from ``history``.
    """

    schema = WINDOW_COUNT
    keys = ("window_start", "event_type")

    windowing: Windowing = FIVE_MINUTES
    history: Table | None = None

    @property
    def _counted(self) -> BucketedTable:
        return BucketedTable(
            self.spark,
            f"{self.checkpoint}/counted_ids",
            build_schema(eventId=StringType()),
            ("eventId",),
        )

    def prepare(self, keep_going: Callable[[], bool]) -> None:
        super().prepare(keep_going)
        if self.history is None or not is_new_checkpoint(self.spark, self.checkpoint):
            return
        events = self.history.read()
        counts = count_events(events, self.windowing).withColumn("added_events", lit(0))
        self.table.upsert(counts, _BOOTSTRAP_BATCH_ID, _sum_window_counts)
        self._counted.replace(events)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        valid = valid_publications(repartition_if_few_splits(batch))
        self._counted.compact_if_due(batch_id)
        with temporary_checkpoints():
            deduplicated = get_first_publications(valid, "occurredAt", "eventType")
            new_events = materialize(
                self._counted.look_up(deduplicated).filter(~col("found"))
            )
            counts = count_events(new_events, self.windowing).withColumn(
                "added_events", col("event_count")
            )
            # Upsert the counts first. If appending the ids then fails, the replay skips windows already written.
            self.table.upsert(counts, batch_id, _sum_window_counts)
            self._counted.append(new_events)


def _latest_per_hold(states: DataFrame) -> DataFrame:
    event_struct = struct(
        "last_occurred_at",
        "last_event_id",
        "last_event_type",
        "resourceId",
        "holderRef",
    )
    return (
        states.groupBy("holdId")
        .agg(
            F.max(event_struct).alias("latest"),
            F.sum("event_count").alias("event_count"),
        )
        .select("holdId", "latest.*", "event_count")
    )


@dataclass(frozen=True, kw_only=True)
class HoldStateJob(UpsertJob):
    """Maintain each hold's latest event and event count. An older event never overwrites a newer one."""

    columns = (
        "holdId",
        "eventId",
        "eventType",
        "occurredAt",
        "resourceId",
        "holderRef",
    )
    schema = HOLD_STATE
    keys = ("holdId",)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        states = batch.filter(isnotnull("holdId")).select(
            "holdId",
            col("eventId").alias("last_event_id"),
            col("eventType").alias("last_event_type"),
            col("occurredAt").alias("last_occurred_at"),
            "resourceId",
            "holderRef",
            lit(1).alias("event_count"),
        )
        self.table.upsert(_latest_per_hold(states), batch_id, _latest_per_hold)
