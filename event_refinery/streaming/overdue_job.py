"""Alerts for holds that pass their event-time deadline without a terminal event."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis, unix_millis
from pyspark.sql.types import StringType, TimestampType

from event_refinery.contract.reservations import TERMINAL_EVENT_TYPES, HOLD_CREATED
from event_refinery.functions.periods import MINUTE, add_duration
from event_refinery.lineage import materialize, temporary_checkpoints
from event_refinery.operators.joins import join_salted, salt, build_salted_summaries
from event_refinery.schemas import build_schema
from event_refinery.sources.keyed import BucketedTable
from event_refinery.sources.tables import Table
from event_refinery.streaming.job import ForeachBatchJob

DEADLINE = build_schema(
    eventId=StringType(),
    holdId=StringType(),
    resourceId=StringType(),
    holderRef=StringType(),
    due_at=TimestampType(),
)
_HOLD_END_SCHEMA = build_schema(holdId=StringType(), ended_at=TimestampType())


@dataclass(frozen=True, kw_only=True)
class OverdueHoldsJob(ForeachBatchJob):
    """Write one alert per hold creation that has no terminal event by its expiry plus ``grace``.

    A deadline is evaluated once the watermark (maximum event time minus ``lateness``) passes it.
    Pending deadlines and each hold's earliest end time are stored as tables in the checkpoint. A
    stream-stream join is unsuitable: a terminal event counts no matter how long before the creation
    it occurred, and a reused hold id would match every creation with every terminal event.

    A deadline stays pending until its alert is written, so replaying a batch loses no alerts.
    """

    columns = (
        "eventId",
        "eventType",
        "occurredAt",
        "holdId",
        "resourceId",
        "holderRef",
        "expiresAt",
    )

    location: str
    grace: timedelta = 5 * MINUTE
    lateness: timedelta = 5 * MINUTE

    @property
    def table(self) -> Table:
        return Table(self.spark, self.location, DEADLINE, self.source.format)

    @property
    def waiting(self) -> BucketedTable:
        """Pending deadlines, plus a sentinel row with a null id that stores the watermark in ``due_at``."""
        return BucketedTable(
            self.spark, f"{self.checkpoint}/waiting", DEADLINE, ("eventId",)
        )

    @property
    def endings(self) -> BucketedTable:
        return BucketedTable(
            self.spark, f"{self.checkpoint}/endings", _HOLD_END_SCHEMA, ("holdId",)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.endings.compact_if_due(batch_id, _earliest_end_per_hold)
        ended = batch.filter(
            col("eventType").isin(*TERMINAL_EVENT_TYPES)
        ).withColumnRenamed("occurredAt", "ended_at")
        self.endings.append(_earliest_end_per_hold(ended))

        pending = self.waiting.read()
        due_at = col("due_at")
        watermark = timestamp_millis(
            lit(self._watermark_millis(batch, pending)).cast("long")
        )
        deadlines = (
            batch.filter(col("eventType") == HOLD_CREATED)
            .withColumn("due_at", add_duration("expiresAt", self.grace))
            .select(*DEADLINE.names)
            .union(pending)
            .filter(col("holdId").isNotNull())
            .distinct()
        )
        with temporary_checkpoints():
            alerts = self._never_ended(
                materialize(deadlines.filter(due_at < watermark))
            )
            # Including the deadline in the key lets the lookup skip files of older alerts.
            self.table.insert_absent(alerts, ["eventId", "due_at"])
        watermark_row = self.spark.range(1).select(watermark.alias("due_at"))
        self.waiting.replace(
            deadlines.filter(due_at >= watermark).unionByName(
                watermark_row, allowMissingColumns=True
            )
        )

    def _watermark_millis(self, batch: DataFrame, pending: DataFrame) -> int | None:
        """Return the watermark after this batch in epoch milliseconds, or None if no event has arrived yet."""
        previous_watermark = pending.filter(col("eventId").isNull()).select("due_at")
        candidates = previous_watermark.union(
            batch.select(add_duration("occurredAt", -self.lateness))
        )
        return candidates.agg(unix_millis(F.max("due_at"))).first()[0]

    def _never_ended(self, due_holds: DataFrame) -> DataFrame:
        """Return the rows of ``due_holds`` that have no terminal event at or before their deadline."""
        earliest_ends = _earliest_end_per_hold(
            self.endings.look_up(due_holds.select("holdId").distinct(), "inner")
        )
        salt_col = salt("eventId")
        salted_ends = build_salted_summaries(due_holds, "holdId", salt_col).join(
            earliest_ends, "holdId"
        )
        ended_on_time = col("ended_at") <= col("due_at")
        return join_salted(due_holds, salted_ends, "holdId", salt_col, "left").filter(
            ~ended_on_time.eqNullSafe(True)
        )


def _earliest_end_per_hold(endings: DataFrame) -> DataFrame:
    return endings.groupBy("holdId").agg(F.min("ended_at").alias("ended_at"))
