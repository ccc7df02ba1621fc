"""The materialized daily funnel, updated incrementally as new and late events arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from event_refinery.operators.holds import (
    FUNNEL_COUNTS,
    add_funnels,
    build_funnel_entries,
    merge_holds,
    summarize_holds,
)
from event_refinery.schemas import build_schema
from event_refinery.sources.keyed import BucketedTable
from event_refinery.sources.tables import Table
from event_refinery.sources.upserts import UpsertTable, with_batch_id
from event_refinery.streaming.curation_job import CurationJob
from event_refinery.streaming.settings import HIGH_COMPRESSION_SETTINGS
from event_refinery.streaming.upsert_jobs import UpsertJob

DAILY_FUNNEL = build_schema(
    resourceId=StringType(),
    day=DateType(),
    **dict.fromkeys(FUNNEL_COUNTS, LongType()),
    confirmation_rate=DoubleType(),
    rejection_rate=DoubleType(),
)


@dataclass(frozen=True, kw_only=True)
class DailyFunnelJob(UpsertJob):
    """Maintain daily counts of holds, hold outcomes and rejections per resource from the event stream.

    A state table in the checkpoint tracks each hold's earliest creation and terminal event. Each batch
    retracts the previous counts of the affected holds and adds their current counts. A late event can
    therefore restate any past day, or move a hold to another day, without rereading old events.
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
    schema = DAILY_FUNNEL
    keys = ("resourceId", "day")
    is_live = "holds + rejections > 0"
    settings = HIGH_COMPRESSION_SETTINGS

    def process(self, batch: DataFrame, batch_id: int) -> None:
        updates = summarize_holds(batch)
        schema = with_batch_id(updates.schema.toNullable())
        holds = UpsertTable(
            BucketedTable(self.spark, f"{self.checkpoint}/holds", schema, ("holdId",))
        )
        holds.upsert(updates, batch_id, merge_holds)
        # The table retains each hold's previous version, so a replay reads the same two states.
        current = holds.written_by(batch_id)
        previous = holds.before(batch_id, current)
        retractions = build_funnel_entries(previous, batch.limit(0)).withColumns(
            {c: -col(c) for c in FUNNEL_COUNTS}
        )
        # Starting from the batch keeps the plan in its session, which has the job's settings.
        changes = add_funnels(
            build_funnel_entries(updates.limit(0).union(current), batch).union(
                retractions
            )
        )
        self.table.upsert(
            changes.filter(greatest(*map(F.abs, FUNNEL_COUNTS)) > 0),
            batch_id,
            add_funnels,
        )


class GoldRefresh:
    """Refresh the table at ``gold`` from Bronze by running curation and then the daily funnel."""

    def __init__(
        self,
        bronze: Table,
        events: Table,
        quarantine: Table,
        gold: str,
        checkpoint: str,
    ):
        self.curation = CurationJob(
            source=bronze,
            events=events,
            quarantine=quarantine,
            checkpoint=f"{checkpoint}/curation",
        )
        self.funnel = DailyFunnelJob(
            source=events, location=gold, checkpoint=f"{checkpoint}/funnel"
        )

    def run(self) -> None:
        """Curate new Bronze records, then update the funnel with all events written since the last refresh."""
        self.curation.run_available()
        if self.funnel.source.is_committed():
            self.funnel.run_available()
