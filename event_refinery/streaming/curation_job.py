"""Curation job: deduplicate Bronze by event id and quarantine invalid or conflicting records."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from event_refinery.contract.reservations import RESERVATIONS
from event_refinery.contract.rules import EventContract
from event_refinery.operators.curation import ACCEPTED, CONFLICTS, DUPLICATES
from event_refinery.operators.messages import repartition_if_few_splits
from event_refinery.operators.quarantine import reclassify
from event_refinery.schemas import POSITION_COLUMNS
from event_refinery.sources.tables import Table
from event_refinery.sources.workspace import Workspace
from event_refinery.streaming.curation_batch import Batch, ClassifiedBatch, stage_batch
from event_refinery.streaming.event_index import EventIndex
from event_refinery.streaming.job import ForeachBatchJob
from event_refinery.streaming.settings import HIGH_COMPRESSION_SETTINGS

logger = logging.getLogger(__name__)


@dataclass(frozen=True, kw_only=True)
class CurationJob(ForeachBatchJob):
    """Insert new events into ``events`` and invalid or conflicting records into ``quarantine``.

    Ids are checked against an index of the whole event table rather than streaming state, so
    deduplication has no time limit and a lost checkpoint only requires reprocessing. The two writes
    are not one transaction. Each inserts only missing keys, and the rest of a batch is classified the
    same way once its accepted events are stored, so a replay after any failure produces the same tables.
    """

    events: Table
    quarantine: Table
    contract: EventContract = RESERVATIONS

    settings = HIGH_COMPRESSION_SETTINGS

    @property
    def index(self) -> EventIndex:
        return EventIndex(source=self.events, checkpoint=f"{self.checkpoint}/index")

    def judge(self, batch: Batch) -> ClassifiedBatch:
        """Classify each row of ``batch`` against the event index."""
        return ClassifiedBatch(batch, self.index.table)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with Workspace(batch.sparkSession, "curation-batch") as workspace:
            staged = stage_batch(batch, self.contract, workspace)
            self.index.catch_up()
            classified = self.judge(staged)
            # A concurrent writer, such as a redrive, may have inserted events during classification.
            while self.index.catch_up():
                classified = self.judge(staged)
            if accepted_count := classified.accepted_count:
                self.events.insert_new(
                    classified.accepted(), ["eventId"], staged.measures["rows"]
                )

            rejected, rejected_count = classified.rejected(
                self.quarantine.read_or_empty()
            )
            if rejected_count:
                self.quarantine.insert_new(
                    rejected, ["quarantine_key"], staged.measures["rows"]
                )
        logger.info(
            "Batch %d added %d events and quarantined %d records",
            batch_id,
            accepted_count,
            rejected_count,
        )

    def inventory(self) -> DataFrame:
        """Return the key and source position of every row in both tables, for comparing runs."""
        events = self.events.read_or_empty().select(
            lit("events").alias("table_name"),
            col("eventId").alias("row_key"),
            *POSITION_COLUMNS,
        )
        quarantine = self.quarantine.read_or_empty().select(
            lit("quarantine").alias("table_name"),
            col("quarantine_key").alias("row_key"),
            *POSITION_COLUMNS,
            "quarantine_reason",
        )
        return events.unionByName(quarantine, allowMissingColumns=True)


def redrive(quarantine: Table, events: Table, contract: EventContract) -> DataFrame:
    """Insert the quarantined events that pass ``contract``, and return each record's ``outcome``.

    The operation is idempotent and does not modify the quarantine. It may run concurrently with the
    curation job, as both recheck before writing, but only Delta guards against concurrent writes.
    """
    classified = reclassify(
        repartition_if_few_splits(quarantine.read()), events.read_or_empty(), contract
    )
    outcome = col("outcome")
    events.insert_absent(classified.filter(outcome == ACCEPTED), ["eventId"])
    outcome_category = (
        when(outcome.isin(*DUPLICATES), "duplicate")
        .when(outcome.isin(*CONFLICTS), "conflict")
        .otherwise(outcome)
    )
    return classified.select(
        "quarantine_key", "eventId", outcome_category.alias("outcome")
    )
