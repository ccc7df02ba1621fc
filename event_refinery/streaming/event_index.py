"""A narrow index of the event table, used by curation to detect duplicates and conflicts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from event_refinery.operators.curation import with_digests
from event_refinery.schemas import build_schema
from event_refinery.sources.keyed import BucketedTable
from event_refinery.streaming.job import ForeachBatchJob, has_processed_rows

_DIGEST_SCHEMA = build_schema(id_digest=BinaryType(), stored=BinaryType())


@dataclass(frozen=True, kw_only=True)
class EventIndex(ForeachBatchJob):
    """Maintain an id digest and a content digest (``stored``) for each event in ``source``.

    The index reads the event table as a stream, so each event is hashed once regardless of its writer,
    and a crash between the event write and the index write only leaves the index lagging. It is stored
    in its checkpoint directory and is rebuilt if that is lost.
    """

    columns = ("eventId", "canonical_json")

    @property
    def table(self) -> BucketedTable:
        return BucketedTable(
            self.spark, f"{self.checkpoint}/digests", _DIGEST_SCHEMA, ("id_digest",)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.compact_if_due(batch_id)
        self.table.append(with_digests(batch).withColumnRenamed("content", "stored"))

    def catch_up(self) -> bool:
        """Index the events written since the last call and return whether there were any."""
        if not self.source.is_committed():
            return False
        with self.started(self.writers(), available_now=True) as (query,):
            query.awaitTermination()
            return has_processed_rows(query)
