"""Raw ingestion job: copy a topic into Bronze without validation."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from event_refinery.operators.landing import to_bronze
from event_refinery.schemas import POSITION_COLUMNS
from event_refinery.sources.tables import Table
from event_refinery.sources.topics import FileTopic, KafkaTopic
from event_refinery.streaming.job import StreamJob


@dataclass(frozen=True, kw_only=True)
class RawIngestJob(StreamJob):
    """Append every topic record to ``bronze`` exactly once, including malformed and republished events.

    With ``merge``, a record is inserted only if its source position is not already stored. This costs a
    lookup per batch, but lets a new checkpoint resume writing to a partially populated Bronze table.
    """

    source: KafkaTopic | FileTopic
    bronze: Table
    merge: bool = False

    def wait_for_source(self, keep_waiting: Callable[[], bool]) -> bool:
        # Attach first so that records arriving during the wait are not treated as pre-existing backlog.
        self.source.attach(self.checkpoint)
        return super().wait_for_source(keep_waiting)

    def writers(self) -> list[DataStreamWriter]:
        stream = to_bronze(self.source.records(self.checkpoint, self.max_per_trigger))
        if self.merge:
            return [
                stream.writeStream.foreachBatch(self._insert).option(
                    "checkpointLocation", self.checkpoint
                )
            ]
        return [self.bronze.stream_writer(stream, self.checkpoint)]

    def _insert(self, batch: DataFrame, batch_id: int) -> None:
        self.bronze.insert_absent(batch, POSITION_COLUMNS)
