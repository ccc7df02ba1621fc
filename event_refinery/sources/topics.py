"""Streaming sources that read a topic from a Kafka cluster or from exported files."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import IntegerType, LongType

from event_refinery.contract.reservations import TOPIC
from event_refinery.operators.joins import fits_broadcast
from event_refinery.schemas import build_schema
from event_refinery.sources.locations import Location
from event_refinery.sources.tables import Table, is_new_checkpoint

# Applies only to a new checkpoint. An existing checkpoint always resumes from its saved offsets.
StartingOffsets = Literal["latest", "earliest"]

_SKIPPED_OFFSETS_SCHEMA = build_schema(partition=IntegerType(), last_skipped=LongType())


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka-compatible broker. Requires Spark's Kafka connector."""

    spark: SparkSession
    bootstrap_servers: str
    name: str = TOPIC
    starting_offsets: StartingOffsets = "latest"

    def is_committed(self) -> bool:
        """Always return True, since the connector itself waits for the broker."""
        return True

    def attach(self, checkpoint: str) -> None:
        """No-op: the connector saves its own starting offsets in the query's checkpoint."""

    def reader_options(self, max_per_trigger: int | None = None) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
        }
        if max_per_trigger is not None:
            options["maxOffsetsPerTrigger"] = str(max_per_trigger)
        return options

    def records(self, checkpoint: str, max_per_trigger: int | None = None) -> DataFrame:
        """Read the topic as a stream, with at most ``max_per_trigger`` records per micro-batch."""
        options = self.reader_options(max_per_trigger)
        return self.spark.readStream.format("kafka").options(**options).load()


@dataclass(frozen=True)
class FileTopic:
    """A single topic in an append-only ``table`` with the Kafka record schema."""

    table: Table
    name: str = TOPIC
    starting_offsets: StartingOffsets = "latest"

    @property
    def spark(self) -> SparkSession:
        return self.table.spark

    def is_committed(self) -> bool:
        return self.table.is_committed()

    def attach(self, checkpoint: str) -> None:
        """Save each partition's last offset in a new ``checkpoint`` so that a "latest" start skips the backlog."""
        offsets_table = self._skipped(checkpoint)
        has_saved_offsets = Location(
            self.spark, f"{offsets_table.path}/_SUCCESS"
        ).exists()
        if (
            self.starting_offsets == "latest"
            and not has_saved_offsets
            and is_new_checkpoint(self.spark, checkpoint)
        ):
            backlog = self.table.read_or_empty().filter(col("topic") == self.name)
            offsets_table.append(
                backlog.groupBy("partition").agg(F.max("offset").alias("last_skipped"))
            )

    def records(self, checkpoint: str, max_per_trigger: int | None = None) -> DataFrame:
        """Read the topic as a stream, with at most ``max_per_trigger`` files per micro-batch."""
        self.attach(checkpoint)
        records = self.table.read_stream(max_per_trigger).filter(
            col("topic") == self.name
        )
        offsets_table = self._skipped(checkpoint)
        if not offsets_table.is_committed():
            return records
        # A failed first attempt may also have saved offsets. Use the lowest per partition to avoid data loss.
        offsets = (
            offsets_table.read()
            .groupBy("partition")
            .agg(F.min("last_skipped").alias("last_skipped"))
        )
        is_new = col("last_skipped").isNull() | (col("offset") > col("last_skipped"))
        joined = records.join(
            broadcast(offsets) if fits_broadcast(offsets) else offsets,
            "partition",
            "left",
        )
        return joined.filter(is_new).select(*records.columns)

    def _skipped(self, checkpoint: str) -> Table:
        return Table(
            self.spark, f"{checkpoint}/starting_offsets", _SKIPPED_OFFSETS_SCHEMA
        )
