"""The four tables that a deployment writes and the reports read."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from event_refinery import schemas
from event_refinery.operators.messages import repartition_if_few_splits
from event_refinery.sources.locations import Location
from event_refinery.sources.tables import FORMATS, Table


@dataclass(frozen=True)
class Dataset:
    """A directory with one ``NAME.FORMAT`` file or subdirectory per table. New tables use ``table_format``."""

    spark: SparkSession
    folder: str
    table_format: str = "parquet"

    @property
    def topic(self) -> Table:
        """An export of the records still retained by the broker."""
        return self.table("topic_records", schemas.TOPIC_RECORD)

    @property
    def bronze(self) -> Table:
        return self.table("bronze_records", schemas.BRONZE)

    @property
    def events(self) -> Table:
        return self.table("event_history", schemas.EVENT)

    @property
    def quarantine(self) -> Table:
        return self.table("quarantine_history", schemas.QUARANTINE)

    def table(self, name: str, schema: StructType) -> Table:
        """Return the table ``name`` in its existing format, defaulting to ``table_format``."""
        candidates = [
            Table(
                self.spark, f"{self.folder}/{name}.{table_format}", schema, table_format
            )
            for table_format in dict.fromkeys((self.table_format, *FORMATS))
        ]
        return next(
            (
                table
                for table in candidates
                if Location(self.spark, table.path).exists()
            ),
            candidates[0],
        )

    def bronze_to_parse(self) -> DataFrame:
        """Read the Bronze table, repartitioning if needed so that message parsing uses every core."""
        return repartition_if_few_splits(self.bronze.read())
