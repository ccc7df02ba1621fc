"""Scratch directories on shared cluster storage for the tables and checkpoints of a single run."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from event_refinery.lineage import get_checkpoint_dir
from event_refinery.sources.locations import Location
from event_refinery.sources.tables import DENSE_CODEC, PARQUET_CODEC, Table


class Workspace:
    """A new folder under ``spark.checkpoint.dir``, named after its ``purpose``.

    Used in a ``with`` statement, it is discarded at the end.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = spark
        self.root = (
            f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        )
        self._folder = Location(spark, self.root)
        self._folder.create_folder()

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, schema: StructType) -> Table:
        """Return a table in this workspace. It is not created until the first write."""
        return Table(self.spark, self.path(name), schema)

    def store(self, name: str, rows: DataFrame) -> Table:
        """Write ``rows`` to a new table in this workspace and return the table."""
        table = self.table(name, rows.schema)
        table.append(rows)
        return table

    def stage(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a staging table and read them back. Unlike a checkpoint, this allows column pruning."""
        return self.store(uuid.uuid4().hex, rows).read()

    def stage_and_measure(
        self, rows: DataFrame, /, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Like :meth:`stage`, but also return ``aggregates`` as metrics observed during the write."""
        observation = Observation()
        staged = self.stage(
            rows.observe(
                observation,
                *(column.alias(name) for name, column in aggregates.items()),
            )
        )
        return staged, observation.get

    def stage_in_buckets(self, rows: DataFrame, key: str, buckets: int) -> DataFrame:
        """Like :meth:`stage`, but bucket by ``key`` so that a join on it shuffles only the other side.

        Each task writes one file per bucket it has rows for, so each input partition should have few distinct keys.
        """
        spark = rows.sparkSession
        name = f"staged_{uuid.uuid4().hex}"
        table_name = f"spark_catalog.default.{name}"
        path = Location(spark, self.path(name)).qualified
        codec = spark.conf.get(PARQUET_CODEC, None) or DENSE_CODEC
        rows.write.bucketBy(buckets, key).saveAsTable(
            table_name, "parquet", path=path, compression=codec
        )
        try:
            return spark.table(table_name)
        finally:
            # The catalog entry is needed only for bucketing metadata. Dropping an external table keeps its files.
            spark.sql(f"DROP TABLE {table_name}")

    def discard(self) -> None:
        """Delete the workspace and all of its contents."""
        self._folder.remove_created_folder()


def iterate_until(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``is_done``. Each iteration is written to a table, and only the last is kept.

    Checkpointing is not enough here: a checkpoint inherits its plan's size estimate and joins multiply
    estimates, so over many iterations they grow until query planning alone takes minutes.
    """
    previous_workspace = None
    while True:
        workspace = Workspace(rows.sparkSession, "pass")
        staged = workspace.store("rows", rows).read()
        if previous_workspace is not None:
            previous_workspace.discard()
        if is_done(staged):
            return staged
        rows, previous_workspace = step(staged), workspace
