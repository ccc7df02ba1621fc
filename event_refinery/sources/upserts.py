"""Streaming upserts into keyed summary tables, on storage that does not support in-place updates."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import LongType, StructField, StructType

from event_refinery.lineage import materialize, temporary_checkpoints
from event_refinery.sources.keyed import BucketedTable

BATCH_ID = "batch_id"


def with_batch_id(schema: StructType) -> StructType:
    """Extend ``schema`` with the ID of the micro-batch that wrote each row."""
    return StructType([*schema, StructField(BATCH_ID, LongType())])


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one current row per key. The schema of ``table`` comes from :func:`with_batch_id`.

    Each batch appends a new version for every key it changes, and reads return the version with the
    highest batch ID. Periodic compaction removes outdated versions. A key whose latest row fails the SQL
    predicate ``is_live`` is treated as deleted. Batch IDs are specific to a checkpoint, so the table must
    always be used with the same one.
    """

    table: BucketedTable
    is_live: str = "true"

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._newest(self.table.read()).drop(BATCH_ID)

    def has_streamed_rows(self) -> bool:
        """Return whether a stream has written to the table. Initial loads use negative batch IDs."""
        return (
            self.table.exists()
            and not self.table.read().filter(col(BATCH_ID) >= 0).isEmpty()
        )

    def before(self, batch_id: int, lookup_keys: DataFrame) -> DataFrame:
        """Return the latest row before ``batch_id`` for each of ``lookup_keys``, which must be unique."""
        return self._newest(
            self._versions(lookup_keys).filter(col(BATCH_ID) < batch_id)
        ).drop(BATCH_ID)

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by ``batch_id``, one per key."""
        return self._newest(self.table.read().filter(col(BATCH_ID) == batch_id)).drop(
            BATCH_ID
        )

    def upsert(
        self,
        changes: DataFrame,
        batch_id: int,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge ``changes``, which must have one row per key, into the table.

        ``combine`` reduces each key's rows to one. A batch depends only on earlier batches, so replays
        are idempotent: they recompute the same rows and write only those that are missing.
        """
        is_earlier = col(BATCH_ID) < batch_id
        self.table.compact_if_due(
            batch_id,
            lambda df: self._newest(df.filter(is_earlier)).union(
                df.filter(~is_earlier)
            ),
        )
        with temporary_checkpoints():
            if self.table.exists():
                changes = materialize(changes)
                versions = materialize(self._versions(changes))
                unioned = changes.unionByName(
                    self._newest(versions.filter(is_earlier)).drop(BATCH_ID)
                )
                changes = combine(unioned).join(
                    versions.filter(~is_earlier), list(self.table.keys), "left_anti"
                )
            self.table.append(changes.withColumn(BATCH_ID, lit(batch_id)))

    def _versions(self, lookup_keys: DataFrame) -> DataFrame:
        return self.table.look_up(lookup_keys.select(*self.table.keys), "inner").select(
            *self.table.schema.names
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        keys = self.table.keys
        columns = self.table.schema.names
        values = struct(*(name for name in columns if name not in keys))
        latest = versions.groupBy(*keys).agg(max_by(values, BATCH_ID).alias("newest"))
        return latest.select(*keys, "newest.*").select(*columns).filter(self.is_live)
