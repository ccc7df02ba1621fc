"""Tables for per-batch key lookups, bucketed so that only the batch side of the join is shuffled."""

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from event_refinery.sources.locations import Location
from event_refinery.sources.tables import empty_dataframe

# Number of batches between compactions of a bucketed table.
COMPACTION_PERIOD = 10

_GENERATION_PREFIX = "generation="
# Marks a generation's directory as complete. Spark ignores the marker, whose suffix is the bucket count.
_COMPLETION_MARKER_PREFIX = "_buckets-"

# Generations written by this process, keyed by table path. Only these are eligible for cleanup.
_written_locations: dict[str, list[Location]] = defaultdict(list)


@dataclass(frozen=True)
class BucketedTable:
    """A single-writer table bucketed by ``keys``.

    :meth:`replace` writes a new *generation* to its own directory, and readers use the latest completed one.
    Its bucket count is the session's shuffle partition count at write time. A failed write may leave partial
    output, so callers must tolerate duplicate rows.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    format: str = "parquet"

    def exists(self) -> bool:
        return self._current() is not None

    def read(self) -> DataFrame:
        """Return a snapshot of the table, or an empty DataFrame if it has never been written."""
        if (current := self._current()) is None:
            return empty_dataframe(self.spark, self.schema)
        with self._registered(self.spark, *current) as table_name:
            return self.spark.table(table_name)

    def look_up(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join ``rows``, which must have unique keys, to the table. The ``found`` column flags matches.

        The shuffle hash join uses ``rows`` as its build side, so the table side is neither shuffled nor sorted.
        """
        if (current := self._current()) is not None:
            rows = rows.repartition(current[1], *self.keys).hint("shuffle_hash")
        joined = rows.join(
            self.read().withColumn("found", lit(True)), list(self.keys), how
        )
        return joined.fillna({"found": False})

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, creating the table if it does not exist."""
        if (current := self._current()) is None:
            self.replace(rows)
        else:
            self._insert(rows, *current)

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table with ``rows``, which may be derived from the table itself."""
        folder = (
            f"{self.path}/{_GENERATION_PREFIX}{max(self._generations(), default=0) + 1}"
        )
        buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        location = Location(self.spark, folder)
        location.create_folder()
        self._insert(rows, folder, buckets)
        Location(
            self.spark, f"{folder}/{_COMPLETION_MARKER_PREFIX}{buckets}"
        ).create_folder()
        # Retain the previous generation for in-flight readers.
        _written_locations[self.path].append(location)
        while len(_written_locations[self.path]) > 2:
            _written_locations[self.path].pop(0).remove_created_folder()

    def compact_if_due(
        self,
        batch_id: int,
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Every ``COMPACTION_PERIOD`` batches, apply ``transform`` and rewrite the table as one file per bucket."""
        if batch_id > 0 and batch_id % COMPACTION_PERIOD == 0:
            self.replace(transform(self.read()))

    def _generations(self) -> list[int]:
        return Location(self.spark, self.path).numbers_after(_GENERATION_PREFIX)

    def _current(self) -> tuple[str, int] | None:
        """Return the directory and bucket count of the latest completed generation, if any."""
        for generation in sorted(self._generations(), reverse=True):
            folder = f"{self.path}/{_GENERATION_PREFIX}{generation}"
            for buckets in Location(self.spark, folder).numbers_after(
                _COMPLETION_MARKER_PREFIX
            ):
                return folder, buckets
        return None

    def _insert(self, rows: DataFrame, folder: str, buckets: int) -> None:
        with self._registered(rows.sparkSession, folder, buckets) as table_name:
            rows.select(*self.schema.names).to(self.schema).repartition(
                buckets, *self.keys
            ).write.insertInto(table_name)

    @contextmanager
    def _registered(
        self, spark: SparkSession, folder: str, buckets: int
    ) -> Iterator[str]:
        """Temporarily register ``folder`` as a table, since Spark reads bucketing metadata only from the catalog."""
        table_name = f"spark_catalog.default.keyed_{uuid.uuid4().hex}"
        # The catalog would resolve a relative path against the warehouse directory.
        location = (
            Location(spark, folder).qualified.replace("\\", "\\\\").replace("'", "\\'")
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({self.schema.toDDL()}) USING {self.format} "
            f"CLUSTERED BY ({', '.join(self.keys)}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            # Dropping an external table does not delete its files.
            spark.sql(f"DROP TABLE {table_name}")
