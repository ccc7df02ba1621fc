"""Append-only tables that support batch and streaming reads."""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from event_refinery.lineage import materialize, temporary_checkpoints
from event_refinery.operators.joins import prefilter_by_batch_keys
from event_refinery.sources.compaction import Layout
from event_refinery.sources.locations import Location

# Delta requires the Delta Lake package in the session.
FORMATS = ("parquet", "orc", "delta")

# Commit log directories of Spark's file sink and Delta Lake.
_SINK_LOG = "_spark_metadata"
_DELTA_LOG = "_delta_log"

TARGET_FILE_BYTES = 128 * 2**20
_MIN_ROWS_PER_FILE = 20_000

# By default a file stream ignores files over a week older than its newest file, such as a late-arriving export.
_UNLIMITED_FILE_AGE = "36500d"

# Spark's default codec does not compress hex strings, so IDs take about twice the space they do with zstd.
PARQUET_CODEC = "spark.sql.parquet.compression.codec"
DENSE_CODEC = "zstd"


class TableNotReadyError(RuntimeError):
    """Raised when a job reads from a table that has no commits yet."""


class IncompatibleWriterError(RuntimeError):
    """Raised when a write would cause rows to be skipped, hidden from readers or duplicated."""


def is_new_checkpoint(spark: SparkSession, checkpoint: str) -> bool:
    """Return True if no batch has been started on ``checkpoint``."""
    return not Location(spark, f"{checkpoint}/offsets").has_visible_entry()


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


@dataclass(frozen=True)
class Table:
    """A data directory (or single file) with a declared schema.

    Non-Delta tables do not support concurrent writes, or mixing :meth:`stream_writer` with the batch
    write methods: readers of a table written by a stream see only the files in its commit log.
    """

    spark: SparkSession
    path: str
    schema: StructType
    format: str = "parquet"

    def is_committed(self) -> bool:
        """Return whether a write has been committed. An empty directory or commit log does not count."""
        location = Location(self.spark, self.path)
        if location.is_file():
            return True
        for log_dir in (_SINK_LOG, _DELTA_LOG):
            commit_log = Location(self.spark, f"{self.path}/{log_dir}")
            if commit_log.exists():
                return commit_log.has_visible_entry()
        return location.has_visible_entry()

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes are not visible in the returned DataFrame."""
        uncompacted = self._load(self.spark.read, self.path)
        layout = Layout.of(self.spark, self.path)
        return (
            self._load(self.spark.read, layout.files(uncompacted.inputFiles()))
            if layout.merged
            else uncompacted
        )

    def read_or_empty(self) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table has never been written.

        Only a missing table counts as empty. Any other failure is raised, since treating an
        unreadable table as empty would introduce duplicates.
        """
        return (
            self.read()
            if self.is_committed()
            else empty_dataframe(self.spark, self.schema)
        )

    def read_stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Stream the existing rows and all later commits, with at most ``max_files_per_trigger`` files per batch."""
        if not self.is_committed():
            raise TableNotReadyError(f"Nothing has been committed to {self.path}")
        reader = self.spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if Location(self.spark, self.path).is_file():
            # File streams reject a single file path, but accept a glob that matches only that file.
            folder, separator, name = self.path.rpartition("/")
            return self._load(reader, f"{folder}{separator}{{{name}}}")
        return self._load(reader, self.path)

    def stream_writer(self, rows: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a writer that appends each micro-batch of ``rows`` exactly once, even across retries."""
        if (
            self.format != "delta"
            and self.is_committed()
            and is_new_checkpoint(self.spark, checkpoint)
        ):
            raise IncompatibleWriterError(
                f"{self.path} has rows, but not from the checkpoint {checkpoint}"
            )
        return (
            rows.select(*self.schema.names)
            .writeStream.format(self.format)
            .options(path=self.path, checkpointLocation=checkpoint)
        )

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, creating the table if needed. Parquet uses zstd unless the session sets a codec."""
        if Location(self.spark, f"{self.path}/{_SINK_LOG}").exists():
            raise IncompatibleWriterError(
                f"{self.path} belongs to a stream, whose readers would not see these rows"
            )
        writer = (
            rows.select(*self.schema.names)
            .to(self.schema)
            .write.format(self.format)
            .mode("append")
        )
        if (
            self.format == "parquet"
            and rows.sparkSession.conf.get(PARQUET_CODEC, None) is None
        ):
            writer = writer.option("compression", DENSE_CODEC)
        # Use a separate staging directory: sharing the default would also commit files left by a killed write.
        attempt_id = 1 + uuid.uuid4().int % 2**30
        writer.option("mapreduce.job.application.attempt.id", attempt_id).save(
            self.path
        )

    def insert_new(self, rows: DataFrame, keys: Sequence[str], row_count: int) -> None:
        """Insert ``rows``, whose keys the caller has verified are new. ``row_count`` determines the file count.

        Delta rechecks the keys on commit, so even concurrent writers cannot insert duplicates into a Delta table.
        """
        if self.format == "delta" and self.is_committed():
            escaped_path = self.path.replace("`", "``")
            merge_condition = " AND ".join(
                f"stored.`{key}` = offered.`{key}`" for key in keys
            )
            merge_sql = f"MERGE INTO delta.`{escaped_path}` AS stored USING {{rows}} AS offered ON {merge_condition}"
            rows.sparkSession.sql(
                f"{merge_sql} WHEN NOT MATCHED THEN INSERT *",
                rows=rows.select(*self.schema.names),
            )
        else:
            self.append(rows.coalesce(math.ceil(row_count / _MIN_ROWS_PER_FILE)))

    def insert_absent(self, rows: DataFrame, keys: Sequence[str]) -> int:
        """Insert the rows whose keys are not in the table yet and return the number inserted.

        Existing rows are never updated, so the call is idempotent, even after a partial
        failure. ``rows`` should have unique keys.
        """
        with temporary_checkpoints():
            new_rows = materialize(rows.select(*self.schema.names))
            if self.is_committed():
                existing_keys = prefilter_by_batch_keys(
                    self.read().select(*keys), new_rows, keys
                )
                new_rows = materialize(
                    new_rows.join(existing_keys.distinct(), list(keys), "left_anti")
                )
            if row_count := new_rows.count():
                self.insert_new(new_rows, keys, row_count)
            return row_count

    def compact(
        self,
        target_bytes: int = TARGET_FILE_BYTES,
        order_by: Sequence[str] = ("offset",),
    ) -> int:
        """Compact files smaller than half ``target_bytes`` for :meth:`read` and return the number compacted.

        Safe to run alongside writers and streams, and to retry after a failure. The compacted files are
        sorted by ``order_by``, so range filters on those columns still benefit from data skipping. No files
        are deleted; see :mod:`~event_refinery.sources.compaction`.
        """
        if self.format == "delta":
            raise ValueError("A Delta table is compacted by its own OPTIMIZE command")
        location = Location(self.spark, self.path)
        if location.is_file() or not self.is_committed():
            return 0
        appended_uris = self._load(self.spark.read, self.path).inputFiles()
        layout = Layout.of(self.spark, self.path)
        if any("/" in name for name in location.relative_names(appended_uris)):
            raise ValueError(
                f"{self.path} has subfolders, whose names may hold the values of a column"
            )
        small_files = {
            file: size
            for file, size in layout.sizes(appended_uris).items()
            if size < target_bytes / 2
        }
        if len(small_files) < 2:
            return 0
        num_partitions = math.ceil(sum(small_files.values()) / target_bytes)
        rows = self._load(self.spark.read, list(small_files)).repartitionByRange(
            num_partitions, *order_by
        )
        layout.substitute(
            small_files, rows.sortWithinPartitions(*order_by).write.format(self.format)
        )
        return len(small_files)

    def copy_to(self, path: str) -> "Table":
        """Copy the rows to a new table with a few large files, independent of any streaming checkpoint."""
        self.read().hint("rebalance").write.format(self.format).save(path)
        return replace(self, path=path)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, path: str | list[str]
    ) -> DataFrame:
        # Delta tables store their own schema and reject a user-specified one.
        if self.format != "delta":
            reader = reader.schema(self.schema)
        return reader.format(self.format).load(path).select(*self.schema.names)
