"""Track which compacted files replace a table's small files.

A streaming file source tracks its input by file name, so it would reprocess compacted files as new data. They
are therefore written to a subdirectory that Spark's file listing ignores, and only batch reads use them.
The original small files are retained for streams that are lagging or have not started yet.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from posixpath import basename, dirname

from pyspark.sql import DataFrameWriter, SparkSession

from event_refinery.sources.locations import Location

_COMPACTED_FOLDER = "_compacted"
_RUN_PREFIX = "run-"
_COMPLETION_MARKER = "_complete"
_LISTING_SCHEMA = "name string, is_merged boolean"


@dataclass(frozen=True)
class Layout:
    """A compaction manifest: the ``merged`` files supersede the ``replaced`` files. Names are relative to ``path``.

    Each compaction writes a full manifest, and readers use the latest completed one. An interrupted run therefore
    has no effect, and only one of two concurrent runs takes effect.
    """

    spark: SparkSession
    path: str
    merged: frozenset[str] = frozenset()
    replaced: frozenset[str] = frozenset()

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "Layout":
        """Load the manifest of the latest completed compaction, or an empty one if there is none."""
        for run_id in sorted(_list_compaction_runs(spark, path), reverse=True):
            run_path = f"{path}/{_COMPACTED_FOLDER}/{_RUN_PREFIX}{run_id}"
            if Location(spark, f"{run_path}/{_COMPLETION_MARKER}").exists():
                # Safe to collect: one row per file, no larger than Spark's own file listing of the table.
                files = (
                    spark.read.schema(_LISTING_SCHEMA)
                    .parquet(f"{run_path}/layout")
                    .collect()
                )
                merged = frozenset(file.name for file in files if file.is_merged)
                return cls(
                    spark, path, merged, frozenset(file.name for file in files) - merged
                )
        return cls(spark, path)

    def files(self, appended_uris: Iterable[str]) -> list[str]:
        """Return the paths to read, given the URIs of all files appended to the table."""
        names = self.merged | (
            Location(self.spark, self.path).relative_names(appended_uris)
            - self.replaced
        )
        return [f"{self.path}/{name}" for name in sorted(names)]

    def sizes(self, appended_uris: Iterable[str]) -> dict[str, int]:
        """Return the size in bytes of each path in :meth:`files`."""
        files = self.files(appended_uris)
        sizes_by_folder = {
            folder: Location(self.spark, folder).file_sizes()
            for folder in set(map(dirname, files))
        }
        return {file: sizes_by_folder[dirname(file)][basename(file)] for file in files}

    def substitute(self, files: Iterable[str], writer: DataFrameWriter) -> None:
        """Rewrite the rows of ``files`` with ``writer``, then commit a manifest that points to the new files."""
        run_dir = f"{_COMPACTED_FOLDER}/{_RUN_PREFIX}{max(_list_compaction_runs(self.spark, self.path), default=0) + 1}"
        run_path = f"{self.path}/{run_dir}"
        Location(self.spark, run_path).create_folder()
        writer.save(f"{run_path}/rows")

        new_files = {
            f"{run_dir}/rows/{file}"
            for file in Location(self.spark, f"{run_path}/rows").file_sizes()
        }
        superseded_files = {file.removeprefix(f"{self.path}/") for file in files}
        merged = (self.merged - superseded_files) | new_files
        manifest = [
            (file, file in merged)
            for file in merged | self.replaced | (superseded_files - self.merged)
        ]
        self.spark.createDataFrame(manifest, _LISTING_SCHEMA).coalesce(1).write.parquet(
            f"{run_path}/layout"
        )
        Location(self.spark, f"{run_path}/{_COMPLETION_MARKER}").create_folder()


def _list_compaction_runs(spark: SparkSession, path: str) -> list[int]:
    return (
        []
        if Location(spark, path).is_file()
        else Location(spark, f"{path}/{_COMPACTED_FOLDER}").numbers_after(_RUN_PREFIX)
    )
