"""Hadoop file system operations that Spark's readers do not expose."""

import re
from collections.abc import Iterable, Iterator
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


class Location:
    """A path on any file system accessible to the session, such as HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._created = False

    @property
    def scheme(self) -> str:
        return self._files.getUri().getScheme()

    @property
    def qualified(self) -> str:
        """The absolute path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def has_visible_entry(self) -> bool:
        """Return whether the path has an entry visible to Spark, which ignores names starting with _ or a dot."""
        return self.exists() and any(self._visible_entries())

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each visible file in this directory, keyed by name."""
        return {
            name: entry.getLen()
            for name, entry in self._visible_entries()
            if entry.isFile()
        }

    def relative_names(self, uris: Iterable[str]) -> set[str]:
        """Convert file URIs listed by Spark to paths relative to this directory."""
        prefix = self._files.makeQualified(self._path).toUri().getPath().rstrip("/")
        return {unquote(urlsplit(uri).path).removeprefix(f"{prefix}/") for uri in uris}

    def numbers_after(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of the directory entries named ``<prefix><number>``."""
        escaped_path = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", self._path.toString())
        entries = self._files.globStatus(
            self._new_path(f"{escaped_path}/{prefix}[0-9]*")
        )
        return [
            int(entry.getPath().getName().removeprefix(prefix)) for entry in entries
        ]

    def ensure_folder(self) -> None:
        """Create the directory if it does not exist."""
        if not self._files.mkdirs(self._path):
            raise OSError(f"Cannot create the folder {self._path.toString()}")

    def create_folder(self) -> None:
        """Create the directory, raising ``FileExistsError`` if the path already exists."""
        if self.exists() or not self._files.mkdirs(self._path):
            raise FileExistsError(f"Cannot create the folder {self._path.toString()}")
        self._created = True

    def remove_created_folder(self) -> None:
        """Recursively delete the directory, but only if this instance created it."""
        if self._created:
            self._files.delete(self._path, True)
            self._created = False

    def _visible_entries(self) -> Iterator[tuple]:
        entries = self._files.listStatusIterator(self._path)
        while entries.hasNext():
            entry = entries.next()
            if not (name := entry.getPath().getName()).startswith(("_", ".")):
                yield name, entry
