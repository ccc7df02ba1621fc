"""Run NumPy code over a DataFrame in bounded-size blocks, and materialize results in the shared workspace."""

import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, substring

import event_refinery
from event_refinery.llm.arrays import lengths_to_offsets
from event_refinery.operators.joins import rows_fit_broadcast
from event_refinery.sources.workspace import Workspace

# Small enough for a block's working arrays to stay in the CPU cache.
BLOCK_BYTES = 2**20
# Overhead added to each row's size, which caps the row count in a block of short texts.
_ROW_BYTES = 512

# The compression dictionary is trained on prefixes of a bounded sample of texts.
_DICTIONARY_BYTES = 2**18
_EXAMPLE_BYTES = 2**12
_EXAMPLES = 2**12

Batches = Iterable[pa.RecordBatch]

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to every executor, so that it only needs to be installed on the driver."""
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    package = Path(event_refinery.__file__).parent
    # If the package is not a directory, it came from a spark-submit archive that the executors already have.
    if package.is_dir():
        archive = (
            Path(SparkFiles.getRootDirectory())
            / f"{package.name}-{uuid.uuid4().hex}.zip"
        )
        with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
            for source in package.rglob("*.py"):
                zip_file.write(source, source.relative_to(package.parent))
        context.addPyFile(str(archive))
    _contexts_with_package.add(context)


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id and replacing null texts with empty strings."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("long"), text.alias("text")).filter(
        col("doc_id").isNotNull()
    )


def ensure_min_partitions(docs: DataFrame) -> DataFrame:
    """Repartition ``docs`` if it has fewer partitions than the default parallelism; otherwise return it unchanged."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    if docs.rdd.getNumPartitions() >= parallelism:
        return docs
    return docs.repartition(parallelism, "doc_id").sortWithinPartitions("doc_id")


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def broadcast_if_small(numeric_df: DataFrame) -> DataFrame:
    """Count the rows of a materialized table of numeric columns, and add a broadcast hint if it is small enough.

    Larger tables fall back to a shuffle join, where adaptive query execution splits skewed keys.
    """
    return (
        broadcast(numeric_df)
        if rows_fit_broadcast(numeric_df.count(), 8 * len(numeric_df.columns))
        else numeric_df
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is non-null and not in the materialized table ``excluded_df``."""
    ids = broadcast_if_small(excluded_df.select(col("doc_id").alias("unwanted")))
    return docs.filter(docs["doc_id"].isNotNull()).join(
        ids, docs["doc_id"] == ids["unwanted"], "left_anti"
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``limit``. An oversized row gets its own slice."""
    bounds, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, end)
        start = end


def blocks(
    batches: Batches,
    target_bytes: int = BLOCK_BYTES,
    columns: Sequence[str] = ("text",),
) -> Batches:
    """Split ``batches`` into blocks of whole rows, each with about ``target_bytes`` in its text ``columns``."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy().astype(np.int64)
            for name in columns
        )
        for rows in slice_by_size(sizes + _ROW_BYTES, target_bytes):
            yield batch[rows]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    target_bytes: int = BLOCK_BYTES,
    columns: Sequence[str] = ("text",),
) -> DataFrame:
    """Apply ``func``, which returns a dict of columns, to each of the :func:`blocks` of ``df``."""

    def process_partition(batches: Batches) -> Batches:
        for block in blocks(batches, target_bytes, columns):
            yield pa.record_batch(func(block))

    return map_batches(df, process_partition, schema)


@dataclass(frozen=True)
class TextCodec:
    """Compresses texts individually with Zstandard. A trained ``dictionary`` makes even short texts compressible."""

    dictionary: bytes = b""

    @classmethod
    def fitted(cls, texts: DataFrame, total_bytes: int) -> "TextCodec":
        """Train a codec on a sample of ``texts``, whose full size is ``total_bytes``. It is lossless for any input."""
        fraction = min(1.0, _EXAMPLES * _EXAMPLE_BYTES / max(total_bytes, 1))
        prefixes = texts.sample(fraction, seed=0).select(
            substring(col("text").cast("binary"), 1, _EXAMPLE_BYTES)
        )
        samples = [bytes(text) for (text,) in prefixes.take(_EXAMPLES) if text]
        if sum(map(len, samples)) < _DICTIONARY_BYTES:
            return cls()
        try:
            return cls(
                zstandard.train_dictionary(
                    _DICTIONARY_BYTES, samples, k=256, d=8
                ).as_bytes()
            )
        except zstandard.ZstdError:
            return cls()

    def compressor(self) -> Callable[[Iterable[bytes]], pa.BinaryArray]:
        encoder = zstandard.ZstdCompressor(
            level=3 if self.dictionary else 1, write_dict_id=False, **self._options()
        )
        return lambda texts: pa.array(
            [encoder.compress(text) for text in texts], pa.binary()
        )

    def decompressor(self) -> Callable[[pa.Array | pa.ChunkedArray], pa.BinaryArray]:
        decoder = zstandard.ZstdDecompressor(**self._options())
        return lambda compressed: pa.array(
            [decoder.decompress(text) for text in compressed.to_pylist()], pa.binary()
        )

    def _options(self) -> dict:
        return (
            {"dict_data": zstandard.ZstdCompressionDict(self.dictionary)}
            if self.dictionary
            else {}
        )


def compress_texts(texts: DataFrame, codec: TextCodec = TextCodec()) -> DataFrame:
    """Return ``doc_id``, the compressed ``text`` and its uncompressed ``size``, for :func:`decompress_blocks`.

    For prose, this reduces shuffle size by a third compared with Spark's default codec alone.
    """

    def compress(block: pa.RecordBatch) -> dict:
        raw = block["text"].cast(pa.large_binary())
        compressed = codec.compressor()(raw.to_pylist())
        return {
            "doc_id": block["doc_id"],
            "text": compressed,
            "size": pc.binary_length(raw),
        }

    # Spark infers this filter for inner joins but not outer joins. Adding it explicitly lets both reuse one shuffle.
    return map_blocks(texts, compress, "doc_id long, text binary, size long").filter(
        col("doc_id").isNotNull()
    )


def decompress_blocks(batches: Batches, codec: TextCodec = TextCodec()) -> Batches:
    """Split the output of :func:`compress_texts` into :func:`blocks` and decompress each text to bytes."""
    decompress = codec.decompressor()
    for batch in batches:
        for rows in slice_by_size(batch["size"].to_numpy() + _ROW_BYTES, BLOCK_BYTES):
            yield batch[rows].drop_columns(["text", "size"]).append_column(
                "text", decompress(batch["text"][rows])
            )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    max_groups: int = 2**31,
) -> DataFrame:
    """Group ``df`` by ``keys`` and apply ``func`` to each group. Every group must fit in memory.

    The first key is an integer group id with at most ``max_groups`` values. Groups are assigned to partitions
    round-robin, because hash partitioning would give some tasks several large groups and others none.
    """
    spark, group_id_col = df.sparkSession, keys[0]
    distribute_package(spark)
    num_partitions = min(
        max_groups,
        2 ** (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length(),
    )
    partitioned_df = df.withColumn(
        group_id_col, col(group_id_col).cast("int")
    ).repartitionById(num_partitions, group_id_col)
    return partitioned_df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def lists(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at the offsets in ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(bounds: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the bytes of ``values``, split at the element offsets in ``bounds``."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.tobytes())]
    )


def matrix_to_binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array with one value per row of ``matrix``."""
    return to_binary_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix)


def materialize_table(df: DataFrame, purpose: str) -> DataFrame:
    """Eagerly write ``df`` to a new table in the shared workspace and read it back."""
    return Workspace(df.sparkSession, purpose).stage(df)
