"""Group small records by key to detect duplicates, then aggregate the results per document.

Deduplication emits one key *occurrence* for about every dozen bytes of text. Shuffling these as rows would move
many times the corpus size, so they are packed into compressed blocks instead, one per task and hash bucket.

Occurrences are reduced at every stage, starting with a map-side combine: duplicates are emitted as *matches*,
and only one document's occurrences of each key are forwarded. This keeps hot keys from skewing the buckets,
even if a key appears in a third of the corpus. Blocks are always deserialized in the same order, so a retried
task produces identical output.

A search may instead forward distinct occurrences of one key and resolve them after the final reduce (``conclude``).
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, xxhash64

from event_refinery.llm.arrays import mix64, run_offsets, run_start_mask
from event_refinery.llm.tasks import Batches, map_batches, map_groups

# A block's ``bucket`` is the lowest ``bits`` bits of its records' hashes.
_SHUFFLE_BLOCK_SCHEMA = "is_finding boolean, bits int, bucket long, payload binary"

# Approximate size in bytes of each chunk of records that is reduced or aggregated.
SLICE_BYTES = 8 * 2**20
# Below this record count, compressing each byte plane separately costs more than it saves.
_MIN_RECORDS_FOR_BYTE_SHUFFLE = 64
# Cap each task's fan-out at 2**12 buckets to keep blocks large. More buckets take extra shuffle rounds (hops).
HOP_BITS = 12


@dataclass(frozen=True)
class RepeatSearch:
    """Record types and callbacks that define a duplicate search.

    Records are NumPy structured arrays of integers, with an optional trailing ``text`` field of bytes. The
    occurrence dtype (``sighting``) must have a hash ``key``, and the match dtype (``finding``) a ``doc_id``.
    """

    sighting: np.dtype
    finding: np.dtype
    # Maps the rows of a partition to occurrences.
    sight: Callable[[Batches], Iterable[np.ndarray]]
    # Reduces any subset of occurrences to (occurrences to forward, matches).
    settle: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    # Aggregates all matches for a set of documents into the columns of ``schema``.
    report: Callable[[np.ndarray], dict]
    schema: str
    # Number of key bits kept in addition to the bucket bits. A few are enough if equality is verified later.
    key_bits: int = 64
    # Derives additional matches from all occurrences of a set of keys that remain after the final reduce.
    conclude: Callable[[np.ndarray], np.ndarray] | None = None


def records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from ``fields``, taking its length from the first. Omitted fields are zero."""
    result = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        result[name] = values
    return result


def find_repeats(rows: DataFrame, search: RepeatSearch, buckets: int) -> DataFrame:
    """Run ``search`` over ``rows``. ``buckets`` must be high enough for an evenly sized bucket to fit in a task."""
    bits = (
        max(buckets, 2, rows.sparkSession.sparkContext.defaultParallelism) - 1
    ).bit_length()
    # Cumulative number of bucket bits that records are partitioned by after each hop.
    num_hops = math.ceil(bits / HOP_BITS)
    bits_by_hop = [bits * hop // num_hops for hop in range(1, num_hops + 1)]
    key_mask = np.uint64(2 ** min(64, bits + search.key_bits) - 1)
    slice_bytes = SLICE_BYTES

    def reduce_chunks(chunks: Iterable[np.ndarray], next_bits: int | None) -> pa.Table:
        forwarded, matches = [], []
        for remaining, chunk_matches in map(search.settle, chunks):
            matches.append(chunk_matches)
            if next_bits is not None:
                forwarded.append(remaining)
            elif search.conclude:
                matches.append(search.conclude(remaining))
        forwarded_batches = (
            [_serialize_records(np.concatenate(forwarded), False, next_bits)]
            if forwarded
            else []
        )
        return pa.Table.from_batches(
            [
                *forwarded_batches,
                _serialize_records(np.concatenate(matches), True, bits_by_hop[0]),
            ]
        )

    def map_and_combine(batches: Batches) -> Batches:
        for occurrences in _coalesce_arrays(search.sight(batches), slice_bytes):
            occurrences["key"] &= key_mask
            yield from reduce_chunks([occurrences], bits_by_hop[0]).to_batches()

    def reduce_bucket(next_bits: int | None, blocks: pa.Table) -> pa.Table:
        if blocks["is_finding"][0].as_py():
            return blocks.drop_columns("share")
        return reduce_chunks(
            _partition_by_field(
                _deserialize_records(blocks, search.sighting), "key", slice_bytes
            ),
            next_bits,
        )

    def aggregate_matches(next_bits: int | None, blocks: pa.Table) -> pa.Table:
        matches = _deserialize_records(blocks, search.finding)
        if next_bits is not None:
            return pa.table(_serialize_records(matches, True, next_bits))
        return pa.concat_tables(
            pa.table(search.report(chunk))
            for chunk in _partition_by_field(matches, "doc_id", slice_bytes)
        )

    def shuffle_and_apply(
        blocks: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        # Before the last hop, a bucket covers several final buckets, so salt its blocks into that many groups.
        salted_bucket = call_function(
            "shiftleft", xxhash64("payload"), col("bits")
        ).bitwiseOR(col("bucket"))
        salted_df = blocks.withColumn("share", salted_bucket.bitwiseAND(2**bits - 1))
        return map_groups(salted_df, ["share", "is_finding"], func, schema, 2**bits)

    blocks = map_batches(rows, map_and_combine, _SHUFFLE_BLOCK_SCHEMA)
    for next_bits in [*bits_by_hop[1:], None]:
        blocks = shuffle_and_apply(
            blocks, partial(reduce_bucket, next_bits), _SHUFFLE_BLOCK_SCHEMA
        )
    for next_bits in bits_by_hop[1:]:
        blocks = shuffle_and_apply(
            blocks, partial(aggregate_matches, next_bits), _SHUFFLE_BLOCK_SCHEMA
        )
    return shuffle_and_apply(blocks, partial(aggregate_matches, None), search.schema)


def _partition_by_field(
    data: np.ndarray, field: str, target_bytes: int
) -> Iterator[np.ndarray]:
    """Hash-partition ``data`` by ``field`` into non-empty chunks of about ``target_bytes``."""
    num_partitions = math.ceil(data.nbytes / target_bytes)
    partition_ids = (mix64(data[field]) >> 32).astype(np.uint32) % num_partitions
    return filter(
        len, (data.compress(partition_ids == i) for i in range(num_partitions))
    )


def _coalesce_arrays(
    arrays: Iterable[np.ndarray], target_bytes: int
) -> Iterator[np.ndarray]:
    pending, pending_bytes = [], 0
    for array in arrays:
        step = 1 + target_bytes // array.itemsize // 4
        for start in range(0, len(array), step):
            pending.append(array[start : start + step])
            pending_bytes += pending[-1].nbytes
            if pending_bytes >= target_bytes:
                yield np.concatenate(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield np.concatenate(pending)


def _integer_bytes(dtype: np.dtype) -> int:
    return dtype.fields["text"][1] if "text" in dtype.names else dtype.itemsize


def _serialize_records(data: np.ndarray, is_finding: bool, bits: int) -> pa.RecordBatch:
    """Serialize records into one block per bucket. Integers are byte-shuffled so their unused bytes compress well."""
    bucket = (mix64(data["doc_id"]) if is_finding else data["key"]) & np.uint64(
        2**bits - 1
    )
    order = np.sort(bucket << 32 | np.arange(len(data), dtype=np.uint64)).astype(
        np.uint32
    )
    bucket = bucket[order]
    byte_matrix = data.take(order).view(np.uint8).reshape(-1, data.itemsize)
    text_offset = _integer_bytes(data.dtype)
    bounds = run_offsets(run_start_mask(bucket))
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    for start, end in pairwise(bounds.tolist()):
        stream = compressor.compressobj((end - start) * data.itemsize)
        integers = byte_matrix[start:end, :text_offset].T.copy()
        text = byte_matrix[start:end, text_offset:].tobytes()
        planes = (
            [*integers, text]
            if end - start >= _MIN_RECORDS_FOR_BYTE_SHUFFLE
            else [integers.ravel(), text]
        )
        compressed = [
            stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        payloads.append(b"".join(compressed) + stream.flush())
    return pa.record_batch(
        {
            "is_finding": np.full(len(payloads), is_finding),
            "bits": np.full(len(payloads), bits, np.int32),
            "bucket": bucket[bounds[:-1]].astype(np.int64),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_records(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    text_offset = _integer_bytes(dtype)
    decompressor = zstandard.ZstdDecompressor()
    byte_matrices = []
    for payload in sorted(blocks["payload"].to_pylist()):
        raw = np.frombuffer(decompressor.decompress(payload), np.uint8)
        num_records = len(raw) // dtype.itemsize
        byte_matrix = np.empty((num_records, dtype.itemsize), np.uint8)
        byte_matrix[:, :text_offset] = (
            raw[: num_records * text_offset].reshape(text_offset, num_records).T
        )
        byte_matrix[:, text_offset:] = raw[num_records * text_offset :].reshape(
            num_records, -1
        )
        byte_matrices.append(byte_matrix)
    return np.concatenate(byte_matrices).view(dtype).ravel()
