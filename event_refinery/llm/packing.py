"""Pack documents into fixed-length training sequences, splitting only documents that exceed that length.

Best-fit bin packing needs a global view of the open sequences, which no task has. Chunks are therefore
hash-partitioned into groups, and each group is packed independently, longest chunk first. Nearly full sequences are
final. The rest become the items of the next level, which repacks them in fewer groups, until one group is left.

Chunk payloads are never shuffled. They are stored in batches of consecutive chunks, keyed by ``lot``, and their
placements are joined onto them.
"""

import math
from collections import defaultdict
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from event_refinery.llm.arrays import lengths_to_offsets, ranges
from event_refinery.llm.tasks import (
    to_binary_array,
    select_ids_and_texts,
    map_blocks,
    map_groups,
    ensure_min_partitions,
    materialize_table,
)
from event_refinery.llm.tokenization import ENCODING_BLOCK_BYTES, TokenizerFile
from event_refinery.sources.workspace import Workspace

SEQUENCE_TOKENS = 2048
GROUP_ITEMS = 100_000
FILL_THRESHOLD = 0.99
# Stop once a level carries over more than this fraction of its items.
_STALL_RATIO = 0.9
# A lot holds up to 2**12 chunks, whose placements are collected into a single row.
_LOT_BITS = 12


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    eos_token_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each row's text, append ``eos_token_id``, and split after every ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``token_ids`` (little-endian, 32 bits each). A null or empty text yields one chunk
    containing only ``eos_token_id``, and duplicate rows yield duplicate chunks.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_block(block: pa.RecordBatch) -> dict:
        token_ids, offsets = broadcast_tokenizer.value.encode(block["text"])
        doc_lengths = np.diff(offsets) + 1
        chunk_counts = -(-doc_lengths // capacity)
        rows = np.repeat(np.arange(len(block)), chunk_counts)
        chunk_indices = ranges(np.zeros_like(chunk_counts), chunk_counts)
        lengths = np.minimum(doc_lengths[rows] - chunk_indices * capacity, capacity)
        return {
            "doc_id": block["doc_id"].take(rows),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * capacity,
            "length": lengths,
            "token_ids": to_binary_array(
                lengths_to_offsets(lengths),
                np.insert(token_ids, offsets[1:], eos_token_id).astype(
                    "<u4", copy=False
                ),
            ),
        }

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_blocks(
        ensure_min_partitions(select_ids_and_texts(docs)),
        tokenize_block,
        schema,
        ENCODING_BLOCK_BYTES,
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    nearly_full: float = FILL_THRESHOLD,
    group_items: int = GROUP_ITEMS,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, replacing any columns with those names.

    A sequence has no gaps, and the total ``length`` of its chunks is at most ``capacity``. A longer chunk raises
    an error, and a null length counts as zero. Duplicate rows are packed separately, and chunks of equal length
    are packed in read order. Packing only uses the lengths, so the other columns may be large.
    """
    spark = chunks.sparkSession
    lot_id = shiftright("item", _LOT_BITS)
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The ids are only used after staging, so it does not matter that a retried task may generate different ones.
    item_id = monotonically_increasing_id().alias("item")
    chunks_with_ids = chunks.drop("sequence_id", "offset").select(
        item_id, struct("*").alias("row")
    )
    staged_chunks = Workspace(spark, "pieces").stage_in_buckets(
        chunks_with_ids.withColumn("lot", lot_id), "lot", num_buckets
    )
    items = staged_chunks.select(
        "item", coalesce(col("row.length").cast("long"), lit(0)).alias("length")
    )
    with Workspace(spark, "packing") as workspace:
        num_items, levels = items.count(), []
        while True:
            num_groups = max(1, math.ceil(num_items / group_items))
            grouped_items = items.withColumn(
                "group", pmod(xxhash64("item", lit(len(levels))), lit(num_groups))
            )
            schema = "item long, sequence_id long, offset long, filled long"
            levels.append(
                workspace.stage(
                    map_groups(
                        grouped_items,
                        ["group"],
                        partial(_pack_group, capacity),
                        schema,
                        num_groups,
                    )
                )
            )
            is_underfull = (col("item") == col("sequence_id")) & (
                col("filled") < nearly_full * capacity
            )
            items = (
                levels[-1]
                .filter(is_underfull)
                .select("item", col("filled").alias("length"))
            )
            # Sequences over half full can never be merged with each other, so also stop when the item count stalls.
            prev_num_items = num_items
            if (
                num_groups == 1
                or (num_items := items.count()) > _STALL_RATIO * prev_num_items
            ):
                break
        placements = materialize_table(
            reduce(
                _compose_placements,
                (level.drop("filled") for level in reversed(levels)),
            ),
            "places",
        )
    sorted_placements = sort_array(
        collect_list(struct("item", "sequence_id", "offset"))
    )
    placements_by_lot = (
        placements.withColumn("lot", lot_id)
        .repartition(num_buckets, "lot")
        .groupBy("lot")
        .agg(sorted_placements.alias("places"))
    )
    # Each task assigns consecutive ids starting at a lot boundary, so the low bits are the index within the lot.
    placement = col("places")[(col("item") % 2**_LOT_BITS).cast("int")]
    packed = staged_chunks.join(
        placements_by_lot.hint("shuffle_hash"), "lot"
    ).withColumn("place", placement)
    return packed.select("row.*", "place.sequence_id", "place.offset")


def _compose_placements(outer: DataFrame, inner: DataFrame) -> DataFrame:
    """Return the ``inner`` placements, remapped where the ``outer`` level merged their sequence into another."""
    return inner.join(
        outer.toDF("sequence_id", "outer_id", "shift"), "sequence_id", "left"
    ).select(
        "item",
        coalesce("outer_id", "sequence_id").alias("sequence_id"),
        (col("offset") + coalesce("shift", lit(0))).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``token_ids`` and the ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids",
                lit(b""),
                lambda acc, token_ids: concat(acc, token_ids),
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Pack items in order using best fit. Return each item's bin id (the bin's first item index) and offset."""
    bins_by_free_space = defaultdict(list)
    bin_ids = []
    offsets = []
    # Bit r is set while some bin has a remaining capacity of exactly r.
    free_space_mask = 0
    for item, length in enumerate(lengths):
        if not 0 <= length <= capacity:
            raise ValueError(
                f"A piece of length {length} does not fit a sequence of {capacity}"
            )
        bin_id, free_space = item, capacity
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
    return bin_ids, offsets


def _pack_group(capacity: int, group: pa.Table) -> pa.Table:
    """Pack one group. Each sequence takes the id of its first item, which represents it at the next level."""
    group = group.sort_by([("length", "descending"), ("item", "ascending")])
    items = group["item"].to_numpy()
    lengths = group["length"].to_numpy()
    bin_ids, offsets = map(np.array, best_fit(lengths.tolist(), capacity))
    bin_lengths = np.bincount(bin_ids, lengths).astype(np.int64)
    return pa.table(
        {
            "item": items,
            "sequence_id": items[bin_ids],
            "offset": offsets,
            "filled": bin_lengths[bin_ids],
        }
    )
