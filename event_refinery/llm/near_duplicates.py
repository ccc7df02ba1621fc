"""Group near-duplicate documents: SuperMinHash, LSH banding, verification on full shingle sets, and union-find.

Documents whose signatures match in a band share a *bucket*. Comparing all pairs in a bucket would be quadratic,
but no connection within a bucket may be missed, so verification runs in two passes:

1. Each document is compared with one *leader* per bucket. This connects duplicate clusters of any size.
2. If a bucket still spans several components, they are compared pairwise in tiles of bounded size. Only
   documents that share enough shingles with other components can have a remaining edge, so the rest are pruned.
   This excludes documents that only share boilerplate, such as a licence or a menu.

The cost is still quadratic for a large group of documents that all fall just below the threshold, since only a
comparison can rule them out. Tiling distributes that work across the cluster, and the pairs are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from event_refinery.llm import arrays
from event_refinery.llm.repeats import RepeatSearch, find_repeats, records
from event_refinery.llm.superminhash import compute_band_keys, compute_signatures
from event_refinery.llm.tasks import (
    Batches,
    blocks,
    slice_by_size,
    select_ids_and_texts,
    lists,
    map_blocks,
    map_groups,
    broadcast_if_small,
    ensure_min_partitions,
    materialize_table,
    exclude_documents,
)
from event_refinery.llm.texts import NOT_SPACE, Texts, count_distinct
from event_refinery.llm.union_find import (
    find_local_components,
    find_connected_components,
)
from event_refinery.sources.workspace import Workspace

_OCCURRENCES_PER_BUCKET = 2_000_000
# A tile is a pair of blocks. A candidate group is split into about _BLOCKS blocks, within these shingle limits.
_BLOCKS = 16
MIN_BLOCK_SHINGLES = 20_000
MAX_BLOCK_SHINGLES = 800_000
# Per-document overhead in shingles, which limits the number of documents in a block.
_DOCUMENT_WEIGHT = 100
# Shingles in over this fraction of a tile's documents are matched by matrix product, the rest by inverted index.
_DENSE_FRACTION = 1 / 16
_PAIRS_PER_BATCH = 2**19
# A shingle seen more often than this in one task is assumed to span components, which at worst adds comparisons.
_COMMON_THRESHOLD = 32

_EDGE_SCHEMA = "doc_id long, linked_to long"
_BAND_DTYPE = np.dtype([("key", "<u8"), ("doc_id", "<i8"), ("size", "<u4")])
_MEMBER_DTYPE = np.dtype([("doc_id", "<i8"), ("band", "<i8"), ("leader", "<i8")])
_SHINGLE_DTYPE = np.dtype(
    [("key", "<u8"), ("doc_id", "<i8"), ("component", "<i8"), ("reported", "?")]
)
_CROSS_COMPONENT_COUNT_DTYPE = np.dtype([("doc_id", "<i8"), ("count", "<u4")])


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked when the Jaccard similarity of their word shingles is at least ``threshold``.

    A pair is a candidate if any of its ``bands`` bands of ``band_slots`` slots match. With the defaults, the
    false negative rate is about five in a million at the threshold, and far lower for more similar pairs.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 4

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_slots) < 1
        ):
            raise ValueError("threshold must be in (0, 1], and the counts positive")

    def reached(self, part, whole):
        """Check ``part / whole >= threshold`` in exact integer arithmetic, on 64-bit arrays or Columns."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return part * ratio.denominator >= whole * ratio.numerator

    def sets(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingles of each text as sorted 64-bit hashes, with the offsets of each set."""
        shingles, _, offsets = count_distinct(
            *Texts.of(column).lower().words(NOT_SPACE).shingles(self.shingle_words)
        )
        return shingles, offsets


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is the one kept.
    Words are split on whitespace, with A to Z lowercased. A text shorter than a shingle yields one shingle, and a
    text that is null or has no words is never linked. Duplicate rows each get the same result.
    """
    texts = select_ids_and_texts(docs)
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        schema = "doc_id long, n_shingles long, set_hash long, bands binary"
        signatures = workspace.stage(
            map_blocks(
                ensure_min_partitions(texts),
                partial(_compute_block_signatures, similarity),
                schema,
            )
        )
        members = workspace.stage(_find_bucket_members(signatures, similarity))
        member_texts = workspace.stage(
            texts.join(
                broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"
            )
        )
        roots = workspace.stage(
            find_connected_components(
                workspace.stage(_find_leader_edges(members, member_texts, similarity))
            )
        )

        unresolved = workspace.stage(
            _find_unresolved_candidates(members, signatures, roots, workspace)
        )
        if not unresolved.isEmpty():
            candidates = workspace.stage(
                _filter_by_cross_component_overlap(unresolved, member_texts, similarity)
            )
            roots = find_connected_components(
                workspace.stage(
                    roots.union(
                        _find_cross_component_edges(
                            candidates, member_texts, similarity, workspace
                        )
                    )
                )
            )

        component = coalesce("linked_to", "doc_id")
        groups = signatures.join(roots, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            (component == col("doc_id")).alias("kept"),
        )
        return materialize_table(groups, "near-duplicate-groups")


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`group_near_duplicates` marks as kept."""
    return exclude_documents(
        docs, group_near_duplicates(docs, similarity).filter(~col("kept"))
    )


def _compute_block_signatures(
    similarity: SimilarityConfig, block: pa.RecordBatch
) -> dict:
    shingles, offsets = similarity.sets(block["text"])
    band_keys = compute_band_keys(
        compute_signatures(shingles, offsets, similarity.bands * similarity.band_slots),
        similarity.bands,
    )
    sizes = np.diff(offsets)
    bands = pa.array(
        [row.tobytes() if size else b"" for row, size in zip(band_keys, sizes)],
        pa.binary(),
    )
    set_hashes = np.diff(arrays.lengths_to_offsets(shingles.view(np.int64))[offsets])
    return {
        "doc_id": block["doc_id"],
        "n_shingles": sizes,
        "set_hash": set_hashes,
        "bands": bands,
    }


def _find_bucket_members(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document that shares a bucket, with its shared ``bands`` and the ``leaders`` to compare it with."""

    def extract_bands(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            bands = Texts.of(batch["bands"])
            rows = arrays.offsets_to_segment_ids(bands.bounds // 8)
            doc_ids = batch["doc_id"].to_numpy()
            sizes = batch["n_shingles"].to_numpy()
            yield records(
                _BAND_DTYPE,
                key=bands.data.view(np.uint64),
                doc_id=doc_ids[rows],
                size=sizes[rows],
            )

    def assign_leaders(bands: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Use the smallest set as leader: when documents extend a common text, it is the most similar to the rest.
        bands = bands.take(np.lexsort((bands["doc_id"], bands["size"], bands["key"])))
        is_run_start = arrays.run_start_mask(bands["key"])
        shared_indices = np.flatnonzero(arrays.duplicate_run_mask(is_run_start))
        members = bands.take(shared_indices)
        leaders = bands.take(arrays.run_start_indices(is_run_start)[shared_indices])
        passes_size_filter = similarity.reached(
            leaders["size"].astype(np.int64), members["size"].astype(np.int64)
        )
        leader_ids = np.where(passes_size_filter, leaders["doc_id"], members["doc_id"])
        return bands.compress(is_run_start), records(
            _MEMBER_DTYPE,
            doc_id=members["doc_id"],
            band=members["key"],
            leader=leader_ids,
        )

    def group_by_document(members: np.ndarray) -> dict:
        members = members.take(np.argsort(members["doc_id"]))
        offsets = arrays.run_offsets(arrays.run_start_mask(members["doc_id"]))
        columns = {"doc_id": members["doc_id"][offsets[:-1]]}
        for column, field in (("bands", "band"), ("leaders", "leader")):
            values, _, value_offsets = count_distinct(members[field], offsets)
            columns[column] = lists(value_offsets, values)
        return columns

    search = RepeatSearch(
        _BAND_DTYPE,
        _MEMBER_DTYPE,
        extract_bands,
        assign_leaders,
        group_by_document,
        "doc_id long, bands array<long>, leaders array<long>",
    )
    return find_repeats(
        signatures,
        search,
        signatures.count() * similarity.bands // _OCCURRENCES_PER_BUCKET,
    )


def _find_leader_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify each document against its leaders. Leaders are assigned per task, so none becomes a hot join key."""

    def verify_pairs(block: pa.RecordBatch) -> dict:
        (doc_shingles, doc_offsets), (leader_shingles, leader_offsets) = (
            similarity.sets(block["text"]),
            similarity.sets(block["other"]),
        )
        doc_sizes = np.diff(doc_offsets)
        leader_sizes = np.diff(leader_offsets)
        offsets = doc_offsets + leader_offsets
        combined = np.empty(offsets[-1], np.uint64)
        combined[arrays.ranges(offsets[:-1], doc_sizes)] = doc_shingles
        combined[arrays.ranges(offsets[:-1] + doc_sizes, leader_sizes)] = (
            leader_shingles
        )
        union_sizes = np.diff(count_distinct(combined, offsets)[2])
        is_match = (union_sizes > 0) & similarity.reached(
            doc_sizes + leader_sizes - union_sizes, union_sizes
        )
        return {name: block[name].filter(is_match) for name in ("doc_id", "linked_to")}

    pairs = (
        members.select("doc_id", explode("leaders").alias("linked_to"))
        .filter(col("doc_id") != col("linked_to"))
        .join(texts.toDF("linked_to", "other").hint("merge"), "linked_to")
        .join(texts.hint("merge"), "doc_id")
    )
    return map_blocks(pairs, verify_pairs, _EDGE_SCHEMA, columns=("text", "other"))


def _find_unresolved_candidates(
    members: DataFrame, signatures: DataFrame, roots: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the documents in buckets that may still contain an edge, with their candidate groups (``contests``).

    A group's key, ``contest``, is the lowest component id in the bucket, so similar documents that share many
    buckets are compared once rather than per bucket. Identical shingle sets are deduplicated within a component.
    Each key is paired with the size of the bucket's ``smallest`` set.
    """
    memberships = workspace.stage(
        members.join(signatures.drop("bands"), "doc_id")
        .join(roots, "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            "set_hash",
            coalesce("linked_to", "doc_id").alias("component"),
            "bands",
        )
        .dropDuplicates(["set_hash", "component"])
    ).withColumn("band", explode("bands"))
    # A bucket of two holds a leader and its member, which have already been compared.
    is_unresolved = (F.min("component") < F.max("component")) & (count("*") > 2)
    buckets = memberships.groupBy("band").agg(
        F.min("component").alias("contest"),
        F.min("n_shingles").alias("smallest"),
        is_unresolved.alias("is_open"),
    )
    return (
        memberships.join(
            broadcast_if_small(workspace.stage(buckets.filter("is_open"))), "band"
        )
        .groupBy("doc_id", "component", "n_shingles")
        .agg(collect_set(struct("contest", "smallest")).alias("contests"))
    )


def _filter_by_cross_component_overlap(
    unresolved: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the documents that could reach the threshold if one other set held all their cross-component shingles."""

    def extract_shingles(batches: Batches) -> Iterator[np.ndarray]:
        for block in blocks(batches):
            shingles, offsets = similarity.sets(block["text"])
            rows = arrays.offsets_to_segment_ids(offsets)
            doc_ids = block["doc_id"].to_numpy()
            components = block["component"].to_numpy()
            yield records(
                _SHINGLE_DTYPE,
                key=shingles,
                doc_id=doc_ids[rows],
                component=components[rows],
            )

    def count_cross_component(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(shingles["key"].copy())
        is_run_start = arrays.run_start_mask(shingles["key"][order])
        is_reported = shingles["reported"][order]
        run_offsets = arrays.run_offsets(is_run_start)
        crosses_boundary = is_reported | (
            arrays.run_start_mask(shingles["component"][order]) & ~is_run_start
        )
        is_cross_component = np.repeat(
            np.logical_or.reduceat(crosses_boundary, run_offsets[:-1])
            | (np.diff(run_offsets) > _COMMON_THRESHOLD),
            np.diff(run_offsets),
        )
        doc_ids, counts = np.unique(
            shingles["doc_id"][order[is_cross_component & ~is_reported]],
            return_counts=True,
        )
        shingles["reported"][order[is_cross_component]] = True
        return shingles.take(
            np.sort(order[is_run_start | ~is_cross_component])
        ), records(_CROSS_COMPONENT_COUNT_DTYPE, doc_id=doc_ids, count=counts)

    def sum_by_document(partial_counts: np.ndarray) -> dict:
        doc_ids, doc_indices = np.unique(partial_counts["doc_id"], return_inverse=True)
        return {
            "doc_id": doc_ids,
            "foreign": np.bincount(doc_indices, partial_counts["count"]).astype(
                np.int64
            ),
        }

    search = RepeatSearch(
        _SHINGLE_DTYPE,
        _CROSS_COMPONENT_COUNT_DTYPE,
        extract_shingles,
        count_cross_component,
        sum_by_document,
        "doc_id long, foreign long",
        key_bits=28,
    )
    unresolved_texts = texts.join(
        broadcast_if_small(unresolved.select("doc_id", "component")), "doc_id"
    )
    # Sort for determinism, so that a retried task aggregates the same shingles together.
    unresolved_texts = unresolved_texts.sortWithinPartitions("doc_id")
    num_buckets = (
        unresolved.agg(F.sum("n_shingles")).first()[0] // _OCCURRENCES_PER_BUCKET
    )
    overlap_counts = unresolved.join(
        find_repeats(unresolved_texts, search, num_buckets), "doc_id"
    )
    min_union_size = col("n_shingles") + greatest(
        col("smallest") - col("foreign"), lit(0)
    )
    return (
        overlap_counts.select("*", inline("contests"))
        .filter(similarity.reached(col("foreign"), min_union_size))
        .select("doc_id", "component", "n_shingles", "contest")
        .distinct()
    )


def _find_cross_component_edges(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Find all connections between the components of each candidate group (``contest``).

    The group's largest component, its ``core``, does not need to be compared with itself. The other documents go
    in the first blocks and the core in the last ones, and each non-core block forms a tile with every later block.
    """
    weight = col("weight")
    block_size = least(
        greatest(F.sum(weight) / _BLOCKS, lit(MIN_BLOCK_SHINGLES)),
        lit(MAX_BLOCK_SHINGLES),
    )
    layouts = workspace.stage(
        candidates.groupBy("contest", "component")
        .agg(F.sum(col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"))
        .groupBy("contest")
        .agg(
            F.max(struct(weight, "component"))["component"].alias("core"),
            ceil((F.sum(weight) - F.max(weight)) / block_size).alias("outer_blocks"),
            ceil(F.max(weight) / block_size).alias("core_blocks"),
        )
        .filter(col("outer_blocks") > 0)
    )
    in_core = col("component") == col("core")
    doc_hash = xxhash64("doc_id")
    outer_blocks = col("outer_blocks")
    core_blocks = col("core_blocks")
    block_id = when(in_core, outer_blocks + pmod(doc_hash, core_blocks)).otherwise(
        pmod(doc_hash, outer_blocks)
    )
    partner_blocks = array_remove(
        sequence(
            lit(0),
            when(in_core, outer_blocks).otherwise(outer_blocks + core_blocks) - 1,
        ),
        block_id,
    )
    # Number each group's tiles consecutively, starting from a hash of the group key.
    low_block = least(block_id, "partner")
    high_block = greatest(block_id, "partner")
    tile_id = pmod(
        F.hash("contest") + high_block * outer_blocks + low_block, lit(2**31)
    )
    tile_rows = (
        candidates.join(broadcast_if_small(layouts), "contest")
        .join(texts.hint("merge"), "doc_id")
        .withColumn("partner", explode(partner_blocks))
        .select(tile_id.alias("tile"), "contest", "component", "text")
    )
    return map_groups(
        tile_rows, ["tile", "contest"], partial(_compare_tile, similarity), _EDGE_SCHEMA
    )


def _compare_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Compare all cross-component pairs of sets in a tile, and return a forest of the components that connect."""
    shingles, offsets = similarity.sets(tile["text"])
    component_ids = tile["component"].to_numpy()
    sizes = np.diff(offsets)
    unique_components, counts = np.unique(component_ids, return_counts=True)
    forest = find_local_components(component_ids[:0], component_ids[:0])
    for rows, intersection_sizes in _iter_intersection_sizes(
        shingles,
        offsets,
        np.flatnonzero(component_ids != unique_components[counts.argmax()]),
    ):
        left, right = np.nonzero(
            similarity.reached(
                intersection_sizes,
                np.maximum(sizes[rows], 1)[:, None] + sizes - intersection_sizes,
            )
        )
        forest = find_local_components(
            np.append(forest["doc_id"], component_ids[rows[left]]),
            np.append(forest["linked_to"], component_ids[right]),
        )
    return forest


def _iter_intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, probe_rows: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of ``probe_rows``, each with a matrix of their intersection sizes against all sets."""
    num_sets = len(offsets) - 1
    set_ids = arrays.offsets_to_segment_ids(offsets)
    order = np.argsort(shingles)
    postings = set_ids[order]
    posting_offsets = arrays.run_offsets(arrays.run_start_mask(shingles[order]))
    posting_lengths = np.diff(posting_offsets)
    shingle_ids = np.empty_like(order)
    shingle_ids[order] = arrays.offsets_to_segment_ids(posting_offsets)

    is_dense = posting_lengths > max(1, _DENSE_FRACTION * num_sets)
    matrix = np.zeros((num_sets, is_dense.sum()), np.float32)
    in_matrix = is_dense[shingle_ids]
    matrix[
        set_ids[in_matrix], arrays.lengths_to_offsets(is_dense)[shingle_ids[in_matrix]]
    ] = 1
    posting_lengths[is_dense] = 0

    postings_per_set = np.diff(
        arrays.lengths_to_offsets(posting_lengths[shingle_ids])[offsets]
    )
    for batch_slice in slice_by_size(
        postings_per_set[probe_rows] + num_sets, _PAIRS_PER_BATCH
    ):
        rows = probe_rows[batch_slice]
        probe_shingle_ids = shingle_ids[
            arrays.ranges(offsets[rows], offsets[rows + 1] - offsets[rows])
        ]
        pair_indices = (
            np.repeat(np.arange(len(rows)) * num_sets, postings_per_set[rows])
            + postings[
                arrays.ranges(
                    posting_offsets[probe_shingle_ids],
                    posting_lengths[probe_shingle_ids],
                )
            ]
        )
        sparse_counts = np.bincount(
            pair_indices, minlength=len(rows) * num_sets
        ).reshape(-1, num_sets)
        yield rows, sparse_counts + (matrix[rows] @ matrix.T).astype(np.int32)
