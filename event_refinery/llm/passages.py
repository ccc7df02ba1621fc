"""Detect near-duplicate passages across documents using compact windows.

A text is a sequence of word shingles, and the similarity of two passages is the Jaccard index of their shingles.
Under one hash function, all subsequences that contain a shingle and no lower one have it as their min-hash.
They form a *compact window*, which is a node of the text's Cartesian tree. Only about 2n/t nodes are t or more
shingles wide, so they represent all long subsequences in little space (Peng, Wang and Deng, 2023).

1. Deduplicate windows. A window is dropped from later stages only if an earlier document has one with identical
   shingles. It is then an exact duplicate, and the earlier window can replace it as a source.
2. Match each remaining window to all windows of earlier documents with the same min-hash. A document's matches
   with each source are intersected, and ranges where enough hash functions agree become candidates.
3. Handle skew. A min-hash with too many windows to enumerate their pairs is a *hot key* (the ``crowd`` column).
   Its excerpts are grouped into tiles, where each subsequence scans earlier windows for the first similar one.
4. Verify each candidate against its source by exact Jaccard similarity.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from event_refinery.llm import arrays
from event_refinery.llm.repeats import RepeatSearch, find_repeats, records
from event_refinery.llm.spans import cut
from event_refinery.llm.tasks import (
    BLOCK_BYTES,
    Batches,
    TextCodec,
    blocks,
    compress_texts,
    slice_by_size,
    decompress_blocks,
    select_ids_and_texts,
    map_batches,
    map_groups,
    ensure_min_partitions,
    count_text_bytes,
)
from event_refinery.llm.texts import NOT_SPACE, Texts

# Each bucket covers this many bytes of text, divided by the number of hash functions.
_HASHED_TEXT_PER_BUCKET = 224 * 2**20

# A min-hash with more windows than this is a hot key. Its windows are split into parts; each pair of parts is a tile.
# Both settings only affect where windows are compared.
_HOT_KEY_WINDOWS = 16
_PART_WINDOWS = 1024

# Approximate total number of shingles on each side of a batched subsequence comparison.
_SHINGLES_PER_BATCH = 2**13

# Multiplying by this odd number, modulo 2**32, permutes positions; multiplying by its inverse restores them.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)

_HASH_BASE = int(arrays.GOLDEN_RATIO_64)
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)

# A window is stored as the ``extent`` shingles from ``start`` that its minimum-length subsequences cover.
_WINDOW_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("doc_id", "<i8"),
        ("start", "<u4"),
        ("extent", "<u2"),
        ("digest", "<u4"),
    ]
)
# A hot-key window is stored as a self-match, with the key in ``crowd``, its ``part`` and the number of ``parts``.
_MATCH_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("start", "<u4"),
        ("extent", "<u2"),
        ("source_id", "<i8"),
        ("source_start", "<u4"),
        ("source_extent", "<u2"),
        ("is_exact", "u1"),
        ("crowd", "<i8"),
        ("part", "<u4"),
        ("parts", "<u4"),
    ]
)

_HOT_KEY_PART_SCHEMA = "crowd long, part long, parts long"
_CANDIDATE_SCHEMA = f"doc_id long, start long, end long, source_id long, source_start long, source_end long, {_HOT_KEY_PART_SCHEMA}"
_EXCERPT_SCHEMA = (
    "doc_id long, source_id long, start long, end long, offset long, excerpt binary"
)
_PASSAGES_SCHEMA = "array<struct<start: long, end: long, source_id: long, source_start: long, source_end: long, similarity: double>>"
_PASSAGE_ARROW_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("start", "end", "source_id", "source_start", "source_end")
    ]
    + [("similarity", pa.float64())]
)


@dataclass(frozen=True)
class PassageRule:
    """Passages of at least ``min_words`` words are duplicates if their similarity is at least ``threshold``.

    A passage becomes a candidate if ``min_votes`` of its ``hashes`` min-hashes occur in one earlier document. With
    the defaults, that is guaranteed for an exact duplicate and has a probability of 99.2% at the threshold.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.75
    hashes: int = 16
    min_votes: int = 8

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_words < 2**15:
            raise ValueError(
                "min_words must be at least shingle_words, and below 32768"
            )
        if not (0 < self.threshold <= 1 and 1 <= self.min_votes <= self.hashes):
            raise ValueError(
                "threshold must be in (0, 1], and min_votes between 1 and hashes"
            )

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove passages that are near-duplicates of a passage in an earlier document.

    Returns ``doc_id``, ``n_words``, ``n_repeated_words``, ``passages`` and ``kept_text`` for each row.
    Each passage has its byte range, the matching byte range in document ``source_id`` (always a smaller id),
    and their exact similarity. If there are several earlier copies, the one reported may depend on how
    ``docs`` is partitioned. Words are split on whitespace and compared after ASCII lowercasing.

    The first occurrence of a passage is kept, as are repeats within one document or in a duplicate row. Null
    texts and texts with fewer than ``rule.min_words`` words have no passages.
    """
    texts_df = select_ids_and_texts(docs)
    search = RepeatSearch(
        _WINDOW_DTYPE,
        _MATCH_DTYPE,
        partial(_extract_windows, rule),
        _match_exact_duplicates,
        partial(_build_candidates, rule),
        _CANDIDATE_SCHEMA,
        key_bits=30,
        conclude=_match_windows,
    )
    total_bytes = count_text_bytes(texts_df)
    candidates_df = find_repeats(
        ensure_min_partitions(texts_df),
        search,
        total_bytes * rule.hashes // _HASHED_TEXT_PER_BUCKET,
    )

    # This list stays small: a window is the source only for duplicates found in the same task and a few others.
    request_struct = struct(
        "doc_id", "start", "end", "source_start", "source_end", "crowd", "part", "parts"
    )
    requests_df = (
        candidates_df.groupBy("source_id")
        .agg(collect_list(request_struct))
        .toDF("doc_id", "requests")
    )
    # Compress both texts and excerpts to reduce shuffle size.
    codec = TextCodec.fitted(texts_df, total_bytes)
    compressed_df = compress_texts(texts_df, codec)
    extract_excerpts = partial(_extract_excerpts, rule, codec)

    def fetch_excerpts(predicate: Callable[[Column], Column]) -> DataFrame:
        filtered_df = requests_df.withColumn(
            "requests", F.filter("requests", predicate)
        ).filter(size("requests") > 0)
        return map_batches(
            compressed_df.join(filtered_df.hint("merge"), "doc_id"),
            extract_excerpts,
            f"{_EXCERPT_SCHEMA}, {_HOT_KEY_PART_SCHEMA}",
        )

    matched_df = fetch_excerpts(lambda request: request["parts"] == 0).drop(
        "crowd", "part", "parts"
    )
    excerpts_df = matched_df.unionByName(
        _search_hot_keys(
            rule, codec, fetch_excerpts(lambda request: request["parts"] > 0)
        )
    )

    excerpt_struct = struct("source_id", "start", "end", "offset", "excerpt")
    to_verify_df = excerpts_df.groupBy("doc_id").agg(
        collect_list(excerpt_struct).alias("candidates")
    )
    return map_batches(
        compressed_df.join(to_verify_df.hint("merge"), "doc_id", "left"),
        partial(_verify_blocks, rule, codec),
        f"doc_id long, n_words long, n_repeated_words long, passages {_PASSAGES_SCHEMA}, kept_text binary",
    ).withColumn("kept_text", col("kept_text").cast("string"))


def compact_windows(
    hashes: np.ndarray, bounds: np.ndarray, min_width: int
) -> tuple[np.ndarray, ...]:
    """Return each text's Cartesian tree nodes of at least ``min_width`` as ``left, min_index, right``.

    The minimum of ``hashes[left:right]`` is at ``min_index``. All trees are built top-down, one level at a time.
    Only the high 32 bits of a hash are compared, and ties are broken in pseudo-random order, which keeps the
    tree of a repetitive text shallow.
    """
    sort_keys = np.zeros(len(hashes) + 1, np.uint64)
    sort_keys[:-1] = hashes
    sort_keys.view("<u4")[::2] = np.arange(len(sort_keys), dtype=np.uint32) * np.uint32(
        _HASH_MULTIPLIER
    )
    intervals = np.column_stack([bounds[:-1], bounds[1:]])
    levels = [np.empty((0, 3), np.int64)]
    while len(
        intervals := intervals.compress(
            intervals[:, 1] - intervals[:, 0] >= min_width, axis=0
        )
    ):
        min_keys = np.minimum.reduceat(
            sort_keys[: intervals[-1, 1] + 1], intervals.ravel()
        )[::2]
        min_index = (
            min_keys.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER_INVERSE)
        ).astype(np.int64)
        levels.append(np.column_stack([intervals[:, 0], min_index, intervals[:, 1]]))
        intervals = np.column_stack(
            [intervals[:, 0], min_index, min_index + 1, intervals[:, 1]]
        ).reshape(-1, 2)
    nodes = np.concatenate(levels)
    return tuple(nodes.take(np.argsort(nodes[:, 1]), axis=0).T)


def _extract_windows(rule: PassageRule, batches: Batches) -> Iterator[np.ndarray]:
    min_length = rule.min_shingles
    for block in blocks(batches):
        shingles, bounds = (
            Texts.of(block["text"])
            .lower()
            .words(NOT_SPACE)
            .shingles(rule.shingle_words)
        )
        shingle_to_text = arrays.offsets_to_segment_ids(bounds)
        # A digest is a polynomial rolling hash of the shingles, normalised to the start of its window.
        powers, inverse_powers = (
            np.cumprod(np.full(len(shingles), base, np.uint64))
            for base in (_HASH_BASE, _HASH_BASE_INVERSE)
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(shingles * powers)]
        )
        for multiplier in arrays.mix64(np.arange(rule.hashes)) | 1:
            hashes = shingles * multiplier
            left, min_index, right = compact_windows(hashes, bounds, min_length)
            # A long duplicate consists of shorter ones, so track only the window's minimum-length subsequences.
            start = np.maximum(left, min_index - min_length + 1)
            end = np.minimum(right, min_index + min_length)
            text_index = shingle_to_text[min_index]
            yield records(
                _WINDOW_DTYPE,
                key=arrays.mix64(hashes[min_index]),
                doc_id=block["doc_id"].to_numpy()[text_index],
                start=start - bounds[text_index],
                extent=end - start,
                digest=(prefix_sums[end] - prefix_sums[start]) * inverse_powers[start]
                >> 32,
            )


def _find_duplicate_label_indices(
    windows: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the indices of windows with a non-unique label, sorted by label, document and start."""
    order = np.argsort(labels)
    order = order[arrays.duplicate_run_mask(arrays.run_start_mask(labels[order]))]
    return order[
        np.lexsort([windows["start"][order], windows["doc_id"][order], labels[order]])
    ]


def _build_matches(
    targets: np.ndarray, sources: np.ndarray, **fields: np.ndarray | bool
) -> np.ndarray:
    return records(
        _MATCH_DTYPE,
        doc_id=targets["doc_id"],
        start=targets["start"],
        extent=targets["extent"],
        source_id=sources["doc_id"],
        source_start=sources["start"],
        source_extent=sources["extent"],
        **fields,
    )


def _match_exact_duplicates(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Match windows to an identical one in an earlier document. Return the unmatched windows and the matches."""
    order = _find_duplicate_label_indices(
        windows, windows["key"] ^ arrays.mix64(windows["digest"])
    )
    colliding = windows.take(order)
    is_group_start = arrays.run_start_mask(
        colliding["key"], colliding["digest"], colliding["extent"]
    )
    group_starts = arrays.run_start_indices(is_group_start)
    duplicate_indices = np.flatnonzero(
        colliding["doc_id"] > colliding["doc_id"][group_starts]
    )
    keep_mask = np.ones(len(windows), bool)
    keep_mask[order[duplicate_indices]] = False
    keep_indices = np.flatnonzero(keep_mask)
    # Sorting by document and start makes those two fields smaller when serialised.
    keep_indices = keep_indices[
        np.argsort(
            (windows["doc_id"] << 32 | windows["start"])[keep_indices], kind="stable"
        )
    ]
    return windows.take(keep_indices), _build_matches(
        colliding.take(duplicate_indices),
        colliding.take(group_starts[duplicate_indices]),
        is_exact=True,
    )


def _match_windows(windows: np.ndarray) -> np.ndarray:
    """Match each window to all same-key windows in earlier documents, or assign it to a part if its key is hot."""
    colliding = windows.take(
        _find_duplicate_label_indices(windows, windows["key"].copy())
    )
    bounds = arrays.run_offsets(arrays.run_start_mask(colliding["key"]))
    group_ids = arrays.offsets_to_segment_ids(bounds)
    group_starts = bounds[group_ids]
    group_sizes = np.diff(bounds)[group_ids]
    doc_starts = arrays.run_start_indices(
        arrays.run_start_mask(colliding["key"], colliding["doc_id"])
    )
    source_counts = np.where(
        group_sizes > _HOT_KEY_WINDOWS, 0, doc_starts - group_starts
    )
    pairs = _build_matches(
        colliding.repeat(source_counts),
        colliding.take(arrays.ranges(group_starts, source_counts)),
    )

    hot_indices = np.flatnonzero(
        (group_sizes > _HOT_KEY_WINDOWS)
        & (doc_starts[group_starts + group_sizes - 1] > group_starts)
    )
    hot_windows = colliding.take(hot_indices)
    num_parts = -(-group_sizes[hot_indices] // _PART_WINDOWS)
    part_ids = (
        (hot_indices - group_starts[hot_indices])
        * num_parts
        // group_sizes[hot_indices]
    )
    return np.concatenate(
        [
            pairs,
            _build_matches(
                hot_windows,
                hot_windows,
                crowd=hot_windows["key"],
                part=part_ids,
                parts=num_parts,
            ),
        ]
    )


def _get_subsequence_intervals(
    rule: PassageRule, group_ids: np.ndarray, matches: np.ndarray
) -> np.ndarray:
    """Return the interval of start positions of each match's minimum-length subsequences.

    Intervals from different groups never overlap.
    """
    starts = group_ids << 32 | matches["start"]
    return np.column_stack([starts, starts + matches["extent"] - rule.min_shingles + 1])


def _count_max_votes(
    vote_intervals: np.ndarray, query_intervals: np.ndarray
) -> np.ndarray:
    """Interval join: for each query interval, return the maximum number of ``vote_intervals`` covering one point."""
    endpoints, endpoint_indices = np.unique(
        np.concatenate([vote_intervals, query_intervals]).ravel(), return_inverse=True
    )
    starts, ends = endpoint_indices[: vote_intervals.size].reshape(-1, 2).T
    votes = np.cumsum(
        np.bincount(starts, minlength=len(endpoints))
        - np.bincount(ends, minlength=len(endpoints))
    )
    return np.maximum.reduceat(votes, endpoint_indices[vote_intervals.size :])[::2]


def _prefix_filter_hot_keys(
    rule: PassageRule, hot_windows: np.ndarray, intervals: np.ndarray
) -> np.ndarray:
    """Prefix-filter ``hot_windows`` so that subsequences sharing ``min_votes`` hot keys still share at least one.

    Hot keys have a global order, so on both sides the first shared key is followed by all the other shared keys.
    """
    order = np.flatnonzero(_count_max_votes(intervals, intervals) >= rule.min_votes)
    order = order[
        np.lexsort((hot_windows["crowd"][order], hot_windows["parts"][order]))
    ]
    starts, ends = intervals[order].T
    positions = arrays.ranges(starts, ends - starts)
    position_order = np.argsort(positions, kind="stable")
    positions = positions[position_order]
    window_indices = np.repeat(order, ends - starts)[position_order]
    lead_positions = positions[rule.min_votes - 1 :]
    return hot_windows.take(
        np.unique(
            window_indices[: len(lead_positions)][
                positions[: len(lead_positions)] == lead_positions
            ]
        )
    )


def _build_candidates(rule: PassageRule, matches: np.ndarray) -> dict:
    """Merge the overlapping matches of each (document, source) pair into a shingle range on each side.

    Hot-key windows that still need comparing are appended, each as its own range.
    """
    matches = matches.take(
        np.lexsort((matches["start"], matches["source_id"], matches["doc_id"]))
    )
    doc_intervals = _get_subsequence_intervals(
        rule, np.cumsum(arrays.run_start_mask(matches["doc_id"])), matches
    )
    is_hot = matches["parts"] > 0
    hot_windows = _prefix_filter_hot_keys(
        rule, matches.compress(is_hot), doc_intervals[is_hot]
    )

    matches = matches.compress(~is_hot)
    pair_ids = np.cumsum(arrays.run_start_mask(matches["doc_id"], matches["source_id"]))
    pair_intervals = _get_subsequence_intervals(rule, pair_ids, matches)
    # Any source may share a hot key, so a hot-key window counts as a vote for every source.
    votes = _count_max_votes(pair_intervals, pair_intervals) + _count_max_votes(
        doc_intervals[is_hot], doc_intervals[~is_hot]
    )
    is_candidate = (votes >= rule.min_votes) | (matches["is_exact"] > 0)

    matches = np.concatenate([matches.compress(is_candidate), hot_windows])
    group_ids = np.concatenate([pair_ids[is_candidate], -np.arange(len(hot_windows))])
    starts = matches["start"].astype(np.int64)
    source_starts = matches["source_start"].astype(np.int64)
    first_indices, ends = arrays.merge_intervals(
        group_ids, starts, starts + matches["extent"]
    )
    return {
        "doc_id": matches["doc_id"][first_indices],
        "start": starts[first_indices],
        "end": ends,
        "source_id": matches["source_id"][first_indices],
        "source_start": np.minimum.reduceat(source_starts, first_indices),
        "source_end": np.maximum.reduceat(
            source_starts + matches["source_extent"], first_indices
        ),
    } | {
        name: matches[name][first_indices].astype(np.int64)
        for name in ("crowd", "part", "parts")
    }


def _search_hot_keys(
    rule: PassageRule, codec: TextCodec, hot_excerpts_df: DataFrame
) -> DataFrame:
    """Find source excerpts for hot-key windows by comparing each part with itself and every earlier part."""
    replicated_df = hot_excerpts_df.withColumn(
        "other", explode(sequence(lit(0), col("parts") - 1))
    )
    part_pairs_df = replicated_df.withColumns(
        {"earlier": least("part", "other"), "later": greatest("part", "other")}
    )
    tile_keys = ["crowd", "earlier", "later"]
    tiled_df = part_pairs_df.withColumn("tile", pmod(xxhash64(*tile_keys), lit(2**31)))
    projected_df = tiled_df.select(
        "tile", *tile_keys, "part", "doc_id", "start", "offset", "excerpt"
    )
    return map_groups(
        projected_df,
        ["tile", *tile_keys],
        partial(_search_tile, rule, codec),
        _EXCERPT_SCHEMA,
    )


def _search_tile(rule: PassageRule, codec: TextCodec, tile: pa.Table) -> pa.Table:
    """Match each subsequence in the tile's later part to the first window in its earlier part with a similar one."""
    tile = tile.append_column("text", codec.decompressor()(tile["excerpt"]))
    tile = tile.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "offset", "text")]
    )
    length = rule.min_shingles
    doc_ids = tile["doc_id"].to_numpy()
    part_ids = tile["part"].to_numpy()
    is_source, is_target = (
        part_ids == tile[name][0].as_py() for name in ("earlier", "later")
    )
    hashes, bounds = (
        Texts.of(tile["text"]).lower().words(NOT_SPACE).shingles(rule.shingle_words)
    )
    vocabulary, shingle_ids = np.unique(hashes, return_inverse=True)
    window_ids = arrays.offsets_to_segment_ids(bounds)
    starts = arrays.ranges(bounds[:-1], np.diff(bounds) - length + 1)

    # Prune subsequences that share too few shingles with the union of all earlier sources.
    first_source = np.full(len(vocabulary), len(tile))
    np.minimum.at(
        first_source,
        shingle_ids[is_source[window_ids]],
        window_ids[is_source[window_ids]],
    )
    seen = first_source[shingle_ids] < doc_ids.searchsorted(doc_ids)[window_ids]
    shared_counts, set_sizes = _sliding_distinct_counts(
        window_ids << 32 | shingle_ids, seen, length
    )
    min_set_size = set_sizes[starts].min()

    def has_enough_overlap(count: np.ndarray, set_size: np.ndarray) -> np.ndarray:
        return (
            count / (set_size + np.maximum(min_set_size - count, 0)) >= rule.threshold
        )

    starts = starts[
        is_target[window_ids[starts]] & seen[starts] & seen[starts + length - 1]
    ]
    starts = starts[has_enough_overlap(shared_counts[starts], set_sizes[starts])]

    matched_source = np.full(len(shingle_ids), -1)
    last_source = np.full(len(vocabulary), -1, np.int32)
    for source in np.flatnonzero(is_source):
        starts = starts[
            starts.searchsorted(
                bounds[doc_ids.searchsorted(doc_ids[source], "right")]
            ) :
        ]
        if not len(starts):
            break
        source_shingles = shingle_ids[bounds[source] : bounds[source + 1]]
        last_source[source_shingles] = source
        candidates = starts[
            (last_source[shingle_ids[starts]] == source)
            & (last_source[shingle_ids[starts + length - 1]] == source)
        ]
        if not len(candidates):
            continue
        # Look up each position only once, even where subsequences overlap.
        steps = np.minimum(np.diff(candidates, append=candidates[-1] + length), length)
        overlaps = _moving_sums(
            last_source[shingle_ids[arrays.ranges(candidates, steps)]] == source, length
        )
        candidates = candidates[
            has_enough_overlap(
                np.minimum(
                    overlaps[arrays.lengths_to_offsets(steps)[:-1]],
                    set_sizes[candidates],
                ),
                set_sizes[candidates],
            )
        ]
        matched_source[
            candidates[
                _find_best_match_starts(
                    shingle_ids, candidates, source_shingles, length, rule.threshold
                )
                >= 0
            ]
        ] = source
        starts = starts[matched_source[starts] < 0]

    matched_starts = np.flatnonzero(matched_source >= 0)
    matched_starts = matched_starts[
        np.argsort(matched_source[matched_starts], kind="stable")
    ]
    run_bounds = arrays.run_offsets(
        arrays.run_start_mask(
            matched_source[matched_starts], window_ids[matched_starts]
        )
    )
    first_starts = matched_starts[run_bounds[:-1]]
    last_starts = matched_starts[run_bounds[1:] - 1]
    sources = tile.take(matched_source[first_starts])
    shift = (tile["start"].to_numpy() - bounds[:-1])[window_ids[first_starts]]
    return pa.table(
        {
            "doc_id": doc_ids[window_ids[first_starts]],
            "source_id": sources["doc_id"],
            "start": first_starts + shift,
            "end": last_starts + shift + length,
            "offset": sources["offset"],
            "excerpt": sources["excerpt"],
        }
    )


def _extract_excerpts(rule: PassageRule, codec: TextCodec, batches: Batches) -> Batches:
    """Extract from each source document the excerpts that candidates will be compared with."""
    compress = codec.compressor()
    for block in decompress_blocks(batches, codec):
        texts = Texts.of(block["text"])
        words = texts.words(NOT_SPACE)
        requests = pa.RecordBatch.from_struct_array(block["requests"].flatten())
        source_indices = block["requests"].value_parent_indices().to_numpy()
        start_word = words.bounds[source_indices] + requests["source_start"].to_numpy()
        end_word = (
            words.bounds[source_indices]
            + requests["source_end"].to_numpy()
            + rule.shingle_words
            - 1
        )
        in_bounds = end_word <= words.bounds[source_indices + 1]
        starts, ends = (
            words.starts[start_word[in_bounds]],
            words.ends[end_word[in_bounds] - 1],
        )
        metadata = (
            requests.select(["doc_id", "start", "end", "crowd", "part", "parts"])
            .add_column(1, "source_id", block["doc_id"].take(source_indices))
            .filter(in_bounds)
            .add_column(
                4, "offset", pa.array(starts - texts.bounds[source_indices[in_bounds]])
            )
        )
        for rows in slice_by_size(ends - starts, BLOCK_BYTES):
            excerpts = [
                texts.raw[start:end] for start, end in zip(starts[rows], ends[rows])
            ]
            yield metadata[rows].add_column(5, "excerpt", compress(excerpts))


def _verify_blocks(rule: PassageRule, codec: TextCodec, batches: Batches) -> Batches:
    decompress = codec.decompressor()
    for block in decompress_blocks(batches, codec):
        flattened = block["candidates"].flatten()
        candidates = pa.record_batch(
            {
                "owner": np.repeat(
                    np.arange(len(block)),
                    pc.list_value_length(block["candidates"]).fill_null(0),
                )
            }
            | {
                name: flattened.field(name)
                for name in ("source_id", "start", "end", "offset")
            }
            | {"excerpt": decompress(flattened.field("excerpt"))}
        )
        sorted_candidates = candidates.sort_by(
            [(name, "ascending") for name in candidates.column_names]
        )
        yield pa.record_batch(_verify_candidates(rule, block, sorted_candidates))


def _verify_candidates(
    rule: PassageRule, block: pa.RecordBatch, candidates: pa.RecordBatch
) -> dict:
    texts = Texts.of(block["text"])
    words = texts.lower().words(NOT_SPACE)
    shingles, bounds = words.shingles(rule.shingle_words)
    source_words = Texts.of(candidates["excerpt"]).lower().words(NOT_SPACE)
    source_shingles, source_bounds = source_words.shingles(rule.shingle_words)
    columns = [
        candidates[name].to_pylist()
        for name in ("owner", "source_id", "start", "end", "offset")
    ]

    trailing_words = rule.shingle_words - 1
    is_repeated, passages = np.zeros(len(words.starts), bool), [
        [] for _ in range(len(block))
    ]
    for candidate_index, (text_index, source_id, start, end, offset) in enumerate(
        zip(*columns)
    ):
        target = shingles[bounds[text_index] : bounds[text_index + 1]][start:end]
        first_word = words.bounds[text_index] + start
        source_first_word = source_words.bounds[candidate_index]
        if is_repeated[first_word : first_word + len(target) + trailing_words].all():
            continue
        source = source_shingles[
            source_bounds[candidate_index] : source_bounds[candidate_index + 1]
        ]
        for target_span, source_span, similarity in find_similar_passages(
            target, source, rule.min_shingles, rule.threshold
        ):
            word_span = slice(
                first_word + target_span.start,
                first_word + target_span.stop + trailing_words,
            )
            if (
                word_span.stop > words.bounds[text_index + 1]
                or is_repeated[word_span].all()
            ):
                continue
            is_repeated[word_span] = True
            shift = offset - source_words.texts.bounds[candidate_index]
            passages[text_index].append(
                {
                    "start": words.starts[word_span.start] - texts.bounds[text_index],
                    "end": words.ends[word_span.stop - 1] - texts.bounds[text_index],
                    "source_id": source_id,
                    "source_start": source_words.starts[
                        source_first_word + source_span.start
                    ]
                    + shift,
                    "source_end": source_words.ends[
                        source_first_word + source_span.stop + trailing_words - 1
                    ]
                    + shift,
                    "similarity": similarity,
                }
            )
    passages = [
        sorted(doc_passages, key=lambda passage: passage["start"])
        for doc_passages in passages
    ]
    raw_texts = block["text"].cast(pa.large_binary()).to_pylist()
    return {
        "doc_id": block["doc_id"],
        "n_words": words.counts,
        "n_repeated_words": np.diff(
            arrays.lengths_to_offsets(is_repeated)[words.bounds]
        ),
        "passages": pa.array(passages, pa.list_(_PASSAGE_ARROW_TYPE)),
        "kept_text": pa.array(
            [
                cut(raw, doc_passages, False)
                for raw, doc_passages in zip(raw_texts, passages)
            ],
            pa.binary(),
        ),
    }


def find_similar_passages(
    target: np.ndarray, source: np.ndarray, min_length: int, threshold: float
) -> Iterator[tuple[slice, slice, float]]:
    """Yield ``(target_span, source_span, similarity)`` for matches of at least ``min_length`` target shingles.

    Long spans are tried first, then the remainder is searched exhaustively: each subsequence of ``min_length``
    shingles that begins and ends with a shared shingle is covered if any equal-length subsequence of ``source``
    reaches ``threshold``.
    """
    is_shared = _among(target, source)
    is_covered = np.zeros(len(target), bool)
    for target_span, source_span, similarity in _find_long_passages(
        target, source, is_shared, min_length, threshold
    ):
        is_covered[target_span] = True
        yield target_span, source_span, similarity
    starts = np.flatnonzero(_moving_sums(~is_covered, min_length))
    starts = starts[is_shared[starts] & is_shared[starts + min_length - 1]]
    if len(starts):
        starts = starts[
            _can_reach_threshold(target, is_shared, starts, min_length, threshold)
        ]
        source_starts = _find_best_match_starts(
            target, starts, source, min_length, threshold
        )
        yield from _merge_subsequences(
            target,
            source,
            starts[source_starts >= 0],
            source_starts[source_starts >= 0],
            min_length,
            threshold,
        )


def _find_long_passages(
    target: np.ndarray,
    source: np.ndarray,
    is_shared: np.ndarray,
    min_length: int,
    threshold: float,
) -> Iterator[tuple[slice, slice, float]]:
    """Merge subsequences with enough shared shingles and yield the spans that reach ``threshold``.

    For a span below the threshold, fall back to its contiguous runs of shared shingles.
    """
    for merged_span in _find_shared_ranges(
        is_shared, min_length, 2 * threshold / (1 + threshold) * min_length
    ):
        source_span, similarity = _find_best_alignment(target[merged_span], source)
        if similarity >= threshold:
            yield merged_span, source_span, similarity
            continue
        for run in _find_shared_ranges(is_shared[merged_span], min_length, min_length):
            contiguous_span = slice(
                merged_span.start + run.start, merged_span.start + run.stop
            )
            source_span, similarity = _find_best_alignment(
                target[contiguous_span], source
            )
            if similarity >= threshold:
                yield contiguous_span, source_span, similarity


def _build_shingle_sets(
    shingles: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of sorted shingles for each of ``starts``, and a mask of the first occurrences in each row."""
    rows = np.sort(shingles[starts[:, None] + np.arange(length)], axis=1)
    is_distinct = np.ones(rows.shape, bool)
    is_distinct[:, 1:] = rows[:, 1:] != rows[:, :-1]
    return rows, is_distinct


def _iter_batch_slices(count: int, length: int) -> Iterator[slice]:
    batch_size = 1 + _SHINGLES_PER_BATCH // length
    return (slice(start, start + batch_size) for start in range(0, count, batch_size))


def _can_reach_threshold(
    target: np.ndarray,
    is_shared: np.ndarray,
    starts: np.ndarray,
    length: int,
    threshold: float,
) -> np.ndarray:
    """Check whether each subsequence's containment, an upper bound on its similarity, reaches ``threshold``."""
    shared_counts, set_sizes = _sliding_distinct_counts(target, is_shared, length)
    return shared_counts[starts] / set_sizes[starts] >= threshold


def _sliding_distinct_counts(
    shingles: np.ndarray, mask: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count distinct shingles per sliding window of ``length``: those selected by ``mask``, and the total."""
    positions = np.arange(len(shingles))
    order = np.argsort(shingles, kind="stable")
    duplicates = np.flatnonzero(~arrays.run_start_mask(shingles[order]))
    # A shingle counts towards the subsequences that contain it and start after its previous occurrence.
    min_starts = np.maximum(positions - length + 1, 0)
    min_starts[order[duplicates]] = np.maximum(
        min_starts[order[duplicates]], order[duplicates - 1] + 1
    )
    return tuple(
        np.cumsum(np.bincount(min_starts[selected], minlength=len(positions)))
        - arrays.lengths_to_offsets(selected)[:-1]
        for selected in (mask, np.ones(len(positions), bool))
    )


def _find_best_match_starts(
    target: np.ndarray,
    starts: np.ndarray,
    source: np.ndarray,
    length: int,
    threshold: float,
) -> np.ndarray:
    """Return the start of each target subsequence's best match in ``source``, or -1 if none reaches ``threshold``."""
    source_starts = np.full(len(starts), -1)
    best_similarity = np.zeros(len(starts))
    for target_batch in _iter_batch_slices(len(starts), length):
        target_rows, is_distinct = _build_shingle_sets(
            target, starts[target_batch], length
        )
        set_sizes = is_distinct.sum(axis=1)
        candidates = np.flatnonzero(
            _moving_sums(_among(source, target_rows.ravel()), length) / set_sizes.min()
            >= threshold
        )
        for source_batch in _iter_batch_slices(len(candidates), length):
            source_rows = sliding_window_view(source, length)[candidates[source_batch]]
            vocabulary, source_codes = np.unique(source_rows, return_inverse=True)
            # Shingle-by-candidate incidence matrix. The last row is a zero sentinel for duplicate or unknown shingles.
            incidence = np.zeros((len(vocabulary) + 1, len(source_rows)), np.uint16)
            incidence[
                source_codes.reshape(source_rows.shape),
                np.arange(len(source_rows))[:, None],
            ] = 1
            target_codes = vocabulary.searchsorted(target_rows)
            target_codes[
                ~is_distinct
                | (vocabulary.take(target_codes, mode="clip") != target_rows)
            ] = len(vocabulary)
            shared_counts = incidence[target_codes.T].sum(axis=0, dtype=np.uint16)
            similarity = shared_counts / (
                set_sizes[:, None] + np.count_nonzero(incidence, axis=0) - shared_counts
            )
            batch_max = similarity.max(axis=1)
            source_starts[target_batch] = np.where(
                batch_max > best_similarity[target_batch],
                candidates[source_batch][similarity.argmax(axis=1)],
                source_starts[target_batch],
            )
            best_similarity[target_batch] = np.maximum(
                best_similarity[target_batch], batch_max
            )
    return np.where(best_similarity >= threshold, source_starts, -1)


def _merge_subsequences(
    target: np.ndarray,
    source: np.ndarray,
    starts: np.ndarray,
    source_starts: np.ndarray,
    length: int,
    threshold: float,
) -> Iterator[tuple[slice, slice, float]]:
    """Merge the subsequences at ``starts`` and their matches at ``source_starts`` into passages.

    Passages are split at gaps and where the offset into ``source`` jumps, then bisected until they reach ``threshold``.
    """
    split_points = (
        np.flatnonzero(
            (np.diff(starts) > length)
            | (np.abs(np.diff(source_starts - starts)) > length)
        )
        + 1
    )
    stack = np.split(np.arange(len(starts)), split_points)[::-1] if len(starts) else []
    while stack:
        group = stack.pop()
        target_span = slice(starts[group[0]], starts[group[-1]] + length)
        source_span = slice(
            source_starts[group].min(), source_starts[group].max() + length
        )
        if (
            similarity := _jaccard(target[target_span], source[source_span])
        ) >= threshold:
            yield target_span, source_span, similarity
        else:
            stack += np.array_split(group, 2)[::-1]


def _moving_sums(mask: np.ndarray, length: int) -> np.ndarray:
    prefix_sums = arrays.lengths_to_offsets(mask)
    return prefix_sums[length:] - prefix_sums[:-length]


def _among(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    lookup = np.sort(lookup)
    return lookup.take(lookup.searchsorted(values), mode="clip") == values


def _find_shared_ranges(
    is_shared: np.ndarray, length: int, min_shared: float
) -> Iterator[slice]:
    """Merge sliding windows of ``length`` with at least ``min_shared`` shared positions, trimming unshared ends."""
    starts = np.flatnonzero(_moving_sums(is_shared, length) >= min_shared)
    for group in (
        np.split(starts, np.flatnonzero(np.diff(starts) > length) + 1)
        if len(starts)
        else ()
    ):
        shared_positions = group[0] + np.flatnonzero(
            is_shared[group[0] : group[-1] + length]
        )
        if shared_positions[-1] + 1 - shared_positions[0] >= length:
            yield slice(shared_positions[0], shared_positions[-1] + 1)


def _find_best_alignment(
    passage: np.ndarray, source: np.ndarray
) -> tuple[slice, float]:
    """Return the most similar span from :func:`_iter_alignments` and its similarity."""
    best = slice(0, 0), 0.0
    for span in _iter_alignments(passage, source):
        best = max(best, (span, _jaccard(passage, source[span])), key=itemgetter(1))
        if best[1] == 1:
            break
    return best


def _iter_alignments(passage: np.ndarray, source: np.ndarray) -> Iterator[slice]:
    """Yield spans of ``source`` that may align with ``passage``. The two must share at least one shingle."""
    is_shared = _among(source, passage)
    length = min(len(passage), len(source))
    prefix_sums = arrays.lengths_to_offsets(is_shared)
    positions = np.flatnonzero(is_shared)
    # The equal-length span with the most matches.
    best_start = np.argmax(prefix_sums[length:] - prefix_sums[:-length])
    yield slice(best_start, best_start + length)
    # The span from the first match to the last, which handles insertions better.
    if positions[-1] + 1 - positions[0] != length:
        yield slice(positions[0], positions[-1] + 1)
    # The longest run of matches, if it covers most of the passage. In repetitive text, a few other matches
    # would otherwise outweigh it.
    longest_run = max(
        np.split(positions, np.flatnonzero(np.diff(positions) > 1) + 1), key=len
    )
    if length / 2 < len(longest_run) < len(positions):
        yield slice(longest_run[0], longest_run[-1] + 1)


def _jaccard(first: np.ndarray, second: np.ndarray) -> float:
    first_size, second_size, union_size = (
        np.count_nonzero(np.diff(np.sort(values))) + 1
        for values in (first, second, np.concatenate([first, second]))
    )
    return (first_size + second_size - union_size) / union_size
