"""Detect benchmark contamination in a training corpus using suffix arrays.

The corpus is split into shards of whole documents, and each task builds a word-level suffix array per shard.
Every suffix of every benchmark item is then binary-searched in it, one word at a time, which yields the position
and length of every match. The search runs within each partition and does not shuffle the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from event_refinery.llm import arrays
from event_refinery.llm.tasks import (
    slice_by_size,
    select_ids_and_texts,
    lists,
    map_blocks,
    ensure_min_partitions,
    materialize_table,
    exclude_documents,
)
from event_refinery.llm.texts import LETTERS_AND_DIGITS, Texts, Words

WINDOW_WORDS = 10
# Size budget per benchmark broadcast. Larger benchmarks are split into parts, with one corpus scan per part.
PART_BYTES = 8 * 2**20

_SHARD_BYTES = 4 * 2**20
_OCCURRENCES_PER_BATCH = 2**20

# Terminates each document and also encodes out-of-vocabulary words. Matches never span this token.
_DOC_SEPARATOR = 0
_ITEM_SEPARATOR = -1

_MATCHES_SCHEMA = (
    "array<struct<start: long, length: long, item_id: string, item_start: long>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Find overlaps between each document and the items (``item_id``, ``text``) of ``benchmark``.

    A document is contaminated if it contains ``window`` consecutive words of an item, or all of a shorter item.
    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Returns one row per ``doc_id``:

    - ``n_words``, the word count, and ``n_hit``, the number of words covered by a match;
    - ``item_ids``, the matched item IDs as sorted strings;
    - ``matches``, the maximal exact matches, with their word offsets in the document and in an item;
    - ``longest_match``, in words, and the ``contaminated`` flag.

    Null text is treated as empty in both inputs. Duplicate rows count once, and a null ``item_id`` becomes an
    empty string.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    string_cols = [
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("item_id", "text")
    ]
    items_df = benchmark.select(*string_cols).distinct()
    total_bytes = (
        items_df.agg(F.sum(octet_length("item_id") + octet_length("text") + 1)).first()[
            0
        ]
        or 1
    )
    num_parts = math.ceil(total_bytes / part_bytes)
    texts_df = ensure_min_partitions(select_ids_and_texts(docs))
    result_dfs = []
    schema = (
        f"doc_id long, n_words long, item_ids array<string>, matches {_MATCHES_SCHEMA}"
    )
    for part in range(num_parts):
        items_table = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_parts)) == part
        ).toArrow()
        broadcast_items = docs.sparkSession.sparkContext.broadcast(
            _Items.of(items_table, window)
        )
        result_dfs.append(
            map_blocks(
                texts_df, partial(_search_shard, broadcast_items), schema, _SHARD_BYTES
            )
        )

    def merge_arrays(name: str) -> Column:
        return sort_array(flatten(collect_set(name)))

    matches_df = (
        reduce(lambda acc, df: acc.union(df), result_dfs)
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            array_distinct(merge_arrays("item_ids")).alias("item_ids"),
            merge_arrays("matches").alias("matches"),
        )
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        _count_covered_words(col("matches")).alias("n_hit"),
        "item_ids",
        "matches",
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
        (size("matches") > 0).alias("contaminated"),
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` flags as contaminated."""
    contaminated_ids = (
        find_contamination(docs, benchmark, window)
        .filter("contaminated")
        .select("doc_id")
    )
    return exclude_documents(docs, materialize_table(contaminated_ids, "contaminated"))


def _count_covered_words(matches: Column) -> Column:
    def add_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        word_count = acc["words"] + end - greatest(acc["end"], match["start"])
        return struct(word_count.alias("words"), end.alias("end"))

    zero = lit(0).cast("long")
    return aggregate(
        matches, struct(zero.alias("words"), zero.alias("end")), add_match
    )["words"]


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``tokens`` by prefix doubling.

    Tokens must be non-negative and end with zero. Zeros are ordered by position, so comparisons stop at them.
    """
    suffix_array = (
        np.sort(tokens.astype(np.int64) << 32 | np.arange(len(tokens))) & 0xFFFFFFFF
    )
    tied = np.arange(len(tokens))
    rank = np.empty(len(tokens), np.int64)
    step = 1
    suffixes = suffix_array
    is_run_start = arrays.run_start_mask(tokens[suffix_array]) | (
        tokens[suffix_array] == _DOC_SEPARATOR
    )
    while len(tied):
        rank[suffixes] = tied[arrays.run_start_indices(is_run_start)]
        still_tied = arrays.duplicate_run_mask(is_run_start)
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] << 32 | rank[suffixes + step]
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[sort_order]
        is_run_start = arrays.run_start_mask(keys[sort_order])
        step = 2 * step
    return suffix_array


def _encode_words(
    words: Words, vocabulary: pa.Array, separator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return 1-based token IDs, with ``separator`` appended to each text, and the text offsets."""
    token_ids = (
        pc.index_in(words.values(), value_set=vocabulary)
        .fill_null(_DOC_SEPARATOR - 1)
        .to_numpy()
        + 1
    )
    return np.insert(token_ids, words.bounds[1:], separator), words.bounds + np.arange(
        len(words.bounds)
    )


@dataclass(frozen=True)
class _Items:
    """Benchmark items encoded as one ``tokens`` array. ``needed`` is the minimum match length at each position."""

    ids: pa.Array
    vocabulary: pa.Array
    tokens: np.ndarray
    bounds: np.ndarray
    needed: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, window: int) -> "_Items":
        table = table.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words = Texts.of(table["text"]).lower().words(LETTERS_AND_DIGITS)
        vocabulary = words.values().unique()
        tokens, offsets = _encode_words(words, vocabulary, _ITEM_SEPARATOR)
        min_match_lengths = np.full(len(tokens), window, np.int32)
        min_match_lengths[offsets[:-1]] = np.minimum(words.counts, window)
        return cls(
            table["item_id"].combine_chunks(),
            vocabulary,
            tokens,
            offsets,
            min_match_lengths,
        )


def _bisect(
    tokens: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Binary-search each ``[low, high)`` range of ``suffix_array`` for the lower bound of its target token."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) // 2
        is_below = tokens[suffix_array[mid]] < targets[active]
        low[active[is_below]], high[active[~is_below]] = (
            mid[is_below] + 1,
            mid[~is_below],
        )
        active = active[low[active] < high[active]]
    return low


def _iter_match_ranges(
    tokens: np.ndarray, suffix_array: np.ndarray, items: _Items
) -> Iterator[tuple[int, np.ndarray, ...]]:
    """Yield each match length with the matching benchmark suffixes and their ``suffix_array`` ranges.

    A suffix is included only once it reaches its minimum match length.
    """
    suffixes = np.flatnonzero(items.tokens != _ITEM_SEPARATOR)
    low = np.zeros_like(suffixes)
    high = np.full_like(suffixes, len(suffix_array))
    depth = 0
    while len(suffixes):
        targets = items.tokens[suffixes + depth]
        prev_counts = high - low
        low = _bisect(tokens[depth:], suffix_array, low, high, targets)
        high = _bisect(tokens[depth:], suffix_array, low, high, targets + 1)
        depth += 1
        is_active = low < high
        is_match = is_active & (depth >= items.needed[suffixes])
        yield depth, suffixes[is_match], low[is_match], high[is_match]
        # Prune a suffix if all its occurrences continue those of the previous suffix: it has no maximal match.
        is_subsumed = (
            (np.diff(suffixes) == 1)
            & (prev_counts[1:] == (high - low)[:-1])
            & is_match[:-1]
            & is_match[1:]
        )
        is_active[1:] &= ~is_subsumed
        suffixes = suffixes[is_active]
        low = low[is_active]
        high = high[is_active]


def _search_shard(shared: Broadcast, shard: pa.RecordBatch) -> dict:
    items: _Items = shared.value
    words = Texts.of(shard["text"]).lower().words(LETTERS_AND_DIGITS)
    tokens, doc_offsets = _encode_words(words, items.vocabulary, _DOC_SEPARATOR)
    suffix_array = build_suffix_array(tokens)

    match_lengths = np.zeros(len(tokens), np.int64)
    item_positions = np.zeros(len(tokens), np.int64)
    windows = [np.empty((0, 3), np.int64)]
    for depth, suffixes, low, high in _iter_match_ranges(tokens, suffix_array, items):
        is_window = items.needed[suffixes] == depth
        item_idx = np.searchsorted(items.bounds, suffixes[is_window], "right") - 1
        windows.append(np.column_stack([item_idx, low[is_window], high[is_window]]))
        unique_idx = np.unique(low, return_index=True)[1]
        counts = (high - low)[unique_idx]
        positions = suffix_array[arrays.ranges(low[unique_idx], counts)]
        match_lengths[positions], item_positions[positions] = depth, np.repeat(
            suffixes[unique_idx], counts
        )

    return {
        "doc_id": shard["doc_id"],
        "n_words": words.counts,
        "item_ids": _group_items_by_document(
            items, np.unique(np.concatenate(windows), axis=0), suffix_array, doc_offsets
        ),
        "matches": _find_maximal_matches(
            items, match_lengths, item_positions, doc_offsets
        ),
    }


def _group_items_by_document(
    items: _Items,
    windows: np.ndarray,
    suffix_array: np.ndarray,
    doc_offsets: np.ndarray,
) -> pa.Array:
    item_idx, low, high = windows.T
    counts, pairs = high - low, np.empty(0, np.int64)
    for batch in slice_by_size(counts, _OCCURRENCES_PER_BATCH):
        doc_idx = (
            np.searchsorted(
                doc_offsets,
                suffix_array[arrays.ranges(low[batch], counts[batch])],
                "right",
            )
            - 1
        )
        pairs = np.union1d(
            pairs, doc_idx << 32 | np.repeat(item_idx[batch], counts[batch])
        )
    return lists(
        np.searchsorted(pairs, np.arange(len(doc_offsets)) << 32),
        items.ids.take(pairs & 0xFFFFFFFF),
    )


def _find_maximal_matches(
    items: _Items,
    match_lengths: np.ndarray,
    item_positions: np.ndarray,
    doc_offsets: np.ndarray,
) -> pa.Array:
    """Return the matches that are not contained in another match, grouped by document."""
    starts = np.flatnonzero(match_lengths)
    starts = starts[
        arrays.run_start_mask(np.maximum.accumulate(starts + match_lengths[starts]))
    ]
    list_offsets = np.searchsorted(starts, doc_offsets)
    item_idx = np.searchsorted(items.bounds, item_positions[starts], "right") - 1
    fields = {
        "start": starts - doc_offsets[arrays.offsets_to_segment_ids(list_offsets)],
        "length": match_lengths[starts],
        "item_id": items.ids.take(item_idx),
        "item_start": item_positions[starts] - items.bounds[item_idx],
    }
    return lists(list_offsets, pa.record_batch(fields).to_struct_array())
