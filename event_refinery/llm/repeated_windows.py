"""Exact substring deduplication by a depth-limited suffix sort.

A *window* is a fixed number of consecutive bytes. Sorting suffixes only as deep as a window, by radix passes
from the most significant digit, leaves equal windows in one group, whose smallest ``doc_id`` keeps its bytes.

No task could sort all suffixes, and shuffling each would move the corpus fifty times over. So windows are
divided by their *anchor*, the half-window in them with the least hash. Equal windows have equal anchors, and
neighbouring windows mostly share theirs, so a *run* of them can travel as one short segment of text:

1. Hashes of anchors are compared across the corpus. A run whose anchor is unique has no repeated window.
2. The other runs travel, with their bytes, to the bucket of their anchor, where their suffixes are sorted.

Hashes only say where to look. Whether two windows are equal is always decided on their bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, octet_length, when

from event_refinery.llm import arrays
from event_refinery.llm.repeats import RepeatSearch, find_repeats, records
from event_refinery.llm.spans import (
    SPANS_SCHEMA,
    remove_document_spans,
    remaining_bytes,
    nest_extra_columns,
)
from event_refinery.llm.tasks import (
    Batches,
    to_binary_array,
    blocks,
    select_ids_and_texts,
    lists,
    ensure_min_partitions,
    count_text_bytes,
)
from event_refinery.llm.texts import Texts

WINDOW_BYTES = 50

# How much text a bucket stands for. If all of it is repeated, its segments take seven times as much.
_TEXT_PER_BUCKET = 14 * 2**20
# Anchors take several 64-bit arrays with an entry per byte.
_BLOCK_BYTES = 2**18
_WINDOWS_PER_SEGMENT = 32

_ANCHOR_DTYPE = np.dtype([("key", "<u8"), ("doc_id", "<i8"), ("run", "<u4")])
_RUN_DTYPE = np.dtype([("doc_id", "<i8"), ("run", "<u4")])
_SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<u4"), ("length", "<u4")])


def find_repeated_spans(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """``doc_id`` and ``spans``: the maximal byte ranges covered by windows that a smaller ``doc_id`` also has.

    Documents without any have no row. Windows never cross documents, so a text shorter than ``window``, null
    included, has none. A repeat within one document, or in a repeated row, does not count.
    """
    texts = select_ids_and_texts(docs)
    return _find_spans(texts, texts, window)


def _find_spans(texts: DataFrame, rows: DataFrame, window: int) -> DataFrame:
    """The :func:`repeated_spans` of ``texts``. Segments are cut from ``rows``: the same texts, maybe with more columns.

    A join of ``rows`` with the result needs no second shuffle of them.
    """
    if window < 1:
        raise ValueError("A window has at least one byte")
    buckets = count_text_bytes(texts) // _TEXT_PER_BUCKET
    shared_anchors = RepeatSearch(
        _ANCHOR_DTYPE,
        _RUN_DTYPE,
        partial(_extract_anchors, window),
        _reduce_anchors,
        _build_run_bitmaps,
        "doc_id long, shared_runs binary",
        key_bits=28,
    )
    equal_windows = RepeatSearch(
        _segment_dtype(window),
        _SPAN_DTYPE,
        partial(_extract_segments, window),
        partial(_reduce_segments, window),
        _merge_document_spans,
        f"doc_id long, spans {SPANS_SCHEMA}",
        key_bits=6,
    )
    suspects = find_repeats(ensure_min_partitions(texts), shared_anchors, buckets)
    # Two joins share a shuffle only if they need the same columns. A branch that is never taken keeps the other
    # columns from being pruned here, without sending them to Python.
    never = col("shared_runs").isNull()
    others = [
        when(never, col(name).cast("string")).alias(name)
        for name in rows.drop("doc_id", "text").columns
    ]
    joined = rows.join(suspects.hint("merge"), "doc_id")
    suspect_texts = joined.select(
        "doc_id", col("text").cast("string"), "shared_runs", *others
    )
    return find_repeats(suspect_texts, equal_windows, buckets)


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """For each row: ``doc_id``, ``n_bytes``, its :func:`repeated_spans` (maybe none), and the ``kept`` bytes.

    Spans may end within a character, so ``kept`` is binary.
    """
    joined = select_ids_and_texts(docs).join(
        find_repeated_spans(docs, window).hint("merge"), "doc_id", "left"
    )
    return joined.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        coalesce("spans", array().cast(SPANS_SCHEMA)).alias("spans"),
        remaining_bytes(col("text"), col("spans")).alias("kept"),
    )


def remove_repeated_windows(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """``docs`` with their :func:`repeated_spans` cut out in whole characters, less those left with nothing."""
    spans = _find_spans(select_ids_and_texts(docs), nest_extra_columns(docs), window)
    return remove_document_spans(docs, spans.hint("merge"))


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes at ``starts`` by their first ``depth`` bytes, which they must all have.

    Returns the order, and for each place in it whether a group of equal windows begins there. Each pass sorts
    by one more digit of eight bytes, within the groups that still have several suffixes.
    """
    digits = arrays.sliding_uint64(data, ">")
    order = np.arange(len(starts))
    tied = np.arange(len(starts))
    heads = order == 0
    for offset in range(0, depth, 8):
        suffixes = order[tied]
        digit = digits[starts[suffixes] + offset] >> 8 * max(0, offset + 8 - depth)
        by_digit = np.argsort(digit)
        group = np.cumsum(heads[tied])
        within_groups = by_digit[
            np.sort(group[by_digit] << 32 | np.arange(len(tied))).astype(np.uint32)
        ]
        order[tied] = suffixes[within_groups]
        heads[tied] |= arrays.run_start_mask(digit[within_groups])
        tied = tied[arrays.duplicate_run_mask(heads[tied])]
    return order, heads


@dataclass(frozen=True)
class _AnchorRuns:
    """The stretches of consecutive windows with one anchor. ``number`` counts them within their text."""

    anchor: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    text: np.ndarray
    number: np.ndarray


def _compute_minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """For each position, the least hash among the half-windows of the window that starts there."""
    width = (window + 1) // 2
    choices = window - width + 1
    eights = arrays.sliding_uint64(
        np.append(data, np.zeros(window, np.uint8))
    ) << 8 * max(0, 8 - width)
    least = np.zeros(len(data) + choices - 1, np.uint64)
    for offset in [*range(0, width - 8, 8), max(0, width - 8)]:
        least += eights[offset : offset + len(least)]
        least ^= least >> 29
        least *= arrays.GOLDEN_RATIO_64
    covered = 1
    while covered < choices:
        step = min(covered, choices - covered)
        least = np.minimum(least[:-step], least[step:])
        covered = covered + step
    return least


def _find_anchor_runs(texts: Texts, window: int) -> _AnchorRuns:
    least = _compute_minimizers(texts.data, window)
    past_last_window = np.maximum(texts.bounds[1:] - window + 1, texts.bounds[:-1])
    heads = np.append(arrays.run_start_mask(least), True)
    heads[texts.bounds] = heads[past_last_window] = True
    edges = np.flatnonzero(heads)
    first_runs = np.searchsorted(edges, texts.bounds)
    text = arrays.offsets_to_segment_ids(first_runs)
    real = np.flatnonzero(edges[:-1] < past_last_window[text])
    start, text = edges[real], text[real]
    return _AnchorRuns(
        arrays.mix64(least[start]),
        start,
        edges[real + 1] - start,
        text,
        real - first_runs[text],
    )


def _extract_anchors(window: int, batches: Batches) -> Iterator[np.ndarray]:
    for block in blocks(batches, _BLOCK_BYTES):
        runs = _find_anchor_runs(Texts.of(block["text"]), window)
        yield records(
            _ANCHOR_DTYPE,
            key=runs.anchor,
            doc_id=block["doc_id"].to_numpy()[runs.text],
            run=runs.number,
        )


def _reduce_anchors(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every run whose anchor comes twice is reported, and one run of each anchor travels on."""
    order = np.argsort(anchors["key"].copy())
    heads = arrays.run_start_mask(anchors["key"][order])
    shared = anchors.take(np.sort(order[arrays.duplicate_run_mask(heads)]))
    return anchors.take(np.sort(order[heads])), records(
        _RUN_DTYPE, doc_id=shared["doc_id"], run=shared["run"]
    )


def _build_run_bitmaps(shared: np.ndarray) -> dict:
    """Each document's shared runs as a bitmap."""
    doc_ids, document = np.unique(shared["doc_id"], return_inverse=True)
    sizes = np.zeros(len(doc_ids), np.uint32)
    np.maximum.at(sizes, document, shared["run"] // 8 + 1)
    bounds = arrays.lengths_to_offsets(sizes)
    bits = np.zeros(8 * bounds[-1], bool)
    bits[8 * bounds[document] + shared["run"]] = True
    return {
        "doc_id": doc_ids,
        "shared_runs": to_binary_array(bounds, np.packbits(bits)),
    }


def _segment_dtype(window: int) -> np.dtype:
    text = ("text", "u1", (window + _WINDOWS_PER_SEGMENT - 1,))
    return np.dtype(
        [("key", "<u8"), ("doc_id", "<i8"), ("start", "<u4"), ("windows", "u1"), text]
    )


def _extract_segments(window: int, batches: Batches) -> Iterator[np.ndarray]:
    """The shared runs with their bytes; a long run, as in a periodic text, becomes several segments."""
    width = window + _WINDOWS_PER_SEGMENT - 1
    used_bytes = np.arange(width) < np.arange(window - 1, width + 1)[:, None]
    for block in blocks(batches, _BLOCK_BYTES):
        texts = Texts.of(block["text"])
        bitmaps = Texts.of(block["shared_runs"])
        runs = _find_anchor_runs(texts, window)
        bit = 8 * bitmaps.bounds[runs.text] + runs.number
        mapped = np.flatnonzero(bit < 8 * bitmaps.bounds[runs.text + 1])
        shared = mapped[np.unpackbits(bitmaps.data).view(bool)[bit[mapped]]]

        pieces = -(-runs.windows[shared] // _WINDOWS_PER_SEGMENT)
        run = np.repeat(shared, pieces)
        skipped = _WINDOWS_PER_SEGMENT * arrays.ranges(np.zeros_like(shared), pieces)
        start = runs.start[run] + skipped
        text = runs.text[run]
        windows = np.minimum(runs.windows[run] - skipped, _WINDOWS_PER_SEGMENT)
        following = sliding_window_view(
            np.append(texts.data, np.zeros(width, np.uint8)), width
        )
        yield records(
            _segment_dtype(window),
            key=runs.anchor[run],
            doc_id=block["doc_id"].to_numpy()[text],
            start=start - texts.bounds[text],
            windows=windows,
            text=following[start] * used_bytes[windows],
        )


def _flag_repeated_windows(window: int, segments: np.ndarray) -> np.ndarray:
    """For each segment and each of its windows, whether a segment of a smaller ``doc_id`` has that window."""
    document = np.unique(segments["doc_id"], return_inverse=True)[1].astype(np.int32)
    # Identical segments are sorted once, on behalf of their earliest document.
    contents = np.column_stack([segments["text"], segments["windows"]])
    width = contents.shape[1]
    coded = pa.Array.from_buffers(
        pa.binary(width), len(contents), [None, pa.py_buffer(contents)]
    ).dictionary_encode()
    kind = coded.indices.to_numpy()
    kinds = len(coded.dictionary)
    data = np.frombuffer(coded.dictionary.buffers()[1], np.uint8, kinds * width)
    earliest_of_kind = np.full(kinds, len(segments), np.int32)
    np.minimum.at(earliest_of_kind, kind, document)

    row, place = np.nonzero(
        np.arange(_WINDOWS_PER_SEGMENT) < data[width - 1 :: width, None]
    )
    order, heads = sort_suffixes(data, row * width + place, window)
    row = row[order]
    place = place[order]
    groups = arrays.run_offsets(heads)
    earliest = np.full((kinds, _WINDOWS_PER_SEGMENT), len(segments), np.int32)
    earliest[row, place] = np.repeat(
        np.minimum.reduceat(earliest_of_kind[row], groups[:-1]), np.diff(groups)
    )
    return earliest[kind] < document[:, None]


def _reduce_segments(
    window: int, segments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Repeated windows are reported, and a segment travels on while it has any other."""
    repeated = _flag_repeated_windows(window, segments)
    row, edge = np.nonzero(np.diff(repeated, axis=1, prepend=False, append=False))
    row = row[::2]
    first = edge[::2]
    past_last = edge[1::2]
    spans = records(
        _SPAN_DTYPE,
        doc_id=segments["doc_id"][row],
        start=segments["start"][row] + first,
        length=past_last - first + window - 1,
    )
    return segments.compress(repeated.sum(axis=1) < segments["windows"]), spans


def _merge_document_spans(spans: np.ndarray) -> dict:
    spans = spans.take(np.lexsort((spans["start"], spans["doc_id"])))
    starts = spans["start"].astype(np.int64)
    firsts, ends = arrays.merge_intervals(
        spans["doc_id"], starts, starts + spans["length"]
    )
    doc_ids = spans["doc_id"][firsts]
    bounds = arrays.run_offsets(arrays.run_start_mask(doc_ids))
    merged = pa.StructArray.from_arrays([starts[firsts], ends], ["start", "end"])
    return {"doc_id": doc_ids[bounds[:-1]], "spans": lists(bounds, merged)}
