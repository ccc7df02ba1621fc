"""Brute-force Python reference implementations of the exact operators."""

import re
from collections import defaultdict
from itertools import combinations


def encode_text(text: str | None) -> bytes:
    return (text or "").encode()


def repeated_spans(texts: dict, window_size: int) -> dict[int, tuple[list, bytes]]:
    """Return each document's byte spans duplicated from earlier documents, and its remaining bytes."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        text_bytes = encode_text(texts[doc_id])
        windows = [
            text_bytes[start : start + window_size]
            for start in range(len(text_bytes) - window_size + 1)
        ]
        duplicate_mask = bytearray(len(text_bytes))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
        seen.update(windows)
        remaining_bytes = bytes(
            byte
            for byte, is_duplicate in zip(text_bytes, duplicate_mask)
            if not is_duplicate
        )
        result[doc_id] = [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], remaining_bytes
    return result


def contamination(texts: dict, items: list[tuple], ngram_size: int) -> dict[int, tuple]:
    """Return each document's word count, contaminated word count and sorted matching benchmark item IDs."""

    def tokenize(text):
        return tuple(
            re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", encode_text(text).lower())
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[words[start : start + ngram_size]].add(
                "" if item_id is None else str(item_id)
            )
    ngram_lengths = set(map(len, item_ids_by_ngram))
    result = {}
    for doc_id, text in texts.items():
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[words[start : start + length]]
        result[doc_id] = len(words), len(matched_positions), sorted(matched_item_ids)
    return result


def shingles(text_bytes: bytes, shingle_size: int = 5) -> set:
    words = tuple(text_bytes.lower().split())
    return {
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def near_duplicate_groups(texts: dict) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and the smallest ID in its connected component."""
    shingle_sets = {
        doc_id: shingles(encode_text(text)) for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        if components[left] is not components[right] and (
            overlap := len(shingle_sets[left] & shingle_sets[right])
        ):
            if 100 * overlap >= 75 * (
                len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
            ):
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    }


def exactly_repeated_words(texts: dict, window_size: int) -> dict[int, set[int]]:
    """Return each document's word positions covered by a word window that occurs in an earlier document."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words = tuple(encode_text(texts[doc_id]).lower().split())
        window_hashes = [
            hash(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        duplicate_starts = [
            start
            for start, window_hash in enumerate(window_hashes)
            if window_hash in seen
        ]
        result[doc_id] = {
            position
            for start in duplicate_starts
            for position in range(start, start + window_size)
        }
        seen.update(window_hashes)
    return result


def nearly_repeated_words(texts: dict, window_size: int) -> dict[int, set[int]]:
    """Return each document's word positions covered by a near-duplicate of a window in an earlier document.

    The earlier window must have Jaccard similarity >= 0.75 with the current one and contain its first and last shingles.
    """
    windows_by_shingle, result = defaultdict(set), {}
    for doc_id in sorted(texts):
        words = tuple(encode_text(texts[doc_id]).lower().split())
        hashes = [hash(words[start : start + 5]) for start in range(len(words) - 4)]
        windows = [
            frozenset(hashes[start : start + window_size - 4])
            for start in range(len(words) - window_size + 1)
        ]
        result[doc_id] = set()
        for start, window in enumerate(windows):
            candidates = (
                windows_by_shingle[hashes[start]]
                & windows_by_shingle[hashes[start + window_size - 5]]
            )
            if any(
                len(window & candidate) / len(window | candidate) >= 0.75
                for candidate in candidates
            ):
                result[doc_id].update(range(start, start + window_size))
        for window in set(windows):
            for shingle in window:
                windows_by_shingle[shingle].add(window)
    return result


def best_fit_bins(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted bin loads from best-fit decreasing bin packing."""
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=None
        )
        if best_load is None:
            bin_loads.append(length)
        else:
            bin_loads[bin_loads.index(best_load)] += length
    return sorted(bin_loads)
