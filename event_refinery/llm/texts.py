"""Vectorized word splitting, hashing and shingling for a batch of texts stored in one UTF-8 buffer."""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from event_refinery.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    sliding_uint64,
    mix64,
    ranges,
    run_start_mask,
)

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()

# Lookup tables that map word bytes to 1 and separator bytes to 0.
NOT_SPACE = bytes(byte not in string.whitespace.encode() for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte in _ALPHANUMERIC or byte >= 0x80 for byte in range(256))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """A batch of texts in a contiguous buffer, where text ``i`` is ``raw[bounds[i]:bounds[i + 1]]``."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            data[bounds[0] : bounds[-1]].to_pybytes() if data else b"",
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    def lower(self) -> "Texts":
        """Lowercase ASCII letters only, preserving byte offsets."""
        return Texts(self.raw.lower(), self.bounds)

    def translate(self, table: bytes) -> "Texts":
        """Replace each byte with its entry in ``table``."""
        return Texts(self.raw.translate(table), self.bounds)

    def words(self, word_byte_table: bytes) -> "Words":
        """Split each text into maximal runs of the bytes flagged in ``word_byte_table``."""
        in_word = np.frombuffer(self.raw.translate(word_byte_table), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """Word spans: word ``j`` is ``texts.raw[starts[j]:ends[j]]``, and text ``i`` starts at word ``bounds[i]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def values(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.zeros(2 * len(self.starts) + 1, np.int64)
        offsets[1::2], offsets[2::2] = self.starts, self.ends
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.texts.raw)]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return gaps_and_words.take(np.arange(1, len(offsets), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        chunks = sliding_uint64(self.texts.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        offsets = 8 * ranges(np.ones_like(long_words), extra_chunks)
        tails = (
            chunks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(hashes, word_idx, mix64(tails ^ mix64(offsets)))
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every shingle of ``width`` consecutive words, in order, with per-text offsets.

        A text with at least one but fewer than ``width`` words yields a single shingle of all its words.
        """
        counts = self.counts
        # Zero-pad each text so that shingles do not cross text boundaries.
        padded_offsets = lengths_to_offsets(counts + width)
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[ranges(padded_offsets[:-1], counts)] = self.hashes()
        rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for offset in range(width):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += padded[offset : offset + len(rolling_hashes)]
        shingle_counts = np.maximum(counts - width + 1, counts > 0)
        return mix64(
            rolling_hashes[ranges(padded_offsets[:-1], shingle_counts)]
        ), lengths_to_offsets(shingle_counts)


def count_distinct(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct ``values`` in ascending order, their counts, and per-text offsets."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_run_start = run_start_mask(values)
    is_run_start[bounds[bounds < len(values)]] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        values[run_starts],
        np.diff(run_starts, append=len(values)),
        np.searchsorted(run_starts, bounds),
    )
