from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from event_refinery.llm.tasks import slice_by_size
from event_refinery.llm.texts import NOT_SPACE, Texts

PIECES = ["a", "A", "é", "\x00", "abcdefgh", "ijklmnop", " ", "\n", "\x1c"]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(PIECES), max_size=25).map("".join), max_size=8
)


def split_by_text(values, offsets):
    return [values[start:end] for start, end in pairwise(offsets)]


@given(TEXTS)
def test_words_match_whitespace_split_and_respect_text_boundaries(texts):
    words = (
        Texts.of(pa.array(["skipped", *texts], pa.string())[1:])
        .lower()
        .words(NOT_SPACE)
    )
    expected = [(text or "").encode().lower().split() for text in texts]
    assert split_by_text(words.values().to_pylist(), words.bounds) == expected


@given(TEXTS, st.integers(1, 3))
def test_hashes_are_equal_iff_shingles_are_equal(texts, width):
    hashes, offsets = (
        Texts.of(pa.array(texts, pa.string())).words(NOT_SPACE).shingles(width)
    )
    words_by_text = [tuple((text or "").encode().split()) for text in texts]
    shingles = [
        [words[n : n + width] for n in range(max(len(words) - width + 1, bool(words)))]
        for words in words_by_text
    ]
    assert np.diff(offsets).tolist() == list(map(len, shingles))
    all_shingles = [shingle for text_shingles in shingles for shingle in text_shingles]
    assert (
        len(set(all_shingles))
        == len(set(hashes))
        == len(set(zip(all_shingles, hashes)))
    )


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_rows_and_only_single_row_slices_exceed_limit(sizes):
    chunks = [
        sizes[row_slice] for row_slice in slice_by_size(np.array(sizes, np.int64), 20)
    ]
    assert [size for chunk in chunks for size in chunk] == sizes
    assert all(sum(chunk) <= 20 or len(chunk) == 1 for chunk in chunks)
