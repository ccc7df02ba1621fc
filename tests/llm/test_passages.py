import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from event_refinery.llm import reports
from event_refinery.llm.passages import (
    PassageRule,
    compact_windows,
    remove_repeated_passages,
    find_similar_passages,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_docs_df,
    collect_by_doc_id,
    edited,
    make_docs_df,
    edge_case_texts,
    generate_text,
)


def assert_sound_and_complete(texts, docs_df):
    """Assert that reported similarities are correct and at most 0.1% of the words in exact duplicates are missed."""
    exact_duplicates = brute_force.exactly_repeated_words(texts, 50)
    n_missed = 0
    result = collect_by_doc_id(
        remove_repeated_passages(docs_df),
        "n_words",
        "n_repeated_words",
        "passages",
        "kept_text",
    )
    assert result.keys() == texts.keys()
    for doc_id, (n_words, n_repeated, passages, kept_text) in result.items():
        text_bytes = brute_force.encode_text(texts[doc_id])
        for passage in passages:
            shingles = brute_force.shingles(text_bytes[passage.start : passage.end])
            source_shingles = brute_force.shingles(
                texts[passage.source_id].encode()[
                    passage.source_start : passage.source_end
                ]
            )
            assert (
                passage.similarity
                == len(shingles & source_shingles) / len(shingles | source_shingles)
                >= 0.75
            )
            assert (
                passage.source_id < doc_id
                and len(text_bytes[passage.start : passage.end].split()) >= 50
            )
        words = list(re.finditer(rb"\S+", text_bytes))
        covered = {
            n
            for n, word in enumerate(words)
            if any(p.start <= word.start() < p.end for p in passages)
        }
        assert (n_words, n_repeated) == (len(words), len(covered))
        assert kept_text.encode().split() == [
            word[0] for n, word in enumerate(words) if n not in covered
        ]
        assert covered or not exact_duplicates[doc_id]
        n_missed += len(exact_duplicates[doc_id] - covered)
    assert n_missed <= 0.001 * sum(map(len, exact_duplicates.values()))


def assert_finds_near_duplicates(texts, docs_df):
    """Assert that similarities are correct and no near-duplicate word is missed. Return repeated word counts by doc ID."""
    near_duplicates = brute_force.nearly_repeated_words(texts, 50)
    result = collect_by_doc_id(
        remove_repeated_passages(docs_df), "n_repeated_words", "passages"
    )
    for doc_id, (_, passages) in result.items():
        text_bytes = brute_force.encode_text(texts[doc_id])
        for passage in passages:
            shingles = brute_force.shingles(text_bytes[passage.start : passage.end])
            source_shingles = brute_force.shingles(
                texts[passage.source_id].encode()[
                    passage.source_start : passage.source_end
                ]
            )
            assert (
                passage.similarity
                == len(shingles & source_shingles) / len(shingles | source_shingles)
                >= 0.75
            )
            assert (
                passage.source_id < doc_id
                and len(text_bytes[passage.start : passage.end].split()) >= 50
            )
        words = enumerate(re.finditer(rb"\S+", text_bytes))
        covered = {
            n
            for n, word in words
            if any(p.start <= word.start() < p.end for p in passages)
        }
        assert len(near_duplicates[doc_id] & covered) == len(near_duplicates[doc_id])
    return {doc_id: count for doc_id, (count, _) in result.items()}


@given(st.permutations(range(40)), st.integers(0, 40), st.integers(1, 9))
def test_each_long_subsequence_maps_only_to_window_of_its_minimum(values, split, width):
    windows = list(
        zip(
            *compact_windows(
                np.array(values, np.uint64) << 32, np.array([0, split, 40]), width
            )
        )
    )
    for low, high in ((0, split), (split, 40)):
        for start in range(low, high):
            for end in range(start + width, high + 1):
                min_indices = [
                    min_idx
                    for left, min_idx, right in windows
                    if left <= start <= min_idx < end <= right
                ]
                assert min_indices == [values.index(min(values[start:end]))]


def test_sample_corpus(spark, sample_data, sample_texts):
    assert_sound_and_complete(
        sample_texts, reports.read_table(spark, sample_data, "documents")
    )


def test_edge_case_texts(spark):
    assert_sound_and_complete(
        edge_case_texts(), make_edge_case_docs_df(spark, edge_case_texts())
    )


def test_finds_edited_passages_and_ignores_short_or_dissimilar_ones(spark):
    passage = generate_text("passage", 150)
    inserts = [
        passage,
        edited(passage, [40, 90, 130]),
        " ".join(passage.split()[:50]).upper(),
        " ".join(passage.split()[:49]),
        edited(passage, range(5, 150, 12)),
        f"{generate_text('twice', 60)} {generate_text('twice', 60)}",
    ]
    texts = {
        n: f"{generate_text(n, 100 + n)}\n{insert}\n{generate_text(-n - 1, 80)}"
        for n, insert in enumerate(inserts)
    }
    counts = collect_by_doc_id(
        remove_repeated_passages(make_docs_df(spark, texts)), "n_repeated_words"
    )
    assert counts == {0: 0, 1: 150, 2: 50, 3: 0, 4: 0, 5: 0}


def test_finds_similar_passages_when_document_similarity_is_below_threshold(spark):
    # Synthetic text and edits.
    texts = {
        1: generate_text("whole", 300),
        2: edited(generate_text("whole", 300), range(30, 300, 30)),
    }
    assert assert_finds_near_duplicates(texts, make_docs_df(spark, texts)) == {
        1: 0,
        2: 300,
    }


def test_finds_adjacent_edited_passages_from_distant_source_offsets(spark):
    # Synthetic text and edits.
    words = generate_text("distant", 1000).split()
    passages = [
        edited(" ".join(words[start : start + 150]), range(20, 150, 45))
        for start in (700, 100)
    ]
    texts = {1: " ".join(words), 2: " ".join(passages)}
    assert assert_finds_near_duplicates(texts, make_docs_df(spark, texts)) == {
        1: 0,
        2: 300,
    }


@given(*[st.lists(st.integers(0, 14), min_size=8, max_size=60)] * 2)
def test_covers_each_similar_subsequence_with_duplicate_shingles(target, source):
    covered = set()
    for target_slice, source_slice, similarity in find_similar_passages(
        np.array(target, np.uint64), np.array(source, np.uint64), 8, 0.75
    ):
        target_set = set(target[target_slice])
        source_set = set(source[source_slice])
        assert (
            similarity
            == len(target_set & source_set) / len(target_set | source_set)
            >= 0.75
        )
        covered.update(range(target_slice.start, target_slice.stop))
    for start, source_start in product(range(len(target) - 7), range(len(source) - 7)):
        target_set = set(target[start : start + 8])
        source_set = set(source[source_start : source_start + 8])
        if {target[start], target[start + 7]} <= set(source) and len(
            target_set & source_set
        ) / len(target_set | source_set) >= 0.75:
            assert covered >= set(range(start, start + 8))


def test_finds_repetitive_passage_when_its_words_recur_in_source(spark):
    passage = "ha " * 45 + "ho " * 40
    texts = {
        1: f"{'ho ' * 8}{passage}{'hi ' * 20}",
        2: f"ha ha ha {passage}{'hu ' * 20}",
    }
    assert collect_by_doc_id(
        remove_repeated_passages(make_docs_df(spark, texts)), "n_repeated_words"
    ) == {1: 0, 2: 88}


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    texts = {
        n: f"{generate_text(n, 40)} x{n} {generate_text('hot' if n % 3 == 0 else -n, 60)} y{n}"
        for n in range(900)
    }
    counts = collect_by_doc_id(
        remove_repeated_passages(make_docs_df(spark, texts)), "n_repeated_words"
    )
    assert counts == {n: 60 if n and n % 3 == 0 else 0 for n in texts}


@pytest.mark.parametrize(("count", "edits"), [(12, []), (600, []), (600, [30])])
def test_finds_duplicate_composed_of_frequent_lines_across_partitions(
    spark, count, edits
):
    # Synthetic lines. Every shingle of the passage also occurs in texts whose overlap is too short to match.
    words = generate_text("lines", 60).split()
    lines = [" ".join(words[:34]), " ".join(words[26:])]
    texts = {
        n: f"{generate_text(n, 20)} x{n} {lines[n % 2]} y{n} {generate_text(-n - 1, 20)}"
        for n in range(count)
    }
    source_id = count // 2 + count // 20
    duplicate_id = count - 1
    texts[source_id] = (
        f"{generate_text('before', 30)} {' '.join(words)} {generate_text('after', 30)}"
    )
    texts[duplicate_id] = (
        f"{generate_text('ahead', 30)} {edited(' '.join(words), edits)} {generate_text('behind', 30)}"
    )
    counts = assert_finds_near_duplicates(
        texts, make_docs_df(spark, texts, partitions=8)
    )
    assert counts == {n: 60 if n == duplicate_id else 0 for n in texts}


def test_finds_all_near_duplicates_among_many_edited_copies(spark):
    # Synthetic edits recur across copies, so often only one earlier copy meets the similarity threshold.
    edit_positions = np.random.default_rng(0).integers(0, 120, (300, 4)).tolist()
    texts = {
        n: edited(generate_text("crowd", 120), edits)
        for n, edits in enumerate(edit_positions)
    }
    assert_finds_near_duplicates(texts, make_docs_df(spark, texts, partitions=8))


def test_finds_source_across_splits_of_large_candidate_group(spark):
    # Each synthetic line occurs in thousands of texts whose overlap with the passage is too short to match.
    words = generate_text("parts", 50).split()
    lines = [" ".join(words[:40]), " ".join(words[10:])]
    texts = {
        n: f"{generate_text(n, 5)} x{n} {lines[n % 2]} y{n} {generate_text(-n - 1, 5)}"
        for n in range(5000)
    }
    texts |= {1700: " ".join(words), 4900: edited(" ".join(words), [25])}
    counts = collect_by_doc_id(
        remove_repeated_passages(make_docs_df(spark, texts, partitions=8)),
        "n_repeated_words",
    )
    assert {n: count for n, count in counts.items() if count} == {4900: 50}


def test_rows_with_same_doc_id_do_not_match_each_other(spark):
    rows = [
        (1, generate_text(1, 80)),
        (1, generate_text(1, 80)),
        (1, None),
        (2, generate_text(1, 80)),
        (2, "short"),
    ]
    result = remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")
    ).collect()
    assert sorted((row.doc_id, row.n_repeated_words) for row in result) == [
        (1, 0)
    ] * 3 + [(2, 0), (2, 80)]


def test_rejects_invalid_passage_rule():
    with pytest.raises(ValueError):
        PassageRule(hashes=4)
