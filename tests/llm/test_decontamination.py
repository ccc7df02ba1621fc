import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from event_refinery.llm import reports
from event_refinery.llm.decontamination import (
    find_contamination,
    build_suffix_array,
    remove_contaminated,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_docs_df,
    collect_by_doc_id,
    make_docs_df,
    edge_case_texts,
    generate_text,
    with_clashing_columns,
)


def make_benchmark_df(spark, items):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_is_sorted_up_to_first_separator(values):
    tokens = [*values, 0]
    expected = sorted(
        range(len(tokens)),
        key=lambda start: (tokens[start : tokens.index(0, start) + 1], start),
    )
    assert build_suffix_array(np.array(tokens)).tolist() == expected


def test_report_matches_brute_force(spark, sample_data, sample_texts):
    items = reports.read_table(spark, sample_data, "benchmark").collect()
    expected = {
        doc_id: (
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, item_ids) in brute_force.contamination(
            sample_texts, items, 10
        ).items()
    }
    report_df = reports.benchmark_contamination(spark, sample_data)
    assert (
        collect_by_doc_id(
            report_df, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
        )
        == expected
    )
    assert any(row[-1] for row in expected.values())


def test_handles_edge_case_texts_and_benchmark_items(spark):
    items = [
        (1, None),
        (2, "..."),
        (10, "ha " * 40),
        (9, "ha"),
        (9, "ha"),
        (None, "ab, CD"),
        (3, generate_text("long", 3000)),
    ]
    result_df = find_contamination(
        make_edge_case_docs_df(spark, edge_case_texts()),
        make_benchmark_df(spark, items),
    )
    assert collect_by_doc_id(
        result_df, "n_words", "n_hit", "item_ids"
    ) == brute_force.contamination(edge_case_texts(), items, 10)


@pytest.mark.parametrize("part_bytes", [150, 10**6])
def test_finds_overlapping_matches_with_one_or_many_benchmark_shards(spark, part_bytes):
    rng = random.Random(3)
    texts = {n: " ".join(rng.choices("abc", k=rng.randrange(80))) for n in range(200)}
    items = [(n, " ".join(rng.choices("abc", k=rng.randint(3, 20)))) for n in range(16)]
    result_df = find_contamination(
        make_docs_df(spark, texts), make_benchmark_df(spark, items), 6, part_bytes
    )
    assert collect_by_doc_id(
        result_df, "n_words", "n_hit", "item_ids"
    ) == brute_force.contamination(texts, items, 6)
    for doc_id, (matches, longest_match) in collect_by_doc_id(
        result_df, "matches", "longest_match"
    ).items():
        letters = texts[doc_id][::2]
        for start, length, item_id, item_start in matches:
            assert (
                letters[start : start + length]
                == items[int(item_id)][1][::2][item_start : item_start + length]
            )
        longer_ngrams = {
            letters[start : start + max(6, longest_match + 1)]
            for start in range(len(letters) - max(5, longest_match))
        }
        assert not any(
            ngram in text[::2] for ngram in longer_ngrams for _, text in items
        )


def test_reports_longest_match_and_its_position(spark):
    words = generate_text("item", 40).split()
    texts = {
        1: f"one two {', '.join(words[5:30]).upper()} three",
        2: " ".join(words[:9]),
        3: " ".join(words[9:18]),
    }
    actual = collect_by_doc_id(
        find_contamination(
            make_docs_df(spark, texts, 1),
            make_benchmark_df(spark, [(7, " ".join(words))]),
        ),
        "matches",
    )
    assert actual == {1: [(2, 25, "7", 5)], 2: [], 3: []}


def test_remove_contaminated_handles_duplicate_rows_and_empty_benchmark(spark):
    docs_df = make_edge_case_docs_df(
        spark, {1: generate_text(1, 30), 2: generate_text(2, 30), 3: None}
    )
    for items, expected in (
        ([(1, generate_text(1, 12))], [2, 2, 3, 3]),
        ([], [1, 1, 2, 2, 3, 3]),
    ):
        clean_df = remove_contaminated(
            docs_df.union(docs_df), make_benchmark_df(spark, items)
        )
        assert clean_df.columns == docs_df.columns
        assert sorted(row.doc_id for row in clean_df.collect()) == expected
