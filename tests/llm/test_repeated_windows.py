import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import create_map, lit

from event_refinery.llm import repeats, reports
from event_refinery.llm.repeated_windows import (
    remove_repeated_bytes,
    sort_suffixes,
    remove_repeated_windows,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_docs_df,
    collect_by_doc_id,
    make_docs_df,
    edge_case_texts,
    generate_text,
)


def collect_repeated_spans(docs_df, window=50):
    rows = collect_by_doc_id(remove_repeated_bytes(docs_df, window), "spans", "kept")
    return {
        doc_id: ([tuple(span) for span in spans], bytes(kept_bytes))
        for doc_id, (spans, kept_bytes) in rows.items()
    }


@given(
    st.lists(st.sampled_from(b"\x00a\xff"), max_size=120).map(bytes), st.integers(1, 20)
)
def test_radix_sort_orders_suffixes_up_to_depth(data, depth):
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    order, group_starts = sort_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), depth
    )
    assert [windows[start] for start in order] == sorted(windows)
    assert [windows[start] for start in order[group_starts]] == sorted(set(windows))


def test_report_matches_brute_force(spark, sample_data, sample_texts):
    expected = {}
    for doc_id, (spans, kept_bytes) in brute_force.repeated_spans(
        sample_texts, 50
    ).items():
        n_removed = sum(end - start for start, end in spans)
        expected[doc_id] = (
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
    report_df = reports.repeated_bytes(spark, sample_data)
    assert (
        collect_by_doc_id(report_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_edge_case_texts(spark):
    assert collect_repeated_spans(
        make_edge_case_docs_df(spark, edge_case_texts())
    ) == brute_force.repeated_spans(edge_case_texts(), 50)


@pytest.mark.parametrize("window", [1, 7, 17])
def test_finds_random_duplicates_across_multiple_shuffle_hops(
    spark, monkeypatch, window
):
    monkeypatch.setattr(repeats, "HOP_BITS", 1)
    rng = random.Random(window)
    texts = {
        doc_id: "".join(rng.choices("ab", k=rng.randrange(300))) for doc_id in range(60)
    }
    assert collect_repeated_spans(
        make_docs_df(spark, texts), window
    ) == brute_force.repeated_spans(texts, window)


def test_ignores_matches_shorter_than_window_or_spanning_documents(spark):
    text = generate_text(1, 40)
    texts = {
        1: text[:60],
        2: text[60:120],
        3: f"<{text[:49]}>",
        4: f"<{text[:50]}>",
        5: text[30:90],
    }
    assert {
        doc_id: spans
        for doc_id, (spans, _) in collect_repeated_spans(
            make_docs_df(spark, texts)
        ).items()
        if spans
    } == {4: [(0, 51)]}


def test_removes_whole_characters_and_preserves_schema(spark):
    shared = generate_text(1, 12)
    docs_df = make_edge_case_docs_df(
        spark, {1: f"{shared}é", 2: f"first {shared}è last", 3: shared, 4: None, 5: ""}
    )
    deduped_df = remove_repeated_windows(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_by_doc_id(deduped_df, "text") == {
        1: f"{shared}é",
        2: "first  last",
        4: None,
        5: "",
    }


def test_rows_with_same_doc_id_do_not_match_each_other(spark):
    rows = [
        (1, generate_text(1, 30)),
        (1, generate_text(1, 30)),
        (2, generate_text(1, 30)),
        (2, "short"),
        (2, generate_text(2, 90)),
    ]
    result = remove_repeated_bytes(
        spark.createDataFrame(rows, "doc_id long, text string")
    ).collect()
    assert (
        sorted((row.doc_id, bool(row.spans)) for row in result)
        == [(1, False)] * 2 + [(2, True)] * 3
    )


def test_texts_are_shuffled_once(spark, workspace):
    docs_df = workspace.store(
        "docs",
        make_docs_df(
            spark, {n: generate_text(n % 50, 30) for n in range(200)}
        ).repartition(64),
    ).read()
    result_df = remove_repeated_bytes(docs_df)
    result_df.collect()
    assert "ReusedExchange" in result_df._jdf.queryExecution().executedPlan().toString()


def test_documents_are_shuffled_once_regardless_of_extra_columns(
    spark, workspace, capsys
):
    texts = {n: generate_text(n % 50, 30) for n in range(200)}
    docs_df = workspace.store(
        "docs", make_edge_case_docs_df(spark, texts).repartition(64)
    ).read()
    same_name_cols = lit(1).alias("twin"), lit(None).alias("twin")
    docs_df = docs_df.select(
        "*", create_map(lit("id"), "doc_id").alias("tags"), *same_name_cols
    )
    deduped_df = remove_repeated_windows(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    actual = sorted((row.doc_id, row.text, row.tags) for row in deduped_df.collect())
    assert actual == [(n, texts[n], {"id": n}) for n in range(50)]
    deduped_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out
