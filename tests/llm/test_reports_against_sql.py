"""Compare the exact reports with their reference SQL on the sample corpus and an edge-case corpus."""

from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from event_refinery.llm import reports
from event_refinery.llm.sql import load_query
from tests.comparison import assert_matches_sql
from tests.llm.corpora import edited, edge_case_texts, generate_text


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    # Consecutive documents in this chain are near-duplicates, but the first and last are not.
    edits = (range(start, 200, 50) for start in (10, 20, 30))
    chain = dict(
        enumerate(
            accumulate(edits, edited, initial=generate_text("chain", 200)), start=100
        )
    )
    texts = (
        edge_case_texts()
        | chain
        | {
            200: f"{generate_text(200, 30)}, {generate_text('item', 12).upper()}!",
            201: generate_text("item", 9),
        }
    )
    benchmark_items = {
        2: generate_text("item", 30),
        10: generate_text("item", 11),
        3: "123-456",
        4: None,
        5: "...",
        6: "ha " * 12,
    }
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    for name, id_col, rows in (
        ("documents", "doc_id", texts),
        ("benchmark", "item_id", benchmark_items),
    ):
        pq.write_table(
            pa.table({id_col: list(rows), "text": list(rows.values())}),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.fixture(params=["sample_data", "odd_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)


def test_repeated_bytes(spark, corpus):
    assert_matches_sql(
        reports.repeated_bytes(spark, corpus), corpus, load_query("repeated_bytes")
    )


def test_near_duplicate_groups(spark, corpus):
    assert_matches_sql(
        reports.near_duplicate_groups(spark, corpus),
        corpus,
        load_query("near_duplicate_groups"),
    )


def test_benchmark_contamination(spark, corpus):
    report_df = reports.benchmark_contamination(spark, corpus).drop("longest_match")
    assert_matches_sql(report_df, corpus, load_query("benchmark_contamination"))
