import numpy as np
import pytest
from pyspark.sql.functions import length, raise_error

import corpus_pipeline
from event_refinery.llm import reports
from event_refinery.llm.__main__ import REPORTS, main
from tests.llm.corpora import (
    make_edge_case_docs_df,
    collect_by_doc_id,
    edited,
    make_docs_df,
    edge_case_texts,
    generate_text,
)


def store_tables(workspace, docs_df, quality_labels, benchmark_text):
    spark = workspace.spark
    workspace.store(
        "labels.parquet",
        spark.createDataFrame(list(quality_labels.items()), "doc_id long, quality int"),
    )
    workspace.store(
        "benchmark.parquet",
        spark.createDataFrame([(1, benchmark_text)], "item_id long, text string"),
    )
    return workspace.store(
        "documents.parquet", docs_df.withColumn("n_chars", length("text").cast("long"))
    ).read()


def test_each_stage_applies_its_filter_and_preserves_clean_documents(
    spark, workspace, library_ids
):
    clean = {n: generate_text(n, 120) for n in range(40)}
    # Synthetic low-quality documents.
    low_quality = {n: "### ".join(generate_text(n, 60).split()) for n in range(40, 60)}
    injected = {
        60: edited(clean[1], [50]),
        61: f"{generate_text(61, 80)}\n{generate_text(2, 20)}\n{generate_text(-61, 80)}",
        62: f"{generate_text(62, 80)} {generate_text('item', 15)}",
    }
    texts = clean | low_quality | injected
    quality_labels = {n: int(n in clean) for n in range(0, 60, 2)}
    docs_df = original_df = store_tables(
        workspace, make_docs_df(spark, texts), quality_labels, generate_text("item", 30)
    )

    trimmed = {61: f"{generate_text(61, 80)}\n\n{generate_text(-61, 80)}"}
    deduplicated = clean | {61: texts[61], 62: texts[62]}
    expected_by_stage = [
        clean | injected,
        deduplicated,
        deduplicated | trimmed,
        clean | trimmed,
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = workspace.store(name, stage(spark, docs_df, workspace.root)).read()
        assert docs_df.dtypes == original_df.dtypes
        assert collect_by_doc_id(docs_df, "text", "n_chars") == {
            n: (text, len(text)) for n, text in expected.items()
        }
    packed = collect_by_doc_id(corpus_pipeline.run(spark, workspace.root), "token_ids")
    assert packed == {
        n: np.array([*library_ids(text), 0], "<u4").tobytes()
        for n, text in expected_by_stage[-1].items()
    }


def test_all_stages_handle_edge_case_texts_and_duplicate_rows(spark, workspace):
    texts = edge_case_texts()
    docs_df = make_edge_case_docs_df(spark, edge_case_texts())
    store_tables(workspace, docs_df.union(docs_df), dict.fromkeys(texts, 1), "123 456")
    packed = corpus_pipeline.run(spark, workspace.root).filter("piece = 0").collect()
    first_id_by_text = {
        text: n for n, text in sorted(texts.items(), reverse=True) if text != "123 456"
    }
    expected = {
        *first_id_by_text.values(),
        *(n for n, text in texts.items() if not (text or "").strip()),
    }
    assert sorted(row.doc_id for row in packed) == sorted([*expected] * 2)


@pytest.mark.parametrize("resumable", [False, True])
def test_cli_writes_complete_sequences(spark, workspace, library_ids, resumable):
    store_tables(
        workspace, make_docs_df(spark, {1: "one two three", 2: "four"}), {}, "nothing"
    )
    stage_args = ["--stages", workspace.path("stages")] if resumable else []
    corpus_pipeline.main(
        [
            "--dataset",
            workspace.root,
            "--output",
            workspace.path("sequences"),
            *stage_args,
        ],
        spark,
    )
    (sequence,) = spark.read.parquet(workspace.path("sequences")).collect()
    token_ids = [*library_ids("one two three"), 0, *library_ids("four"), 0]
    assert sequence[1:] == (np.array(token_ids, "<u4").tobytes(), [1, 2], [0, 4])


def test_interrupted_run_resumes_from_failed_stage(spark, workspace, monkeypatch):
    store_tables(
        workspace, make_docs_df(spark, {1: "a", 2: "b", 3: "c"}), {}, "nothing"
    )
    calls = []
    failures = [raise_error("injected failure").cast("boolean")]

    def first_stage(spark, docs_df, dataset_dir):
        calls.append("first")
        return docs_df.filter("doc_id > 1")

    def second_stage(spark, docs_df, dataset_dir):
        calls.append("second")
        return docs_df.filter(failures.pop() if failures else "doc_id < 3")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match="injected failure"):
        corpus_pipeline.resume(spark, workspace.root, workspace.path("stages"))
    for _ in range(2):
        assert collect_by_doc_id(
            corpus_pipeline.resume(spark, workspace.root, workspace.path("stages")),
            "text",
        ) == {2: "b"}
    assert calls == ["first", "second", "second"]


def test_cli_caches_token_counts_between_runs(spark, workspace, library_ids):
    texts = {1: "one two three", 2: None}
    store_tables(workspace, make_docs_df(spark, texts), {}, "nothing")
    cache_path = workspace.path("cache")
    for output_path in map(workspace.path, ("first", "second")):
        main(
            [
                "token_counts",
                "--dataset",
                workspace.root,
                "--cache",
                cache_path,
                "--output",
                output_path,
            ],
            spark,
        )
        assert collect_by_doc_id(spark.read.parquet(output_path), "n_tokens") == {
            n: len(library_ids(text)) for n, text in texts.items()
        }
        assert spark.read.parquet(cache_path).count() == 2


def test_cli_runs_report(spark, sample_data, sample_texts, workspace):
    main(
        [
            "benchmark_contamination",
            "--dataset",
            sample_data,
            "--output",
            workspace.path("report"),
        ],
        spark,
    )
    assert spark.read.parquet(workspace.path("report")).count() == len(sample_texts)


@pytest.mark.parametrize(
    "job", [*REPORTS.values(), corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_tables_produce_no_rows(spark, sample_data, workspace, job):
    for name in ("documents", "labels", "benchmark", "embeddings"):
        workspace.store(
            f"{name}.parquet", reports.read_table(spark, sample_data, name).limit(0)
        )
    assert job(spark, workspace.root).collect() == []
