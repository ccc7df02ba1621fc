import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lit, mean, when

from event_refinery.llm import reports
from event_refinery.llm.language import LanguageModel, build_codewords
from event_refinery.llm.ordinal import SparseRows, fit_ordinal
from event_refinery.llm.quality import _WEIGHT_HALF_LIFE_COSINE, QualityModel
from event_refinery.llm.toxicity import ToxicityModel
from event_refinery.llm.training import sample_labelled_docs
from tests.llm.corpora import (
    SYLLABLES,
    make_edge_case_docs_df,
    collect_by_doc_id,
    make_docs_df,
    edge_case_texts,
    generate_text,
    with_clashing_columns,
)


def held_out_accuracy(predictions_df, labels_df, is_correct_expr):
    return (
        predictions_df.filter("held_out")
        .join(labels_df, "doc_id")
        .agg(mean(expr(is_correct_expr).cast("int")))
        .first()[0]
    )


def make_labels_df(spark, label_col, labels):
    return with_clashing_columns(
        spark.createDataFrame(list(labels.items()), f"doc_id long, {label_col} int")
    )


@pytest.fixture(scope="module")
def sample_labels(spark, sample_data):
    return reports.read_table(spark, sample_data, "labels").withColumnRenamed(
        "toxic", "flag"
    )


@pytest.fixture(scope="module")
def odd_docs(spark):
    docs_df = make_edge_case_docs_df(spark, edge_case_texts())
    return docs_df.union(docs_df)


def test_quality_accuracy_on_held_out_documents(spark, sample_data, sample_labels):
    assert (
        held_out_accuracy(
            reports.quality_scores(spark, sample_data),
            sample_labels,
            "predicted = quality",
        )
        >= 0.97
    )


def test_toxicity_accuracy_on_held_out_documents(spark, sample_data, sample_labels):
    assert (
        held_out_accuracy(
            reports.toxicity_severity(spark, sample_data),
            sample_labels,
            "int(toxic) = flag",
        )
        >= 0.93
    )


def test_language_accuracy_on_held_out_documents(spark, sample_data):
    docs_df = reports.read_table(spark, sample_data, "documents")
    assert (
        held_out_accuracy(
            reports.languages(spark, sample_data), docs_df, "lang_pred = lang"
        )
        >= 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_data, workspace):
    id_hash = crc32(col("doc_id").cast("string"))
    docs_df, labels_df = (
        reports.read_table(spark, sample_data, name) for name in ("documents", "labels")
    )
    flipped_labels = {
        name: F.abs(col(name) - (id_hash % 3 == 1).cast("int"))
        for name in ("quality", "toxic")
    }
    workspace.store("labels.parquet", labels_df.withColumns(flipped_labels))
    workspace.store(
        "documents.parquet",
        docs_df.withColumn(
            "lang", when(id_hash % 4 == 2, "xx").otherwise(docs_df.lang)
        ),
    )
    for report, column in (
        (reports.quality_scores, "score"),
        (reports.toxicity_severity, "expected_severity"),
        (reports.languages, "score"),
    ):
        expected = pytest.approx(
            collect_by_doc_id(report(spark, sample_data), column), abs=1e-9
        )
        assert collect_by_doc_id(report(spark, workspace.root), column) == expected


def test_sampling_respects_size_limit_and_balances_classes(spark):
    docs_df = make_docs_df(spark, {n: f"text {n}" for n in range(2000)})
    labels_df = spark.range(5000).select(
        col("id").alias("doc_id"), (col("id") % 100 == 0).alias("label")
    )
    assert 70 <= sample_labelled_docs(docs_df, labels_df, 100).count() <= 100
    balanced_df = sample_labelled_docs(docs_df, labels_df, 100, balanced=True)
    assert dict(balanced_df.groupBy("label").count().collect()) == {True: 20, False: 80}


def test_knn_votes_match_brute_force():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(2, 1500, 8))
    train_vectors, query_vectors = points / np.linalg.norm(
        points, axis=2, keepdims=True
    )
    labels = rng.integers(0, 2, 1500)
    scores = QualityModel(None, None, train_vectors, labels, neighbours=7).vote(
        query_vectors
    )
    for vector, score in zip(query_vectors, scores):
        nearest_indices = np.argsort(train_vectors @ vector)[-7:]
        weights = 2 ** (
            train_vectors[nearest_indices] @ vector / _WEIGHT_HALF_LIFE_COSINE
        )
        assert score == pytest.approx(
            np.average(labels[nearest_indices], weights=weights)
        )


def test_knn_vote_includes_ties_with_kth_neighbour():
    model = QualityModel(
        None, None, np.eye(2)[[0, 0, 0, 0, 1]], np.array([1, 1, 1, 0, 0]), neighbours=2
    )
    assert model.vote(np.eye(2)[:1]).tolist() == [0.75]


def test_quality_model_handles_edge_case_texts(spark, odd_docs):
    labels_df = make_labels_df(
        spark,
        "quality",
        {n: (0, 1, None)[n % 3] for n in edge_case_texts()} | {None: 1},
    )
    model = QualityModel.fit(odd_docs, labels_df.union(labels_df))
    rows = model.score(odd_docs).collect()
    assert sorted(row.doc_id for row in rows) == sorted([*edge_case_texts()] * 2)
    assert all(0 <= row.score <= 1 for row in rows)
    filtered_df = model.keep_good(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        row.doc_id for row in rows if row.score >= 0.5
    )


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(1)
    features = rng.random((8000, 3)) * (rng.random((8000, 3)) < 0.5)
    grades = np.searchsorted(
        [-1, 0.5, 3], features @ [4, -2, 0] + rng.logistic(size=8000)
    )
    sparse_features = SparseRows(
        *features.nonzero(), features[features > 0], features.shape
    )
    weights, thresholds = fit_ordinal(sparse_features, grades, np.full(3, 10))
    assert [*weights, *thresholds] == pytest.approx([4, -2, 0, -1, 0.5, 3], abs=0.2)


def test_predicted_severity_matches_graded_labels(spark):
    def make_text(doc_id):
        # "zorgblat" is a synthetic insult; each occurrence gets a random suffix.
        insults = [
            f"Zorgblat{generate_text((doc_id, n), 1)}!"
            for n in range((0, 2, 6, 15)[doc_id % 4])
        ]
        return " ".join(
            [generate_text(doc_id, random.Random(doc_id).randint(80, 120)), *insults]
        )

    docs_df = make_docs_df(spark, {n: make_text(n) for n in range(600)})
    scores_df = ToxicityModel.fit(
        docs_df, make_labels_df(spark, "grade", {n: n % 4 for n in range(400)})
    ).score(docs_df)
    for row in scores_df.filter("doc_id >= 400").collect():
        assert (row.grade, row.toxic) == (row.doc_id % 4, row.doc_id % 4 > 0)
        assert row.expected_severity == pytest.approx(row.grade, abs=0.25)


def test_toxicity_model_handles_edge_case_texts(spark, odd_docs):
    labels_df = make_labels_df(
        spark, "grade", {n: (0, 0, 1, None)[n % 13 % 4] for n in edge_case_texts()}
    )
    rows = (
        ToxicityModel.fit(odd_docs, labels_df, flag_levels=2).score(odd_docs).collect()
    )
    assert sorted(row.doc_id for row in rows) == sorted([*edge_case_texts()] * 2)
    assert all(
        0 <= row.p_toxic <= 1 and 0 <= row.expected_severity <= 2 for row in rows
    )


@pytest.mark.parametrize("count", [2, 3, 4, 9, 40])
def test_codewords_differ_in_over_half_their_bits(count):
    codewords = build_codewords(count)
    assert len(codewords) == count
    assert (
        min((left != right).mean() for left, right in combinations(codewords, 2)) > 0.5
    )


def test_language_model_handles_bit_errors_mixed_languages_and_edge_cases(
    spark, odd_docs
):
    languages = [*SYLLABLES, None]
    rows = [
        (n, generate_text(n, 40, languages[n % 5] or "aa"), languages[n % 5])
        for n in range(300)
    ] + [(300, None, "zz")]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = LanguageModel.fit(with_clashing_columns(docs_df))
    assert model.languages.tolist() == [*SYLLABLES]
    for flip_mask in 1 - 2 * np.eye(model.codes.shape[1]):
        assert model.decode(model.codes * flip_mask).argmax(axis=1).tolist() == [
            0,
            1,
            2,
            3,
        ]

    texts = {
        1: generate_text("new", 15, "dd").title(),
        2: f"{generate_text(1, 50, 'bb')} {generate_text(1, 55, 'dd')}",
        3: "12 - 7 😀",
        4: None,
    }
    predictions = collect_by_doc_id(
        model.identify(make_docs_df(spark, texts)), "lang_pred", "ambiguous"
    )
    assert predictions.pop(2) in (("bb", True), ("dd", True))
    assert predictions == {1: ("dd", False), 3: ("und", True), 4: ("und", True)}
    rows = model.identify(odd_docs).collect()
    assert sorted(row.doc_id for row in rows) == sorted([*edge_case_texts()] * 2)
    assert all(0 <= row.score <= 1 for row in rows)


def test_models_handle_single_label_or_no_labels(spark):
    docs_df = make_docs_df(spark, {1: "some words"})
    for label, quality, severity, language in ((None, 0.5, 0, "und"), (1, 1, 1, "1")):
        labels_df = docs_df.withColumns(
            {
                "quality": lit(label),
                "grade": lit(label),
                "lang": lit(label).cast("string"),
            }
        )
        assert collect_by_doc_id(
            QualityModel.fit(docs_df, labels_df).score(docs_df), "score"
        ) == {1: quality}
        assert collect_by_doc_id(
            ToxicityModel.fit(docs_df, labels_df).score(docs_df), "expected_severity"
        ) == {1: severity}
        assert collect_by_doc_id(
            LanguageModel.fit(labels_df).identify(docs_df), "lang_pred"
        ) == {1: language}
