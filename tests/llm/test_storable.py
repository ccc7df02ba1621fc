import pytest

from event_refinery.llm.language import LanguageModel
from event_refinery.llm.neighbours import BitIndex
from event_refinery.llm.quality import QualityModel
from event_refinery.llm.reports import read_table
from event_refinery.llm.toxicity import ToxicityModel
from tests.llm.corpora import make_docs_df, edge_case_texts


@pytest.mark.parametrize("examples", [0, 200])
@pytest.mark.parametrize("kind", [QualityModel, ToxicityModel, LanguageModel])
def test_classifier_round_trip_preserves_predictions(
    spark, sample_data, workspace, kind, examples
):
    docs_df = read_table(spark, sample_data, "documents")
    path = workspace.path("model")
    labels_df = read_table(spark, sample_data, "labels").withColumnRenamed(
        "toxic", "grade"
    )
    training_dfs, predict = (
        ([docs_df], kind.identify)
        if kind is LanguageModel
        else ([docs_df, labels_df], kind.score)
    )
    model = kind.fit(*training_dfs, max_examples=examples)
    model.save(spark, path)
    test_df = workspace.stage(
        make_docs_df(spark, edge_case_texts()).union(
            docs_df.select("doc_id", "text").limit(50)
        )
    )
    assert sorted(predict(kind.load(spark, path), test_df).collect()) == sorted(
        predict(model, test_df).collect()
    )


def test_index_round_trip_preserves_results_and_rejects_wrong_model_type(
    spark, sample_data, workspace
):
    vectors_df = read_table(spark, sample_data, "embeddings")
    path = workspace.path("index")
    index = BitIndex.build(vectors_df)
    queries_df = vectors_df.filter("vec_id < 20")
    index.save(path)
    assert sorted(BitIndex.load(spark, path).search(queries_df, 3).collect()) == sorted(
        index.search(queries_df, 3).collect()
    )
    with pytest.raises(ValueError, match="does not hold a QualityModel"):
        QualityModel.load(spark, f"{path}/quantizer")
