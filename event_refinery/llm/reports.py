"""Reports that run each corpus operator with its production settings, given a Spark session and an input folder.

The folder contains the Parquet tables ``documents``, ``labels`` (``doc_id``, ``quality``, ``toxic``), ``benchmark``
(``item_id``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``). Each report covers every document or query,
with digests in place of texts and token ids. The classifiers exclude one fold from training and flag it as
``held_out`` for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_min, col, crc32, length, sha2, size

from event_refinery.llm.decontamination import find_contamination
from event_refinery.llm.language import LanguageModel
from event_refinery.llm.near_duplicates import group_near_duplicates
from event_refinery.llm.neighbours import BitIndex
from event_refinery.llm.packing import SEQUENCE_TOKENS, tokenize_and_chunk, pack_chunks
from event_refinery.llm.passages import remove_repeated_passages
from event_refinery.llm.quality import QualityModel
from event_refinery.llm.repeated_windows import remove_repeated_bytes
from event_refinery.llm.token_counts import count_tokens
from event_refinery.llm.tokenization import TokenizerFile
from event_refinery.llm.toxicity import ToxicityModel
from event_refinery.sources.workspace import Workspace

# Tokenizer file name under TOKENIZER_DIR, and the end-of-document token id.
TOKENIZER = "word_bpe_49k.json"
END_ID = 0


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def _label_is_held_out() -> Column:
    return _in_fold(1, 3)


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> QualityModel:
    """Fit a quality model on ``docs`` using the labels in ``folder``, excluding the held-out fold."""
    return QualityModel.fit(
        docs, read_table(spark, folder, "labels").filter(~_label_is_held_out())
    )


def token_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` into chunks that fit in a sequence, each with its token ids and their checksum."""
    return tokenize_and_chunk(docs, TokenizerFile.read(TOKENIZER), END_ID).withColumn(
        "ids_crc32", crc32("token_ids")
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return (
        BitIndex.build(vectors)
        .search(vectors.filter(col("vec_id") % 50 == 0), k=5)
        .orderBy("query_id", "rank")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, and its predicted label."""
    docs = read_table(spark, folder, "documents")
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scores = quality_model(spark, docs, folder).score(docs)
    return scores.select(
        "doc_id", _label_is_held_out().alias("held_out"), "score", predicted
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarize the matching items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate passages (50+ words) from earlier documents, and the earliest source."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "n_repeated_words",
        size("passages").cast("long").alias("n_passages"),
        (size("passages") > 0).alias("has_duplicate"),
        array_min("passages.source_id").alias("source_doc_id"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings of earlier documents, and hash the remainder."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, folder: str, cache_path: str | None = None
) -> DataFrame:
    """Count tokens per document and flag those over the sequence length. ``cache_path`` defaults to a new cache."""
    cache_path = cache_path or Workspace(spark, "token-cache").path("counts")
    counts = count_tokens(
        read_table(spark, folder, "documents"),
        TokenizerFile.read(TOKENIZER),
        cache_path,
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return the placement of each chunk."""
    return pack_chunks(
        token_pieces(read_table(spark, folder, "documents")).drop("token_ids")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.75 over five-word shingles."""
    return group_near_duplicates(read_table(spark, folder, "documents"))


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected severity, from 0 to 2. The labels are binary, so grades 1 and 2 are derived."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    model = ToxicityModel.fit(docs, labels.filter(~_label_is_held_out()), flag_levels=2)
    return model.score(docs).withColumn("held_out", _label_is_held_out())


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on the ``lang`` labels of three quarters of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, 4)
    predictions = LanguageModel.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )
