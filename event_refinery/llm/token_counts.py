"""Count tokens, caching the results to avoid re-encoding the same content with the same tokenizer."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    trim,
    unhex,
    xxhash64,
)
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from event_refinery.llm.tasks import (
    select_ids_and_texts,
    map_blocks,
    broadcast_if_small,
    ensure_min_partitions,
    materialize_table,
)
from event_refinery.llm.tokenization import ENCODING_BLOCK_BYTES, TokenizerFile
from event_refinery.operators.joins import prefilter_by_batch_keys, salt
from event_refinery.sources.tables import Table
from event_refinery.sources.workspace import Workspace

CACHE_SCHEMA = (
    StructType()
    .add("tokenizer", StringType())
    .add("content", BinaryType())
    .add("n_tokens", LongType())
)


def content_digest(text: Column, tokenizer: TokenizerFile) -> Column:
    """Return the SHA-256 of ``text``, normalising whitespace first if that cannot affect tokenization."""
    if tokenizer.word_by_word:
        text = trim(regexp_replace(text, r"[\t-\r]\s*| \s+", " "))
    return unhex(sha2(text, 256))


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, cache_path: str
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, and whether the count was already ``cached``.

    The cache is a Parquet table at ``cache_path``, keyed by content digest and tokenizer digest, and need not
    exist yet. Cache misses are deduplicated by content, encoded and appended. The table is append-only, and
    duplicate entries from interrupted or concurrent runs are harmless.

    A null text has zero bytes and zero tokens. Duplicate input rows each produce an output row.
    """
    spark = docs.sparkSession
    texts = ensure_min_partitions(select_ids_and_texts(docs))
    # Add a cheap text hash to the join key so that a doc_id with two different texts cannot corrupt the cache.
    texts = texts.withColumn("text_hash", xxhash64("text"))
    cache = Table(spark, cache_path, CACHE_SCHEMA)
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def count_block_tokens(block: pa.RecordBatch) -> dict:
        counts = np.diff(broadcast_tokenizer.value.encode(block["text"])[1])
        return {
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "n_tokens": counts,
        }

    with Workspace(spark, "token-counting") as workspace:
        doc_digests = workspace.stage(
            texts.select(
                "doc_id",
                "text_hash",
                octet_length("text").cast("long").alias("n_bytes"),
                content_digest(col("text"), tokenizer).alias("content"),
                salt("doc_id").alias("salt"),
            )
        )
        cache_entries = cache.read_or_empty().filter(
            col("tokenizer") == tokenizer.digest
        )
        if cache.is_committed():
            # Prefilter to avoid shuffling a large cache for a small batch.
            cache_entries = prefilter_by_batch_keys(
                cache_entries, doc_digests, ["content"]
            )
        distinct_contents = workspace.stage(
            doc_digests.groupBy("content")
            .agg(
                F.min(struct("doc_id", "text_hash")).alias("copy"),
                collect_set("salt").alias("salts"),
            )
            .join(
                cache_entries.groupBy("content").agg(
                    F.min("n_tokens").alias("n_tokens")
                ),
                "content",
                "left",
            )
            .select(
                "content",
                "salts",
                "n_tokens",
                col("n_tokens").isNotNull().alias("cached"),
                "copy.*",
            )
        )
        cache_misses = distinct_contents.filter(~col("cached")).drop("n_tokens")
        join_keys = ["doc_id", "text_hash"]
        counts = distinct_contents.filter("cached")
        if not cache_misses.isEmpty():
            to_encode = texts.join(
                broadcast_if_small(cache_misses.select(*join_keys)),
                join_keys,
                "left_semi",
            )
            schema = "doc_id long, text_hash long, n_tokens long"
            new_counts = map_blocks(
                to_encode, count_block_tokens, schema, ENCODING_BLOCK_BYTES
            ).distinct()
            new_entries = workspace.stage(cache_misses.join(new_counts, join_keys))
            cache.append(new_entries.withColumn("tokenizer", lit(tokenizer.digest)))
            counts = counts.unionByName(new_entries)
        # Replicate each count across its rows' salts so that heavily duplicated texts do not skew the join.
        salted_counts = counts.select(
            "content", explode("salts").alias("salt"), "n_tokens", "cached"
        )
        result = doc_digests.join(salted_counts, ["content", "salt"]).select(
            "doc_id", "n_bytes", "n_tokens", "cached"
        )
        return materialize_table(result, "token-counts")
