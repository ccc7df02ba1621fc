"""Shared text classifier utilities: bounded sampling of labelled texts and hashed term frequencies."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, map_from_arrays, pmod, xxhash64

from event_refinery.llm.tasks import (
    select_ids_and_texts,
    map_blocks,
    matrix_to_binary_array,
)
from event_refinery.llm.texts import Texts

MAX_CLASSES = 1024


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, limit: int, balanced: bool = False
) -> DataFrame:
    """Sample up to ``limit`` distinct texts from ``docs``, with their ``doc_id`` and ``label`` from ``labels``.

    Sampling is deterministic, based on a hash of the id. If ``balanced``, classes are sampled equally, subject to
    the rows available. Null labels are ignored, and a text with multiple labels gets the maximum.
    """
    texts = select_ids_and_texts(docs)
    labelled = (
        labels.select(col("doc_id").cast("long"), "label")
        .dropna()
        .join(texts, "doc_id", "left_semi")
    )
    counts = dict(labelled.groupBy("label").count().head(MAX_CLASSES + 1))
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"There are more than {MAX_CLASSES} different labels")
    population = lit(sum(counts.values()))
    if balanced and counts:
        population = map_from_arrays(lit(list(counts)), lit(list(counts.values())))[
            col("label")
        ]
    # Approximate each row's rank in a random ordering of its population. Filtering on it keeps the sort small.
    approx_rank = pmod(xxhash64("doc_id"), lit(2**53)) / 2**53 * population
    sampled = (
        labelled.filter(approx_rank <= limit)
        .orderBy(approx_rank, "doc_id", "label")
        .limit(limit)
    )
    return (
        texts.join(broadcast(sampled), "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
    )


def collect_features(
    sample: DataFrame, feature_fn: Callable[[Texts], np.ndarray], num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Featurize a bounded sample on the executors and collect the feature matrix and labels to the driver."""

    def featurize(block: pa.RecordBatch) -> dict:
        features = feature_fn(Texts.of(block["text"])).astype(np.float16)
        return {
            "doc_id": block["doc_id"],
            "label": block["label"],
            "features": matrix_to_binary_array(features),
        }

    schema = f"doc_id long, label {sample.schema['label'].dataType.simpleString()}, features binary"
    table = map_blocks(sample, featurize, schema).toArrow()
    order = np.argsort(table["doc_id"].to_numpy())
    matrix = np.empty((len(table), num_features), np.float32)
    ranks = np.argsort(order)
    offset = 0
    for chunk in table["features"].chunks:
        matrix[ranks[offset : offset + len(chunk)]] = (
            Texts.of(chunk).data.view(np.float16).reshape(-1, num_features)
        )
        offset += len(chunk)
    return matrix, table["label"].to_numpy()[order]


def term_counts(
    terms: np.ndarray, bounds: np.ndarray, num_features: int, span: int = 1
) -> np.ndarray:
    """Build a document-term count matrix for term ids below ``num_features``.

    When each term covers ``span`` consecutive positions, terms that cross a text boundary are excluded.
    """
    flat_indices = np.repeat(np.arange(len(bounds) - 1) * num_features, np.diff(bounds))
    np.add(flat_indices, terms, out=flat_indices, casting="unsafe", dtype=np.int64)
    size = (len(bounds) - 1) * num_features
    for offset_from_end in range(1, span):
        flat_indices[
            (bounds[1:] - offset_from_end)[np.diff(bounds) >= offset_from_end]
        ] = size
    return np.bincount(flat_indices, minlength=size)[:size].reshape(-1, num_features)


def sqrt_frequencies(counts: np.ndarray) -> np.ndarray:
    """Return the square roots of relative term frequencies. Rows have unit L2 norm, or are zero without terms."""
    counts = counts.astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
