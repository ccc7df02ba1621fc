"""Score text quality with a weighted k-nearest-neighbours classifier in a latent semantic space.

Each text is represented as a vector of hashed term frequencies. The features are words, character-class trigrams
and bigram repetition counts, since form indicates low quality better than topic does. A truncated singular value
decomposition of the training vectors gives the latent space. The training embeddings are broadcast, and each
document's exact cosine similarity to all of them is computed in batches.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from event_refinery.llm.arrays import lengths_to_offsets
from event_refinery.llm.storable import Storable
from event_refinery.llm.tasks import (
    blocks,
    select_ids_and_texts,
    ensure_min_partitions,
    distribute_package,
)
from event_refinery.llm.texts import NOT_SPACE, Texts, count_distinct
from event_refinery.llm.training import (
    collect_features,
    sample_labelled_docs,
    sqrt_frequencies,
    term_counts,
)

# Maximum size of the training sample, which is broadcast: 8 MB of vectors at 64 dimensions.
MAX_EXAMPLES = 16_384
DIMENSIONS = 64
NEIGHBOURS = 15
# A neighbour's weight halves for each drop of this size in cosine similarity, relative to the nearest neighbour.
_WEIGHT_HALF_LIFE_COSINE = 0.05

# Byte classes whose trigrams form the shape terms. All other bytes fall into an extra class for symbols.
_BYTE_CLASSES = (
    bytes(range(ord("a"), ord("z") + 1)),
    bytes(range(ord("A"), ord("Z") + 1)),
    bytes(range(0x80, 0x100)),
    b"0123456789",
    b" \t",
    b"\r\n",
    b".,;:?'\"-()",
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, class_bytes in enumerate(_BYTE_CLASSES)
            if byte in class_bytes
        ),
        7,
    )
    for byte in range(256)
)
_SHAPE_TERMS = 8**3
_WORD_TERMS = 504
_RECURRENCE_TERMS = 8
_TERMS = _SHAPE_TERMS + _WORD_TERMS + _RECURRENCE_TERMS

_COSINES_PER_BATCH = 2**20
# Similarities within this tolerance are ties. Floating-point rounding varies with a text's position in its
# batch and must not affect which neighbours are selected.
_TIE_TOLERANCE = 1e-12


def term_vectors(texts: Texts) -> np.ndarray:
    """Return one row per text, concatenating unit-length vectors of its shape, word and recurrence terms."""
    byte_classes = np.append(
        texts.translate(_BYTE_TO_CLASS).data, np.zeros(2, np.uint8)
    ).astype(np.uint16)
    words = texts.lower().words(NOT_SPACE)
    _, bigram_counts, bounds = count_distinct(*words.shingles(2))
    recurrence_bins = np.minimum(
        np.log2(bigram_counts).astype(np.int64), _RECURRENCE_TERMS - 1
    )
    feature_groups = (
        term_counts(
            byte_classes[:-2] << 6 | byte_classes[1:-1] << 3 | byte_classes[2:],
            texts.bounds,
            _SHAPE_TERMS,
            span=3,
        ),
        term_counts(words.hashes() % _WORD_TERMS, words.bounds, _WORD_TERMS),
        term_counts(
            np.repeat(recurrence_bins, bigram_counts),
            lengths_to_offsets(bigram_counts)[bounds],
            _RECURRENCE_TERMS,
        ),
    )
    return np.hstack([sqrt_frequencies(counts) for counts in feature_groups])


@dataclass(frozen=True)
class QualityModel(Storable):
    """A k-NN model holding the latent projection (``centre``, ``basis``) and the training unit vectors and labels."""

    centre: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        dimensions: int = DIMENSIONS,
        neighbours: int = NEIGHBOURS,
    ) -> "QualityModel":
        """Fit the model on at most ``max_examples`` documents with a ``quality`` of 0 or 1 in ``labels``."""
        binary_labels_df = labels.select(
            "doc_id", (col("quality").cast("int") > 0).cast("int").alias("label")
        )
        vectors, example_labels = collect_features(
            sample_labelled_docs(docs, binary_labels_df, max_examples),
            term_vectors,
            _TERMS,
        )
        centre = vectors.sum(axis=0) / max(1, len(vectors))
        vectors -= centre
        # The right singular vectors are the eigenvectors of the terms' Gram matrix, whose size is fixed.
        basis = np.linalg.eigh(vectors.T @ vectors).eigenvectors[:, -dimensions:].copy()
        return cls(
            centre,
            basis.astype(float),
            _normalize_rows((vectors @ basis).astype(float)),
            example_labels,
            neighbours,
        )

    def embed(self, texts: Texts) -> np.ndarray:
        """Project each text to a unit vector in the latent space."""
        return _normalize_rows((term_vectors(texts) - self.centre) @ self.basis)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the weighted mean label of each vector's k nearest examples, including ties with the k-th."""
        scores = np.full(len(vectors), 0.5)
        num_examples = len(self.examples)
        if not num_examples:
            return scores
        batch_size = max(1, _COSINES_PER_BATCH // num_examples)
        kth_index = max(0, num_examples - self.neighbours)
        for start in range(0, len(vectors), batch_size):
            cosines = vectors[start : start + batch_size] @ self.examples.T
            top_k = np.partition(cosines, kth_index, axis=1)[:, kth_index:]
            rows, example_indices = np.divmod(
                np.flatnonzero(cosines >= top_k[:, :1] - _TIE_TOLERANCE), num_examples
            )
            weights = np.exp2(
                (cosines[rows, example_indices] - top_k.max(axis=1)[rows])
                / _WEIGHT_HALF_LIFE_COSINE
            )
            scores[start : start + batch_size] = np.bincount(
                rows, weights * self.labels[example_indices]
            ) / np.bincount(rows, weights)
        return scores

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for each row. Higher scores mean label 1 is more likely.

        The score depends only on the text, so duplicate rows get the same score. Null and empty texts are scored
        as an all-zero term vector. A model with no training examples scores every text 0.5.
        """
        return ensure_min_partitions(select_ids_and_texts(docs)).select(
            "doc_id", self._score(docs.sparkSession).alias("score")
        )

    def keep_good(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows of ``docs`` whose :meth:`score` is at least ``min_score``, filtering without a join."""
        return ensure_min_partitions(docs.filter(col("doc_id").isNotNull())).filter(
            self._score(docs.sparkSession) >= min_score
        )

    def _score(self, spark: SparkSession) -> Column:
        distribute_package(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            text_blocks = blocks([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate(
                    [
                        [],
                        *(
                            model.vote(model.embed(Texts.of(block["text"])))
                            for block in text_blocks
                        ),
                    ]
                )
            )

        # Mark the UDF nondeterministic so Catalyst does not duplicate it or push it below the shuffle that
        # repartitions a small input across the cores.
        return quality_score.asNondeterministic()(col("text").cast("string"))


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
