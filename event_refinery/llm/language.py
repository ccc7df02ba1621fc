"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of +1 and -1 bits with a large Hamming distance from the others. One binary
linear classifier per bit is trained on hashed byte n-grams. The predicted language is the one whose codeword
minimizes the loss against the classifier outputs. Each bit's loss is weighted by its classifier's accuracy on that
language's training examples (loss-weighted decoding; Escalera, Pujol and Radeva, 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from event_refinery.llm.storable import Storable
from event_refinery.llm.tasks import (
    select_ids_and_texts,
    map_blocks,
    ensure_min_partitions,
)
from event_refinery.llm.texts import Texts
from event_refinery.llm.training import (
    collect_features,
    sample_labelled_docs,
    sqrt_frequencies,
    term_counts,
)

# Maximum training sample size, split evenly across languages.
MAX_EXAMPLES = 8192
UNDETERMINED = "und"
# A prediction is ambiguous if the top two confidence scores differ by less than this margin.
MIN_MARGIN = 0.5

_MIN_CODE_ORDER = 8
_FEATURE_BITS = 11
_MAX_NGRAM_SIZE = 4
_RIDGE_PENALTY = 0.3
# Inverse softmax temperature for converting losses to confidence. At this value a 3:2 language mix is ambiguous.
_SHARPNESS = 4.0

# Lowercase ASCII letters and keep non-ASCII bytes. Other bytes carry little language signal and map to spaces.
_LETTERS = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()


def gram_vectors(texts: Texts) -> np.ndarray:
    """Return one L2-normalized feature vector of hashed byte n-grams (n = 2 to 4) per text."""
    data = texts.translate(_LETTERS).data
    four_grams = np.ndarray(
        len(data), "<u4", np.append(data, np.zeros(4, np.uint8)), strides=(1,)
    ).copy()
    counts = 0
    for ngram_size in range(2, _MAX_NGRAM_SIZE + 1):
        terms = (four_grams & np.uint32(256**ngram_size - 1)) * np.uint32(
            0x9E3779B1
        ) >> 32 - _FEATURE_BITS
        counts = counts + term_counts(
            terms, texts.bounds, 2**_FEATURE_BITS, span=ngram_size
        )
    return sqrt_frequencies(counts)


def build_codewords(num_classes: int) -> np.ndarray:
    """Return ``num_classes`` rows of a Hadamard matrix with constant columns removed.

    Any two codewords differ in more than half of their bits.
    """
    hadamard = np.ones((1, 1))
    while len(hadamard) < max(num_classes, _MIN_CODE_ORDER):
        hadamard = np.block([[hadamard, hadamard], [hadamard, -hadamard]])
    # Prefer rows whose index has a low popcount, since they produce the most distinct columns.
    codewords = hadamard[sorted(range(len(hadamard)), key=int.bit_count)[:num_classes]]
    return codewords[:, (codewords < 0).any(axis=0)]


@dataclass(frozen=True)
class LanguageModel(Storable):
    """ECOC language classifier.

    ``codes`` and ``reliability`` have shape (languages, bits), ``weights`` has shape (features, bits),
    and ``bias`` has one entry per bit.
    """

    languages: np.ndarray
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> "LanguageModel":
        """Train on at most ``max_examples`` documents that have both ``text`` and a ``lang`` label."""
        sample_df = sample_labelled_docs(
            docs,
            docs.select("doc_id", col("lang").alias("label")),
            max_examples,
            balanced=True,
        )
        features, labels = collect_features(
            sample_df.filter(_has_letter()), gram_vectors, 2**_FEATURE_BITS
        )
        languages, label_idx = np.unique(labels, return_inverse=True)
        codes = build_codewords(len(languages))
        targets = codes[label_idx].astype(np.float32)

        # The per-bit ridge regressions share a feature matrix, so a single linear solve fits them all.
        feature_mean, target_mean = (
            values.sum(axis=0) / max(1, len(values)) for values in (features, targets)
        )
        features -= feature_mean
        gram_matrix = features.T @ features
        gram_matrix[np.diag_indices_from(gram_matrix)] += _RIDGE_PENALTY
        weights = np.linalg.solve(gram_matrix, features.T @ targets)

        correct_counts = np.ones(codes.shape)
        np.add.at(
            correct_counts, label_idx, (features @ weights + target_mean) * targets > 0
        )
        reliability = correct_counts / correct_counts.sum(axis=1, keepdims=True)
        return cls(
            languages,
            codes,
            weights.astype(float),
            target_mean - feature_mean @ weights,
            reliability,
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert per-bit margins to per-language confidence scores that sum to 1 for each text."""
        margins = np.clip(margins, -1, 1)
        pos_weights = self.reliability * (self.codes > 0)
        neg_weights = self.reliability * (self.codes < 0)
        likelihoods = np.exp(
            -_SHARPNESS
            * (np.exp(-margins) @ pos_weights.T + np.exp(margins) @ neg_weights.T)
        )
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def identify(self, docs: DataFrame, min_margin: float = MIN_MARGIN) -> DataFrame:
        """Predict each row's language, returning ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

        Predictions depend only on the text, so duplicate rows get the same result. Ties go to the language that
        sorts first. Text that is null or has no letters is labelled ``und`` with score 0 and flagged as ambiguous.
        The same applies to every row if the model had no training examples.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def predict(batch: pa.RecordBatch) -> dict:
            model = broadcast_model.value
            confidence = model.decode(
                gram_vectors(Texts.of(batch["text"])) @ model.weights + model.bias
            )
            # Prepend two zero columns for "undetermined", which argmax selects when every language scores zero.
            confidence = np.pad(
                confidence * batch["has_letter"].to_numpy(False)[:, None],
                ((0, 0), (2, 0)),
            )
            second_score, top_score = np.sort(confidence, axis=1)[:, -2:].T
            labels = pa.array(
                [UNDETERMINED, UNDETERMINED, *model.languages], pa.string()
            )
            return {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(confidence.argmax(axis=1)),
                "score": top_score,
                "ambiguous": top_score - second_score < min_margin,
            }

        texts_df = ensure_min_partitions(select_ids_and_texts(docs)).withColumn(
            "has_letter", _has_letter()
        )
        return map_blocks(
            texts_df,
            predict,
            "doc_id long, lang_pred string, score double, ambiguous boolean",
        )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")
