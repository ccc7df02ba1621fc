"""Predict toxicity severity with ordinal regression on sparse features.

Terms are words and word prefixes, so that all inflections of an insult share a term. Spark measures the
association between each hashed term and the training grades, and the most predictive terms become features.
Feature values are length-normalised term frequencies, so that one isolated word does not flag a long text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, sqrt, stddev_pop, try_divide

from event_refinery.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    offsets_to_segment_ids,
)
from event_refinery.llm.ordinal import SparseRows, fit_ordinal, logistic
from event_refinery.llm.storable import Storable
from event_refinery.llm.tasks import (
    Batches,
    blocks,
    select_ids_and_texts,
    lists,
    map_batches,
    ensure_min_partitions,
)
from event_refinery.llm.texts import LETTERS_AND_DIGITS, Texts, Words
from event_refinery.llm.training import sample_labelled_docs
from event_refinery.sources.workspace import Workspace

# Limits on the number of documents and features in the training sample.
MAX_EXAMPLES = 20_000
MAX_FEATURES = 2048

_TERM_BITS = 22
_STEM_BYTES = range(4, 9)
# A term is predictive if the mean grade of texts containing it is this many standard errors above the overall mean.
_MIN_Z_SCORE = 3.5
# Prior scale for the weight of the most predictive term. Terms with lower z-scores get tighter priors.
_MAX_PRIOR_SCALE = 30.0
# Added to the word count when computing rates per 100 words, so that one word cannot dominate a short text.
_SMOOTHING_WORDS = 50


def _extract_terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and term hashes, first for whole words and then for prefixes of each stem length."""
    text_idx = offsets_to_segment_ids(words.bounds)
    lengths = words.ends - words.starts
    yield text_idx, (words.hashes() * GOLDEN_RATIO_64 >> 64 - _TERM_BITS).view(np.int64)
    prefixes = sliding_uint64(words.texts.data)[words.starts]
    for size in _STEM_BYTES:
        long_enough = np.flatnonzero(lengths >= size)
        text_idx = text_idx[long_enough]
        lengths = lengths[long_enough]
        prefixes = prefixes[long_enough]
        yield text_idx, (
            (prefixes & np.uint64(256**size - 1)) * GOLDEN_RATIO_64 >> 64 - _TERM_BITS
        ).view(np.int64)


def _featurize_batches(
    terms: np.ndarray, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, SparseRows]]:
    """Yield each block of texts with its sparse feature matrix, which has one column per entry in ``terms``."""
    term_to_feature = np.full(2**_TERM_BITS, -1, np.int32)
    term_to_feature[terms] = np.arange(len(terms))
    is_feature = term_to_feature >= 0
    for block in blocks(batches):
        words = Texts.of(block["text"]).lower().words(LETTERS_AND_DIGITS)
        packed_keys = []
        for text_idx, term_hashes in _extract_terms(words):
            selected = np.flatnonzero(is_feature[term_hashes])
            packed_keys.append(
                text_idx[selected] << 32 | term_to_feature[term_hashes[selected]]
            )
        packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
        rates = 100 * counts / (words.counts[packed_keys >> 32] + _SMOOTHING_WORDS)
        yield block, SparseRows(
            packed_keys >> 32,
            packed_keys & 0xFFFFFFFF,
            np.log1p(rates),
            (len(block), len(terms)),
        )


def _aggregate_term_stats(batches: Batches) -> Batches:
    """Compute each term's document frequency and label sum within a partition."""
    doc_counts = np.zeros(2**_TERM_BITS, np.int32)
    label_sums = np.zeros(2**_TERM_BITS, np.float32)
    for block in blocks(batches):
        words = Texts.of(block["text"]).lower().words(LETTERS_AND_DIGITS)
        packed_keys, _ = np.unique(
            np.concatenate(
                [
                    term_hashes << 32 | text_idx
                    for text_idx, term_hashes in _extract_terms(words)
                ]
            ),
            return_counts=True,
        )
        np.add.at(doc_counts, packed_keys >> 32, np.int32(1))
        np.add.at(
            label_sums,
            packed_keys >> 32,
            block["label"].to_numpy().astype(np.float32)[packed_keys & 0xFFFFFFFF],
        )
    seen_terms = np.flatnonzero(doc_counts)
    yield pa.record_batch(
        {
            "term": seen_terms,
            "examples": doc_counts[seen_terms],
            "labels": label_sums[seen_terms],
        }
    )


def _select_predictive_terms(
    sample: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``limit`` terms associated with high labels, along with their z-scores."""
    sample_size, mean, stddev = sample.agg(
        count("*"), F.mean("label"), stddev_pop("label")
    ).first()
    if not stddev:
        return np.empty(0, np.int64), np.empty(0)
    doc_count = F.sum("examples")
    z_score = try_divide(
        F.sum("labels") - doc_count * mean,
        stddev * sqrt(doc_count * (1 - doc_count / sample_size)),
    )
    top_terms = (
        map_batches(
            sample, _aggregate_term_stats, "term long, examples int, labels float"
        )
        .groupBy("term")
        .agg(z_score.alias("evidence"))
        .filter(col("evidence") >= _MIN_Z_SCORE)
        .orderBy(desc("evidence"), "term")
        .limit(limit)
        .toArrow()
    )
    return top_terms["term"].to_numpy(), top_terms["evidence"].to_numpy()


def _collect_training_data(
    sample: DataFrame, terms: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    def featurize(batches: Batches) -> Batches:
        for block, features in _featurize_batches(terms, batches):
            as_lists = partial(
                lists, np.searchsorted(features.row, np.arange(len(block) + 1))
            )
            sparse = {
                "columns": as_lists(features.column),
                "values": as_lists(features.value),
            }
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "label": block["label"], **sparse}
            )

    schema = "doc_id long, label int, columns array<long>, values array<double>"
    table = map_batches(sample, featurize, schema).toArrow().sort_by("doc_id")
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    coo_arrays = (columns.value_parent_indices(), columns.flatten(), values.flatten())
    return (
        SparseRows(
            *(array.to_numpy() for array in coo_arrays), (len(table), len(terms))
        ),
        table["label"].to_numpy(),
    )


def _flags_to_grades(
    features: SparseRows, flagged: np.ndarray, z_scores: np.ndarray, levels: int
) -> np.ndarray:
    """Bin ``flagged`` rows into ``levels`` quantiles by predictive term density; other rows get grade 0."""
    if not flagged.any():
        return np.zeros(len(flagged), np.int64)
    density = features.times(z_scores)
    return flagged * (
        1
        + np.searchsorted(
            np.quantile(density[flagged], np.arange(1, levels) / levels), density
        )
    )


@dataclass(frozen=True)
class ToxicityModel(Storable):
    """An ordinal regression model with one weight per term and one threshold between adjacent grades."""

    terms: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        flag_levels: int | None = None,
        max_examples: int = MAX_EXAMPLES,
        max_features: int = MAX_FEATURES,
    ) -> "ToxicityModel":
        """Train on up to ``max_examples`` documents with an integer ``grade`` in ``labels``; 0 means non-toxic.

        Set ``flag_levels`` if the labels are only binary flags. Flagged examples are then binned into that many
        grades by predictive term density, as a proxy for the missing severity ratings.
        """
        grade_labels = labels.select("doc_id", col("grade").cast("int").alias("label"))
        with Workspace(docs.sparkSession, "toxicity") as workspace:
            sample = workspace.stage(
                sample_labelled_docs(docs, grade_labels, max_examples)
            )
            terms, z_scores = _select_predictive_terms(sample, max_features)
            features, targets = _collect_training_data(sample, terms)
        if flag_levels:
            targets = _flags_to_grades(features, targets > 0, z_scores, flag_levels)
        grades, ranks = np.unique(targets, return_inverse=True)
        weights, thresholds = fit_ordinal(
            features,
            ranks,
            _MAX_PRIOR_SCALE * (z_scores / z_scores.max(initial=1)) ** 2,
        )
        return cls(
            terms, weights, grades if len(grades) else np.zeros(1, np.int64), thresholds
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``expected_severity``, the median ``grade``, ``p_toxic`` and ``toxic`` per row.

        ``p_toxic`` is the probability of a grade above 0, and ``toxic`` is ``p_toxic >= 0.5``. Scores depend only
        on the text, so duplicate rows get the same score, and null or empty texts score like any text without
        predictive terms. A model trained on a single grade always predicts it; one trained on no data predicts 0.
        """

        def predict(batches: Batches) -> Batches:
            for block, features in _featurize_batches(self.terms, batches):
                p_above = logistic(
                    features.times(self.weights)[:, None] - self.thresholds
                )
                grade_probs = np.diff(1 - p_above, axis=1, prepend=0, append=1)
                p_toxic = np.minimum(grade_probs[:, self.grades > 0].sum(axis=1), 1)
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        "expected_severity": grade_probs @ self.grades,
                        "grade": self.grades[(p_above >= 0.5).sum(axis=1)].astype(
                            np.int32
                        ),
                        "p_toxic": p_toxic,
                        "toxic": p_toxic >= 0.5,
                    }
                )

        schema = "doc_id long, expected_severity double, grade int, p_toxic double, toxic boolean"
        return map_batches(
            ensure_min_partitions(select_ids_and_texts(docs)), predict, schema
        )
