"""Cosine nearest-neighbour search using randomly rotated one-bit codes (RaBitQ; Gao and Long, 2024).

Each unit vector's residual from a shared centre is randomly rotated, and the signs of the result form its code.
Together with three scalars, the code gives an unbiased estimate of the cosine with any query, and an error bound.
Exact cosines are computed only for vectors whose estimate plus error bound could still make a query's top k.

Query blocks are paired with index blocks in tiles, so neither side is broadcast and every tile fits in a task. Each
side is shuffled once per block of the other, so blocks are large and their codes are unpacked one chunk at a time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from event_refinery.llm.arrays import run_start_indices, run_start_mask
from event_refinery.llm.storable import Storable
from event_refinery.llm.tasks import (
    Batches,
    map_batches,
    matrix_to_binary_array,
    materialize_table,
    distribute_package,
)
from event_refinery.llm.texts import Texts

# Shorter vectors are rotated into this many dimensions, since the error shrinks with the square root of the bit count.
MIN_CODE_BITS = 256
# Maximum number of vectors averaged to compute the centre, which only serves to tighten the error bounds.
CENTRE_SAMPLE = 4096
# The error bound in standard deviations: at worst, about one true neighbour in a thousand is missed.
CONFIDENCE = 3.0
# Block size limits: the row count bounds a task's runtime, and the vector component count bounds its memory.
BLOCK_ROWS = 2**17
_BLOCK_COMPONENTS = 2**23

_CELLS_PER_BATCH = 2**20
_QUERIES_PER_BATCH = 256
# Estimates are single precision, so allow for this much rounding error when pruning.
_ROUNDING_TOLERANCE = 1e-5
_CODES_SCHEMA = "code binary, scale float, shift float, error float"

# Parallel arrays of queries, neighbour ids and scores.
ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]
_EMPTY_SCORED_PAIRS = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)


@dataclass(frozen=True)
class Quantizer(Storable):
    """One-bit quantizer defined by a ``centre`` and a (dimensions, bits) ``rotation`` with orthonormal rows."""

    centre: np.ndarray
    rotation: np.ndarray

    def encode(self, unit_vectors: np.ndarray) -> dict:
        """Encode unit vectors as packed sign bits, plus the scalars that :meth:`estimate` needs."""
        residuals = unit_vectors - self.centre
        rotated = residuals @ self.rotation
        num_bits = rotated.shape[1]
        squared_norms = np.square(residuals).sum(axis=1)
        scale = squared_norms / np.maximum(
            np.abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        return {
            "code": matrix_to_binary_array(np.packbits(rotated > 0, axis=1)),
            "scale": scale.astype(np.float32),
            "shift": (residuals @ self.centre).astype(np.float32),
            "error": np.sqrt(
                np.maximum(num_bits * scale**2 - squared_norms, 0) / (num_bits - 1)
            ).astype(np.float32),
        }

    @staticmethod
    def decode(codes: pa.Table) -> np.ndarray:
        """Unpack each code into signs and multiply them by its scale."""
        sign_bits = (
            np.unpackbits(Texts.of(codes["code"]).data)
            .reshape(len(codes), -1)
            .astype(np.float32)
        )
        return (2 * sign_bits - 1) * codes["scale"].to_numpy()[:, None]

    def estimate(
        self, unit_queries: np.ndarray, codes: pa.Table, decoded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated cosine and the standard deviation of its error for each unit query and code."""
        residuals = unit_queries - self.centre
        estimates = (residuals @ self.rotation).astype(np.float32) @ decoded.T
        estimates += codes["shift"].to_numpy()
        estimates += (unit_queries @ self.centre).astype(np.float32)[:, None]
        return estimates, np.outer(
            np.linalg.norm(residuals, axis=1).astype(np.float32),
            codes["error"].to_numpy(),
        )


@dataclass(frozen=True)
class BitIndex:
    """Vector index backed by a materialized ``codes`` table, which also holds the original vectors for reranking."""

    quantizer: Quantizer
    codes: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame, seed: int = 0) -> "BitIndex":
        """Index every valid row (``vec_id``, ``embedding``) of ``vectors``; other columns are ignored.

        A row is invalid if its id or vector is null, if the vector is zero or has a null or non-finite
        component, or if its dimensionality is not the most common one.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        dimension_counts = valid_vectors.groupBy(
            size("vector").alias("dimensions")
        ).count()
        dimensions, num_vectors = dimension_counts.orderBy(
            desc("count"), desc("dimensions")
        ).first() or (1, 0)
        valid_vectors = valid_vectors.filter(size("vector") == dimensions)
        is_sampled = pmod(xxhash64("vec_id"), lit(max(1, num_vectors))) < CENTRE_SAMPLE
        sample = (
            valid_vectors.filter(is_sampled)
            .orderBy("vec_id")
            .limit(CENTRE_SAMPLE)
            .toArrow()
        )
        centre = _normalize_rows(_to_scaled_matrix(sample, dimensions)).sum(
            axis=0
        ) / max(1, len(sample))

        num_bits = max(MIN_CODE_BITS, 64 * math.ceil(dimensions / 64))
        rotation = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((num_bits, dimensions))
        ).Q.T
        quantizer = Quantizer(centre, rotation)

        def encode_batches(batches: Batches) -> Batches:
            for batch in batches:
                for start in range(
                    0, len(batch), step := max(1, _CELLS_PER_BATCH // num_bits)
                ):
                    rows = batch.slice(start, step)
                    encoded = quantizer.encode(
                        _normalize_rows(_to_scaled_matrix(rows, dimensions))
                    )
                    yield pa.record_batch(
                        {"vec_id": rows["vec_id"], "vector": rows["vector"], **encoded}
                    )

        return cls(
            quantizer,
            materialize_table(
                map_batches(
                    valid_vectors,
                    encode_batches,
                    f"{valid_vectors.schema.toDDL()}, {_CODES_SCHEMA}",
                ),
                "bit-index",
            ),
        )

    def save(self, path: str) -> None:
        """Save the index to a new directory. The quantizer is written last, so a partial index cannot be loaded."""
        self.codes.write.parquet(f"{path}/codes")
        self.quantizer.save(self.codes.sparkSession, f"{path}/quantizer")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BitIndex":
        """Load the index saved at ``path``."""
        return cls(
            Quantizer.load(spark, f"{path}/quantizer"),
            spark.read.parquet(f"{path}/codes"),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = CONFIDENCE,
        block_rows: int = BLOCK_ROWS,
    ) -> DataFrame:
        """Return up to ``k`` nearest neighbours per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

        ``queries`` has ``vec_id`` and ``embedding``. Invalid queries return no rows, and a query never matches its
        own id. The score is the exact cosine in double precision, and ties go to the smaller ``vec_id``. An id
        that appears in several rows is returned once, with its highest score.
        """
        if k < 1:
            raise ValueError("k must be positive")
        spark = queries.sparkSession
        dimensions = len(self.quantizer.centre)
        distribute_package(spark)
        queries = _filter_valid_vectors(queries).filter(size("vector") == dimensions)
        block_rows = min(block_rows, _BLOCK_COMPONENTS / dimensions)
        num_index_blocks = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(self.codes.count() / block_rows),
        )
        block_counts = {
            "query_block": max(1, math.ceil(queries.count() / block_rows)),
            "index_block": num_index_blocks,
        }

        def group_by_tile(df: DataFrame, block_col: str, other_block_col: str):
            with_block_id = df.withColumn(
                block_col, pmod(F.hash("vec_id"), lit(block_counts[block_col]))
            )
            return with_block_id.withColumn(
                other_block_col,
                explode(sequence(lit(0), lit(block_counts[other_block_col] - 1))),
            ).groupBy(*block_counts)

        search_tile = partial(_search_tile, self.quantizer, k, confidence)
        candidates = (
            group_by_tile(queries, "query_block", "index_block")
            .cogroup(group_by_tile(self.codes, "index_block", "query_block"))
            .applyInArrow(
                lambda query_block, codes: search_tile(query_block, codes),
                "query_id long, vec_id long, score double",
            )
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Upcast floats to doubles only inside tasks: this is lossless and halves the data stored and shuffled.
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    df = vectors.select(col("vec_id").cast("long"), vector.alias("vector"))
    # Spark orders NaN above infinity.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = size(array_compact("vector")) == size("vector")
    return df.filter(
        col("vec_id").isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    """Return the vectors, each scaled by a power of two, which preserves cosines and avoids overflow when squaring."""
    matrix = np.asarray(pc.list_flatten(rows["vector"]), float).reshape(-1, dimensions)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_cosines(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute exact cosines for the given pairs. Each is summed separately, so identical vectors get equal scores."""
    scores = np.empty(len(left_indices))
    step = max(1, _CELLS_PER_BATCH // left.shape[1])
    for start in range(0, len(left_indices), step):
        left_batch = left[left_indices[start : start + step]]
        right_batch = right[right_indices[start : start + step]]
        norms = np.linalg.norm(left_batch, axis=1) * np.linalg.norm(right_batch, axis=1)
        scores[start : start + step] = (left_batch * right_batch).sum(axis=1) / norms
    return scores


@dataclass(frozen=True)
class _IndexChunk:
    """A chunk of index rows with their codes decoded."""

    codes: pa.Table
    ids: np.ndarray
    vectors: np.ndarray
    decoded: np.ndarray


def _iter_index_chunks(
    quantizer: Quantizer, codes: pa.Table, k: int
) -> Iterator[_IndexChunk]:
    """Yield chunks of the rows that could make a query's top ``k``, sorted by id regardless of input order.

    Identical vectors tie, so only their ``k`` smallest ids are kept, plus one in case the query is among them.
    """
    dimensions, num_bits = quantizer.rotation.shape
    ids = codes["vec_id"].to_numpy()
    vectors = np.asarray(pc.list_flatten(codes["vector"])).reshape(-1, dimensions)
    vector_keys = matrix_to_binary_array(vectors).dictionary_encode().indices.to_numpy()
    rows = np.lexsort((ids, vector_keys))
    rows = rows[run_start_mask(vector_keys[rows], ids[rows])]
    rows = rows[_rank_within_runs(vector_keys[rows]) <= k]
    rows = rows[np.argsort(ids[rows])]
    for start in range(0, len(rows), step := max(1, _CELLS_PER_BATCH // num_bits)):
        chunk = codes.take(rows[start : start + step])
        yield _IndexChunk(
            chunk,
            chunk["vec_id"].to_numpy(),
            _to_scaled_matrix(chunk, dimensions),
            quantizer.decode(chunk),
        )


class _TopKCandidates:
    """The running top ``k`` neighbours for a batch of queries. A query's k-th score is its pruning threshold."""

    def __init__(self, quantizer: Quantizer, k: int, queries: pa.Table):
        self._quantizer, self._k = quantizer, k
        self._ids = queries["vec_id"].to_numpy()
        self._vectors = _to_scaled_matrix(queries, len(quantizer.centre))
        self._bars = np.full((len(queries), 1), -np.inf, np.float32)
        self._entries = _EMPTY_SCORED_PAIRS

    def meet(self, chunk: _IndexChunk, confidence: float) -> None:
        """Rerank the vectors in ``chunk`` whose estimate plus error bound reaches a query's pruning threshold."""
        estimates, std_errors = self._quantizer.estimate(
            _normalize_rows(self._vectors), chunk.codes, chunk.decoded
        )
        if np.isinf(self._bars).any():
            # Initialize the thresholds from the top estimates. Take one extra, as one may be the query itself.
            count = min(self._k + 1, len(chunk.ids))
            top_indices = np.argpartition(estimates, -count, axis=1)[:, -count:]
            self._rerank(
                chunk,
                np.repeat(np.arange(len(top_indices)), count),
                top_indices.ravel(),
            )
        estimates += np.multiply(std_errors, confidence, out=std_errors)
        self._rerank(
            chunk,
            *np.divmod(
                np.flatnonzero(estimates >= self._bars - _ROUNDING_TOLERANCE),
                len(chunk.ids),
            ),
        )

    def entries(self) -> ScoredPairs:
        """Return the current candidates as query ids, vector ids and scores."""
        query_indices, vec_ids, scores = self._entries
        return self._ids[query_indices], vec_ids, scores

    def _rerank(
        self, chunk: _IndexChunk, query_indices: np.ndarray, vector_indices: np.ndarray
    ) -> None:
        is_not_self = self._ids[query_indices] != chunk.ids[vector_indices]
        query_indices = query_indices[is_not_self]
        vector_indices = vector_indices[is_not_self]
        scored_pairs = (
            query_indices,
            chunk.ids[vector_indices],
            _compute_cosines(
                self._vectors, query_indices, chunk.vectors, vector_indices
            ),
        )
        query_indices, _, scores = self._entries = _select_top_k(
            self._k, self._entries, scored_pairs
        )
        is_kth = _rank_within_runs(query_indices) == self._k - 1
        self._bars[query_indices[is_kth], 0] = scores[is_kth]


def _search_tile(
    quantizer: Quantizer, k: int, confidence: float, queries: pa.Table, codes: pa.Table
) -> pa.Table:
    queries, starts = queries.sort_by("vec_id"), range(
        0, len(queries), _QUERIES_PER_BATCH
    )
    candidate_batches = [
        _TopKCandidates(quantizer, k, queries.slice(start, _QUERIES_PER_BATCH))
        for start in starts
    ]
    if candidate_batches and len(codes):
        for chunk in _iter_index_chunks(quantizer, codes.combine_chunks(), k):
            for candidates in candidate_batches:
                candidates.meet(chunk, confidence)
    top_k = _select_top_k(
        k,
        _EMPTY_SCORED_PAIRS,
        *(candidates.entries() for candidates in candidate_batches),
    )
    return pa.table(list(top_k), ["query_id", "vec_id", "score"])


def _rank_within_runs(values: np.ndarray) -> np.ndarray:
    return np.arange(len(values)) - run_start_indices(run_start_mask(values))


def _select_top_k(k: int, *parts: ScoredPairs) -> ScoredPairs:
    """Return each query's ``k`` highest-scoring distinct ids, in descending order of score."""
    queries, vec_ids, scores = map(np.concatenate, zip(*parts))
    order = np.lexsort((-scores, vec_ids, queries))
    order = order[run_start_mask(queries[order], vec_ids[order])]
    order = order[np.lexsort((-scores[order], queries[order]))]
    order = order[_rank_within_runs(queries[order]) < k]
    return queries[order], vec_ids[order], scores[order]
