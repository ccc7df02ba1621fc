"""Skew-resistant running aggregates over each key's ordered rows.

A window partitioned only by key sorts a hot key in a single task. These operators split the
ordered rows into *chunks* instead. Windows run within each chunk, and results from other chunks
are joined in from one summary row per chunk.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    greatest,
    isnotnull,
    least,
    monotonically_increasing_id,
    shiftright,
)

from event_refinery.lineage import materialize

# Chunk id column, non-decreasing in the sort order of each key's rows.
CHUNK = "_chunk"
CHUNK_BITS = 15


def with_balanced_chunks(
    rows: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add a ``CHUNK`` id that groups at most ``2**CHUNK_BITS`` consecutive rows, regardless of skew.

    Chunk boundaries depend on random sampling, so the result is materialised to keep them stable.
    """
    # After a sort, these ids increase in sort order: partition id, then row number within the partition.
    row_id = monotonically_increasing_id()
    return materialize(
        rows.orderBy(*key_cols, *order_cols).withColumn(
            CHUNK, shiftright(row_id, CHUNK_BITS)
        )
    )


def with_max_before(
    rows: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    name: str,
    value: Column,
) -> DataFrame:
    """Add the maximum non-null ``value`` over the key's preceding rows. Requires ``CHUNK``."""
    return _with_running_extreme(
        rows, key_cols, order_cols, name, value, asc, F.max, greatest
    )


def with_min_after(
    rows: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    name: str,
    value: Column,
) -> DataFrame:
    """Add the minimum non-null ``value`` over the key's following rows. Requires ``CHUNK``."""
    return _with_running_extreme(
        rows, key_cols, order_cols, name, value, desc, F.min, least
    )


def _with_running_extreme(
    rows: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    name: str,
    value: Column,
    sort_direction: Callable[[str], Column],
    agg_func: Callable[[Column], Column],
    combine_func: Callable[[Column, Column], Column],
) -> DataFrame:
    def build_preceding_window(partition_cols: Sequence[str], sort_cols: Sequence[str]):
        window_spec = Window.partitionBy(*partition_cols).orderBy(
            *map(sort_direction, sort_cols)
        )
        return window_spec.rowsBetween(Window.unboundedPreceding, -1)

    chunk_keys = [*key_cols, CHUNK]
    prior_chunks_df = (
        rows.groupBy(*chunk_keys)
        .agg(agg_func(value).alias("_own"))
        .select(
            *chunk_keys,
            agg_func(col("_own"))
            .over(build_preceding_window(key_cols, [CHUNK]))
            .alias("_carried")
        )
        .filter(isnotnull("_carried"))
    )
    return (
        rows.withColumn(
            name, agg_func(value).over(build_preceding_window(chunk_keys, order_cols))
        )
        .join(prior_chunks_df, chunk_keys, "left")
        .withColumn(name, combine_func(col(name), col("_carried")))
        .drop("_carried")
    )
