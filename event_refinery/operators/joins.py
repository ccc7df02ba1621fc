"""Join helpers for skewed keys and inputs that may be too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    collect_set,
    conv,
    explode,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    substring,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import IntegralType, TimestampType

from event_refinery.lineage import materialize

# Maximum estimated size of a DataFrame that gets a broadcast hint.
BROADCAST_BYTES = 48 * 2**20
_ROW_OVERHEAD_BYTES = 48

SALT = "_salt"
_SALTS_PER_KEY = 1024

# Number of bits in a Spark bitmap.
BITMAP_BITS = 2**15
# Bits per batch key, giving the prefilter a false positive rate of about 6%.
_PREFILTER_BITS_PER_KEY = 16


def _within_broadcast_limit() -> Column:
    row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    return coalesce(F.sum(row_bytes), lit(0)) <= BROADCAST_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Estimate the size of ``df`` in one pass and return whether it fits the broadcast limit."""
    return df.agg(_within_broadcast_limit()).first()[0]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it is small enough; otherwise it is shuffled.

    Deciding before the join starts avoids shuffling the other side, which adaptive query execution
    would already have started to do.
    """
    df = materialize(df)
    return broadcast(df) if fits_broadcast(df) else df


def rows_fit_broadcast(count: int, row_bytes: int) -> bool:
    """Return whether ``count`` rows of at most ``row_bytes`` each fit the broadcast limit."""
    return count * (row_bytes + _ROW_OVERHEAD_BYTES) <= BROADCAST_BYTES


def bitmaps_fit_broadcast(count: int) -> bool:
    """Return whether ``count`` bitmaps fit the broadcast limit."""
    return rows_fit_broadcast(count, BITMAP_BITS // 8)


def semi_join_by_bitmaps(
    rows: DataFrame, lookup_df: DataFrame, join_key: Column, blocks: int
) -> DataFrame:
    """Return the ``rows`` whose integer ``join_key`` also occurs in ``lookup_df``.

    Keys must be non-negative and fall in at most ``blocks`` blocks of ``BITMAP_BITS``. Each block is encoded
    as a bitmap, so ``rows`` is only shuffled when the blocks span hundreds of millions of possible keys.
    """
    bit_index = join_key % BITMAP_BITS
    bitmaps = lookup_df.groupBy((join_key - bit_index).alias("_block")).agg(
        bitmap_construct_agg(bit_index).alias("_bitmap")
    )
    byte = substring("_bitmap", shiftright(bit_index, 3).cast("int") + 1, 1)
    is_set = (
        bit_get(conv(F.hex(byte), 16, 10).cast("int"), (bit_index % 8).cast("int")) == 1
    )
    build_side = broadcast(bitmaps) if bitmaps_fit_broadcast(blocks) else bitmaps
    return rows.join(
        build_side, (join_key - bit_index == col("_block")) & is_set, "left_semi"
    )


def prefilter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``stored``, keeping every row whose key is in ``batch``. Unmatched rows may remain.

    Min/max filters on integer and timestamp keys let the scan skip whole files. A small batch's keys
    are also broadcast and applied during the scan, which avoids shuffling a large table to match a
    few rows. For a large batch, only bitmaps of the hashed keys are broadcast.
    """
    batch_keys = batch.select(*keys)
    integer_keys = [
        field.name
        for field in batch_keys.schema
        if isinstance(field.dataType, IntegralType)
    ]
    timestamp_keys = [
        field.name
        for field in batch_keys.schema
        if isinstance(field.dataType, TimestampType)
    ]
    range_columns = [*integer_keys, *map(unix_micros, timestamp_keys)]
    min_max_exprs = [array(F.min(key), F.max(key)) for key in range_columns]
    can_broadcast, count, *ranges = batch_keys.agg(
        _within_broadcast_limit(), F.count(keys[0]), *min_max_exprs
    ).first()
    for key, bounds in zip([*integer_keys, *timestamp_keys], ranges):
        if key in timestamp_keys:
            bounds = [timestamp_micros(lit(bound).cast("long")) for bound in bounds]
        stored = stored.filter(col(key).between(*bounds))
    if can_broadcast:
        return stored.join(broadcast(batch_keys), list(keys), "left_semi")
    blocks = 1 + count * _PREFILTER_BITS_PER_KEY // BITMAP_BITS
    # Key types must match because equal values of different types hash differently.
    if (
        not bitmaps_fit_broadcast(blocks)
        or stored.select(*keys).dtypes != batch_keys.dtypes
    ):
        return stored
    return semi_join_by_bitmaps(
        stored, batch_keys, pmod(xxhash64(*keys), lit(blocks * BITMAP_BITS)), blocks
    )


def salt(*columns: Column | str, buckets: int = _SALTS_PER_KEY) -> Column:
    """Hash ``columns`` into a deterministic salt that distributes a key's rows across tasks."""
    return pmod(F.hash(*columns), lit(buckets))


def build_salted_summaries(
    rows: DataFrame, key: str, salt_col: Column, *aggregations: Column
) -> DataFrame:
    """Compute ``aggregations`` per key and replicate the result for each of the key's ``salt_col`` values.

    A key with a single row gets a single copy, so only hot keys are heavily replicated.
    """
    per_key = rows.groupBy(key).agg(*aggregations, collect_set(salt_col).alias(SALT))
    return per_key.withColumn(SALT, explode(SALT))


def join_salted(
    rows: DataFrame,
    summaries: DataFrame,
    key: str,
    salt_col: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to the output of :func:`build_salted_summaries` on key and salt to avoid skew."""
    return rows.withColumn(SALT, salt_col).join(summaries, [key, SALT], how).drop(SALT)
