"""A Bloom filter of event ids, stored as a DataFrame so it never has to fit on one machine.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): each id hashes to one row of eight
64-bit words and sets one bit per word. It is built with an aggregation and probed with an equi-join
on the block index.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_WORDS = [f"word_{index}" for index in range(8)]

# At 48 ids per block, each id takes about 1.5 bytes and the false positive rate is under 1%.
_IDS_PER_BLOCK = 48


def _block_index(block_count: int) -> Column:
    return pmod(xxhash64("eventId"), lit(block_count)).alias("block")


def _bit_mask(word_index: int) -> Column:
    """Return the id's single-bit mask for the given word, selected by six bits of a second hash."""
    position = shiftright(xxhash64(lit("bits"), "eventId"), 6 * word_index).bitwiseAND(
        63
    )
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


@dataclass(frozen=True)
class IdFilter:
    """A Bloom filter holding only its non-empty ``blocks``, out of ``block_count``. Save ``blocks`` to reuse it."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, events: DataFrame, capacity: int | None = None) -> "IdFilter":
        """Build a filter from the ids in ``events``, sized for ``capacity`` ids (default: the row count)."""
        capacity = events.count() if capacity is None else capacity
        block_count = max(1, math.ceil(capacity / _IDS_PER_BLOCK))
        return cls._merged(cls._bits_of(events, block_count), block_count)

    @classmethod
    def from_stored(cls, blocks: DataFrame) -> "IdFilter":
        """Restore a filter from previously saved ``blocks``."""
        first_rows = blocks.select("block_count").head(1)
        return cls(blocks, first_rows[0].block_count if first_rows else 1)

    def including(self, events: DataFrame) -> "IdFilter":
        """Return a new filter that also contains the ids in ``events``.

        Exceeding the capacity raises the false positive rate but never causes false negatives.
        """
        masks = self._bits_of(events, self.block_count)
        return self._merged(
            self.blocks.select(*masks.columns).union(masks), self.block_count
        )

    def screen(self, df: DataFrame) -> DataFrame:
        """Return each distinct ``eventId`` in ``df`` with ``maybe_known``, false only if the id is definitely new."""
        all_bits_set = reduce(
            and_,
            (
                col(word).bitwiseAND(_bit_mask(index)) != 0
                for index, word in enumerate(_WORDS)
            ),
        )
        return (
            df.select("eventId")
            .distinct()
            .select("eventId", _block_index(self.block_count))
            .join(self.blocks, "block", "left")
            .select("eventId", all_bits_set.eqNullSafe(True).alias("maybe_known"))
        )

    @staticmethod
    def _bits_of(events: DataFrame, block_count: int) -> DataFrame:
        masks = [_bit_mask(index).alias(word) for index, word in enumerate(_WORDS)]
        return events.select(_block_index(block_count), *masks)

    @classmethod
    def _merged(cls, masks: DataFrame, block_count: int) -> "IdFilter":
        blocks = masks.groupBy("block").agg(
            *(bit_or(word).alias(word) for word in _WORDS)
        )
        return cls(
            blocks.withColumn("block_count", lit(block_count).cast("long")), block_count
        )
