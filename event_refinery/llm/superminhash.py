"""Vectorized SuperMinHash signatures (Ertl, 2017) for batches of sets.

Each element generates its own random permutation of the signature slots and draws a candidate value between ``j``
and ``j + 1`` for its ``j``-th slot. Each slot keeps its minimum candidate. As with MinHash, two signatures match in
a slot with probability equal to the sets' Jaccard index. However, an element that is the minimum in one slot is less
likely to be the minimum in another, which lowers the variance, and a set can stop early once every slot is filled.
"""

import numpy as np

from event_refinery.llm.arrays import mix64, offsets_to_segment_ids

_EMPTY = np.iinfo(np.uint64).max
# Candidate values are fixed-point numbers: the step is the integer part, followed by this many fractional bits.
_FRACTION_BITS = 40


def compute_signatures(
    elements: np.ndarray, bounds: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return a row of ``num_slots`` values for each set of distinct hashes ``elements[bounds[i]:bounds[i + 1]]``."""
    signatures = np.full((len(bounds) - 1, num_slots), _EMPTY)
    set_ids = offsets_to_segment_ids(bounds)
    is_active = np.diff(bounds) > 0
    # Each element's slot permutation starts at its entry in ``row_offsets`` and gets one Fisher-Yates swap per step.
    permutations = row_offsets = None
    for step in range(num_slots):
        random_bits = mix64(elements + np.uint64(step))
        swap_idx = step + (
            (random_bits >> _FRACTION_BITS) * np.uint64(num_slots - step)
            >> 64 - _FRACTION_BITS
        ).view(np.int64)
        slot = swap_idx
        if step:
            slot = permutations[row_offsets + swap_idx]
            permutations[row_offsets + swap_idx] = permutations[row_offsets + step]
        candidates = random_bits & np.uint64(2**_FRACTION_BITS - 1) | np.uint64(
            step << _FRACTION_BITS
        )
        np.minimum.at(signatures.ravel(), set_ids * num_slots + slot, candidates)

        is_active[is_active] = signatures[is_active].max(axis=1) == _EMPTY
        active_idx = np.flatnonzero(is_active[set_ids])
        if not len(active_idx):
            break
        elements = elements[active_idx]
        set_ids = set_ids[active_idx]
        if step:
            row_offsets = row_offsets[active_idx]
        else:
            # Large sets finish in the first step, so their permutations never need to be materialized.
            permutations = np.tile(
                np.arange(num_slots, dtype=np.min_scalar_type(num_slots)),
                len(active_idx),
            )
            row_offsets = np.arange(len(active_idx)) * num_slots
            permutations[row_offsets + swap_idx[active_idx]] = 0
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive slots. Keys from different bands match only through hash collisions."""
    keys = np.broadcast_to(mix64(np.arange(num_bands)), (len(signatures), num_bands))
    for slot_values in np.moveaxis(
        signatures.reshape(len(signatures), num_bands, -1), 2, 0
    ):
        keys = mix64(keys ^ slot_values)
    return keys
