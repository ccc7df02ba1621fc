"""Tests for the bucketed duplicate search: hop count independence, hot key handling and deterministic recomputation."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from event_refinery.llm import repeats
from event_refinery.llm.arrays import mix64
from event_refinery.llm.passages import remove_repeated_passages
from event_refinery.llm.repeated_windows import remove_repeated_bytes
from event_refinery.llm.repeats import RepeatSearch, find_repeats, records
from event_refinery.llm.reports import read_table
from event_refinery.llm.tasks import map_groups

ROWS, TASKS = 60_000, 6


def make_duplicate_row_search():
    """Build a search for rows whose value also occurs under a smaller ID, reporting each match's local group size."""
    occurrence_dtype = np.dtype([("key", "<u8"), ("doc_id", "<i8")])
    match_dtype = np.dtype([("doc_id", "<i8"), ("met", "<i8")])

    def extract_occurrences(batches):
        for batch in batches:
            yield records(
                occurrence_dtype,
                key=mix64(batch["value"].to_numpy()),
                doc_id=batch["id"].to_numpy(),
            )

    def deduplicate(occurrences):
        occurrences = np.sort(occurrences)
        _, first_indices, counts = np.unique(
            occurrences["key"], return_index=True, return_counts=True
        )
        return occurrences[first_indices], np.delete(
            records(
                match_dtype, doc_id=occurrences["doc_id"], met=np.repeat(counts, counts)
            ),
            first_indices,
        )

    def to_columns(matches):
        return {name: matches[name].copy() for name in match_dtype.names}

    return RepeatSearch(
        occurrence_dtype,
        match_dtype,
        extract_occurrences,
        deduplicate,
        to_columns,
        "doc_id long, met long",
    )


@pytest.mark.parametrize(
    ("hop_bits", "slice_bytes"), [(2, 2**20), (12, 2**20), (12, 2000)]
)
def test_hot_key_is_not_concentrated_in_one_task(
    spark, monkeypatch, hop_bits, slice_bytes
):
    monkeypatch.setattr(repeats, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(repeats, "HOP_BITS", hop_bits)
    value_col = when(col("id") % 3 == 0, 0).otherwise(col("id") % 45_000)
    skewed_df = spark.range(ROWS, numPartitions=TASKS).withColumn("value", value_col)
    matches = find_repeats(skewed_df, make_duplicate_row_search(), buckets=32).toArrow()
    assert sorted(matches["doc_id"].to_pylist()) == [
        n for n in range(1, ROWS) if n % 3 == 0 or n >= 45_000
    ]
    assert max(matches["met"].to_pylist()) <= ROWS / 3 / TASKS + 1


def test_shuffle_group_size_is_bounded(spark, monkeypatch):
    max_group_fractions = []

    def map_groups_spy(blocks_df, keys, *args):
        sizes_df = blocks_df.groupBy(*keys).agg(F.sum(length("payload")).alias("size"))
        max_group_fractions.append(
            sizes_df.agg(F.max("size") / F.sum("size")).first()[0]
        )
        return map_groups(blocks_df, keys, *args)

    monkeypatch.setattr(repeats, "HOP_BITS", 3)
    monkeypatch.setattr(repeats, "map_groups", map_groups_spy)
    find_repeats(
        spark.range(ROWS, numPartitions=64).withColumn("value", col("id") % 5000),
        make_duplicate_row_search(),
        64,
    )
    assert len(max_group_fractions) >= 4 and max(max_group_fractions) < 4 / 64


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_recomputing_lost_shuffle_outputs_gives_same_result(
    spark, sample_data, operator
):
    result_df = operator(read_table(spark, sample_data, "documents"))
    tracker = spark._jsc.sc().env().mapOutputTracker()
    first_shuffle_id = spark._jsc.sc().newShuffleId() + 1
    expected = sorted(result_df.collect())

    n_lost_outputs = 0
    for shuffle_id in filter(
        tracker.containsShuffle, range(first_shuffle_id, spark._jsc.sc().newShuffleId())
    ):
        map_statuses = tracker.shuffleStatuses().apply(shuffle_id).mapStatuses()
        for map_index in range(0, len(map_statuses), 2):
            tracker.unregisterMapOutput(
                shuffle_id, map_index, map_statuses[map_index].location()
            )
            n_lost_outputs += 1
    assert n_lost_outputs > 4
    assert sorted(result_df.collect()) == expected
