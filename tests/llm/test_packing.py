import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from event_refinery.llm import reports
from event_refinery.llm.packing import (
    assemble_sequences,
    best_fit,
    tokenize_and_chunk,
    pack_chunks,
)
from event_refinery.llm.tokenization import TokenizerFile
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_docs_df, edge_case_texts


def count_gapless_sequences(rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def pack_lengths(spark, lengths, **pack_options):
    schema = "length int, item string, row string, offset string"
    chunks_df = spark.createDataFrame([(n, "a", "b", "c") for n in lengths], schema)
    rows = pack_chunks(chunks_df, 100, **pack_options).collect()
    assert Counter((row.length, row.item, row.row) for row in rows) == Counter(
        (n, "a", "b") for n in lengths
    )
    return count_gapless_sequences(rows, 100)


@given(st.lists(st.integers(1, 30)))
def test_best_fit_chooses_fullest_bin(lengths):
    lengths = sorted(lengths, reverse=True)
    bin_loads = Counter()
    for length, bin_id, offset in zip(lengths, *best_fit(lengths, 30)):
        assert offset == bin_loads[bin_id]
        bin_loads[bin_id] += length
    assert sorted(bin_loads.values()) == brute_force.best_fit_bins(lengths, 30)


def test_best_fit_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError):
        best_fit([31], 30)


def test_report_contains_all_chunks_and_matches_best_fit_sequence_count(
    spark, sample_data, sample_texts, library_ids
):
    expected = []
    for doc_id, text in sample_texts.items():
        token_ids = np.array([*library_ids(text), 0], "<u4")
        for chunk_index, start in enumerate(range(0, len(token_ids), 2048)):
            chunk = token_ids[start : start + 2048]
            expected.append((doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)))
    rows = reports.packed_sequences(spark, sample_data).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert count_gapless_sequences(rows, 2048) == len(
        brute_force.best_fit_bins([row.length for row in rows], 2048)
    )


def test_merging_underfull_sequences_approximates_global_packing(spark):
    lengths = random.Random(1).choices(range(1, 50), k=2000)
    merged_count = pack_lengths(spark, lengths, group_items=40, nearly_full=0.9)
    assert merged_count < pack_lengths(spark, lengths, group_items=40, nearly_full=0)
    assert merged_count <= 1.03 * len(brute_force.best_fit_bins(lengths, 100))


def test_packs_chunks_over_half_capacity_and_with_zero_or_null_length(spark):
    assert pack_lengths(spark, [51] * 200 + [100, 0, None], group_items=20) == 201


def test_packing_avoids_payload_shuffles_and_broadcasts(spark, capsys):
    columns = (
        "id",
        "1 + id * id % 97 AS length",
        "CAST(CAST(id AS string) AS binary) AS token_ids",
    )
    tables_before = spark.catalog.listTables()
    packed_df = pack_chunks(
        spark.range(20_000, numPartitions=2).selectExpr(*columns), 100
    )
    rows = packed_df.collect()
    assert sorted(row[:3] for row in rows) == [
        (n, 1 + n * n % 97, str(n).encode()) for n in range(20_000)
    ]
    assert (
        count_gapless_sequences(rows, 100)
        <= 1.03 * sum(row.length for row in rows) / 100
    )
    assert spark.catalog.listTables() == tables_before
    packed_df.explain("formatted")
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any("row#" in columns for columns in shuffle_inputs)
    assert "Broadcast" not in plan


def test_edge_case_texts_and_duplicate_rows_round_trip_through_packing(
    spark, library_ids
):
    texts = edge_case_texts() | {100: "a " * 63, 101: "a " * 64}
    docs_df = make_edge_case_docs_df(spark, texts)
    packed_df = pack_chunks(
        tokenize_and_chunk(
            docs_df.union(docs_df), TokenizerFile.read(reports.TOKENIZER), 7, 64
        ),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    unpacked_counts = Counter(
        (
            row.doc_id,
            row.start,
            *sequences[row.sequence_id][row.offset : row.offset + row.length].tolist(),
        )
        for row in packed_df.collect()
    )
    token_ids_by_doc = {
        doc_id: [*library_ids(text), 7] for doc_id, text in texts.items()
    }
    expected_chunks = [
        (n, start, *ids[start : start + 64])
        for n, ids in token_ids_by_doc.items()
        for start in range(0, len(ids), 64)
    ]
    assert unpacked_counts == dict.fromkeys(expected_chunks, 2)
