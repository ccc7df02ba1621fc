import random

import numpy as np
import pytest

from event_refinery.llm import near_duplicates, reports
from event_refinery.llm.arrays import lengths_to_offsets, mix64
from event_refinery.llm.near_duplicates import (
    group_near_duplicates,
    remove_near_duplicates,
)
from event_refinery.llm.superminhash import compute_signatures
from event_refinery.llm.union_find import find_connected_components
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_docs_df,
    collect_by_doc_id,
    edited,
    make_docs_df,
    edge_case_texts,
    generate_text,
)


def collect_duplicate_groups(df):
    return collect_by_doc_id(df, "n_shingles", "component_id")


def signature_without_early_exit(elements, num_slots):
    signature = [2**64 - 1] * num_slots
    for element in elements:
        permutation = list(range(num_slots))
        for step, random_bits in enumerate(
            mix64(element + np.arange(num_slots, dtype=np.uint64)).tolist()
        ):
            swap_index = step + ((random_bits >> 40) * (num_slots - step) >> 24)
            permutation[step], permutation[swap_index] = (
                permutation[swap_index],
                permutation[step],
            )
            signature[permutation[step]] = min(
                signature[permutation[step]], step << 40 | random_bits % 2**40
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    offsets = lengths_to_offsets(np.array([1, 0, 2, 7, 40, 400]))
    elements = mix64(np.arange(offsets[-1]))
    expected = [
        signature_without_early_exit(elements[start:end], 32)
        for start, end in zip(offsets, offsets[1:])
    ]
    assert compute_signatures(elements, offsets, 32).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = mix64(np.arange(3000 * 40)).reshape(3000, 40)
    left, right = (
        compute_signatures(subset.ravel(), np.arange(3001) * 30, 128)
        for subset in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.7 * 0.25 / 128


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_finds_connected_components_of_shuffled_chain_and_star_graphs(
    spark, links_per_task
):
    chain = random.Random(1).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 560)),
        (7000, 7000),
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "doc_id long, linked_to long"), links_per_task
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        range(1, 150), 0
    ) | dict.fromkeys([*range(501, 560), 999], 500)


def test_report_matches_brute_force(spark, sample_data, sample_texts):
    assert collect_duplicate_groups(
        reports.near_duplicate_groups(spark, sample_data)
    ) == brute_force.near_duplicate_groups(sample_texts)


def test_handles_edge_case_texts(spark):
    result_df = group_near_duplicates(make_edge_case_docs_df(spark, edge_case_texts()))
    assert collect_duplicate_groups(result_df) == brute_force.near_duplicate_groups(
        edge_case_texts()
    )
    assert all(
        row.kept == (row.doc_id == row.component_id) for row in result_df.collect()
    )


def test_similarity_threshold_is_exact_and_grouping_is_transitive(spark):
    def make_prefix(num_shingles, seed):
        return " ".join(generate_text(seed, 200).split()[: num_shingles + 4])

    texts = {
        1: make_prefix(100, 1),
        2: make_prefix(75, 1),
        3: make_prefix(57, 1),
        4: make_prefix(100, 2),
        5: make_prefix(74, 2),
    }
    assert collect_by_doc_id(
        group_near_duplicates(make_docs_df(spark, texts)), "component_id"
    ) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5}


def test_skewed_buckets_do_not_miss_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MIN_BLOCK_SHINGLES", 5_000)
    rng = random.Random(5)
    original = generate_text("original", 120)
    footer = generate_text("footer", 60)
    texts = [
        edited(original, rng.sample(range(0, 120, 6), rng.randint(2, 5)))
        for _ in range(300)
    ]
    texts += [
        f"{generate_text(n, rng.randint(5, 40))} {footer}" for n in range(200)
    ] + [generate_text("copy", 50)] * 250
    texts = dict(enumerate(rng.sample(texts, len(texts))))
    assert collect_duplicate_groups(
        group_near_duplicates(make_docs_df(spark, texts))
    ) == brute_force.near_duplicate_groups(texts)


def test_rows_with_same_doc_id_are_kept_or_removed_together(spark):
    docs_df = make_edge_case_docs_df(
        spark, {1: generate_text(1, 30), 2: generate_text(1, 30), 3: None}
    )
    deduplicated_df = remove_near_duplicates(docs_df.union(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 1, 3, 3]
