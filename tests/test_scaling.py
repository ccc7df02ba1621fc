"""Scalability tests for skew handling, single-pass parsing, column pruning and predicate pushdown."""

import random
import re
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, repeat, spark_partition_id, when

from event_refinery.operators import clusters, joins, ordering
from event_refinery.operators.basic_validation import countable_events
from event_refinery.operators.joins import (
    BROADCAST_BYTES,
    broadcast_if_small,
    join_salted,
    prefilter_by_batch_keys,
    salt,
    build_salted_summaries,
)
from event_refinery.operators.normalization import claimed_event_ids
from event_refinery.operators.ordering import (
    CHUNK,
    with_balanced_chunks,
    with_max_before,
    with_min_after,
)
from event_refinery.operators.strict_validation import (
    check_keys,
    check_payloads,
    valid_publications,
    validate_strictly,
)
from event_refinery.plans import jobs, log_health, reservations
from event_refinery.plans.sql import load_query
from event_refinery.schemas import POSITION_COLUMNS
from event_refinery.sources.dataset import Dataset
from event_refinery.streaming.curation_batch import Batch
from tests.builders import make_bronze_df, collect_rows
from tests.comparison import assert_matches_sql

PARSERS = [
    valid_publications,
    countable_events,
    check_payloads,
    check_keys,
    claimed_event_ids,
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def always_shuffling(spark):
    """Disable auto-broadcast and AQE to simulate tables too large to broadcast or coalesce."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    id_col = col("id")
    return spark.range(8_000).select(
        "id",
        when(id_col % 2 == 0, 0).otherwise(id_col % 499).alias("key"),
        when(id_col % 37 == 0, F.hash(id_col)).alias("value"),
    )


def max_group_size(df, group_col):
    return df.groupBy(group_col).count().agg(F.max("count")).first()[0]


def test_salted_join_spreads_hot_key_across_partitions(skewed, always_shuffling):
    sizes_df = build_salted_summaries(
        skewed, "key", salt("id"), count("*").alias("size")
    )
    joined_df = join_salted(skewed, sizes_df, "key", salt("id"))
    expected_df = skewed.withColumn("size", count("*").over(Window.partitionBy("key")))
    assert collect_rows(joined_df, "id") == collect_rows(expected_df, "id")
    assert max_group_size(joined_df, spark_partition_id()) < 1_400


def test_chunked_scans_match_unchunked_windows(skewed, always_shuffling, monkeypatch):
    monkeypatch.setattr(ordering, "CHUNK_BITS", 5)
    chunked_df = with_balanced_chunks(skewed, ["key"], ["id"])
    assert max_group_size(chunked_df, CHUNK) == 2**5

    actual_df = with_max_before(chunked_df, ["key"], ["id"], "before", col("value"))
    actual_df = with_min_after(actual_df, ["key"], ["id"], "after", col("value"))
    key_window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.withColumns(
        {
            "before": F.max("value").over(
                key_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "after": F.min("value").over(
                key_window.rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )
    assert collect_rows(actual_df.drop(CHUNK), "id") == collect_rows(expected_df, "id")


@pytest.mark.parametrize(
    "report",
    [
        reservations.peak_open_holds,
        reservations.sold_out_episodes,
        reservations.rejection_recovery,
    ],
)
def test_ordered_reports_are_independent_of_chunk_boundaries(
    spark, awkward_data, monkeypatch, report
):
    monkeypatch.setattr(ordering, "CHUNK_BITS", 1)
    assert_matches_sql(
        report(spark, awkward_data), awkward_data, load_query(report.__name__)
    )


@pytest.mark.parametrize(
    ("row_bytes", "is_broadcast"), [(100, True), (BROADCAST_BYTES // 10, False)]
)
def test_broadcast_depends_on_measured_size(
    spark, skewed, always_shuffling, plan_of, row_bytes, is_broadcast
):
    lookup_df = spark.range(10).withColumn(
        "text", repeat(col("id").cast("string"), row_bytes)
    )
    joined_df = skewed.join(broadcast_if_small(lookup_df), "id")
    assert ("BroadcastHashJoin" in plan_of(joined_df)) == is_broadcast
    assert joined_df.count() == 10


@pytest.mark.parametrize("report", [reservations.rejection_recovery])
def test_result_survives_loss_of_shuffle_output_and_cached_blocks(
    spark, awkward_data, report
):
    result_df = report(spark, awkward_data)
    collect_rows(result_df)

    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in list(spark._jsc.getPersistentRDDs().values()):
        rdd.unpersist(True)
    assert_matches_sql(result_df, awkward_data, load_query(report.__name__))


def test_clustering_converges_quickly_on_long_chains_and_high_degree_nodes(
    spark, monkeypatch
):
    length = 20_000
    chain = [
        f"chain-{number:05d}"
        for number in random.Random(1).sample(range(length), length)
    ]
    edges = [
        (f"link-{index}", hold_id)
        for index in range(length - 1)
        for hold_id in chain[index : index + 2]
    ]
    edges += [("hub", f"spoke-{number:04d}") for number in range(3_000)] + [
        ("alone", "x"),
        ("alone", None),
    ]

    convergence_spy = Mock(wraps=clusters._are_stars)
    monkeypatch.setattr(clusters, "_are_stars", convergence_spy)
    clusters_df = clusters.cluster_holds_by_shared_event_id(
        spark.createDataFrame(edges * 2, "eventId string, holdId string")
    )

    sizes = collect_rows(
        clusters_df.groupBy("cluster_id", "cluster_size").count(), "cluster_id"
    )
    assert [tuple(row.values()) for row in sizes] == [
        ("chain-00000", length, length),
        ("spoke-0000", 3_000, 3_000),
    ]
    assert convergence_spy.call_count < 16


@pytest.mark.parametrize("operator", PARSERS)
def test_filtering_on_validation_result_parses_each_message_once_in_jvm(
    spark, sample_data, plan_of, operator
):
    plan = plan_of(operator(Dataset(spark, sample_data).bronze.read()))
    assert plan.count("regexp_replace(value") == plan.count(r"(?s)\A\{") == 1
    assert plan.count("from_json(") <= 3
    assert "Python" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("operator", PARSERS)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, sample_data, always_shuffling, capsys, operator
):
    operator(Dataset(spark, sample_data).bronze.read()).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


@pytest.mark.parametrize("report", [reservations.top_resources_per_hour])
def test_rank_limits_apply_before_shuffle(spark, sample_data, plan_of, report):
    assert ", Partial" in plan_of(report(spark, sample_data))


def test_scans_prune_columns_and_push_down_filters(spark, sample_data, plan_of):
    assert "value:string" not in plan_of(log_health.offset_gaps(spark, sample_data))
    plan = plan_of(reservations.top_resources_per_hour(spark, sample_data))
    assert "canonical_json" not in plan
    assert "PushedFilters: [In(eventType" in plan


def test_curation_does_not_hash_sort_or_shuffle_history(
    spark, sample_data, workspace, always_shuffling
):
    job = jobs.build_curation_job_on_copies(spark, sample_data)
    job.index.catch_up()
    decisions_df = Batch(validate_strictly(job.source.read()), workspace).rulings(
        job.index.table
    )
    node = decisions_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "ShuffledHashJoin":
        node = node.children().head()
    batch_plan = node.left().toString()
    history_plan = node.right().toString()
    assert "Bucketed: true" in history_plan
    assert not re.search("Exchange|Sort|sha2", history_plan)
    assert not re.search(r"canonical_json|value#", batch_plan)


def test_curation_batch_stays_within_spark_job_limit(spark, sample_data):
    job = jobs.build_curation_job_on_copies(spark, sample_data)
    scheduler = spark._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    job.run_available()
    assert scheduler.numTotalJobs() - jobs_before <= 14


def test_position_lookups_push_down_range_filters(spark, sample_data, plan_of):
    bronze_df = Dataset(spark, sample_data).bronze.read()
    plan = plan_of(
        prefilter_by_batch_keys(
            bronze_df, make_bronze_df(spark, "abc"), POSITION_COLUMNS
        )
    )
    assert "GreaterThanOrEqual(offset,0), LessThanOrEqual(offset,2)" in plan
    assert "GreaterThanOrEqual(timestamp," in plan_of(
        prefilter_by_batch_keys(bronze_df, make_bronze_df(spark, "abc"), ["timestamp"])
    )
    assert "GreaterThanOrEqual(offset," in plan_of(
        log_health.landing_audit(spark, sample_data)
    )


def test_history_is_prefiltered_when_batch_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    history_df = spark.range(50_000).select(col("id").cast("string").alias("eventId"))
    batch_df = spark.range(0, 50_000, 50).select(
        when(col("id") > 0, col("id").cast("string")).alias("eventId")
    )
    candidate_ids = {
        int(row.eventId)
        for row in prefilter_by_batch_keys(history_df, batch_df, ["eventId"]).collect()
    }
    assert candidate_ids >= set(range(50, 50_000, 50))
    assert len(candidate_ids) < 5_000

    int_keys_df = spark.range(1_000).select(col("id").cast("int"))
    assert (
        prefilter_by_batch_keys(spark.range(50_000), int_keys_df, ["id"]).count()
        == 1_000
    )
