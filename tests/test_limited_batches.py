"""Test that a per-trigger limit does not affect a watermarked job's output, regardless of file order."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from event_refinery.operators.basic_validation import countable_events
from event_refinery.operators.strict_validation import valid_publications
from event_refinery.plans.sql import load_query
from event_refinery.schemas import WINDOW_METRICS
from event_refinery.sources.dataset import Dataset
from event_refinery.streaming import derived
from event_refinery.streaming.window_job import WindowMetricsJob
from tests.builders import count_batches, collect_rows
from tests.comparison import assert_matches_sql, assert_streamed_windows, expected

FILE_COUNT = 4


@pytest.fixture
def run_file_by_file(spark, sample_data, workspace):
    """Run a job over a shuffled sample table, stopping it once in the middle of the snapshot."""

    def run_job(job_factory, table_name):
        sample_df = getattr(Dataset(spark, sample_data), table_name).read()
        source = workspace.store(
            "source", sample_df.repartition(FILE_COUNT, F.hash("offset"))
        )
        job = job_factory(
            source=source, checkpoint=workspace.path("checkpoint"), max_per_trigger=1
        )
        job.prepare(keep_going=lambda: count_batches(job.output_checkpoint) == 0)
        assert 0 < count_batches(job.output_checkpoint) < FILE_COUNT
        job.run_available()
        assert count_batches(job.output_checkpoint) > FILE_COUNT
        return job

    return run_job


def derived_job_factory(workspace, derive):
    return partial(
        derived.DerivedTableJob, derive=derive, location=workspace.path("table")
    )


@pytest.mark.parametrize(
    ("derive", "table", "name"),
    [
        (derived.resource_window_metrics, "events", "resource_window_metrics"),
        (derived.rejection_rates, "events", "sliding_rejection_rates"),
        (derived.holder_sessions, "events", "holder_sessions"),
        (derived.hold_confirmations, "events", "hold_confirmations"),
        (derived.violation_rates, "bronze", "violation_rates"),
    ],
)
def test_derived_tables(run_file_by_file, workspace, sample_data, derive, table, name):
    job = run_file_by_file(derived_job_factory(workspace, derive), table)
    assert_matches_sql(job.table.read(), sample_data, load_query(name))


def test_bounded_deduplication_emits_each_id_once(run_file_by_file, workspace):
    job = run_file_by_file(
        derived_job_factory(workspace, derived.recent_sightings), "bronze"
    )
    expected_ids_df = valid_publications(job.source.read()).select("eventId").distinct()
    assert collect_rows(job.table.read().select("eventId"), "eventId") == collect_rows(
        expected_ids_df, "eventId"
    )


def test_window_metrics_output_and_state_size(run_file_by_file, workspace, sample_data):
    job = run_file_by_file(
        partial(WindowMetricsJob, windows=workspace.table("windows", WINDOW_METRICS)),
        "bronze",
    )
    valid_rows = [
        row for row in expected(sample_data, "basic_validation") if row["valid"]
    ]
    assert_streamed_windows(collect_rows(job.windows.read()), [valid_rows])

    job.source.append(job.source.read().limit(0))
    with job.running(available_now=True) as (query, _):
        query.awaitTermination()
        state_row_counts = {
            operator.operatorName: operator.numRowsTotal
            for operator in query.lastProgress.stateOperators
        }
    assert (
        state_row_counts["dedupe"]
        == countable_events(job.source.read()).select("eventId").distinct().count()
    )
    assert state_row_counts["dedupeWithinWatermark"] < 0.01 * state_row_counts["dedupe"]
