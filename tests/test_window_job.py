from dataclasses import replace
from datetime import timedelta
from threading import Timer

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from event_refinery.operators.basic_validation import countable_events
from event_refinery.operators.window_metrics import compute_batch_window_metrics
from event_refinery.plans.jobs import window_metrics_job
from event_refinery.plans.metrics import window_metrics_batch
from event_refinery.schemas import BRONZE, INVALID_ROW, WINDOW_METRICS
from event_refinery.sources.tables import Table, TableNotReadyError
from event_refinery.streaming.window_job import WindowMetricsJob
from tests.builders import (
    NOON,
    at,
    commit,
    make_df,
    to_iso,
    message,
    make_bronze_row,
    collect_rows,
)
from tests.comparison import (
    assert_streamed_windows,
    expected,
    is_estimate_within_tolerance,
)


@pytest.fixture
def arguments(workspace):
    return {
        "source": workspace.table("bronze", BRONZE),
        "windows": workspace.table("windows", WINDOW_METRICS),
        "invalid": workspace.table("invalid", INVALID_ROW),
        "checkpoint": workspace.path("checkpoint"),
    }


@pytest.fixture
def job(arguments):
    return WindowMetricsJob(**arguments)


def make_bronze_row_at(event_number, minutes, **overrides):
    return make_bronze_row(
        message(event_number, occurredAt=to_iso(at(minutes)), **overrides),
        offset=100 * event_number + int(minutes),
    )


def counts(windows):
    """Return (start in minutes after noon, event count, distinct users) for each window."""
    return [
        (
            (row["window_start"] - NOON) / timedelta(minutes=1),
            row["event_count"],
            row["distinct_users"],
        )
        for row in collect_rows(windows, "window_start")
    ]


def test_batch_windows_are_start_inclusive_and_keep_first_record_per_event_id(spark):
    rows = [
        make_bronze_row_at(1, 4.99),
        make_bronze_row_at(1, 4.99),
        make_bronze_row_at(2, 5),
        make_bronze_row_at(3, 6, holderRef="Ana"),
        make_bronze_row_at(3, 20) | {"timestamp": at(1)},
    ]
    assert counts(
        compute_batch_window_metrics(countable_events(make_df(spark, rows)))
    ) == [(0, 1, 1), (5, 2, 2)]


def test_batch_metrics_have_exact_event_counts_and_approximate_user_counts(
    spark, dataset
):
    actual_rows = collect_rows(
        window_metrics_batch(spark, dataset), "window_start", "event_type"
    )
    expected_rows = sorted(
        expected(dataset, "exact_window_metrics"),
        key=lambda row: (row["window_start"], row["event_type"]),
    )
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert is_estimate_within_tolerance(
            row.pop("distinct_users"), expected_row.pop("distinct_users")
        )
        assert row == expected_row


def test_snapshot_run_emits_all_closed_windows(spark, dataset):
    valid_rows = [row for row in expected(dataset, "basic_validation") if row["valid"]]
    assert_streamed_windows(
        collect_rows(window_metrics_job(spark, dataset)), [valid_rows]
    )


def test_events_at_or_before_epoch_are_not_late_in_first_batch(job):
    timestamps = [
        "0001-01-02",
        "1969-12-31T23:59:59Z",
        "1970-01-01T00:00:00Z",
        "9999-12-31",
    ]
    commit(
        job.source,
        [
            make_bronze_row(message(index, occurredAt=timestamp), index)
            for index, timestamp in enumerate(timestamps)
        ],
    )
    job.run_available()
    assert [
        row["window_start"].year
        for row in collect_rows(job.windows.read(), "window_start")
    ] == [1, 1969, 1970]


def test_late_rows_count_only_within_watermark_and_invalid_rows_do_not_advance_it(job):
    batches = [
        [make_bronze_row_at(2, 8), make_bronze_row_at(9, 600, eventVersion=2)],
        [
            make_bronze_row_at(3, 3),
            make_bronze_row_at(4, 3.5, holderRef="bo"),
            make_bronze_row_at(5, 10),
        ],
        [make_bronze_row_at(6, 4)],
    ]
    commit(job.source, [make_bronze_row_at(1, 1)])
    with job.running() as queries:
        for batch in batches:
            commit(job.source, batch)
            for query in queries:
                query.processAllAvailable()
    assert counts(job.windows.read()) == [(0, 2, 2)]
    assert [row["validation_error"] for row in collect_rows(job.invalid.read())] == [
        "unsupported_event_version"
    ]


def test_open_windows_deduplication_state_and_watermark_survive_restarts(job):
    commit(job.source, [make_bronze_row_at(1, 1), make_bronze_row_at(2, 7)])
    job.run_available()
    assert counts(job.windows.read()) == []

    commit(
        job.source,
        [
            make_bronze_row_at(1, 4),
            make_bronze_row_at(3, 2),
            make_bronze_row_at(4, 4),
            make_bronze_row_at(5, 11),
        ],
    )
    job.run_available()
    job.run_available()
    assert counts(job.windows.read()) == [(0, 2, 1)]


def test_rate_limit_drops_no_events_from_out_of_order_snapshot(arguments):
    job = WindowMetricsJob(**arguments, max_per_trigger=1)
    for rows in (
        [make_bronze_row_at(3, 60)],
        [make_bronze_row_at(2, 30), make_bronze_row("{")],
        [make_bronze_row_at(1, 0), make_bronze_row_at(2, 30)],
    ):
        commit(job.source, rows)
    job.run_available()
    assert counts(job.windows.read()) == [(0, 1, 1), (30, 1, 1)]

    commit(job.source, [make_bronze_row_at(4, 31), make_bronze_row_at(5, 90)])
    job.run_available()
    assert counts(job.windows.read()) == [(0, 1, 1), (30, 1, 1), (60, 1, 1)]
    assert job.invalid.read().count() == 1


def test_adding_rate_limit_to_existing_checkpoint_drops_no_backlog_events(job):
    commit(job.source, [make_bronze_row_at(1, 0)])
    job.run_available()
    for backlog in ((90, 60, 30), (180, 150, 120)):
        for minutes in backlog:
            commit(job.source, [make_bronze_row_at(minutes, minutes)])
        replace(job, max_per_trigger=1).run_available()
    assert counts(job.windows.read()) == [
        (minutes, 1, 1) for minutes in range(0, 180, 30)
    ]


def test_job_waits_for_bronze_and_stores_all_invalid_rows_by_default(job):
    job = replace(job, invalid=None)
    with pytest.raises(TableNotReadyError):
        job.run_available(patience=timedelta(0))

    invalid_json = "not json " * 30
    Timer(
        0.5,
        commit,
        [job.source, [make_bronze_row(invalid_json, offset) for offset in range(100)]],
    ).start()
    job.run_available()
    assert [row["value"] for row in collect_rows(job.side_table.read())] == [
        invalid_json
    ] * 100


def test_late_rows_are_logged(job, caplog):
    for rows in (
        [make_bronze_row_at(1, 60)],
        [make_bronze_row_at(2, 0), make_bronze_row_at(3, 1), make_bronze_row_at(4, 59)],
    ):
        commit(job.source, rows)
        job.run_available()
    assert (
        caplog.text.count("late rows") == caplog.text.count("dropped 2 late rows") == 1
    )


class FailingSink(Table):
    def stream_writer(self, df, checkpoint):
        failing_df = df.withColumn(df.columns[0], raise_error("no room").cast("string"))
        return super().stream_writer(failing_df, checkpoint)


@pytest.mark.parametrize("sink", ["windows", "invalid"])
def test_failure_in_either_stream_stops_both(spark, job, sink):
    table = getattr(job, sink)
    commit(
        job.source,
        [make_bronze_row_at(1, 0), make_bronze_row_at(2, 30), make_bronze_row("{")],
    )
    with pytest.raises(StreamingQueryException, match="no room"):
        replace(job, **{sink: FailingSink(spark, table.path, table.schema)}).run()
    assert spark.streams.active == []
