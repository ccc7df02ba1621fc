"""Multi-batch tests for streaming jobs other than the three core jobs, with a restart before each batch."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from event_refinery.contract.reservations import (
    CONFIRMED,
    HOLD_CREATED,
    REJECTED,
    RELEASED,
)
from event_refinery.functions.periods import MINUTE
from event_refinery.operators import deduplication
from event_refinery.schemas import BRONZE, EVENT
from event_refinery.sources.tables import IncompatibleWriterError
from event_refinery.streaming import derived
from event_refinery.streaming.overdue_job import OverdueHoldsJob
from event_refinery.streaming.upsert_jobs import HoldStateJob, WindowCountJob
from tests.builders import (
    at,
    commit,
    delete_checkpoint_commit,
    to_iso,
    message,
    make_bronze_row,
    collect_rows,
    make_event_row,
    make_uuid,
)


@pytest.fixture
def job_on(workspace):
    def make_job(job_type, schema=EVENT, **options):
        return job_type(
            source=workspace.table("source", schema),
            location=workspace.path("table"),
            checkpoint=workspace.path("checkpoint"),
            **options,
        )

    return make_job


def run(job, *rows):
    """Restart ``job`` with ``rows`` as its next batch and return the resulting state store row count."""
    commit(job.source, rows)
    with job.running(available_now=True) as (query,):
        query.awaitTermination()
        return sum(
            operator["numRowsTotal"]
            for operator in query.lastProgress["stateOperators"]
        )


def replay_batch(job, batch_id):
    delete_checkpoint_commit(job.checkpoint, batch_id)
    job.run_available()


def collect_table_rows(job, *columns):
    return sorted(
        tuple(row[name] for name in columns) for row in collect_rows(job.table.read())
    )


def test_open_window_distinct_user_count_is_exact_across_restart(job_on):
    job = job_on(derived.DerivedTableJob, derive=derived.resource_window_metrics)
    run(
        job,
        make_event_row(1, CONFIRMED, at(0)),
        make_event_row(2, CONFIRMED, at(1), holderRef="Ana"),
    )
    run(job, make_event_row(3, CONFIRMED, at(2)), make_event_row(4, CONFIRMED, at(10)))
    assert collect_table_rows(job, "window_start", "event_count", "distinct_users") == [
        (at(0), 3, 2)
    ]


def test_gap_equal_to_session_timeout_extends_session(job_on):
    job = job_on(derived.DerivedTableJob, derive=derived.holder_sessions)
    run(job, make_event_row(1, HOLD_CREATED, at(0)))
    run(
        job,
        make_event_row(2, CONFIRMED, at(30)),
        make_event_row(3, REJECTED, at(60, 1)),
    )
    run(job, make_event_row(4, REJECTED, at(200)))
    sessions = collect_table_rows(job, "session_start", "session_end", "event_count")
    assert sessions == [(at(0), at(60), 2), (at(60, 1), at(90, 1), 1)]


def test_confirmation_join_matches_out_of_order_events_and_evicts_expired_state(job_on):
    job = job_on(derived.DerivedTableJob, derive=derived.hold_confirmations)
    run(job, make_event_row(1, CONFIRMED, at(1)))
    state_row_count = run(job, make_event_row(2, HOLD_CREATED, at(-1), expiresAt=at(0)))
    next_day_events = [
        make_event_row(3, HOLD_CREATED, at(1440)),
        make_event_row(4, CONFIRMED, at(1500, 1)),
    ]
    assert run(job, *next_day_events) <= state_row_count
    assert collect_table_rows(job, "created_event_id", "wait_micros", "on_time") == [
        (make_uuid(2), 120_000_000, False)
    ]


def test_confirmation_join_matches_events_near_unix_epoch(job_on):
    job = job_on(derived.DerivedTableJob, derive=derived.hold_confirmations)
    created_at = datetime(1969, 12, 31, 22, tzinfo=UTC)
    confirmations = [
        make_event_row(2 + hours, CONFIRMED, created_at + timedelta(hours=hours))
        for hours in (-1, 1, 2)
    ]
    run(job, make_event_row(0, HOLD_CREATED, created_at), *confirmations)
    assert collect_table_rows(job, "confirmed_event_id") == [(make_uuid(3),)]


def test_skewed_join_key_produces_all_pairs_across_multiple_tasks(job_on):
    job = job_on(derived.DerivedTableJob, derive=derived.hold_confirmations)
    run(
        job,
        *(
            make_event_row(number, (HOLD_CREATED, CONFIRMED)[number % 2], at(1))
            for number in range(2000)
        ),
    )
    pairs_df = job.table.read()
    assert (
        pairs_df.count()
        == pairs_df.select("created_event_id", "confirmed_event_id").distinct().count()
        == 1000**2
    )
    assert (
        pairs_df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]
        < 0.35 * 1000**2
    )


def test_sliding_and_session_windows_retain_very_old_events(job_on):
    old_timestamps = [datetime(year, 6, 1, 12, tzinfo=UTC) for year in (1, 1969, 2024)]
    sessions_job = job_on(derived.DerivedTableJob, derive=derived.holder_sessions)
    run(
        sessions_job,
        *(
            make_event_row(number, REJECTED, ts)
            for number, ts in enumerate([*old_timestamps, at(0)])
        ),
    )
    assert collect_table_rows(sessions_job, "session_start", "session_end") == [
        (ts, ts + 30 * MINUTE) for ts in old_timestamps
    ]

    paths = {
        "location": f"{sessions_job.location}-rates",
        "checkpoint": f"{sessions_job.checkpoint}-rates",
    }
    rates_job = replace(sessions_job, derive=derived.rejection_rates, **paths)
    rates_job.run_available()
    assert collect_table_rows(rates_job, "window_end") == [
        (ts + n * MINUTE,) for ts in old_timestamps for n in (5, 10, 15)
    ]


def test_salted_deduplication_state_expires_while_global_state_persists(
    job_on, monkeypatch
):
    monkeypatch.setattr(deduplication, "THINNING_MEMORY", timedelta(milliseconds=10))
    job = job_on(derived.DerivedTableJob, BRONZE, derive=derived.first_sightings)
    state_row_counts = [
        run(job, *(make_bronze_row(message(n), n) for n in range(start, start + 10)))
        for start in (0, 10, 0)
    ]
    assert state_row_counts == [10 + 10, 20 + 10, 20 + 10]
    assert job.table.read().count() == 20


def test_unbounded_deduplication_never_expires_ids_and_is_case_sensitive(job_on):
    job = job_on(derived.DerivedTableJob, BRONZE, derive=derived.first_sightings)
    run(job, *(make_bronze_row(message(1), offset) for offset in range(50)))
    late_duplicate = make_bronze_row(
        message(1, holderRef="bo"), 60, timestamp=at(10**6)
    )
    run(job, late_duplicate, make_bronze_row(message(eventId=make_uuid(1).upper()), 61))
    assert collect_table_rows(job, "eventId") == [
        (make_uuid(1).upper(),),
        (make_uuid(1),),
    ]


def test_bounded_deduplication_expires_ids_after_one_hour(job_on):
    job = job_on(derived.DerivedTableJob, BRONZE, derive=derived.recent_sightings)

    def make_record(number, minutes):
        return make_bronze_row(message(number), minutes, timestamp=at(minutes))

    state_row_count = run(job, make_record(1, 0))
    assert run(job, make_record(1, 59), make_record(2, 600)) == state_row_count
    run(job, make_record(1, 601))
    assert collect_table_rows(job, "offset") == [(0,), (600,), (601,)]


def test_hold_state_upsert_keeps_latest_event_and_is_idempotent(job_on):
    job = job_on(HoldStateJob)
    run(job, make_event_row(2, CONFIRMED, at(5)), make_event_row(9, REJECTED, at(9)))
    run(job, make_event_row(3, HOLD_CREATED, at(0)), make_event_row(1, RELEASED, at(5)))
    replay_batch(job, 1)
    assert collect_table_rows(
        job, "last_event_id", "last_event_type", "event_count"
    ) == [(make_uuid(2), CONFIRMED, 3)]

    with pytest.raises(IncompatibleWriterError):
        replace(job, checkpoint=f"{job.checkpoint}-new").run_available()


def test_window_counts_include_each_new_event_once_regardless_of_lateness(
    workspace, job_on
):
    job = job_on(WindowCountJob, BRONZE, history=workspace.table("history", EVENT))
    commit(
        job.history,
        [make_event_row(1, CONFIRMED, at(0)), make_event_row(2, CONFIRMED, at(-60))],
    )
    late_event_time = at(0) - timedelta(days=900)
    run(
        job,
        make_bronze_row(message(1), 0),
        make_bronze_row(message(3), 1),
        make_bronze_row("{", 2),
    )
    late_record = make_bronze_row(message(5, occurredAt=to_iso(late_event_time)), 5)
    run(
        job, make_bronze_row(message(3), 3), make_bronze_row(message(4), 4), late_record
    )
    replay_batch(job, 1)
    windows = collect_table_rows(job, "window_start", "event_count", "added_events")
    assert windows == [(late_event_time, 1, 1), (at(-60), 1, 0), (at(0), 3, 2)]


def test_pending_holds_are_evaluated_after_watermark_passes_deadline(job_on):
    job = job_on(OverdueHoldsJob)

    def make_creation(number):
        return make_event_row(
            number, HOLD_CREATED, at(0), holdId=make_uuid(number), expiresAt=at(15)
        )

    def make_release(number, event_time):
        return make_event_row(
            100 + number, RELEASED, event_time, holdId=make_uuid(number)
        )

    run(
        job,
        make_creation(1),
        make_creation(2),
        make_creation(3),
        make_release(4, at(-(10**6))),
        make_event_row(50, REJECTED, at(25, 999)),
    )
    assert not job.table.is_committed()

    run(
        job,
        make_release(2, at(20)),
        make_release(3, at(20, 1)),
        make_event_row(51, REJECTED, at(25, 1000)),
    )
    replay_batch(job, 1)
    run(job, make_creation(4), make_creation(5), make_release(1, at(1)))
    assert collect_table_rows(job, "eventId", "due_at") == [
        (make_uuid(number), at(20)) for number in (1, 3, 5)
    ]
    assert job.waiting.read().dropna().isEmpty()
