"""Test that large-batch curation matches small-batch output while staging and shuffling less data."""

from unittest.mock import Mock

import pytest

from event_refinery.contract.reservations import CONFIRMED, RESERVATIONS
from event_refinery.operators import joins
from event_refinery.schemas import BRONZE, EVENT, QUARANTINE
from event_refinery.sources.workspace import Workspace
from event_refinery.streaming import curation_batch
from event_refinery.streaming.curation_job import CurationJob
from tests.builders import (
    at,
    make_bronze_df,
    commit,
    delete_checkpoint_commit,
    message,
    collect_rows,
    make_event_row,
)


def job_with_history(workspace, name):
    job = CurationJob(
        source=workspace.table("bronze", BRONZE),
        events=workspace.table(f"{name}-events", EVENT),
        quarantine=workspace.table(f"{name}-quarantine", QUARANTINE),
        checkpoint=workspace.path(f"{name}-checkpoint"),
    )
    commit(
        job.events,
        [
            make_event_row(1, CONFIRMED, at(0), offset=700),
            make_event_row(2, CONFIRMED, at(-1), offset=701),
        ],
    )
    return job


def collect_output_tables(job):
    return collect_rows(job.events.read(), "offset"), collect_rows(
        job.quarantine.read(), "offset"
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_large_batch_and_replay_do_not_stage_message_payloads(
    spark, workspace, monkeypatch, broadcast_bytes
):
    # Synthetic messages: existing, new, duplicate, conflicting and malformed. The first five are ingested twice.
    values = [
        *map(message, range(1, 60)),
        message(8),
        message(9, holderRef="bo"),
        "{",
        None,
    ]
    bronze_df = make_bronze_df(spark, values).union(make_bronze_df(spark, values[:5]))
    small_job = job_with_history(workspace, "small")
    large_job = job_with_history(workspace, "large")
    small_job.source.append(
        bronze_df.repartition(spark.sparkContext.defaultParallelism)
    )
    small_job.run_available()

    staged_columns = set()
    original_stage = Workspace.stage

    def record_staged_columns(self, rows):
        staged_columns.update(rows.columns)
        return original_stage(self, rows)

    monkeypatch.setattr(Workspace, "stage", record_staged_columns)
    monkeypatch.setattr(curation_batch, "SMALL_BATCH_ROWS", 0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    large_job.run_available()
    delete_checkpoint_commit(large_job.checkpoint, 0)
    large_job.run_available()
    assert collect_output_tables(large_job) == collect_output_tables(small_job)
    assert list(map(len, collect_output_tables(large_job))) == [59, 4]
    assert "content" in staged_columns and not staged_columns & {
        "texts",
        "value",
        "canonical_json",
        "key",
    }


def test_only_duplicate_and_conflicting_ids_are_sorted(spark, workspace, monkeypatch):
    job = job_with_history(workspace, "large")
    job.index.catch_up()
    bronze_df = make_bronze_df(
        spark, [*map(message, range(1, 60)), message(8), message(9, holderRef="bo")]
    )
    batch = curation_batch.LargeBatch(bronze_df, RESERVATIONS, workspace)
    expected = sorted(
        curation_batch.Batch.rulings(batch, job.index.table).collect(), key=str
    )

    summarize_spy = Mock(wraps=curation_batch.summarize_copies)
    monkeypatch.setattr(curation_batch, "summarize_copies", summarize_spy)
    assert sorted(batch.rulings(job.index.table).collect(), key=str) == expected
    assert [
        row["offset"] for row in collect_rows(summarize_spy.call_args.args[0], "offset")
    ] == [1, 7, 8, 59, 60]
