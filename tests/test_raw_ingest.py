import logging
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from event_refinery.contract.reservations import TOPIC
from event_refinery.schemas import BRONZE, TOPIC_RECORD
from event_refinery.sources.tables import Table, IncompatibleWriterError
from event_refinery.sources.topics import FileTopic, KafkaTopic
from event_refinery.streaming.raw_ingest import RawIngestJob
from tests.builders import (
    collect_column,
    commit,
    delete_checkpoint_commit,
    make_df,
    make_bronze_row,
    make_topic_record,
    collect_rows,
)


@pytest.fixture
def job(spark, tmp_path):
    return RawIngestJob(
        source=FileTopic(
            Table(spark, str(tmp_path / "topic"), TOPIC_RECORD),
            starting_offsets="earliest",
        ),
        bronze=Table(spark, str(tmp_path / "bronze"), BRONZE),
        checkpoint=str(tmp_path / "checkpoint"),
    )


def publish(job, *records):
    job.source.table.append(make_df(job.spark, records, TOPIC_RECORD))


def with_starting_offsets(job, offsets):
    return replace(job, source=replace(job.source, starting_offsets=offsets))


def landed_positions(job):
    job.run_available()
    return [
        (row["partition"], row["offset"])
        for row in collect_rows(job.bronze.read(), "partition", "offset")
    ]


def test_ingests_raw_records_from_subscribed_topic(job):
    publish(
        job,
        make_topic_record(b" {not json ", 0, key=b""),
        make_topic_record(None, 1, key=None, timestamp=None),
        make_topic_record(b"caf\xe9", 2**40, key=b"K"),
        make_topic_record(b"{}", 3, topic=TOPIC + ".replay"),
    )
    job.run_available()
    assert collect_rows(job.bronze.read(), "offset") == [
        make_bronze_row(" {not json ", 0, key=""),
        make_bronze_row(None, 1, key=None, timestamp=None),
        make_bronze_row("caf�", 2**40, key="K"),
    ]


def test_batch_retry_is_idempotent_and_republished_record_is_ingested(job):
    publish(job, make_topic_record(b"same", 0))
    job.run_available()
    delete_checkpoint_commit(job.checkpoint, 0)
    publish(job, make_topic_record(b"same", 1))
    assert landed_positions(job) == [(0, 0), (0, 1)]


def test_latest_offsets_skip_backlog_only_on_first_start(job):
    job = with_starting_offsets(job, "latest")
    publish(
        job,
        make_topic_record(b"old", 5),
        make_topic_record(b"other topic", 99, topic="payments"),
    )
    assert landed_positions(job) == []

    publish(
        job,
        make_topic_record(b"while stopped", 6, timestamp=None),
        make_topic_record(b"new partition", 0, partition=1),
    )
    assert landed_positions(job) == [(0, 6), (1, 0)]


def test_latest_offsets_keep_first_records_of_initially_empty_topic(job):
    job = with_starting_offsets(job, "latest")
    assert not job.wait_for_source(keep_waiting=lambda: False)
    publish(job, make_topic_record(b"first", 0))
    assert landed_positions(job) == [(0, 0)]


def test_existing_checkpoint_overrides_starting_offsets(job):
    publish(job, make_topic_record(b"landed", 0))
    job.run_available()
    publish(job, make_topic_record(b"while stopped", 1))
    assert landed_positions(with_starting_offsets(job, "latest")) == [(0, 0), (0, 1)]


def test_recovers_from_checkpoint_loss_by_merging_into_table_copy(job, workspace):
    publish(job, make_topic_record(b"landed", 0))
    job.run_available()
    publish(job, make_topic_record(b"pending", 1))

    reset_job = replace(job, checkpoint=workspace.path("checkpoint"))
    with pytest.raises(IncompatibleWriterError):
        reset_job.run_available()
    with pytest.raises(IncompatibleWriterError):
        job.bronze.append(job.bronze.read())
    bronze_copy = job.bronze.copy_to(workspace.path("bronze"))
    assert landed_positions(replace(reset_job, bronze=bronze_copy, merge=True)) == [
        (0, 0),
        (0, 1),
    ]


def test_bronze_stream_reads_merged_records_exactly_once_across_checkpoint_losses(
    job, workspace
):
    sink = workspace.table("received", BRONZE)
    commit(job.bronze, [make_bronze_row("landed", 1)])
    for attempt, offsets in enumerate(([0, 1], [2], [])):
        commit(
            job.source.table,
            [make_topic_record(b"retained", offset) for offset in offsets],
        )
        replace(
            job, merge=True, checkpoint=workspace.path(f"attempt-{attempt}")
        ).run_available()
        writer = sink.stream_writer(job.bronze.read_stream(), workspace.path("reader"))
        writer.trigger(availableNow=True).start().awaitTermination()
    assert collect_column(sink.read(), "value") == ["retained", "landed", "retained"]


def test_failure_is_logged_and_raised(job, caplog):
    Path(job.source.table.path).mkdir()
    Path(job.source.table.path, "part-0.parquet").write_text(
        "damaged on purpose for this test"
    )
    with caplog.at_level(logging.ERROR), pytest.raises(StreamingQueryException):
        job.run()
    assert "RawIngestJob failed" in caplog.text


def test_kafka_topic_defaults_to_latest_offsets(spark):
    assert KafkaTopic(spark, "broker:9092").reader_options(max_per_trigger=500) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": TOPIC,
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
