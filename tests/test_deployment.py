import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from datetime import timedelta
from itertools import count
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from event_refinery.schemas import QUARANTINE, TOPIC_RECORD
from event_refinery.sources.tables import Table
from event_refinery.sources.topics import FileTopic
from event_refinery.streaming.deployment import Deployment
from tests.builders import (
    collect_column,
    commit,
    count_batches,
    message,
    make_bronze_row,
    make_topic_record,
)


@dataclass(frozen=True)
class FlakyTable(Table):
    """Table that fails every other write, starting with the first."""

    writes: count = field(default_factory=count)

    def append(self, df):
        if next(self.writes) % 2 == 0:
            raise OSError("hiccup")
        super().append(df)


@pytest.fixture
def deployment(spark, workspace):
    topic = workspace.table("topic", TOPIC_RECORD)
    commit(
        topic,
        [
            make_topic_record(value.encode(), offset)
            for offset, value in enumerate([message(), message(), "{"])
        ],
    )
    flaky_deployment = Deployment(
        FileTopic(topic, starting_offsets="earliest"), workspace.root
    )
    flaky_deployment.curation = replace(
        flaky_deployment.curation,
        quarantine=FlakyTable(
            spark, flaky_deployment.curation.quarantine.path, QUARANTINE
        ),
    )
    return flaky_deployment


def test_failed_job_restarts_while_other_jobs_keep_running(spark, deployment, caplog):
    stop_event = Event()
    deadline = time.monotonic() + 180
    with caplog.at_level("INFO", "event_refinery"), ThreadPoolExecutor() as pool:
        future = pool.submit(deployment.run, restarts=1, stop=stop_event)
        while not (
            deployment.curation.quarantine.is_committed()
            or future.done()
            or time.monotonic() > deadline
        ):
            time.sleep(0.2)
        stop_event.set()
    future.result()

    assert collect_column(deployment.destinations(), "destination") == [
        "events",
        "dropped",
        "quarantine",
    ]
    start_counts = [
        caplog.text.count(f"{name} started")
        for name in ("RawIngestJob", "WindowMetricsJob", "CurationJob")
    ]
    assert start_counts == [1, 1, 2]
    assert spark.streams.active == []


def test_progress_resets_restart_budget(deployment):
    job = deployment.curation
    deadline = time.monotonic() + 180
    for offset in range(3):
        commit(job.source, [make_bronze_row("{", offset)])

    def should_continue():
        return (
            job.quarantine.read_or_empty().count() < 3 and time.monotonic() < deadline
        )

    replace(job, max_per_trigger=1).run(should_continue, restarts=1)
    assert collect_column(job.quarantine.read(), "offset") == [0, 1, 2]


def test_deployment_applies_rate_limits_and_batch_interval(workspace):
    topic = workspace.table("topic", TOPIC_RECORD)
    for offset in range(3):
        commit(topic, [make_topic_record(message(offset).encode(), offset)])
    rate_limits = {
        "max_from_topic": 1,
        "max_from_bronze": 2,
        "batch_interval": timedelta(minutes=2),
    }
    throttled = Deployment(
        FileTopic(topic, starting_offsets="earliest"), workspace.root, **rate_limits
    )
    throttled.run_available()
    assert [
        count_batches(job.checkpoint)
        for job in (throttled.ingestion, throttled.curation)
    ] == [3, 2]
    assert {
        job.batch_interval
        for job in (throttled.ingestion, throttled.curation, throttled.metrics)
    } == {timedelta(minutes=2)}
    assert collect_column(throttled.destinations(), "destination") == ["events"] * 3


def test_deployment_fails_when_job_exhausts_restarts(spark, deployment):
    with pytest.raises(StreamingQueryException, match="hiccup"):
        deployment.run(restarts=0)
    assert spark.streams.active == []
