"""One-off runs of the streaming jobs over a dataset. Each returns its job's output table."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from event_refinery.operators.holds import with_change_type
from event_refinery.operators.landing import to_bronze, filter_by_topic
from event_refinery.schemas import BRONZE, INVALID_ROW, POSITION_COLUMNS, WINDOW_METRICS
from event_refinery.sources.dataset import Dataset
from event_refinery.sources.tables import Table
from event_refinery.sources.topics import FileTopic
from event_refinery.sources.workspace import Workspace
from event_refinery.streaming import derived
from event_refinery.streaming.curation_job import CurationJob
from event_refinery.streaming.deployment import Deployment
from event_refinery.streaming.gold_job import GoldRefresh
from event_refinery.streaming.overdue_job import OverdueHoldsJob
from event_refinery.streaming.raw_ingest import RawIngestJob
from event_refinery.streaming.upsert_jobs import WindowCountJob
from event_refinery.streaming.window_job import WindowMetricsJob


def one_off_job_args(source: Table, workspace: Workspace) -> dict[str, Any]:
    """Return the common job arguments for a single run over ``source`` with a new checkpoint."""
    return {"source": source, "checkpoint": workspace.path("checkpoint")}


def raw_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every reservation topic record, unchanged and exactly once, into a new Bronze table."""
    workspace = Workspace(spark, "ingestion")
    job = RawIngestJob(
        source=FileTopic(Dataset(spark, folder).topic, starting_offsets="earliest"),
        bronze=workspace.table("bronze", BRONZE),
        checkpoint=workspace.path("checkpoint"),
    )
    job.run_available()
    return job.bronze.read()


def insert_only_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Insert missing broker records into a copy of Bronze, e.g. after losing the ingestion checkpoint."""
    dataset = Dataset(spark, folder)
    bronze = Workspace(spark, "merge").store("bronze", dataset.bronze.read())
    bronze.insert_absent(
        to_bronze(filter_by_topic(dataset.topic.read())), POSITION_COLUMNS
    )
    return bronze.read()


def _run_window_job(spark: SparkSession, folder: str) -> WindowMetricsJob:
    workspace = Workspace(spark, "window-metrics")
    job = WindowMetricsJob(
        **one_off_job_args(Dataset(spark, folder).bronze, workspace),
        windows=workspace.table("windows", WINDOW_METRICS),
        invalid=workspace.table("invalid_rows", INVALID_ROW),
    )
    job.run_available()
    return job


def window_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream Bronze into event and user counts per closed five-minute window and event type."""
    return _run_window_job(spark, folder).windows.read()


def window_metrics_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Run the window job and return its side output of invalid rows, with the reason and raw text."""
    return _run_window_job(spark, folder).invalid.read()


def build_curation_job_on_copies(spark: SparkSession, folder: str) -> CurationJob:
    """Build a job that curates the dataset's Bronze into copies of its event and quarantine tables."""
    dataset = Dataset(spark, folder)
    workspace = Workspace(spark, "curation")
    return CurationJob(
        **one_off_job_args(dataset.bronze, workspace),
        events=workspace.store("events", dataset.events.read()),
        quarantine=workspace.store("quarantine", dataset.quarantine.read()),
    )


def event_curation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Curate Bronze against the full history and return the event table, with one row per event id."""
    job = build_curation_job_on_copies(spark, folder)
    job.run_available()
    return job.events.read()


def event_curation_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Curate Bronze and return the quarantine, with one row per invalid or conflicting publication."""
    job = build_curation_job_on_copies(spark, folder)
    job.run_available()
    return job.quarantine.read()


def topic_to_silver_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run ingestion, curation and window metrics from scratch, and return each record's destination."""
    topic = FileTopic(Dataset(spark, folder).topic, starting_offsets="earliest")
    deployment = Deployment(topic, Workspace(spark, "deployment").root)
    deployment.run_available()
    return deployment.destinations()


def bronze_to_gold_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily funnel from the event table, refresh it from Bronze, and report which days changed."""
    dataset = Dataset(spark, folder)
    workspace = Workspace(spark, "gold")
    refresh = GoldRefresh(
        dataset.bronze,
        workspace.store("events", dataset.events.read()),
        workspace.store("quarantine", dataset.quarantine.read()),
        workspace.path("gold"),
        workspace.path("checkpoint"),
    )
    refresh.funnel.run_available()
    previous_funnel_df = refresh.funnel.table.read()
    refresh.run()
    return with_change_type(refresh.funnel.table.read(), previous_funnel_df)


def _run_derived_table_job(
    source: Table, derive: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    workspace = Workspace(source.spark, derive.__name__)
    job = derived.DerivedTableJob(
        **one_off_job_args(source, workspace),
        derive=derive,
        location=workspace.path("table"),
    )
    job.run_available()
    return job.table.read()


def stream_resource_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the curated events into exact five-minute event and user counts per resource and type."""
    return _run_derived_table_job(
        Dataset(spark, folder).events, derived.resource_window_metrics
    )


def stream_sliding_rejection_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each resource's rejection rate over a fifteen-minute window sliding every five minutes."""
    return _run_derived_table_job(
        Dataset(spark, folder).events, derived.rejection_rates
    )


def stream_holder_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's closed sessions, using a thirty-minute inactivity gap."""
    return _run_derived_table_job(
        Dataset(spark, folder).events, derived.holder_sessions
    )


def stream_hold_confirmations(spark: SparkSession, folder: str) -> DataFrame:
    """Join hold creations to their confirmations, reporting the latency and whether each was on time."""
    return _run_derived_table_job(
        Dataset(spark, folder).events, derived.hold_confirmations
    )


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the contract violation rate in Bronze per five-minute window of broker time."""
    return _run_derived_table_job(
        Dataset(spark, folder).bronze, derived.violation_rates
    )


def stream_overdue_holds(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert for each hold that was not confirmed, released or expired by its deadline."""
    workspace = Workspace(spark, "overdue-holds")
    job = OverdueHoldsJob(
        **one_off_job_args(Dataset(spark, folder).events, workspace),
        location=workspace.path("alerts"),
    )
    job.run_available()
    return job.table.read_or_empty()


def stream_window_count_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the event table's five-minute counts with new Bronze events, regardless of lateness."""
    dataset = Dataset(spark, folder)
    workspace = Workspace(spark, "window-counts")
    job = WindowCountJob(
        **one_off_job_args(dataset.bronze, workspace),
        location=workspace.path("counts"),
        history=dataset.events,
    )
    job.run_available()
    return job.table.read()
