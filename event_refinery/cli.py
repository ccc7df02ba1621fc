"""Run a streaming job, a repair or a report from the command line."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time, timedelta
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from event_refinery.contract.reservations import PRODUCER_CLOCK, RESERVATIONS, TOPIC
from event_refinery.operators.window_metrics import FIVE_MINUTES, Windowing
from event_refinery.plans import curation, log_health, metrics, reservations, validation
from event_refinery.schemas import (
    BRONZE,
    EVENT,
    INVALID_ROW,
    QUARANTINE,
    TOPIC_RECORD,
    WINDOW_METRICS,
)
from event_refinery.session import session_builder
from event_refinery.sources.tables import FORMATS, TARGET_FILE_BYTES, Table
from event_refinery.sources.topics import FileTopic, KafkaTopic
from event_refinery.streaming import derived
from event_refinery.streaming.curation_job import CurationJob, redrive
from event_refinery.streaming.deployment import Deployment
from event_refinery.streaming.derived import DerivedTableJob
from event_refinery.streaming.gold_job import DailyFunnelJob, GoldRefresh
from event_refinery.streaming.job import StreamJob
from event_refinery.streaming.overdue_job import OverdueHoldsJob
from event_refinery.streaming.raw_ingest import RawIngestJob
from event_refinery.streaming.upsert_jobs import HoldStateJob, WindowCountJob
from event_refinery.streaming.window_job import WindowMetricsJob

REPORTS = {
    name: function
    for module in (validation, curation, log_health, metrics, reservations)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Each further table that can be kept up to date: the layout of its source, and its job.
DERIVED_TABLES = {
    "resource-windows": (
        EVENT,
        partial(DerivedTableJob, derive=derived.resource_window_metrics),
    ),
    "rejection-rates": (
        EVENT,
        partial(DerivedTableJob, derive=derived.rejection_rates),
    ),
    "holder-sessions": (
        EVENT,
        partial(DerivedTableJob, derive=derived.holder_sessions),
    ),
    "hold-confirmations": (
        EVENT,
        partial(DerivedTableJob, derive=derived.hold_confirmations),
    ),
    "hold-states": (EVENT, HoldStateJob),
    "daily-funnel": (EVENT, DailyFunnelJob),
    "overdue-holds": (EVENT, OverdueHoldsJob),
    "violation-rates": (
        BRONZE,
        partial(DerivedTableJob, derive=derived.violation_rates),
    ),
    "first-sightings": (
        BRONZE,
        partial(DerivedTableJob, derive=derived.first_sightings),
    ),
    "recent-sightings": (
        BRONZE,
        partial(DerivedTableJob, derive=derived.recent_sightings),
    ),
    "window-counts": (BRONZE, WindowCountJob),
}


class Commands:
    """The subcommands, as methods over the parsed arguments."""

    def __init__(self, spark: SparkSession, arguments: Namespace):
        self.spark, self.given = spark, arguments

    def ingest(self) -> None:
        """Land a topic in Bronze."""
        bronze = self._table(self.given.bronze, BRONZE)
        self._run(
            RawIngestJob, source=self._topic(), bronze=bronze, merge=self.given.merge
        )

    def windows(self) -> None:
        """Count the events of Bronze per window and type."""
        self._run(
            WindowMetricsJob,
            source=self._table(self.given.bronze, BRONZE),
            windows=self._table(self.given.windows, WINDOW_METRICS),
            invalid=self.given.invalid_rows
            and self._table(self.given.invalid_rows, INVALID_ROW),
            windowing=Windowing(self.given.window_minutes, self.given.lateness_minutes),
        )

    def curate(self) -> None:
        """Turn Bronze into the event table and the quarantine."""
        self._run(
            CurationJob,
            source=self._table(self.given.bronze, BRONZE),
            events=self._table(self.given.events, EVENT),
            quarantine=self._table(self.given.quarantine, QUARANTINE),
            contract=RESERVATIONS.with_clock_tolerance(
                self.given.clock_tolerance_minutes
            ),
        )

    def deploy(self) -> None:
        """Run ingestion, curation and window metrics together."""
        deployment = Deployment(
            self._topic(),
            self.given.root,
            self.given.format,
            max_from_topic=self.given.max_from_topic,
            max_from_bronze=self.given.max_per_trigger,
            batch_interval=self.given.batch_minutes,
        )
        if self.given.available_now:
            deployment.run_available()
        else:
            deployment.run(self.given.restarts)

    def derive(self) -> None:
        """Keep a further table up to date, from Bronze or from the event table."""
        schema, job_type = DERIVED_TABLES[self.given.name]
        start = (
            {"history": self._table(self.given.events, EVENT)}
            if self.given.events
            else {}
        )
        self._run(
            job_type,
            source=self._table(self.given.source, schema),
            location=self.given.table,
            **start,
        )

    def gold(self) -> None:
        """Curate what is new in Bronze, and restate the days of the daily funnel that it changes."""
        GoldRefresh(
            self._table(self.given.bronze, BRONZE),
            self._table(self.given.events, EVENT),
            self._table(self.given.quarantine, QUARANTINE),
            self.given.gold,
            self.given.checkpoint,
        ).run()

    def redrive(self) -> None:
        """Move into the event table what passes under a wider clock tolerance."""
        outcomes = redrive(
            self._table(self.given.quarantine, QUARANTINE),
            self._table(self.given.events, EVENT),
            RESERVATIONS.with_clock_tolerance(self.given.clock_tolerance_minutes),
        )
        outcomes.groupBy("outcome").count().show()

    def copy(self) -> None:
        """Copy a table to a new folder, merging its small files. Stop its writer first."""
        self._existing_table(self.given.source).copy_to(self.given.table)

    def compact(self) -> None:
        """Merge a table's small files for batch reads, while its writer and streams go on."""
        table = self._existing_table(self.given.table)
        print(
            f"Merged {table.compact(self.given.target_mb * 2**20, self.given.order_by)} files"
        )

    def report(self) -> None:
        """Run a report over a dataset folder, such as the root of a deployment."""
        options = {"cut": self.given.cut} if self.given.cut else {}
        result = REPORTS[self.given.name](self.spark, self.given.dataset, **options)
        if self.given.output:
            result.write.format(self.given.format).save(self.given.output)
        else:
            result.show(truncate=False)

    def _table(self, path: str, schema: StructType) -> Table:
        return Table(self.spark, path, schema, self.given.format)

    def _existing_table(self, path: str) -> Table:
        return self._table(
            path, self.spark.read.format(self.given.format).load(path).schema
        )

    def _topic(self) -> KafkaTopic | FileTopic:
        start = (self.given.topic, self.given.starting_offsets)
        if self.given.records:
            return FileTopic(self._table(self.given.records, TOPIC_RECORD), *start)
        return KafkaTopic(self.spark, self.given.bootstrap_servers, *start)

    def _run(self, job_type: Callable[..., StreamJob], **arguments) -> None:
        job = job_type(
            checkpoint=self.given.checkpoint,
            max_per_trigger=self.given.max_per_trigger,
            batch_interval=self.given.batch_minutes,
            **arguments,
        )
        if self.given.available_now:
            job.run_available()
        else:
            job.run()


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def utc_midnight(text: str) -> datetime:
    return datetime.combine(date.fromisoformat(text), time(), UTC)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="event-refinery", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def command(method: Callable[[Commands], None], *locations: str) -> ArgumentParser:
        added = subparsers.add_parser(
            method.__name__, help=method.__doc__, description=method.__doc__
        )
        added.set_defaults(method=method)
        for location in locations:
            added.add_argument(f"--{location}", required=True, metavar="PATH")
        added.add_argument(
            "--format", choices=FORMATS, default="parquet", help="of the tables"
        )
        return added

    ingest = command(Commands.ingest, "bronze", "checkpoint")
    ingest.add_argument(
        "--merge",
        action="store_true",
        help="insert only the positions that Bronze lacks",
    )

    windows = command(Commands.windows, "bronze", "windows", "checkpoint")
    windows.add_argument(
        "--invalid-rows",
        metavar="PATH",
        help="where to store them; by default beside the windows",
    )
    windows.add_argument("--window-minutes", type=minutes, default=FIVE_MINUTES.length)
    windows.add_argument(
        "--lateness-minutes", type=minutes, default=FIVE_MINUTES.lateness
    )

    curate = command(Commands.curate, "bronze", "events", "quarantine", "checkpoint")
    curate.add_argument(
        "--clock-tolerance-minutes", type=minutes, default=PRODUCER_CLOCK.tolerance
    )

    deploy = command(Commands.deploy, "root")
    deploy.add_argument(
        "--restarts", type=int, default=3, help="how often in a row each job may fail"
    )
    deploy.add_argument(
        "--max-from-topic",
        type=int,
        metavar="N",
        help="Kafka records, or files, per batch",
    )
    deploy.add_argument(
        "--max-per-trigger", type=int, metavar="N", help="files of Bronze per batch"
    )

    derive = command(Commands.derive, "source", "table", "checkpoint")
    derive.add_argument("name", choices=DERIVED_TABLES)
    derive.add_argument(
        "--events",
        metavar="PATH",
        help="an event table for window-counts to start from",
    )

    command(Commands.gold, "bronze", "events", "quarantine", "gold", "checkpoint")

    again = command(Commands.redrive, "quarantine", "events")
    again.add_argument("--clock-tolerance-minutes", type=minutes, required=True)

    command(Commands.copy, "source", "table")

    compact = command(Commands.compact, "table")
    compact.add_argument(
        "--target-mb",
        type=int,
        default=TARGET_FILE_BYTES // 2**20,
        help="the size of a merged file",
    )
    compact.add_argument(
        "--order-by",
        nargs="+",
        default=["offset"],
        metavar="COLUMN",
        help="how to sort the rows",
    )

    report = command(Commands.report, "dataset")
    report.add_argument(
        "name", choices=sorted(REPORTS), metavar="NAME", help="one of: %(choices)s"
    )
    report.add_argument(
        "--cut",
        type=utc_midnight,
        metavar="DATE",
        help="the first day that a model predicts",
    )
    report.add_argument(
        "--output",
        metavar="PATH",
        help="a new table; otherwise the first rows are printed",
    )

    for reader in (ingest, deploy):
        origin = reader.add_mutually_exclusive_group(required=True)
        origin.add_argument(
            "--bootstrap-servers", metavar="HOST:PORT", help="read from Kafka"
        )
        origin.add_argument(
            "--records",
            metavar="PATH",
            help="read from a table of Kafka-shaped records",
        )
        reader.add_argument("--topic", default=TOPIC)
        reader.add_argument(
            "--starting-offsets", choices=("latest", "earliest"), default="latest"
        )
    for job in (ingest, windows, curate, derive):
        job.add_argument(
            "--max-per-trigger",
            type=int,
            metavar="N",
            help="files, or Kafka records, per batch",
        )
    for job in (ingest, windows, curate, derive, deploy):
        job.add_argument(
            "--batch-minutes",
            type=minutes,
            default="0",
            help="the least time between batches",
        )
        job.add_argument(
            "--available-now", action="store_true", help="catch up and exit"
        )
    return parser


def main(
    command_line: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command. A failed job raises, so that the process ends with an error."""
    parser = _build_parser()
    arguments = parser.parse_args(command_line)
    if (
        getattr(arguments, "cut", None)
        and "cut" not in inspect.signature(REPORTS[arguments.name]).parameters
    ):
        parser.error(f"{arguments.name} takes no --cut")
    if (
        arguments.command == "derive"
        and arguments.events
        and arguments.name != "window-counts"
    ):
        parser.error(f"{arguments.name} takes no --events")
    logging.basicConfig(format="%(asctime)s [%(levelname)s] %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = (
        spark or session_builder(f"event-refinery {arguments.command}").getOrCreate()
    )
    arguments.method(Commands(spark, arguments))
