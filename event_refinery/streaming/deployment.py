"""The three core jobs as one application, from the topic to the event and window tables."""

from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from datetime import timedelta
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from event_refinery.schemas import INVALID_ROW, POSITION_COLUMNS, WINDOW_METRICS
from event_refinery.sources.dataset import Dataset
from event_refinery.sources.topics import FileTopic, KafkaTopic
from event_refinery.streaming.curation_job import CurationJob
from event_refinery.streaming.job import StreamJob
from event_refinery.streaming.raw_ingest import RawIngestJob
from event_refinery.streaming.window_job import WindowMetricsJob


class Deployment:
    """Ingestion, curation and window metrics, with all tables and checkpoints under ``root``.

    The jobs share only the Bronze table, so each can also run independently.
    ``root`` becomes a dataset directory that the reports can read.

    ``max_from_topic`` limits the Kafka records or export files per ingestion batch, and ``max_from_bronze``
    limits the files per batch of the other two jobs. ``batch_interval`` is each job's trigger interval.
    """

    def __init__(
        self,
        topic: KafkaTopic | FileTopic,
        root: str,
        table_format: str = "parquet",
        max_from_topic: int | None = None,
        max_from_bronze: int | None = None,
        batch_interval: timedelta = timedelta(0),
    ):
        dataset = Dataset(topic.spark, root, table_format)
        shared_args = {
            "source": dataset.bronze,
            "max_per_trigger": max_from_bronze,
            "batch_interval": batch_interval,
        }
        self.ingestion = RawIngestJob(
            source=topic,
            bronze=dataset.bronze,
            checkpoint=f"{root}/checkpoints/ingestion",
            max_per_trigger=max_from_topic,
            batch_interval=batch_interval,
        )
        self.curation = CurationJob(
            **shared_args,
            events=dataset.events,
            quarantine=dataset.quarantine,
            checkpoint=f"{root}/checkpoints/curation",
        )
        self.metrics = WindowMetricsJob(
            **shared_args,
            windows=dataset.table("window_metrics", WINDOW_METRICS),
            invalid=dataset.table("invalid_rows", INVALID_ROW),
            checkpoint=f"{root}/checkpoints/metrics",
        )

    def run_available(self) -> None:
        """Ingest the available records, then run curation and metrics in parallel until they catch up."""
        self.ingestion.run_available()
        with ThreadPoolExecutor() as pool:
            list(pool.map(StreamJob.run_available, [self.curation, self.metrics]))

    def run(self, restarts: int = 3, stop: Event | None = None) -> None:
        """Run until ``stop`` is set. A failed job restarts independently, up to ``restarts`` consecutive times.

        Once a job exhausts its restarts, the other jobs are stopped and its error is raised.
        """
        stop = stop or Event()
        jobs = [self.ingestion, self.curation, self.metrics]
        with ThreadPoolExecutor(len(jobs)) as pool:
            futures = [
                pool.submit(job.run, lambda: not stop.is_set(), restarts)
                for job in jobs
            ]
            try:
                wait(futures, return_when=FIRST_COMPLETED)
            finally:
                stop.set()
        for future in futures:
            future.result()

    def destinations(self) -> DataFrame:
        """Return each Bronze record's destination: ``events``, ``quarantine``, or ``dropped`` for duplicates."""
        accepted = self.curation.events.read_or_empty().select(
            *POSITION_COLUMNS, lit("events").alias("destination"), "eventId"
        )
        quarantined = self.curation.quarantine.read_or_empty().select(
            *POSITION_COLUMNS,
            lit("quarantine").alias("destination"),
            "eventId",
            "quarantine_reason",
        )
        return (
            self.ingestion.bronze.read()
            .select(*POSITION_COLUMNS)
            .join(
                accepted.unionByName(quarantined, allowMissingColumns=True),
                list(POSITION_COLUMNS),
                "left",
            )
            .fillna({"destination": "dropped"})
        )
