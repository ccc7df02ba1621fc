"""Event and user counts over time, and lateness statistics for tuning a metrics job."""

from pyspark.sql import DataFrame, SparkSession

from event_refinery.operators import lateness, sketches
from event_refinery.operators.basic_validation import countable_events
from event_refinery.operators.strict_validation import valid_publications
from event_refinery.operators.window_metrics import (
    reconcile_counts,
    compute_batch_window_metrics,
)
from event_refinery.sources.dataset import Dataset
from event_refinery.sources.workspace import Workspace


def window_metrics_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Count events and distinct users per five-minute window and type in all of Bronze, including late data."""
    return compute_batch_window_metrics(
        countable_events(Dataset(spark, folder).bronze_to_parse())
    )


def window_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each window's count would change if computed from curated events instead of Bronze."""
    bronze = Dataset(spark, folder).bronze_to_parse()
    return reconcile_counts(countable_events(bronze), valid_publications(bronze))


def distinct_users_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Store hourly user sketches and use them to estimate distinct users per hour, day and all time."""
    hourly_df = sketches.summarize_users_hourly(Dataset(spark, folder).events.read())
    return sketches.roll_up_users(
        Workspace(spark, "user-sketches").store("hourly", hourly_df).read()
    )


def publish_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median and tail latency from event time to publication, per day and type."""
    return lateness.delay_quantiles(Dataset(spark, folder).events.read())


def watermark_delay_sizing(spark: SparkSession, folder: str) -> DataFrame:
    """Count the curated events that each of five candidate watermark delays would drop."""
    return lateness.count_drops_per_watermark_delay(
        Dataset(spark, folder).events.read()
    )


def dedup_memory_sizing(spark: SparkSession, folder: str) -> DataFrame:
    """Count the events republished too late to be deduplicated under each of six candidate state TTLs."""
    dataset = Dataset(spark, folder)
    return lateness.count_duplicates_per_dedup_ttl(
        valid_publications(dataset.bronze_to_parse()), dataset.events.read()
    )
