"""Business reports and baseline models built on the curated events."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from event_refinery.models.confirmation import score_new_holds
from event_refinery.models.forecast import forecast_next_day
from event_refinery.models.outliers import score_holders
from event_refinery.operators import demand, holds
from event_refinery.sources.dataset import Dataset

# Default train/test cutoff: models are trained on earlier events and evaluated on the rest.
DEFAULT_CUT = datetime(2025, 5, 9, tzinfo=UTC)


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).events.read()


def hold_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per hold, with its creation, deadline, outcome and status."""
    return holds.build_hold_lifecycles(_events(spark, folder))


def lifecycle_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find holds with individually valid but mutually inconsistent events, which curation does not check."""
    return holds.find_anomalies(_events(spark, folder))


def resource_daily_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected attempts, created holds and hold outcomes per resource and day."""
    return holds.daily_funnel(_events(spark, folder))


def peak_open_holds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each resource's peak number of concurrent open holds and when it occurred."""
    return holds.peak_concurrency(holds.build_hold_lifecycles(_events(spark, folder)))


def sold_out_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods when every attempt on a resource was rejected, with the number of affected users."""
    return demand.find_sold_out_episodes(_events(spark, folder))


def rejection_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether, and how soon, each rejected user later obtained a hold on the same resource."""
    return demand.find_recoveries(_events(spark, folder))


def top_resources_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten resources by demand for each hour."""
    return demand.rank_resources_by_demand(_events(spark, folder))


def window_volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Score each resource's five-minute event count against its previous hour."""
    return demand.score_volume_spikes(_events(spark, folder))


def hold_confirmation_model(
    spark: SparkSession, folder: str, cut: datetime = DEFAULT_CUT
) -> DataFrame:
    """Predict the confirmation probability of each hold created since ``cut``, training on earlier holds."""
    return score_new_holds(_events(spark, folder), cut)


def hourly_demand_forecast(
    spark: SparkSession, folder: str, cut: datetime = DEFAULT_CUT
) -> DataFrame:
    """Return each resource's forecast and actual attempts for the 24 hours starting at ``cut``."""
    return forecast_next_day(_events(spark, folder), cut)


def holder_outlier_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's outlier score and most anomalous feature."""
    return score_holders(_events(spark, folder))
