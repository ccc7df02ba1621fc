"""Reports on the raw log's ingestion completeness and load distribution."""

from pyspark.sql import DataFrame, SparkSession

from event_refinery.operators import log_audit
from event_refinery.operators.landing import list_in_log_order, filter_by_topic
from event_refinery.operators.sketches import find_heavy_keys
from event_refinery.sources.dataset import Dataset


def bronze_inspection(spark: SparkSession, folder: str) -> DataFrame:
    """List Bronze records in log order with their event ids, for tracing by position or id."""
    return list_in_log_order(Dataset(spark, folder).bronze.read())


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the offset ranges missing from Bronze for each topic partition."""
    return log_audit.find_offset_gaps(Dataset(spark, folder).bronze.read())


def landing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each record still on the broker is present, mismatched, missing or pending in Bronze."""
    dataset = Dataset(spark, folder)
    return log_audit.audit_landing(
        filter_by_topic(dataset.topic.read()), filter_by_topic(dataset.bronze.read())
    )


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Measure Bronze's lag behind the broker per partition, in records, bytes and age."""
    dataset = Dataset(spark, folder)
    return log_audit.measure_lag(
        filter_by_topic(dataset.topic.read()), filter_by_topic(dataset.bronze.read())
    )


def partition_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report each partition's share of its topic, hottest key and out-of-order broker timestamps."""
    return log_audit.profile_partitions(Dataset(spark, folder).bronze.read())


def heavy_hitter_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys that account for at least 1% of Bronze, using memory independent of key cardinality."""
    return find_heavy_keys(Dataset(spark, folder).bronze.read())
