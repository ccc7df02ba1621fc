"""SparkSession configuration for the CLI. The library itself works with any classic session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this one has the min/max statistics needed for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One curation batch generates more classes than the default cache holds, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every contract expression slows down startup.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """A builder with the settings above. Master, memory and ``spark.checkpoint.dir`` are the cluster's."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
