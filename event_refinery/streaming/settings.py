"""Default Spark settings for streaming jobs, applied unless the session already sets them."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

from event_refinery.sources.locations import Location
from event_refinery.sources.tables import DENSE_CODEC, PARQUET_CODEC

_STREAMING_CLASSES = "org.apache.spark.sql.execution.streaming"

HIGH_COMPRESSION_SETTINGS = {PARQUET_CODEC: DENSE_CODEC}

# Jobs may be started from several threads, and each must see only its own settings.
_SETTINGS_LOCK = Lock()


def preferred_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """Return the default settings for a query on ``checkpoint``. A checkpoint's state layout is fixed at creation."""
    settings = {
        # Merge sessions within each partition first to avoid shuffling all of a user's events to one task.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_CLASSES}.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if spark.sparkContext.master.startswith("local"):
        # Local mode cannot scale out, and Spark's default would open 200 state stores per operator.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if Location(spark, checkpoint).scheme == "file":
        # On a mounted file system the default manager spawns several processes for every rename.
        settings["spark.sql.streaming.checkpointFileManagerClass"] = (
            f"{_STREAMING_CLASSES}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
    return settings


@contextmanager
def defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set. Queries started in the block retain them."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
