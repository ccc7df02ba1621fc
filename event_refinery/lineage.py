"""Materialize intermediate results as reliable checkpoints that survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_temporary_checkpoints: ContextVar[list[DataFrame] | None] = ContextVar(
    "temporary_checkpoints", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="event-refinery-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that all downstream reads see the same rows.

    Caching is not enough: Spark recomputes a cached DataFrame when a source table is written to.
    """
    get_checkpoint_dir(df.sparkSession)
    checkpoint_df = df.checkpoint()
    if (checkpoints := _temporary_checkpoints.get()) is not None:
        checkpoints.append(checkpoint_df)
    return checkpoint_df


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """Track checkpoints created by :func:`materialize` in this context and delete them on exit.

    Without this cleanup, a streaming query would leak checkpoint files on every micro-batch.
    """
    checkpoints: list[DataFrame] = []
    token = _temporary_checkpoints.set(checkpoints)
    try:
        yield
    finally:
        _temporary_checkpoints.reset(token)
        for checkpoint_df in checkpoints:
            _remove_checkpoint_files(checkpoint_df)


def _remove_checkpoint_files(checkpoint_df: DataFrame) -> None:
    """Delete the directory that Spark created for this checkpoint."""
    spark = checkpoint_df.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(
        checkpoint_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
