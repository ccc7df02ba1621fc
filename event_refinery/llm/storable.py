"""Persist a fitted model as a small Parquet table so that it can be reused across runs and corpora."""

import io
from dataclasses import fields
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


class Storable:
    """Persistence mixin for dataclasses of arrays and numbers. Avoids pickle, so loading cannot execute code."""

    # Increment whenever a model's features change; otherwise older weights would silently give wrong results.
    version: ClassVar[int] = 1

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path`` on any file system that Spark can access. The path must not already exist."""
        rows = [
            {
                "model": self._kind(),
                "field": field.name,
                "value": _to_bytes(getattr(self, field.name)),
            }
            for field in fields(self)
        ]
        spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model saved at ``path``. Raises ``ValueError`` if its type or version does not match."""
        rows = spark.read.parquet(path).head(len(fields(cls)))
        if {(row.model, row.field) for row in rows} != {
            (cls._kind(), field.name) for field in fields(cls)
        }:
            raise ValueError(f"{path} does not hold a {cls._kind()}")
        arrays = {
            row.field: np.load(io.BytesIO(row.value), allow_pickle=False)
            for row in rows
        }
        return cls(
            **{
                name: array if array.ndim else array.item()
                for name, array in arrays.items()
            }
        )

    @classmethod
    def _kind(cls) -> str:
        return f"{cls.__name__} of version {cls.version}"


def _to_bytes(value: np.ndarray | float) -> bytes:
    array, buffer = np.asarray(value), io.BytesIO()
    np.save(
        buffer,
        array.astype(str) if array.dtype == object else array,
        allow_pickle=False,
    )
    return buffer.getvalue()
