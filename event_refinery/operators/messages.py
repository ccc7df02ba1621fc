"""Shared helpers for operators that parse contract fields from the ``value`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct

from event_refinery.contract.reservations import RESERVATIONS
from event_refinery.contract.rules import EventContract, Field
from event_refinery.functions.branches import first_match
from event_refinery.functions.json_fields import (
    PARSED_COLUMN,
    Message,
    Step,
    apply_steps,
    build_parse_steps,
)
from event_refinery.functions.reuse import built_once

# Maximum number of tasks per input split; beyond this, task startup overhead outweighs the gain.
_MAX_FAN_OUT = 8


@built_once
def _field_steps(contract: EventContract, fields: tuple[Field, ...]) -> list[Step]:
    def extract_fields(message: Message) -> dict[str, Column]:
        shape_checks = [
            (col("value").isNull(), contract.no_message),
            (~message.is_well_formed, contract.malformed),
            (~message.is_object, contract.not_an_object),
        ]
        parsed_cols = {
            "shape_error": first_match(shape_checks),
            "may_have_other_fields": message.may_have_other_fields(),
        }
        for field in fields:
            parsed_cols |= field.read(message)
        return parsed_cols

    return build_parse_steps("value", contract.fields, extract_fields)


def with_parsed_fields(
    df: DataFrame, *fields: Field, contract: EventContract = RESERVATIONS
) -> DataFrame:
    """Strictly parse the ``value`` column so each field's ``value`` and ``error()`` can be selected."""
    return apply_steps(df, _field_steps(contract, fields))


def shape_error() -> Column:
    """Return the error if the message is not exactly one JSON object. Requires :func:`with_parsed_fields`."""
    return col(f"{PARSED_COLUMN}.shape_error")


def may_have_other_fields() -> Column:
    """Return a flag that is false only if the message has no fields outside the contract.

    Requires :func:`with_parsed_fields`.
    """
    return col(f"{PARSED_COLUMN}.may_have_other_fields")


def repartition_if_few_splits(
    df: DataFrame, scan_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a freshly read ``df`` if it has too few input splits to parallelise parsing.

    Large inputs are returned unchanged. For a stream, pass a batch read of its table as ``scan_df``
    to determine the split count.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = (df if scan_df is None else scan_df).rdd.getNumPartitions()
    return (
        df.repartition(min(num_cores, _MAX_FAN_OUT * num_splits))
        if 0 < 2 * num_splits <= num_cores
        else df
    )


def has_few_splits(df: DataFrame) -> bool:
    """Return whether a scan of ``df`` uses at most half of the available cores."""
    return (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )


def block_filter_pushdown(df: DataFrame, *col_names: str) -> DataFrame:
    """Prevent downstream filters on the given columns from being pushed below this point.

    Catalyst pushes a filter down by inlining its columns' expressions, which would parse each
    message repeatedly. It cannot do this with the output of a (single-row) generator.
    """
    other_cols = [name for name in df.columns if name not in col_names]
    return df.select(*other_cols, inline(array(struct(*col_names)))).select(*df.columns)
