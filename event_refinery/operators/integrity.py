"""Check the event and quarantine tables against the curation invariants.

None of the storage formats used here enforce key constraints, so run these checks after a restore,
a manual repair, or any possible concurrent write.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct

from event_refinery.contract.reservations import CONFLICT_REASON, RESERVATIONS
from event_refinery.contract.rules import Object
from event_refinery.operators.curation import quarantine_key
from event_refinery.operators.joins import join_salted, salt, build_salted_summaries
from event_refinery.operators.strict_validation import valid_publications

_TYPED_COLUMNS = [
    field.name for field in RESERVATIONS.fields if not isinstance(field, Object)
]


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().filter(col("count") > 1)


def _find_canonical_mismatches(events: DataFrame) -> DataFrame:
    """Return the ids of events whose ``canonical_json`` is valid but differs from their typed columns."""
    replayed = events.select(
        struct(*_TYPED_COLUMNS).alias("stored"),
        col("canonical_json").alias("value"),
        "key",
        "timestamp",
    )
    return (
        valid_publications(replayed)
        .filter(struct(*_TYPED_COLUMNS) != col("stored"))
        .select("stored.eventId")
    )


def count_violations(events: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Count the affected keys per table and ``problem``, and report the smallest key as an example."""
    conflicts = quarantine.filter(col("quarantine_reason") == CONFLICT_REASON)
    salt_col = salt("quarantine_key")
    matched_ids = build_salted_summaries(conflicts, "eventId", salt_col).join(
        events, "eventId", "left_semi"
    )
    violations = {
        ("events", "eventId"): {
            "repeated_key": _find_duplicate_keys(events, "eventId"),
            "columns_differ_from_content": _find_canonical_mismatches(events),
        },
        ("quarantine", "quarantine_key"): {
            "repeated_key": _find_duplicate_keys(quarantine, "quarantine_key"),
            "key_differs_from_position": quarantine.filter(
                col("quarantine_key") != quarantine_key()
            ),
            "conflict_without_event": join_salted(
                conflicts, matched_ids, "eventId", salt_col, "left_anti"
            ),
        },
    }
    counts = (
        df.agg(
            lit(table).alias("table_name"),
            lit(problem).alias("problem"),
            count_distinct(key).alias("affected_keys"),
            F.min(key).alias("first_key"),
        )
        for (table, key), problems in violations.items()
        for problem, df in problems.items()
    )
    return reduce(DataFrame.union, counts)
