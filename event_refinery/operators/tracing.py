"""Trace event ids across the broker, Bronze, the event table and the quarantine."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull, lit, struct

from event_refinery.contract.reservations import EVENT_ID
from event_refinery.lineage import materialize
from event_refinery.operators.curation import quarantine_key
from event_refinery.operators.landing import to_bronze
from event_refinery.operators.messages import with_parsed_fields
from event_refinery.operators.normalization import claimed_event_ids
from event_refinery.operators.strict_validation import validate_strictly
from event_refinery.schemas import PUBLICATION_ORDER


def trace_events(
    broker_records: DataFrame,
    bronze: DataFrame,
    events: DataFrame,
    quarantine: DataFrame,
) -> DataFrame:
    """Report each event id's occurrences in each source and its first and last broker timestamps."""
    sources = {
        "broker": claimed_event_ids(to_bronze(broker_records), "timestamp"),
        "bronze": claimed_event_ids(bronze, *PUBLICATION_ORDER).distinct(),
        "quarantine": claimed_event_ids(quarantine, "timestamp"),
        "history": events,
    }
    occurrences_df = reduce(
        DataFrame.union,
        (
            df.select("eventId", "timestamp", lit(source).alias("place"))
            for source, df in sources.items()
        ),
    )
    source = col("place")
    return occurrences_df.groupBy("eventId").agg(
        count_if(source == "broker").alias("broker_copies"),
        count_if(source == "bronze").alias("bronze_copies"),
        count_if(source == "quarantine").alias("quarantined_copies"),
        bool_or(source == "history").alias("in_history"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def find_lost_events(
    bronze: DataFrame, events: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Find event ids that appear only in rejected publications, with the count and first occurrence."""
    validated_df = materialize(
        validate_strictly(bronze, claimed_id=EVENT_ID.value).select(
            *PUBLICATION_ORDER,
            col("claimed_id").alias("eventId"),
            col("validation_error").alias("quarantine_reason"),
        )
    )
    detail_cols = [*PUBLICATION_ORDER, "quarantine_key", "quarantine_reason"]
    quarantined_df = with_parsed_fields(quarantine, EVENT_ID).select(
        lit(0).alias("precedence"), *detail_cols, EVENT_ID.value.alias("eventId")
    )
    invalid_bronze_df = (
        validated_df.dropna(subset=["quarantine_reason", "eventId"])
        .withColumn("quarantine_key", quarantine_key())
        .select(lit(1).alias("precedence"), *detail_cols, "eventId")
    )
    rejected_df = (
        quarantined_df.unionByName(invalid_bronze_df)
        .groupBy("quarantine_key")
        .agg(F.min(struct(*quarantined_df.columns)).alias("publication"))
        .select("publication.*")
        .filter(isnotnull("eventId"))
    )
    rejected_ids_df = rejected_df.groupBy("eventId").agg(
        count("*").alias("bad_publications"), F.min(struct(*detail_cols)).alias("first")
    )
    valid_ids_df = validated_df.filter(col("quarantine_reason").isNull()).select(
        "eventId"
    )
    return rejected_ids_df.join(
        valid_ids_df.union(events.select("eventId")).distinct(), "eventId", "left_anti"
    ).select(
        "eventId",
        "bad_publications",
        col("first.quarantine_reason").alias("first_reason"),
        col("first.quarantine_key").alias("first_quarantine_key"),
    )
