"""Track error trends in the quarantine, sample its records and revalidate them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lag,
    row_number,
    sha2,
    when,
)

from event_refinery.contract.rules import EventContract
from event_refinery.functions.periods import HOUR, period_start, add_duration
from event_refinery.operators.curation import classify_publications, with_content_digest
from event_refinery.operators.strict_validation import validate_strictly
from event_refinery.schemas import BRONZE, PUBLICATION_ORDER


def count_reasons_per_hour(quarantine: DataFrame) -> DataFrame:
    """Count publications and distinct keys per hour and reason, with the hour-over-hour change."""
    counts_df = quarantine.groupBy(
        period_start("timestamp", HOUR).alias("hour_start"), "quarantine_reason"
    ).agg(
        count("*").alias("publications"), count_distinct("key").alias("distinct_keys")
    )

    # Both windows run over the aggregated counts: one row per hour and reason, regardless of input size.
    hour_window = Window.partitionBy("hour_start")
    reason_window = Window.partitionBy("quarantine_reason").orderBy("hour_start")
    is_consecutive_hour = lag("hour_start").over(reason_window) == add_duration(
        "hour_start", -HOUR
    )
    prev_hour_count = when(
        is_consecutive_hour, lag("publications").over(reason_window)
    ).otherwise(0)
    publication_count = col("publications")
    return counts_df.withColumns(
        {
            "share_of_hour": publication_count
            / F.sum(publication_count).over(hour_window),
            "change": when(
                col("hour_start").isNotNull(), publication_count - prev_hour_count
            ),
        }
    )


def sample_per_reason(quarantine: DataFrame, sample_size: int = 20) -> DataFrame:
    """Deterministically sample the ``sample_size`` records per reason with the lowest key hashes.

    Spark applies the rank limit in each task before the shuffle, which avoids shuffling all of a
    reason's records to one task.
    """
    rank_window = Window.partitionBy("quarantine_reason").orderBy(
        sha2("quarantine_key", 256)
    )
    sample_df = quarantine.withColumn(
        "sample_rank", row_number().over(rank_window)
    ).filter(col("sample_rank") <= sample_size)
    totals_df = quarantine.groupBy("quarantine_reason").agg(
        count("*").alias("reason_total")
    )
    return sample_df.join(totals_df, "quarantine_reason").select(
        "quarantine_reason",
        "sample_rank",
        "quarantine_key",
        "key",
        "value",
        "reason_total",
    )


def reclassify(
    quarantine: DataFrame, history: DataFrame, contract: EventContract
) -> DataFrame:
    """Revalidate and classify the raw quarantined records against a possibly updated ``contract``."""
    raw_df = quarantine.select(*BRONZE.names, "quarantine_key")
    validated_df = with_content_digest(validate_strictly(raw_df, contract)).drop(
        "value"
    )
    order_cols = (*PUBLICATION_ORDER, "quarantine_key")
    return classify_publications(validated_df, with_content_digest(history), order_cols)
