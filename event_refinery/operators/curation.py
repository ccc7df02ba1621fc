"""Classify publications to be stored as events, dropped as duplicates, or quarantined.

An id already in history keeps its stored content. A new id takes the content of its first
publication. Every other publication of the id is a duplicate if its content matches, and a
conflict otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    isnotnull,
    struct,
    when,
)

from event_refinery.functions.text import digest
from event_refinery.lineage import materialize
from event_refinery.operators.joins import (
    SALT,
    broadcast_if_small,
    join_salted,
    prefilter_by_batch_keys,
    salt,
)
from event_refinery.schemas import POSITION_COLUMNS, PUBLICATION_ORDER

INVALID = "invalid"
ACCEPTED = "accepted"
BATCH_DUPLICATE = "batch_duplicate"
BATCH_CONFLICT = "batch_conflict"
HISTORY_DUPLICATE = "history_duplicate"
HISTORY_CONFLICT = "history_conflict"

DUPLICATES = (BATCH_DUPLICATE, HISTORY_DUPLICATE)
CONFLICTS = (BATCH_CONFLICT, HISTORY_CONFLICT)


def with_content_digest(events: DataFrame) -> DataFrame:
    """Add ``content``, a compact digest of ``canonical_json`` for equality checks."""
    return events.withColumn("content", digest(col("canonical_json")))


def with_digests(events: DataFrame) -> DataFrame:
    """Add ``content`` and ``id_digest``, the digests of ``canonical_json`` and ``eventId``."""
    return with_content_digest(events).withColumn("id_digest", digest(col("eventId")))


def quarantine_key() -> Column:
    """Build a publication's quarantine key, ``topic:partition:offset``."""
    return concat_ws(":", *POSITION_COLUMNS)


def get_first_publications(publications: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the position, timestamp and ``extra_columns`` of the first publication per ``eventId``.

    Uses an aggregate instead of a window so that hot keys are reduced map-side before the shuffle.
    """
    first = F.min(struct(*PUBLICATION_ORDER, *extra_columns)).alias("first")
    return publications.groupBy("eventId").agg(first).select("eventId", "first.*")


def summarize_copies(
    publications: DataFrame, key: str, order: Sequence[str], spread: Column
) -> DataFrame:
    """Aggregate publications into one summary row per non-null ``key``.

    ``first`` holds the sort key (``rank``) and ``content`` of the first publication by ``order``.
    ``copies`` is the publication count, ``mixed`` flags differing content, and ``SALT`` lists the
    distinct values of the salt expression ``spread``.
    """
    return (
        publications.filter(isnotnull(key))
        .groupBy(key)
        .agg(
            F.min(struct(struct(*order).alias("rank"), "content")).alias("first"),
            count("*").alias("copies"),
            (F.min("content") != F.max("content")).alias("mixed"),
            collect_set(spread).alias(SALT),
        )
    )


def with_dedup_resolution(summaries: DataFrame) -> DataFrame:
    """Add ``known`` (the id is in history) and ``kept`` (the ``stored`` content, else the first publication's)."""
    return summaries.withColumns(
        {
            "known": col("stored").isNotNull(),
            "kept": coalesce("stored", "first.content"),
        }
    )


def classify_publications(
    publications: DataFrame,
    history: DataFrame,
    order: Sequence[str] = PUBLICATION_ORDER,
) -> DataFrame:
    """Add each publication's ``outcome`` and the ``kept_content`` of its event id.

    Both inputs have ``eventId`` and ``content``; an invalid publication has a null id. The ``order``
    columns must uniquely identify a publication. History is only read during this call.
    """
    publications = materialize(publications)
    salt_col = salt(*order)
    summaries = summarize_copies(publications, "eventId", order, salt_col)
    stored = prefilter_by_batch_keys(history, publications, ["eventId"]).select(
        "eventId", col("content").alias("stored")
    )
    # Most ids are new and occur once. Excluding them usually makes this side small enough to broadcast.
    resolutions = (
        with_dedup_resolution(summaries.join(stored, "eventId", "left"))
        .filter((col("copies") > 1) | col("known"))
        .select("eventId", explode(SALT).alias(SALT), "known", "kept", "first.rank")
    )
    in_history = col("known")
    content_matches = col("content") == col("kept")
    outcome = (
        when(col("eventId").isNull(), INVALID)
        .when(in_history & content_matches, HISTORY_DUPLICATE)
        .when(in_history, HISTORY_CONFLICT)
        .when(in_history.isNull() | (col("rank") == struct(*order)), ACCEPTED)
        .when(content_matches, BATCH_DUPLICATE)
        .otherwise(BATCH_CONFLICT)
    )
    return join_salted(
        publications, broadcast_if_small(resolutions), "eventId", salt_col, "left"
    ).select(
        *publications.columns,
        coalesce("kept", "content").alias("kept_content"),
        outcome.alias("outcome"),
    )


def count_republications(valid_df: DataFrame) -> DataFrame:
    """Return the first publication per event id, with counts of later duplicates and conflicts."""
    versions = (
        with_content_digest(valid_df)
        .select("eventId", "content", *PUBLICATION_ORDER)
        .distinct()
        .groupBy("eventId", "content")
        .agg(
            F.min(struct(*PUBLICATION_ORDER)).alias("first"),
            count("*").alias("copies"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )
    events = versions.groupBy("eventId").agg(
        F.min(struct("first", "copies")).alias("winner"),
        F.sum("copies").alias("publications"),
        F.max("last_timestamp").alias("last_timestamp"),
    )
    return events.select(
        "eventId",
        *(f"winner.first.{name}" for name in (*POSITION_COLUMNS, "timestamp")),
        "publications",
        (col("winner.copies") - 1).alias("duplicates"),
        (col("publications") - col("winner.copies")).alias("conflicts"),
        "last_timestamp",
    )
