"""Validate a micro-batch, deduplicate it on a narrow projection, and split it into accepted and rejected rows.

Classification yields only row IDs, so it never shuffles message payloads. They are fetched by row ID instead:
from the staging table for a small batch, and from the source for a large one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_size,
    bool_and,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from event_refinery.contract.reservations import CONFLICT_REASON
from event_refinery.contract.rules import EventContract
from event_refinery.operators.curation import (
    quarantine_key,
    summarize_copies,
    with_digests,
    with_dedup_resolution,
)
from event_refinery.operators.joins import (
    BITMAP_BITS,
    SALT,
    bitmaps_fit_broadcast,
    rows_fit_broadcast,
    salt,
    semi_join_by_bitmaps,
)
from event_refinery.operators.messages import has_few_splits, repartition_if_few_splits
from event_refinery.operators.strict_validation import validate_strictly
from event_refinery.schemas import EVENT, PUBLICATION_ORDER, QUARANTINE
from event_refinery.sources.keyed import BucketedTable
from event_refinery.sources.workspace import Workspace

# Upper bound on the broadcast size of one deduplication decision or hashed key.
_NARROW_ROW_BYTES = 64

# These columns have overlapping content, which compresses well only when they are packed into one column.
_TEXT_COLUMNS = ("value", "canonical_json", "eventId", "holdId", "holderRef")

# Up to this row count, staging the full batch is cheaper than planning its validation again.
SMALL_BATCH_ROWS = 100_000

# Minimum ratio of distinct IDs to valid rows at which a separate pass for non-duplicated IDs pays off.
_MOSTLY_UNIQUE_THRESHOLD = 0.75


def _with_row_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn("row_number", monotonically_increasing_id())


def _compare_with_history(rows: DataFrame, index: BucketedTable) -> DataFrame:
    summaries = summarize_copies(
        rows, "id_digest", (*PUBLICATION_ORDER, "row_number"), col(SALT)
    )
    return with_dedup_resolution(index.look_up(summaries))


def _rulings(compared: DataFrame) -> DataFrame:
    is_new = ~col("known")
    has_conflict = col("mixed") | (col("kept") != col("first.content"))
    return compared.filter(is_new | has_conflict).select(
        when(is_new, col("first.rank.row_number")).alias("winner"),
        when(has_conflict, struct("id_digest", SALT, "copies", "kept")).alias(
            "contest"
        ),
    )


class Batch:
    """Strictly validated rows, staged in ``scratch`` so that each pass reads only the columns it needs."""

    def __init__(self, validated: DataFrame, scratch: Workspace):
        self.scratch = scratch
        staged = self._stage(
            _with_row_id(with_digests(validated))
            .withColumn("texts", array(*_TEXT_COLUMNS))
            .drop(*_TEXT_COLUMNS)
        )
        self.rows = staged.withColumns(
            {name: col("texts")[i] for i, name in enumerate(_TEXT_COLUMNS)}
        ).drop("texts")

    def _stage(self, numbered_rows: DataFrame) -> DataFrame:
        staged, self.measures = self.scratch.stage_and_measure(
            numbered_rows,
            rows=F.count("*"),
            valid=count_if("valid"),
            ids=approx_count_distinct("id_digest"),
            lowest=F.min("offset"),
            highest=F.max("offset"),
            # Row IDs are consecutive within each task and start on a bitmap block boundary.
            blocks=count_if(col("row_number") % BITMAP_BITS == 0),
        )
        # Salting by row ID spreads even exact duplicates across partitions.
        return staged.withColumn(SALT, salt("row_number"))

    def rulings(self, index: BucketedTable) -> DataFrame:
        """Return deduplication decisions: a ``winner`` per ID not in ``index`` and a ``contest`` per conflicting ID."""
        return _rulings(_compare_with_history(self.rows, index))

    def pick(self, row_ids: DataFrame, count: int) -> DataFrame:
        """Return the validated rows whose ``row_number`` is in ``row_ids``, which has ``count`` rows."""
        return self._among(self.rows, row_ids, count)

    def _among(self, rows: DataFrame, row_ids: DataFrame, count: int) -> DataFrame:
        # Broadcast a small set of row IDs directly to avoid the shuffle that builds bitmaps.
        if count <= BITMAP_BITS and rows_fit_broadcast(count, _NARROW_ROW_BYTES):
            return rows.join(broadcast(row_ids), "row_number", "left_semi")
        return semi_join_by_bitmaps(
            rows, row_ids, col("row_number"), self.measures["blocks"]
        )

    def likely_copies(self, ids: DataFrame) -> DataFrame:
        """Prefilter to the rows whose ``id_digest`` is in ``ids``. The result may include false positives."""
        num_blocks = max(self.measures["blocks"], 1)
        if not bitmaps_fit_broadcast(num_blocks):
            return self.rows
        bit_position = pmod(xxhash64("id_digest"), lit(num_blocks * BITMAP_BITS))
        return semi_join_by_bitmaps(self.rows, ids, bit_position, num_blocks)


class LargeBatch(Batch):
    """A batch that stages only positions and digests. Output rows are reread from the source and revalidated.

    Scans of ``records`` must be deterministic, returning the same rows in the same splits and order. This holds
    for a micro-batch from a file source.
    """

    def __init__(self, records: DataFrame, contract: EventContract, scratch: Workspace):
        self.scratch = scratch
        self._records = _with_row_id(records)
        self._contract = contract
        validated = with_digests(validate_strictly(self._records, contract))
        self.rows = self._stage(
            validated.select(
                "row_number", *PUBLICATION_ORDER, "valid", "id_digest", "content"
            )
        )

    def rulings(self, index: BucketedTable) -> DataFrame:
        """Resolve IDs that occur only once first. They need no ordering columns, which halves the bytes shuffled."""
        # The approximate count only selects a strategy; both produce the same decisions.
        if self.measures["ids"] < _MOSTLY_UNIQUE_THRESHOLD * self.measures["valid"]:
            return super().rulings(index)
        id_counts = (
            self.rows.filter(isnotnull("id_digest"))
            .groupBy("id_digest")
            .agg(
                F.count("*").alias("copies"),
                F.min("row_number").alias("row_number"),
                F.min("content").alias("content"),
            )
        )
        is_unique = col("copies") == 1
        is_new_unique = is_unique & isnull("stored")
        is_replay = is_unique & col("stored").eqNullSafe(col("content"))
        first_pass = self.scratch.stage(
            index.look_up(id_counts)
            .filter(~is_replay)
            .select(
                when(is_new_unique, col("row_number")).alias("winner"),
                when(~is_new_unique, col("id_digest")).alias("id_digest"),
            )
        )
        remaining = _compare_with_history(
            self.likely_copies(first_pass.select("id_digest").dropna()), index
        ).filter(~is_new_unique)
        return _rulings(remaining).unionByName(
            first_pass.select("winner").dropna(), allowMissingColumns=True
        )

    def pick(self, row_ids: DataFrame, count: int) -> DataFrame:
        return validate_strictly(
            self._among(self._records, row_ids, count), self._contract
        )


def stage_batch(
    records: DataFrame, contract: EventContract, scratch: Workspace
) -> Batch:
    """Validate and stage a micro-batch of Bronze ``records``, choosing the staging strategy by batch size."""
    if has_few_splits(records) or records.count() <= SMALL_BATCH_ROWS:
        return Batch(
            validate_strictly(repartition_if_few_splits(records), contract), scratch
        )
    return LargeBatch(records, contract, scratch)


class ClassifiedBatch:
    """A batch classified against a snapshot of the index taken at construction, so later writes do not affect it."""

    def __init__(self, batch: Batch, index: BucketedTable):
        self._batch = batch
        self._rulings, metrics = batch.scratch.stage_and_measure(
            batch.rulings(index),
            winners=F.count("winner"),
            contested_rows=F.sum("contest.copies"),
            contested_salts=F.sum(array_size(f"contest.{SALT}")),
        )
        self._ruled = {name: total or 0 for name, total in metrics.items()}
        self.accepted_count = self._ruled["winners"]

    def accepted(self) -> DataFrame:
        """Return the new rows to insert into the event table."""
        accepted_row_ids = self._rulings.select(
            col("winner").alias("row_number")
        ).dropna()
        return self._batch.pick(accepted_row_ids, self.accepted_count).select(
            *EVENT.names
        )

    def rejected(self, quarantine: DataFrame) -> tuple[DataFrame, int]:
        """Return one row per invalid or conflicting Kafka position not yet in ``quarantine``, and the row count."""
        key_columns = [quarantine_key().alias("quarantine_key"), "row_number"]
        candidates = (
            self._batch.rows.filter(~col("valid"))
            .select(*key_columns)
            .union(self._conflicting().select(*key_columns))
        )
        # Skip files outside the batch's offset range, then prefilter the remaining rows before the shuffle.
        batch_metrics = self._batch.measures
        key_hash = xxhash64("quarantine_key").alias("hashed")
        quarantined_in_range = quarantine.filter(
            col("offset").between(batch_metrics["lowest"], batch_metrics["highest"])
        )
        existing_keys = quarantined_in_range.select("quarantine_key", key_hash)
        if rows_fit_broadcast(
            batch_metrics["rows"]
            - batch_metrics["valid"]
            + self._ruled["contested_rows"],
            _NARROW_ROW_BYTES,
        ):
            existing_keys = existing_keys.join(
                broadcast(candidates.select(key_hash)), "hashed", "left_semi"
            )
        new_keys = (
            candidates.unionByName(
                existing_keys.select("quarantine_key"), allowMissingColumns=True
            )
            .groupBy("quarantine_key")
            .agg(
                F.min("row_number").alias("row_number"),
                bool_and(isnotnull("row_number")).alias("is_absent"),
            )
            .filter("is_absent")
        )
        row_ids, metrics = self._batch.scratch.stage_and_measure(
            new_keys.select("row_number"), rows=F.count("*")
        )
        rejected = self._batch.pick(row_ids, metrics["rows"]).withColumns(
            {
                "quarantine_key": quarantine_key(),
                "quarantine_reason": coalesce("validation_error", lit(CONFLICT_REASON)),
            }
        )
        return rejected.select(*QUARANTINE.names), metrics["rows"]

    def _conflicting(self) -> DataFrame:
        """Return the rows whose content differs from the version retained for their ID.

        A row appears twice if a crash left a duplicate entry for its ID in the index.
        """
        conflicts = self._rulings.filter(isnotnull("contest")).select("contest.*")
        rows = self._batch.rows
        salted_conflicts = conflicts.select(
            "id_digest", explode(SALT).alias(SALT), "kept"
        )
        if rows_fit_broadcast(self._ruled["contested_salts"], _NARROW_ROW_BYTES):
            salted_conflicts = broadcast(salted_conflicts)
        else:
            rows = self._batch.likely_copies(conflicts)
        return rows.join(salted_conflicts, ["id_digest", SALT]).filter(
            col("content") != col("kept")
        )
