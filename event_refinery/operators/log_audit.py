"""Reconcile Bronze against the Kafka log and profile the load across partitions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    getbit,
    inline,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    zip_with,
)

from event_refinery.functions.text import digest
from event_refinery.operators.joins import broadcast_if_small
from event_refinery.operators.landing import to_bronze
from event_refinery.operators.ordering import CHUNK, CHUNK_BITS, with_max_before
from event_refinery.schemas import POSITION_COLUMNS

_PARTITION_KEYS = ["topic", "partition"]


def _with_offset_chunks(publications: DataFrame) -> DataFrame:
    """Chunk by offset range. Offsets are unique per partition, so this bounds chunk size without sampling."""
    return publications.withColumn(CHUNK, shiftright("offset", CHUNK_BITS))


def _value_bytes() -> Column:
    return coalesce(octet_length("value"), lit(0))


def _max_landed_offsets(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy("partition").agg(F.max("offset").alias("landed_offset"))


def _contiguous_offset_ranges(bronze: DataFrame) -> DataFrame:
    """Return contiguous offset ranges, from ``offset`` to ``last``, each within one 64-bit word.

    Offsets are packed into bitmasks before the shuffle, which makes it 64 times smaller.
    """
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), col("offset").bitwiseAND(63).cast("int")
    )
    words = bronze.groupBy(
        *_PARTITION_KEYS, col("offset").bitwiseAND(-64).alias("base")
    ).agg(bit_or(bit_mask).alias("bits"))

    def find_boundaries(shifted_bits: Column) -> Column:
        boundary_bits = col("bits").bitwiseAND(bitwise_not(shifted_bits))
        return F.filter(
            sequence(lit(0), lit(63)), lambda index: getbit(boundary_bits, index) == 1
        )

    def build_range(start: Column | int, end: Column | int) -> Column:
        return struct(
            (col("base") + start).alias("offset"), (col("base") + end).alias("last")
        )

    starts = find_boundaries(shiftleft("bits", 1))
    ends = find_boundaries(shiftrightunsigned("bits", 1))
    ranges = when(col("bits") == -1, array(build_range(0, 63))).otherwise(
        zip_with(starts, ends, build_range)
    )
    return words.select(*_PARTITION_KEYS, inline(ranges))


def find_offset_gaps(bronze: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets between each partition's first and last offsets in Bronze."""
    ranges = _with_offset_chunks(_contiguous_offset_ranges(bronze))
    ranges_with_previous = with_max_before(
        ranges, _PARTITION_KEYS, ["offset"], "previous", col("last")
    )
    return ranges_with_previous.select(
        *_PARTITION_KEYS,
        (col("previous") + 1).alias("first_missing"),
        (col("offset") - 1).alias("last_missing"),
        (col("offset") - col("previous") - 1).alias("missing"),
    ).filter(col("missing") > 0)


def audit_landing(records: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the ingestion ``status`` of each broker record. Both inputs must cover the same single topic.

    The status is ``landed`` or ``differs`` if Bronze has the record's partition and offset, ``missed``
    if Bronze lacks it but has a later offset, and ``pending`` otherwise.
    """

    def fingerprint(name: str) -> Column:
        return struct("key", digest(col("value")).alias("value"), "timestamp").alias(
            name
        )

    earliest_offsets = records.groupBy("partition").agg(
        F.min("offset").alias("first_retained")
    )
    bounds = broadcast_if_small(
        _max_landed_offsets(bronze).join(earliest_offsets, "partition")
    )
    # The broker retains only the tail of the log, so most of Bronze need not be read or shuffled.
    (min_retained_offset,) = records.agg(F.min("offset")).first()
    overlap = (
        bronze.filter(col("offset") >= min_retained_offset)
        .join(bounds, "partition")
        .filter(col("offset") >= col("first_retained"))
        .select("partition", "offset", fingerprint("landed"))
        .distinct()
    )
    status = (
        when(col("landed") == col("held"), "landed")
        .when(col("landed").isNotNull(), "differs")
        .when(col("offset") < col("landed_offset"), "missed")
        .otherwise("pending")
    )
    return (
        to_bronze(records)
        .select("partition", "offset", fingerprint("held"))
        .join(bounds, "partition", "left")
        .join(overlap, ["partition", "offset"], "left")
        .select("partition", "offset", status.alias("status"))
    )


def measure_lag(records: DataFrame, bronze: DataFrame) -> DataFrame:
    """Measure Bronze's lag behind the broker per partition. Both inputs must cover the same single topic."""
    landed_offsets = broadcast_if_small(_max_landed_offsets(bronze))
    is_pending = col("landed_offset").isNull() | (col("offset") > col("landed_offset"))
    backlog = records.join(landed_offsets, "partition", "left").select(
        "partition",
        "offset",
        when(is_pending, _value_bytes()).alias("bytes"),
        when(is_pending, col("timestamp")).alias("timestamp"),
    )
    return (
        backlog.unionByName(landed_offsets, allowMissingColumns=True)
        .groupBy("partition")
        .agg(
            F.max("landed_offset").alias("landed_offset"),
            F.max("offset").alias("end_offset"),
            count("bytes").alias("pending_records"),
            coalesce(F.sum("bytes"), lit(0)).alias("pending_bytes"),
            F.min("timestamp").alias("oldest_pending"),
        )
    )


def profile_partitions(bronze: DataFrame) -> DataFrame:
    """Return each partition's load, most frequent key and count of out-of-order broker timestamps."""
    publications = bronze.select(
        *POSITION_COLUMNS, "key", "timestamp", _value_bytes().alias("bytes")
    ).distinct()
    offset_timestamp = when(col("timestamp").isNotNull(), struct("offset", "timestamp"))
    per_key = (
        with_max_before(
            _with_offset_chunks(publications),
            _PARTITION_KEYS,
            ["offset"],
            "previous",
            offset_timestamp,
        )
        .groupBy(*_PARTITION_KEYS, "key")
        .agg(
            count("*").alias("records"),
            F.sum("bytes").alias("value_bytes"),
            count_if(col("timestamp") < col("previous.timestamp")).alias(
                "time_reversals"
            ),
        )
    )
    frequency_rank = struct((-col("records")).alias("rank"), "key")
    per_partition = per_key.groupBy(*_PARTITION_KEYS).agg(
        *(
            F.sum(name).alias(name)
            for name in ("records", "value_bytes", "time_reversals")
        ),
        F.min(when(col("key").isNotNull(), frequency_rank)).alias("top"),
    )
    return per_partition.select(
        *_PARTITION_KEYS,
        "records",
        (col("records") / F.sum("records").over(Window.partitionBy("topic"))).alias(
            "topic_share"
        ),
        "value_bytes",
        col("top.key").alias("top_key"),
        coalesce(-col("top.rank"), lit(0)).alias("top_key_records"),
        "time_reversals",
    )
