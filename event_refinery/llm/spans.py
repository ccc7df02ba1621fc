"""Cut byte ranges out of texts."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    length,
    lit,
    struct,
    when,
)

from event_refinery.llm.tasks import distribute_package

# Byte positions in a text's UTF-8 form, from 0; the end is not included.
SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def cut(raw: bytes, spans: Iterable[dict], whole_characters: bool) -> bytes:
    """``raw`` without ``spans``, which come in order of their starts and may overlap.

    With ``whole_characters``, a character goes if any of its bytes does.
    """
    kept, position = [], 0
    for span in spans:
        start, end = span["start"], span["end"]
        while (
            whole_characters
            and 0 < start < len(raw)
            and _is_continuation_byte(raw[start])
        ):
            start -= 1
        while whole_characters and end < len(raw) and _is_continuation_byte(raw[end]):
            end += 1
        kept.append(raw[position:start])
        position = max(position, end)
    return b"".join(kept) + raw[position:]


def _is_continuation_byte(byte: int) -> bool:
    return byte & 0xC0 == 0x80


def remaining_bytes(
    text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """What :func:`cut` leaves of each text. A null text is empty, and null spans cut nothing."""

    @arrow_udf("binary")
    def cut_spans(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), cuts.to_pylist())
        return pa.array(
            [cut(raw or b"", ranges or (), whole_characters) for raw, ranges in pairs],
            pa.binary(),
        )

    return cut_spans(text.cast("binary"), spans)


def nest_extra_columns(docs: DataFrame) -> DataFrame:
    """The rows that have an id, as :func:`cut_documents` joins them: ``doc_id``, ``text``, and the rest as ``row``."""
    rest = struct("*").withField("text", lit(None).cast("string"))
    rows = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").alias("text"),
        rest.alias("row"),
    )
    return rows.filter(col("doc_id").isNotNull())


def remove_document_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` without the characters that ``spans`` (``doc_id``, ``spans``) touch.

    A document of which the cuts leave nothing is dropped. One without spans stays as it is, even if its text
    is null or empty. No column but ``text`` changes.
    """
    distribute_package(docs.sparkSession)
    joined = nest_extra_columns(docs).join(
        spans.select("doc_id", "spans"), "doc_id", "left"
    )
    # As the output of a generator, the remainder is not computed a second time for the filter below.
    remainder = explode(array(remaining_bytes(col("text"), col("spans"), True))).alias(
        "remainder"
    )
    untouched = col("spans").isNull()
    text = when(untouched, col("text")).otherwise(col("remainder").cast("string"))
    return (
        joined.select("row", "text", "spans", remainder)
        .filter(untouched | (length("remainder") > 0))
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )
