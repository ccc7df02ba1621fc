"""Normalize UUIDs to canonical strings for use as join and deduplication keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    regexp_replace,
    regexp_substr,
    replace,
    translate,
    when,
)

# Java regex matches an enumerated character class with one lookup, which is faster than testing two ranges.
_HEX = "[0123456789abcdef]"
CANONICAL_UUID_PATTERN = "-".join(f"{_HEX}{{{digits}}}" for digits in (8, 4, 4, 4, 12))


def normalize_uuid(text: Column) -> Column:
    """Return ``text`` in lowercase 8-4-4-4-12 form, or null if it is not a valid UUID.

    Accepts mixed-case hex, hyphens in any position, surrounding braces and a lowercase ``urn:uuid:``.
    Whitespace is rejected, and version bits are not validated.
    """
    unprefixed = replace(replace(text, lit("urn:")), lit("uuid:"))
    hex_digits = translate(btrim(unprefixed, lit("{}")), "ABCDEF-", "abcdef")
    hyphenated = regexp_replace(
        hex_digits, r"\A(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )
    anchored_pattern = rf"\A{CANONICAL_UUID_PATTERN}\z"
    return when(text.rlike(anchored_pattern), text).otherwise(
        regexp_substr(hyphenated, lit(anchored_pattern))
    )
