"""Parse and normalise ISO 8601 instants with nanosecond precision.

Spark timestamps have microsecond precision, so the last three digits are preserved separately: as
an integer for exact comparisons, and in the canonical string for content identity.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    substring,
    when,
)

_DATE = r"\d{4}-\d\d-\d\d"
_DATE_TIME = _DATE + r"T\d\d:\d\d:\d\d(?:\.\d{1,9})?"
_SECONDS_WIDTH = len("2025-01-31T23:59:59")
_MICROS_WIDTH = len("2025-01-31T23:59:59.123456")
_NANOS_WIDTH = len("2025-01-31T23:59:59.123456789")

# The format producers normally emit. A plain cast parses it correctly.
STANDARD_INSTANT_PATTERN = rf"(?!0000){_DATE_TIME}Z"

# Capture groups: date, hours and minutes, seconds, zone. Everything after the date is optional.
_LENIENT_INSTANT_PATTERN = rf"\A(?!0000)({_DATE})(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"


def _try_parse_timestamp(text: Column) -> Column:
    """Cast ``text`` to a timestamp, returning null if it is invalid. Year 0000 is rejected."""
    return when(~text.startswith("0000"), text.try_cast("timestamp"))


def parse_utc_instant(text: Column) -> Column:
    """Parse a UTC ``YYYY-MM-DDTHH:MM:SS[.fraction]`` instant as a timestamp, truncated to microseconds.

    Return null for any other format, an invalid date, or a zone other than ``Z``, ``+00:00`` or ``-00:00``.
    """
    return when(
        text.rlike(rf"\A{_DATE_TIME}(?:Z|[+-]00:00)\z"), _try_parse_timestamp(text)
    )


def is_outside_utc(text: Column) -> Column:
    """Return whether ``text`` matches the instant format without a zone, or is valid with a non-zero offset."""
    offset_minutes = text.substr(-5, 2).try_cast("int") * 60 + text.substr(
        -2, 2
    ).try_cast("int")
    has_no_zone = text.rlike(rf"\A{_DATE_TIME}\z")
    has_non_utc_offset = (
        text.rlike(rf"\A{_DATE_TIME}[+-]\d\d:\d\d\z")
        & offset_minutes.between(1, 24 * 60 - 1)
        & _try_parse_timestamp(text.substr(1, _SECONDS_WIDTH)).isNotNull()
    )
    return ~text.endswith("Z") & (has_no_zone | has_non_utc_offset)


def normalize_utc_suffix(text: Column) -> Column:
    """Replace a zero offset with ``Z`` in a well-formed UTC instant."""
    return replace(replace(text, lit("+00:00"), lit("Z")), lit("-00:00"), lit("Z"))


def pad_to_nanos(text: Column) -> Column:
    """Strip the trailing ``Z`` from a well-formed instant and pad it to nine fractional digits."""
    missing_dot = when(octet_length(text) == _SECONDS_WIDTH + len("Z"), ".").otherwise(
        ""
    )
    return rpad(concat(btrim(text, lit("Z")), missing_dot), _NANOS_WIDTH, "0")


def extra_nanos(padded: Column) -> Column:
    """Extract the 0 to 999 nanoseconds that a timestamp truncates from :func:`pad_to_nanos` output."""
    return padded.substr(_MICROS_WIDTH + 1, 3).try_cast("int")


def canonical_instant(padded: Column) -> Column:
    """Trim :func:`pad_to_nanos` output to the shortest lossless fraction (0, 6 or 9 digits) and append ``Z``."""
    width = (
        when(~padded.endswith("000"), _NANOS_WIDTH)
        .when(~padded.endswith(".000000000"), _MICROS_WIDTH)
        .otherwise(_SECONDS_WIDTH)
    )
    return concat(substring(padded, 1, width), lit("Z"))


def parse_loose_instant(text: Column) -> Column:
    """Parse a valid ISO date or date-time as a timestamp, assuming UTC if it has no offset."""

    def extract_group(group: int, default: str) -> Column:
        return regexp_replace(
            regexp_extract(text, _LENIENT_INSTANT_PATTERN, group), r"\A\z", default
        )

    time = concat(
        extract_group(2, "00:00"), extract_group(3, ":00"), extract_group(4, "Z")
    )
    iso_datetime = concat(text.substr(1, 10), lit("T"), time)
    return when(
        text.rlike(_LENIENT_INSTANT_PATTERN), iso_datetime.try_cast("timestamp")
    )
