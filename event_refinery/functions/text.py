"""Deterministic string functions for UTF-8 decoding, compact JSON serialization and hashing."""

from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    lit,
    make_valid_utf8,
    replace,
    sha2,
    substring,
    to_json,
    trim,
    unhex,
)

# JSON fragments to concatenate: string literals interleaved with columns.
JsonParts = list[str | Column]

# Control characters whose \u00xx JSON escape contains a hex letter.
_HEX_LETTER_ESCAPES = (0x0B, 0x0E, 0x0F, 0x1A, 0x1B, 0x1C, 0x1D, 0x1E, 0x1F)


def utf8_text(data: Column) -> Column:
    """Decode ``data`` as UTF-8, replacing invalid byte sequences with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only U+0020 spaces."""
    return text.isNull() | (trim(text) == "")


def is_white_space(text: Column) -> Column:
    """Check whether ``text`` is empty or only Unicode whitespace and the separators U+001C to U+001F."""
    return text.rlike(r"\A[\p{IsWhite_Space}\x1c-\x1f]*+\z")


def json_string(text: Column) -> Column:
    r"""Encode ``text`` as a JSON string with minimal escaping and lowercase hex escapes.

    Spark emits uppercase escapes such as ``\u001F``. While these are lowercased, escaped backslashes
    are replaced with a NUL placeholder, which never appears unescaped in JSON. This preserves a
    literal backslash followed by ``u001F``.
    """
    escaped_backslash = lit("\\\\")
    placeholder = lit("\0")
    quoted = replace(
        btrim(to_json(array(text)), lit("[]")), escaped_backslash, placeholder
    )
    for code_point in _HEX_LETTER_ESCAPES:
        quoted = replace(
            quoted, lit(f"\\u{code_point:04X}"), lit(f"\\u{code_point:04x}")
        )
    return replace(quoted, placeholder, escaped_backslash)


def json_object(members: dict[str, JsonParts]) -> JsonParts:
    """Build the fragments of a compact JSON object with ``members`` sorted by key."""
    parts: JsonParts = ["{"]
    for index, name in enumerate(sorted(members)):
        parts += ["," if index else "", f'"{name}":', *members[name]]
    return [*parts, "}"]


def concat_parts(parts: JsonParts) -> Column:
    """Concatenate ``parts`` into one string column, copying each part only once."""
    columns = []
    for is_literal, group in groupby(parts, lambda part: isinstance(part, str)):
        columns += [lit("".join(group))] if is_literal else group
    return concat(*columns)


def digest(text: Column) -> Column:
    """Return the first 16 bytes of the SHA-256 hash of ``text``.

    The digest is stored and shuffled instead of the full text when only equality matters.
    """
    return unhex(substring(sha2(text, 256), 1, 32))
