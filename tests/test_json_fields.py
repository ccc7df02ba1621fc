"""Compare JSON field extraction with Python's parser on standard and non-standard message layouts."""

import json
import random

from pyspark.sql.functions import coalesce, lit, struct, when

from event_refinery.contract.reservations import EVENT_TYPES, RESERVATIONS
from event_refinery.functions.json_fields import (
    INTEGER,
    OBJECT,
    PARSED_COLUMN,
    STRING,
    apply_steps,
    build_parse_steps,
)
from tests.builders import (
    ABSENT,
    make_bronze_df,
    compact,
    make_event,
    message,
    collect_rows,
)

_PYTHON_TYPES = {STRING: str, INTEGER: int, OBJECT: dict}
_MUTATION_FRAGMENTS = [
    *"{}[],:\" \\\n\t01-.e'é",
    "null",
    "NaN",
    '""',
    "\\u0041",
    ',"payload":{}',
    ',"eventId":7',
    ',"v":1',
]


def _generate_mutated_messages(count):
    """Simulate corruption by randomly inserting, replacing or deleting characters in valid messages."""
    rng = random.Random(1)
    for _ in range(count):
        event = make_event(
            kind=rng.choice(EVENT_TYPES), attempt=rng.choice([ABSENT, 2, "x", None])
        )
        text = rng.choice([compact, json.dumps])(
            dict(rng.sample(list(event.items()), len(event)))
        )
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            token_boundaries = [
                index + rng.randrange(2)
                for index, char in enumerate(text)
                if char in '{}:,"'
            ]
            position = (
                rng.choice(token_boundaries)
                if rng.random() < 0.7
                else rng.randrange(len(text))
            )
            text = (
                text[:position]
                + rng.choice([*_MUTATION_FRAGMENTS, ""])
                + text[position + rng.choice([0, 0, 1, 2]) :]
            )
        yield text


def _reject_json_constant(constant):
    raise ValueError(constant)


def _parse_with_python(text):
    """Map each field to its text, "<mistyped>", or None if absent. Return None for malformed JSON."""
    try:
        document = json.loads(text, parse_constant=_reject_json_constant)
    except ValueError:
        return None
    field_values = {}
    for field in RESERVATIONS.fields:
        parent = (
            document.get(field.parent)
            if field.parent and isinstance(document, dict)
            else document
        )
        if not isinstance(parent, dict) or field.name not in parent:
            field_values[field.name] = None
        elif type(parent[field.name]) is not _PYTHON_TYPES[field.expected]:
            field_values[field.name] = "<mistyped>"
        else:
            field_values[field.name] = (
                "{}" if field.expected == OBJECT else str(parent[field.name])
            )
    return field_values


def _extract_fields(parsed):
    field_columns = [
        when(
            ~parsed.lacks(field), coalesce(parsed.text(field), lit("<mistyped>"))
        ).alias(field.name)
        for field in RESERVATIONS.fields
    ]
    return {
        "readings": when(parsed.is_well_formed, struct(*field_columns)),
        "usual": lit(parsed.usual),
    }


def _parse_with_spark(spark, texts):
    parsed_df = apply_steps(
        make_bronze_df(spark, texts),
        build_parse_steps("value", RESERVATIONS.fields, _extract_fields),
    )
    return collect_rows(parsed_df.select("offset", f"{PARSED_COLUMN}.*"), "offset")


def test_mutated_messages(spark):
    texts = list(_generate_mutated_messages(12_000))
    rows = _parse_with_spark(spark, texts)
    for text, row in zip(texts, rows):
        assert row["readings"] == _parse_with_python(text), text
    assert 0.2 < sum(row["usual"] for row in rows) / len(rows) < 0.8


def test_rejects_trailing_content_after_json_value(spark):
    suffixes = ["]", "}", ",1", ',"v":{}', "],[1", '},{"v":1', message(), " x", "\x00"]
    rows = _parse_with_spark(
        spark, [message() + suffix for suffix in suffixes] + ["", " ", "1,2"]
    )
    assert all(row["readings"] is None for row in rows)


def test_duplicate_keys_use_last_value_regardless_of_type(spark):
    duplicate_members = [
        '"eventId":null',
        '"eventVersion":"1"',
        '"eventVersion":1.0',
        '"payload":3',
        '"payload":{"a":1,"a":2}',
    ]
    duplicate_members += ['"holderRef":"bo"', '"holderRef":""', '"payload":{}']
    texts = [f"{message()[:-1]},{member}}}" for member in duplicate_members]
    texts += [f"{{{member},{message()[1:]}" for member in duplicate_members]
    assert [row["readings"] for row in _parse_with_spark(spark, texts)] == [
        _parse_with_python(text) for text in texts
    ]
