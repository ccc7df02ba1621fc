"""Compare the Column functions with Python's standard library on batches of generated values."""

import json
import random
import uuid
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from event_refinery.functions import instants, periods
from event_refinery.functions.text import is_white_space, json_string, utf8_text
from event_refinery.functions.uuids import normalize_uuid
from tests.builders import collect_column

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def batches_of(strategy):
    return st.lists(strategy, min_size=40, max_size=80)


def evaluate_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame(
        list(enumerate(values)), f"offset int, input {data_type}"
    )
    return collect_column(
        df.select("offset", function(col("input")).alias("output")), "output"
    )


@few_examples
@given(
    batches_of(
        st.tuples(
            st.uuids(),
            st.sampled_from(["{}", "{{{}}}", "urn:uuid:{}", "}}-{}-{{"]),
            st.booleans(),
        )
    )
)
def test_uuid_formats_normalize_to_canonical_form(spark, cases):
    uuid_strings = [
        template.format(value.hex.upper() if use_hex else value)
        for value, template, use_hex in cases
    ]
    assert evaluate_column_function(spark, normalize_uuid, uuid_strings) == [
        str(value) for value, _, _ in cases
    ]


def test_malformed_uuids_normalize_to_null(spark):
    valid = str(uuid.UUID(int=2**127 + 0xABC))
    malformed = [
        None,
        "",
        valid[1:],
        valid + "0",
        f" {valid}",
        f"{valid}\n",
        f"URN:UUID:{valid}",
        "g" + valid[1:],
        "٣" + valid[1:],
    ]
    assert evaluate_column_function(spark, normalize_uuid, malformed) == [None] * len(
        malformed
    )


@few_examples
@given(
    batches_of(
        st.tuples(
            st.datetimes(),
            st.text("0019", max_size=9),
            st.sampled_from(["Z", "+00:00", "-00:00"]),
        )
    )
)
def test_utc_instants_preserve_nanosecond_precision(spark, cases):
    texts, expected = [], []
    for timestamp, fraction, zone in cases:
        seconds = timestamp.isoformat(timespec="seconds")
        nanos = int(fraction.ljust(9, "0"))
        texts.append(seconds + (f".{fraction}" if fraction else "") + zone)
        instant = timestamp.replace(microsecond=nanos // 1000)
        text = f"{seconds}.{nanos:09d}" if nanos % 1000 else instant.isoformat()
        expected.append(
            {
                "at": instant.replace(tzinfo=UTC),
                "nanos": nanos % 1000,
                "text": text + "Z",
            }
        )

    def parse_instant(text):
        padded = instants.pad_to_nanos(instants.normalize_utc_suffix(text))
        return struct(
            instants.parse_utc_instant(text).alias("at"),
            instants.extra_nanos(padded).alias("nanos"),
            instants.canonical_instant(padded).alias("text"),
        )

    assert evaluate_column_function(spark, parse_instant, texts) == expected


def test_distinguishes_malformed_from_non_utc_instants(spark):
    non_utc = [
        "2025-05-10T12:00:00",
        "2025-02-30T12:00:00.5",
        "2025-05-10T12:00:00+23:59",
        "2025-05-10T12:00:00-00:01",
    ]
    malformed = [
        "2025-05-10",
        "2025-05-10 12:00:00Z",
        "2025-05-10t12:00:00z",
        "2025-05-10T12:00Z",
        "2025-05-10T12:00:00.Z",
        "2025-05-10T12:00:00.0123456789Z",
        "2025-05-10T12:00:00Z\n",
        "2025-05-10T12:00:00+0000",
        "2025-05-10T12:00:00+24:00",
        "2025-05-10T24:00:00Z",
        "2025-05-10T23:59:60Z",
        "2025-02-29T12:00:00Z",
        "2025-02-29T12:00:00+01:00",
        "0000-05-10T12:00:00Z",
        "٢٠٢٥-05-10T12:00:00Z",
    ]
    texts = non_utc + malformed
    assert evaluate_column_function(spark, instants.parse_utc_instant, texts) == [
        None
    ] * len(texts)
    assert evaluate_column_function(spark, instants.is_outside_utc, texts) == [
        text in non_utc for text in texts
    ]


def test_lenient_parsing_defaults_to_utc_and_does_not_use_current_time(spark):
    valid = [
        "2025-05-10",
        "2025-05-10 12:30",
        "2025-05-10T12:30Z",
        "2025-05-10T12:30:01.12345678912+0530",
    ]
    invalid = [
        "2025",
        "2025-5-1",
        "12:30:00",
        "now",
        "0000-01-01",
        "2025-02-30",
        "2025-05-10T12:30:00 CET",
    ]
    timestamps = [datetime.fromisoformat(text) for text in valid]
    expected = [ts.replace(tzinfo=ts.tzinfo or UTC) for ts in timestamps] + [
        None
    ] * len(invalid)
    assert (
        evaluate_column_function(spark, instants.parse_loose_instant, valid + invalid)
        == expected
    )


@few_examples
@given(
    batches_of(
        st.lists(
            st.sampled_from(
                [*map(chr, range(36)), "\\", "u001F", "[", "]", "\x7f", " ", "🎟"]
            )
        )
    )
)
def test_json_string_escaping_matches_python(spark, fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists] + [
        "\\u001F",
        "\\\x1f",
        "\\\\u001F",
    ]
    assert evaluate_column_function(spark, json_string, texts) == [
        json.dumps(text, ensure_ascii=False) for text in texts
    ]


def test_whitespace_detection_matches_python_strip(spark):
    texts = ["", " a", *map(chr, range(0x3100)), "﻿"]
    assert evaluate_column_function(spark, is_white_space, texts) == [
        not text.strip() for text in texts
    ]


def test_invalid_utf8_replacement_matches_python(spark):
    rng = random.Random(1)
    blobs = [
        bytes(
            rng.choices(b"a\x00\x80\x90\xa0\xbf\xc0\xc3\xe0\xe9\xed\xf0\xf4\xff", k=5)
        )
        for _ in range(2000)
    ]
    assert evaluate_column_function(spark, utf8_text, blobs, "binary") == [
        blob.decode(errors="replace") for blob in blobs
    ]


@pytest.mark.parametrize("year", [1, 1969, 2025])
def test_periods_start_on_utc_boundaries_before_and_after_the_epoch(spark, year):
    def truncate_to_periods(text):
        timestamp = text.cast("timestamp")
        return struct(
            periods.period_start(timestamp, periods.HOUR).alias("hour"),
            periods.utc_date(timestamp).alias("day"),
        )

    assert evaluate_column_function(
        spark, truncate_to_periods, [f"{year:04d}-12-31T23:59:59.999999Z"]
    ) == [{"hour": datetime(year, 12, 31, 23, tzinfo=UTC), "day": date(year, 12, 31)}]
