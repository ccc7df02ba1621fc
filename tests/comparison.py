"""Run the plans' SQL queries in DuckDB and compare results, ignoring row order."""

import math
from collections import defaultdict
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb

from event_refinery.plans.sql import load_query
from tests.builders import collect_rows

FIVE_MINUTES = timedelta(minutes=5)


@cache
def _connect_to_dataset(folder):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def run_sql(folder, sql):
    """Run ``sql`` against the dataset in ``folder`` and return the rows as dicts."""
    return _connect_to_dataset(folder).sql(sql).to_arrow_table().to_pylist()


def expected(folder, query_name):
    """Run the named SQL query and return its rows."""
    return run_sql(folder, load_query(query_name))


def _sort_key(row):
    exact_values = (
        value for value in row.values() if not isinstance(value, float | None)
    )
    return repr(
        [
            value.timestamp() if isinstance(value, datetime) else value
            for value in exact_values
        ]
    )


def _values_match(actual_value, expected_value):
    if isinstance(actual_value, float) and expected_value is not None:
        return math.isclose(actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-12)
    return actual_value == expected_value


def assert_matches_sql(df, folder, sql):
    """Assert that ``df`` and ``sql`` yield the same ordered columns and the same rows, including duplicates."""
    assert df.columns == _connect_to_dataset(folder).sql(sql).columns
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(run_sql(folder, sql), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(row[column], expected_row[column]) for column in row
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def is_estimate_within_tolerance(estimate, lower_bound, upper_bound=None):
    """Return whether a distinct-user estimate is within 25% plus 3 of some count between the bounds."""
    return 0.75 * lower_bound - 3 <= estimate <= 1.25 * (upper_bound or lower_bound) + 3


def _window_key(row):
    event_time = row["occurredAt"]
    window_start = event_time.replace(
        minute=event_time.minute - event_time.minute % 5, second=0, microsecond=0
    )
    return window_start, row["eventType"]


def assert_streamed_windows(actual_rows, batches):
    """Assert that ``actual_rows`` is a possible window job output for these batches of valid rows.

    Deduplication may keep any duplicate from an event ID's first batch, so window counts are checked against bounds.
    Returns the watermark after each batch.
    """
    watermarks, candidates_by_id = [], {}
    for batch in batches:
        prev_watermark = max(filter(None, watermarks), default=None)
        batch_candidates = defaultdict(list)
        for row in batch:
            if row["eventId"] not in candidates_by_id and (
                prev_watermark is None or row["occurredAt"] > prev_watermark
            ):
                batch_candidates[row["eventId"]].append(row)
        candidates_by_id |= batch_candidates
        event_times = [
            row["occurredAt"]
            - timedelta(microseconds=row["occurredAt"].microsecond % 1000)
            for row in batch
        ]
        watermarks.append(
            max(
                filter(
                    None,
                    [prev_watermark, *(time - FIVE_MINUTES for time in event_times)],
                ),
                default=None,
            )
        )

    required_ids, possible_ids, required_users, possible_users = (
        defaultdict(set) for _ in range(4)
    )
    for event_id, rows in candidates_by_id.items():
        for row in rows:
            window = _window_key(row)
            if window[0] + FIVE_MINUTES <= watermarks[-1]:
                possible_ids[window].add(event_id)
                possible_users[window].add(row["holderRef"])
                if all(_window_key(other) == window for other in rows):
                    required_ids[window].add(event_id)
                    if all(other["holderRef"] == row["holderRef"] for other in rows):
                        required_users[window].add(row["holderRef"])

    actual_by_window = {
        (row["window_start"], row["event_type"]): row for row in actual_rows
    }
    assert len(actual_by_window) == len(actual_rows)
    assert set(required_ids) <= set(actual_by_window) <= set(possible_ids)
    for window, row in actual_by_window.items():
        assert row["window_end"] - row["window_start"] == FIVE_MINUTES
        assert (
            len(required_ids[window]) <= row["event_count"] <= len(possible_ids[window])
        )
        assert is_estimate_within_tolerance(
            row["distinct_users"],
            len(required_users[window]),
            len(possible_users[window]),
        )
    assert sum(row["event_count"] for row in actual_rows) <= len(candidates_by_id)
    return watermarks
