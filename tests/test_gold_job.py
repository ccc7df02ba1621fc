"""Tests for the gold daily funnel table with late events, batch replays and write failures."""

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from event_refinery.contract.reservations import (
    CONFIRMED,
    EXPIRED,
    HOLD_CREATED,
    REJECTED,
)
from event_refinery.schemas import BRONZE, EVENT, QUARANTINE
from event_refinery.sources.keyed import BucketedTable
from event_refinery.streaming import gold_job
from event_refinery.streaming.gold_job import GoldRefresh
from tests.builders import (
    at,
    commit,
    delete_checkpoint_commit,
    to_iso,
    message,
    make_bronze_row,
    collect_rows,
)

MINUTES_PER_DAY = 1440


@pytest.fixture
def gold(workspace):
    tables = [
        workspace.table(name, schema)
        for name, schema in (("b", BRONZE), ("e", EVENT), ("q", QUARANTINE))
    ]
    return GoldRefresh(*tables, workspace.path("gold"), workspace.path("checkpoint"))


def publish_and_refresh(gold, *events):
    """Publish (number, type, days after May 10) ``events``, refresh gold and return metrics by day of month."""
    bronze_rows = [
        make_bronze_row(
            message(number, event_type, occurredAt=to_iso(at(days * MINUTES_PER_DAY))),
            number,
        )
        for number, event_type, days in events
    ]
    commit(gold.curation.source, bronze_rows)
    gold.run()
    metric_columns = (
        "holds",
        "rejections",
        "confirmed",
        "expired",
        "still_open",
        "confirmation_rate",
    )
    return {
        row["day"].day: tuple(row[name] for name in metric_columns)
        for row in collect_rows(gold.funnel.table.read())
    }


def test_late_events_update_move_and_delete_daily_aggregates(gold):
    rejections = {1: (0, 1, 0, 0, 0, None)}
    assert publish_and_refresh(gold, (1, EXPIRED, 0), (2, REJECTED, -9)) == rejections
    assert publish_and_refresh(
        gold, (3, HOLD_CREATED, -2), (2, REJECTED, -9)
    ) == rejections | {8: (1, 0, 0, 1, 0, 0.0)}
    assert publish_and_refresh(
        gold, (4, CONFIRMED, -1), (3, REJECTED, 0)
    ) == rejections | {8: (1, 0, 1, 0, 0, 1.0)}
    assert publish_and_refresh(gold, (5, HOLD_CREATED, -3)) == rejections | {
        7: (1, 0, 1, 0, 0, 1.0)
    }

    delete_checkpoint_commit(gold.funnel.checkpoint, 3)
    assert publish_and_refresh(gold) == rejections | {7: (1, 0, 1, 0, 0, 1.0)}
    versions = collect_rows(gold.funnel.table.table.read())
    assert [row["batch_id"] for row in versions if row["day"] == date(2025, 5, 1)] == [
        0
    ]


def test_retry_after_failure_between_writes_does_not_double_count(gold, monkeypatch):
    assert publish_and_refresh(gold, (1, HOLD_CREATED, 0)) == {10: (1, 0, 0, 0, 1, 0.0)}
    original_append = BucketedTable.append

    def fail_on_holds_append(table, rows):
        if table.keys == ("holdId",):
            raise OSError("disk lost")
        original_append(table, rows)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk lost"
    ):
        patch.setattr(BucketedTable, "append", fail_on_holds_append)
        publish_and_refresh(gold, (2, CONFIRMED, 0), (3, REJECTED, 0))
    assert publish_and_refresh(gold) == {10: (1, 1, 1, 0, 0, 1.0)}


def test_holds_are_merged_and_counted_once_when_funnel_write_fails(gold, monkeypatch):
    assert publish_and_refresh(gold, (1, HOLD_CREATED, 0)) == {10: (1, 0, 0, 0, 1, 0.0)}
    original_append = BucketedTable.append
    merge_spy = Mock(wraps=gold_job.merge_holds)

    def fail_on_funnel_append(table, rows):
        if "day" in table.keys:
            raise OSError("disk lost")
        original_append(table, rows)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk lost"
    ):
        patch.setattr(BucketedTable, "append", fail_on_funnel_append)
        patch.setattr(gold_job, "merge_holds", merge_spy)
        publish_and_refresh(gold, (2, CONFIRMED, 0), (3, REJECTED, 0))
    assert merge_spy.call_count == 1
    assert publish_and_refresh(gold) == {10: (1, 1, 1, 0, 0, 1.0)}

    monkeypatch.setattr(gold_job, "merge_holds", merge_spy)
    assert publish_and_refresh(gold, (4, EXPIRED, -1)) == {10: (1, 1, 0, 1, 0, 0.0)}
    assert merge_spy.call_count == 2
