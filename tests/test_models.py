"""Test the models for holdout performance, absence of data leakage and valid output on any input."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from event_refinery.contract.reservations import CONFIRMED, EXPIRED, HOLD_CREATED
from event_refinery.models.confirmation import score_new_holds
from event_refinery.models.forecast import forecast_next_day
from event_refinery.models.outliers import score_holders
from event_refinery.plans.reservations import (
    DEFAULT_CUT,
    hold_confirmation_model,
    holder_outlier_scores,
    hourly_demand_forecast,
)
from event_refinery.schemas import EVENT
from event_refinery.sources.dataset import Dataset
from tests.builders import NOON, make_df, collect_rows, make_event_row
from tests.comparison import expected, run_sql


def test_every_new_hold_gets_a_probability(spark, dataset):
    holds = [hold for hold in expected(dataset, "hold_lifecycle") if hold["created_at"]]
    expected_labels = sorted(
        (hold["holdId"], hold["status"] == "confirmed")
        for hold in holds
        if hold["created_at"] >= DEFAULT_CUT
    )
    rows = collect_rows(hold_confirmation_model(spark, dataset), "holdId")
    assert [(row["holdId"], row["confirmed"]) for row in rows] == expected_labels
    assert all(0 < row["probability"] < 1 for row in rows)


def test_confirmed_holds_score_higher_without_label_leakage(spark, sample_data):
    events_df = Dataset(spark, sample_data).events.read()
    rows = collect_rows(score_new_holds(events_df, DEFAULT_CUT), "holdId")
    positive_scores, negative_scores = (
        [row["probability"] for row in rows if row["confirmed"] == label]
        for label in (True, False)
    )
    area_under_roc = sum(
        pos > neg for pos in positive_scores for neg in negative_scores
    ) / (len(positive_scores) * len(negative_scores))
    assert area_under_roc >= 0.62

    censored_df = events_df.filter(
        (col("occurredAt") < DEFAULT_CUT) | (col("eventType") == HOLD_CREATED)
    )
    censored_rows = collect_rows(
        score_new_holds(censored_df.repartition(3), DEFAULT_CUT), "holdId"
    )
    assert [row["probability"] for row in censored_rows] == [
        row["probability"] for row in rows
    ]


def test_holds_are_scored_without_training_data(spark):
    events_df = make_df(spark, [make_event_row(1, HOLD_CREATED, NOON)], EVENT)
    assert [
        row["probability"] for row in collect_rows(score_new_holds(events_df, NOON))
    ] == [0.5]


def attempts_by_hour(dataset_dir):
    """Count attempts per resource and hour offset from the training cutoff."""
    rows = expected(dataset_dir, "reservation_attempts")
    return Counter(
        (row["resourceId"], (row["occurredAt"] - DEFAULT_CUT).total_seconds() // 3600)
        for row in rows
    )


def test_every_recently_active_resource_gets_24_hourly_forecasts(spark, dataset):
    attempts = attempts_by_hour(dataset)
    active_resources = sorted(
        {resource for resource, hour in attempts if -72 <= hour < 0}
    )
    rows = collect_rows(
        hourly_demand_forecast(spark, dataset), "resourceId", "hour_start"
    )
    assert [(row["resourceId"], row["hour_start"], row["actual"]) for row in rows] == [
        (resource, DEFAULT_CUT.replace(hour=hour), attempts[resource, hour])
        for resource in active_resources
        for hour in range(24)
    ]
    assert all(0 <= row["forecast"] < math.inf for row in rows)


def test_forecast_outperforms_mean_baseline_without_data_leakage(spark, sample_data):
    events_df = Dataset(spark, sample_data).events.read()
    attempts = attempts_by_hour(sample_data)
    rows = collect_rows(
        forecast_next_day(events_df, DEFAULT_CUT), "resourceId", "hour_start"
    )

    def predict_baseline(row):
        return sum(attempts[row["resourceId"], hour] for hour in range(-72, 0)) / 72

    squared_error = sum((row["forecast"] - row["actual"]) ** 2 for row in rows)
    assert squared_error <= 0.9 * sum(
        (predict_baseline(row) - row["actual"]) ** 2 for row in rows
    )

    censored_forecast_df = forecast_next_day(
        events_df.filter(col("occurredAt") < DEFAULT_CUT), DEFAULT_CUT
    )
    censored_rows = collect_rows(censored_forecast_df, "resourceId", "hour_start")
    assert [row["forecast"] for row in censored_rows] == pytest.approx(
        [row["forecast"] for row in rows]
    )


def test_every_user_gets_one_finite_outlier_score(spark, dataset):
    users = run_sql(dataset, "SELECT DISTINCT holderRef FROM event_history")
    rows = collect_rows(holder_outlier_scores(spark, dataset), "holderRef")
    assert [row["holderRef"] for row in rows] == sorted(
        user["holderRef"] for user in users
    )
    assert all(0 <= row["outlier_score"] < math.inf for row in rows)


def test_flags_user_with_many_expiries_but_not_typical_or_single_expiry_users(
    spark, sample_data
):
    outcomes_by_user = {
        "hoarder": [EXPIRED] * 40,
        "regular": [CONFIRMED] * 6 + [EXPIRED] * 2,
        "unlucky": [EXPIRED],
    }
    synthetic_rows = [
        make_event_row(0, event_type, NOON, holderRef=user)
        for user, outcomes in outcomes_by_user.items()
        for event_type in outcomes + [HOLD_CREATED] * len(outcomes)
    ]
    events_df = (
        Dataset(spark, sample_data)
        .events.read()
        .union(make_df(spark, synthetic_rows, EVENT))
    )
    scores = {row["holderRef"]: row for row in collect_rows(score_holders(events_df))}
    assert [scores[user]["is_outlier"] for user in outcomes_by_user] == [
        True,
        False,
        False,
    ]
    assert scores["hoarder"]["main_signal"] == "expiry_rate"
    assert sum(row["is_outlier"] for row in scores.values()) < 0.05 * len(scores)
