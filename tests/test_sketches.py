"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

from pyspark.sql.functions import col, lit, timestamp_micros, when

from event_refinery.contract.reservations import CONFIRMED
from event_refinery.operators.lateness import delay_quantiles
from event_refinery.operators.membership import IdFilter
from event_refinery.operators.sketches import (
    find_heavy_keys,
    roll_up_users,
    summarize_users_hourly,
)
from event_refinery.plans.log_health import heavy_hitter_keys
from event_refinery.plans.metrics import distinct_users_rollup, publish_delay_quantiles
from event_refinery.schemas import EVENT
from event_refinery.sources.locations import Location
from tests.builders import at, make_df, collect_rows, make_event_row
from tests.comparison import expected, is_estimate_within_tolerance, run_sql

QUANTILES = {"p50_micros": 0.5, "p95_micros": 0.95, "p99_micros": 0.99}

EXACT_USERS_SQL = """
    SELECT grain, CASE WHEN grain <> 'all' THEN date_trunc(grain, occurredAt) END AS period_start,
        coalesce(eventType, 'ALL') AS event_type, count(*) AS event_count, count(DISTINCT holderRef) AS users
    FROM event_history, (VALUES ('hour'), ('day'), ('all')) AS grains(grain)
    GROUP BY 1, 2, ROLLUP (eventType)
"""

EXACT_DELAYS_SQL = """
    SELECT "timestamp"::DATE AS day, eventType,
        list_sort(list(epoch_us("timestamp") - epoch_us(occurredAt))) AS delays
    FROM event_history GROUP BY ALL
"""


def test_user_rollup(spark, dataset):
    exact_users = {
        tuple(row.values())[:4]: row["users"]
        for row in run_sql(dataset, EXACT_USERS_SQL)
    }
    rows = collect_rows(distinct_users_rollup(spark, dataset))
    assert len(rows) == len(exact_users)
    assert all(
        is_estimate_within_tolerance(
            row["distinct_users"], exact_users[tuple(row.values())[:4]]
        )
        for row in rows
    )


def test_empty_holder_ref_counts_as_one_user_across_hours(spark):
    events_df = make_df(
        spark,
        [
            make_event_row(hour, CONFIRMED, at(60 * hour), holderRef="")
            for hour in range(3)
        ],
        EVENT,
    )
    assert {
        row["distinct_users"]
        for row in collect_rows(roll_up_users(summarize_users_hourly(events_df)))
    } == {1}


def assert_quantiles(row, delays):
    assert (row["events"], row["min_micros"], row["max_micros"]) == (
        len(delays),
        delays[0],
        delays[-1],
    )
    rank_tolerance = 1 + 0.001 * len(delays)
    for name, quantile in QUANTILES.items():
        min_rank = bisect_left(delays, row[name]) + 1
        max_rank = bisect_right(delays, row[name])
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= quantile * len(delays)
            <= max_rank + rank_tolerance
        )


def test_delay_quantiles(spark, dataset):
    exact_delays = {
        (row["day"], row["eventType"]): row["delays"]
        for row in run_sql(dataset, EXACT_DELAYS_SQL)
    }
    rows = collect_rows(publish_delay_quantiles(spark, dataset))
    assert len(rows) == len(exact_delays)
    for row in rows:
        assert_quantiles(row, exact_delays[row["day"], row["event_type"]])


def test_quantiles_of_many_delays_exceeding_double_precision(spark):
    delays = range(2**55 + 1, 2**55 + 2_000_001, 2)
    events_df = spark.range(delays.start, delays.stop, delays.step).select(
        lit(CONFIRMED).alias("eventType"),
        timestamp_micros(lit(0)).alias("timestamp"),
        timestamp_micros(-col("id")).alias("occurredAt"),
    )
    assert_quantiles(*collect_rows(delay_quantiles(events_df)), delays)


def assert_heavy_keys(rows, exact_counts, total):
    reported_keys = {row["key"] for row in rows}
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * total
    } <= reported_keys
    for row in rows:
        assert exact_counts[row["key"]] >= 0.008 * total
        assert abs(row["estimated_records"] - exact_counts[row["key"]]) <= 0.001 * total
        assert row["total_records"] == total


def test_heavy_hitter_keys(spark, dataset):
    exact_rows = run_sql(
        dataset,
        "SELECT key, count(*) AS n FROM bronze_records WHERE key IS NOT NULL GROUP BY key",
    )
    exact_counts = {row["key"]: row["n"] for row in exact_rows}
    assert_heavy_keys(
        collect_rows(heavy_hitter_keys(spark, dataset)),
        exact_counts,
        sum(exact_counts.values()),
    )


def test_early_heavy_hitters_are_not_evicted_by_many_rare_keys(spark):
    id_col = col("id")
    key_col = (
        when(id_col < 10_000, "")
        .when(id_col < 17_900, "almost")
        .otherwise(id_col.cast("string"))
    )
    rows = collect_rows(
        find_heavy_keys(spark.range(0, 1_000_000, 1, 3).select(key_col.alias("key")))
    )
    assert_heavy_keys(rows, {"": 10_000, "almost": 7_900}, 1_000_000)


def test_stored_id_filter_is_compact_and_can_be_extended(spark, workspace):
    def make_ids_df(start, stop):
        return spark.range(start, stop).select(
            col("id").cast("string").alias("eventId")
        )

    filter_table = workspace.store(
        "filter", IdFilter.of(make_ids_df(0, 150_000), capacity=200_000).blocks
    )
    assert Location(spark, filter_table.path).size_in_bytes() < 2 * 200_000

    extended_filter = IdFilter.from_stored(filter_table.read()).including(
        make_ids_df(150_000, 200_000)
    )
    assert (
        extended_filter.screen(make_ids_df(0, 200_000)).filter("maybe_known").count()
        == 200_000
    )
    assert (
        extended_filter.screen(make_ids_df(200_000, 300_000))
        .filter("maybe_known")
        .count()
        < 1_200
    )
