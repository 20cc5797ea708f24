"""Tests that compare approximate queries with exact results."""

import math

import pytest

from clickledger.operators.audience import (
    daily_reach_summaries,
    find_heavy_clickers,
    rolling_reach,
)
from clickledger.operators.topic_health import estimate_delay_quantiles
from clickledger.plans.audience import approx_heavy_clickers, approx_rolling_reach
from clickledger.plans.shared_sql import PARSED_CTE, to_utc
from clickledger.plans.stream_totals import stream_approx_reach
from clickledger.plans.topic_health import approx_arrival_delay_quantiles
from tests.support import rows, run_duckdb_sql

VALID_INTERACTION_FILTER = "event_type IN ('click', 'impression') AND user_id <> ''"


def assert_estimates_close(result, exact_sql: str, data_dir: str) -> None:
    exact_rows = rows(run_duckdb_sql(exact_sql, data_dir))
    for actual, expected in zip(rows(result), exact_rows, strict=True):
        assert actual[:-2] == expected[:-2]
        assert actual[-2:] == pytest.approx(expected[-2:], rel=0.03, abs=1)


def test_rolling_reach(spark, data_dir):
    exact_sql = f"""
        WITH seen AS (
            SELECT campaign_id, {to_utc("event_time")}::DATE AS day, user_id FROM ad_events
            WHERE {VALID_INTERACTION_FILTER} AND event_time IS NOT NULL
        ),
        days AS (SELECT campaign_id, day, count(*), count(DISTINCT user_id) FROM seen GROUP BY ALL)
        SELECT days.*, count(DISTINCT user_id) FROM days JOIN seen
            ON days.campaign_id IS NOT DISTINCT FROM seen.campaign_id
            AND days.day - seen.day BETWEEN 0 AND 6
        GROUP BY ALL
    """
    assert_estimates_close(approx_rolling_reach(spark, data_dir), exact_sql, data_dir)


def test_reach_sketch_size_is_bounded_for_large_audiences(spark):
    events = spark.range(800_000).selectExpr(
        "'c' AS campaign_id",
        "'click' AS event_type",
        "timestamp_seconds(id div 100000 * 86400) AS event_time",
        "string(id % 100000 + id div 100000 * 50000) AS user_id",
    )
    summaries = daily_reach_summaries(events)
    assert max(len(sketch) for (sketch,) in rows(summaries, "users")) < 17_000
    last_day = rows(rolling_reach(summaries))[-1]
    assert last_day[-2:] == pytest.approx((100_000, 400_000), rel=0.03)


def test_streaming_reach(spark, data_dir):
    exact_sql = f"""
        WITH {PARSED_CTE}
        SELECT campaign_id, count(*), count(DISTINCT user_id),
            count(DISTINCT user_id) FILTER (event_type = 'click')
        FROM parsed WHERE {VALID_INTERACTION_FILTER} GROUP BY campaign_id
    """
    assert_estimates_close(stream_approx_reach(spark, data_dir), exact_sql, data_dir)


def test_heavy_clickers(spark, data_dir):
    exact_sql = """
        SELECT user_id, count(*) FROM ad_events
        WHERE event_type = 'click' AND user_id <> '' GROUP BY user_id
    """
    clicks_by_user = dict(rows(run_duckdb_sql(exact_sql, data_dir)))
    total = sum(clicks_by_user.values())
    reported = rows(approx_heavy_clickers(spark, data_dir))
    assert {user for user, _, _ in reported} >= {
        u for u, n in clicks_by_user.items() if n >= total / 200
    }
    for user, estimate, total_clicks in reported:
        assert total_clicks == total
        assert clicks_by_user[user] >= 0.004 * total
        assert abs(estimate - clicks_by_user[user]) <= 0.001 * total


def test_heavy_clickers_are_detected_when_users_exceed_sketch_capacity(spark):
    user_expr = "CASE WHEN id % 200 = 0 THEN 'bot' WHEN id % 260 = 1 THEN 'keen' ELSE string(id) END"
    events = spark.range(1_000_000).selectExpr(
        f"{user_expr} AS user_id", "'click' AS event_type"
    )
    [(user_id, estimate, total)] = rows(find_heavy_clickers(events))
    assert (user_id, total) == ("bot", 1_000_000)
    assert estimate == pytest.approx(5000, abs=220)


def test_delay_quantiles_are_accurate_when_messages_exceed_sketch_capacity(spark):
    count = 200_000
    messages = spark.range(0, count, numPartitions=120).selectExpr(
        "0L AS partition_id",
        "timestamp_seconds(id) AS broker_time",
        """CAST('{"timestamp": 0}' AS binary) AS msg_value""",
    )
    [(_, actual_count, *quantiles)] = rows(estimate_delay_quantiles(messages))
    assert actual_count == count
    assert [value / count for value in quantiles] == pytest.approx(
        [0.5, 0.95, 0.99], abs=0.001
    )


def test_delay_quantiles(spark, data_dir):
    exact_sql = f"""
        WITH {PARSED_CTE},
        timed AS (SELECT *, TRY_CAST(body ->> 'timestamp' AS DOUBLE) AS sent FROM parsed)
        SELECT partition_id, list_sort(list(epoch_us(arrived) / 1e6 - sent)) FROM timed
        WHERE sent >= 0 AND sent < 253402300800 GROUP BY partition_id
    """
    result = rows(approx_arrival_delay_quantiles(spark, data_dir))
    for actual, (partition, delays) in zip(
        result, rows(run_duckdb_sql(exact_sql, data_dir)), strict=True
    ):
        assert actual[:2] == (partition, len(delays))
        for quantile, estimate in zip((0.5, 0.95, 0.99), actual[2:]):
            lower_bound = delays[math.ceil((quantile - 0.001) * len(delays)) - 1]
            upper_bound = delays[math.ceil((quantile + 0.001) * len(delays)) - 1]
            assert lower_bound - 0.001 <= estimate <= upper_bound + 0.001
