"""Sessionization of user events with a 30-minute inactivity gap.

Sessions are built from *partial sessions*, each with its own start, end and sums. These can be
merged incrementally and in any order, which lets a stream incorporate late events and limits
window input to 48 rows per user per day, even for very active users.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from clickledger.functions.expressions import aliased_exprs
from clickledger.functions.measures import (
    HAS_TIME,
    HAS_USER,
    rollup_sums,
    event_sums,
    round_money,
)
from clickledger.functions.times import MINUTE, time_bucket_index, utc_date
from clickledger.schemas import SUMS_SCHEMA

SESSION_GAP_SECONDS = 30 * MINUTE
PARTIAL_SESSION_SCHEMA = (
    "user_id string, session_start timestamp, session_end timestamp, event_rows bigint, "
    f"{SUMS_SCHEMA}"
)

_SESSION_GAP_INTERVAL = f"INTERVAL {SESSION_GAP_SECONDS} SECONDS"


def build_partial_sessions(events: DataFrame) -> DataFrame:
    """Aggregate events by user and 30-minute bucket, which is too short to contain a session gap."""
    session_aggs = aliased_exprs(
        session_start="min(event_time)",
        session_end="max(event_time)",
        event_rows="count(*)",
    )
    return (
        events.filter(f"{HAS_USER} AND {HAS_TIME}")
        .groupBy(
            "user_id",
            time_bucket_index("event_time", SESSION_GAP_SECONDS).alias("slot"),
        )
        .agg(*session_aggs, *event_sums())
        .drop("slot")
    )


def _merge_partial_sessions(
    partial_sessions: DataFrame, **extra_keys: Column
) -> DataFrame:
    """Merge partial sessions at most one session gap apart, per user and ``extra_keys``."""
    user_window = Window.partitionBy("user_id", *extra_keys).orderBy("session_start")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    is_new_session = expr(f"session_start > reached + {_SESSION_GAP_INTERVAL}")
    session_aggs = aliased_exprs(
        session_start="min(session_start)",
        session_end="max(session_end)",
        event_rows="sum(event_rows)",
    )
    return (
        partial_sessions.withColumns(extra_keys)
        .withColumn("reached", F.max("session_end").over(preceding_window))
        .withColumn("breaks", count_if(is_new_session).over(user_window))
        .groupBy("user_id", *extra_keys, "breaks")
        .agg(*session_aggs, *rollup_sums())
        .drop(*extra_keys, "breaks")
    )


def merge_sessions_within_days(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial sessions within each UTC day. Sessions that span midnight remain split."""
    return _merge_partial_sessions(partial_sessions, day=utc_date("session_start"))


def merge_sessions_across_days(daily_sessions: DataFrame) -> DataFrame:
    """Finalize sessions by merging those split at midnight. Only rows near midnight are shuffled."""
    near_midnight = utc_date(f"session_start - {_SESSION_GAP_INTERVAL}") != utc_date(
        f"session_end + {_SESSION_GAP_INTERVAL}"
    )
    return (
        daily_sessions.filter(~near_midnight)
        .unionByName(_merge_partial_sessions(daily_sessions.filter(near_midnight)))
        .withColumn("cost", round_money("cost"))
        .drop("interactions")
    )
