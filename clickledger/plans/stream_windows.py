"""Streaming aggregations over event-time windows."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.functions.times import MINUTE
from clickledger.plans.shared_sql import (
    COUNTS_AND_COST,
    PARSED_CTE,
    event_measures,
    to_utc,
)
from clickledger.sources.tables import open_message_topic, stream_table
from clickledger.streaming.ledgers import (
    CorrectedMinuteMetrics,
    SlidingMetrics,
    UserSessions,
)
from clickledger.streaming.replay import Replay
from clickledger.streaming.runs import Run, await_termination
from clickledger.streaming.windows import WindowedMetrics
from clickledger.workspace import generate_scratch_path


def stream_windowed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute campaign metrics for each finalized five-second tumbling window.

    Only events timestamped within ten seconds of arrival are counted. The stream restarts during
    the replay and logs how many events were too late, too early or missing a timestamp.
    """
    scratch_dir = generate_scratch_path(spark, "windows")
    run = Run.catch_up(f"{scratch_dir}/progress")
    job = WindowedMetrics(spark, f"{scratch_dir}/windows", run, seconds=5, tolerance=10)
    job.run_to_end(Replay.in_order(open_message_topic(spark, data_dir), scratch_dir))
    return job.table.read()


STREAM_WINDOWED_METRICS_SQL = f"""
    WITH {PARSED_CTE},
    timely AS (FROM parsed WHERE abs(epoch_us(event_time) - epoch_us(arrived)) <= 10000000)
    SELECT campaign_id, time_bucket(INTERVAL 5 SECONDS, event_time) AS window_start,
        {event_measures()}
    FROM timely GROUP BY campaign_id, window_start
    HAVING window_start + INTERVAL 15 SECONDS <= (SELECT max(event_time) FROM timely)
"""


def stream_deduped_windowed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute campaign metrics from deduplicated events for each finalized one-minute window.

    Only events timestamped within ten minutes of arrival are counted. The stream restarts during
    the replay.
    """
    scratch_dir = generate_scratch_path(spark, "deduped-minutes")
    run = Run.catch_up(f"{scratch_dir}/progress")
    job = WindowedMetrics(
        spark,
        f"{scratch_dir}/minutes",
        run,
        seconds=MINUTE,
        tolerance=10 * MINUTE,
        dedupe=True,
    )
    job.run_to_end(Replay.in_order(open_message_topic(spark, data_dir), scratch_dir))
    return job.table.read().drop("interactions", "ctr")


STREAM_DEDUPED_WINDOWED_METRICS_SQL = f"""
    WITH {PARSED_CTE},
    timely AS (FROM parsed WHERE abs(epoch_us(event_time) - epoch_us(arrived)) <= 600000000),
    firsts AS (
        FROM timely QUALIFY event_id IS NULL OR row_number() OVER (
            PARTITION BY event_id ORDER BY arrived, partition_id, msg_offset
        ) = 1
    )
    SELECT campaign_id, date_trunc('minute', event_time) AS window_start, {COUNTS_AND_COST}
    FROM firsts GROUP BY campaign_id, window_start
    HAVING window_start + INTERVAL 11 MINUTES <= (SELECT max(event_time) FROM timely)
"""


def stream_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute campaign metrics, updating them as late events arrive."""
    scratch_dir = generate_scratch_path(spark, "corrected-minutes")
    minute_metrics = CorrectedMinuteMetrics(spark, f"{scratch_dir}/minutes")
    run = Run.catch_up(f"{scratch_dir}/progress")
    await_termination(
        minute_metrics.start(open_message_topic(spark, data_dir).stream(), run)
    )
    return minute_metrics.read()


STREAM_LATE_CORRECTIONS_SQL = f"""
    WITH {PARSED_CTE},
    timed AS (
        SELECT *, date_trunc('minute', event_time) AS window_start
        FROM parsed WHERE event_time IS NOT NULL
    )
    SELECT campaign_id, window_start, {COUNTS_AND_COST},
        count(*) FILTER (arrived > window_start + INTERVAL 70 SECONDS) AS late_events
    FROM timed GROUP BY campaign_id, window_start
"""


def stream_sliding_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's CTR and cost over a one-hour window sliding every 15 minutes."""
    scratch_dir = generate_scratch_path(spark, "sliding-metrics")
    sliding_metrics = SlidingMetrics(spark, f"{scratch_dir}/windows")
    run = Run.catch_up(f"{scratch_dir}/progress")
    await_termination(
        sliding_metrics.start(stream_table(spark, data_dir, "ad_events"), run)
    )
    return sliding_metrics.read()


STREAM_SLIDING_CTR_SQL = f"""
    WITH windowed AS (
        SELECT *, time_bucket(INTERVAL 15 MINUTES, {to_utc("event_time")})
            - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM ad_events WHERE event_time IS NOT NULL
    )
    SELECT campaign_id, window_start, {event_measures()}
    FROM windowed GROUP BY campaign_id, window_start
"""


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity gap."""
    scratch_dir = generate_scratch_path(spark, "sessions")
    sessions = UserSessions(spark, f"{scratch_dir}/sessions")
    run = Run.catch_up(f"{scratch_dir}/progress")
    await_termination(sessions.start(stream_table(spark, data_dir, "ad_events"), run))
    return sessions.read()


STREAM_USER_SESSIONS_SQL = f"""
    WITH paused AS (
        SELECT *, epoch_us(event_time)
            - lag(epoch_us(event_time)) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
        FROM ad_events WHERE user_id <> '' AND event_time IS NOT NULL
    ),
    numbered AS (
        SELECT *, count(*) FILTER (pause > 1800000000)
            OVER (PARTITION BY user_id ORDER BY event_time) AS visit
        FROM paused
    )
    SELECT user_id, {to_utc("min(event_time)")} AS session_start,
        {to_utc("max(event_time)")} AS session_end, count(*) AS event_rows, {COUNTS_AND_COST}
    FROM numbered GROUP BY user_id, visit
"""
