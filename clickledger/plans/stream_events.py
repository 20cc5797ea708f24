"""Streaming queries that archive or deduplicate events."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.functions.expressions import aliased_exprs
from clickledger.operators.messages import parse_events_with_arrival, parse_events
from clickledger.plans.shared_sql import COUNTS_AND_COST, PARSED_CTE
from clickledger.schemas import EVENT_WITH_ARRIVAL_SCHEMA, EVENT_COLUMNS
from clickledger.sources.tables import open_message_topic
from clickledger.stores.batches import BatchTable
from clickledger.streaming.archive import (
    summarize_archive,
    read_archive,
    start_archiving,
)
from clickledger.streaming.dedupe import start_first_arrivals, start_retry_filter
from clickledger.streaming.replay import Replay
from clickledger.streaming.runs import Run, await_termination
from clickledger.workspace import generate_scratch_path


def stream_archive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic to a typed table partitioned by event date and return a summary."""
    scratch_dir = generate_scratch_path(spark, "event-archive")
    run = Run.catch_up(f"{scratch_dir}/progress")
    await_termination(
        start_archiving(
            open_message_topic(spark, data_dir).stream(), f"{scratch_dir}/events", run
        )
    )
    return summarize_archive(read_archive(spark, f"{scratch_dir}/events"))


STREAM_ARCHIVE_EVENTS_SQL = f"""
    WITH {PARSED_CTE}
    SELECT event_time::DATE AS event_date, partition_id, count(*) AS stored_rows,
        min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
        count(DISTINCT event_id) AS event_ids, {COUNTS_AND_COST}
    FROM parsed GROUP BY event_date, partition_id
"""


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events regardless of how late duplicates arrive. Restarts during the replay."""
    scratch_dir = generate_scratch_path(spark, "first-arrivals")
    deduped_table = BatchTable(
        spark, f"{scratch_dir}/events", EVENT_WITH_ARRIVAL_SCHEMA
    )
    run = Run.catch_up(f"{scratch_dir}/progress")
    for messages in Replay.in_order(open_message_topic(spark, data_dir), scratch_dir):
        await_termination(
            start_first_arrivals(
                parse_events_with_arrival(messages), deduped_table, run
            )
        )
    return deduped_table.read().drop("broker_time")


STREAM_DEDUPE_EVENTS_SQL = f"""
    WITH {PARSED_CTE}
    SELECT partition_id, msg_offset, {", ".join(EVENT_COLUMNS)} FROM parsed
    QUALIFY event_id IS NULL
        OR row_number() OVER (PARTITION BY event_id ORDER BY arrived, partition_id, msg_offset) = 1
"""


def stream_dedupe_within_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per event ID before and after deduplication with ten-second state retention.

    The stream restarts during the replay.
    """
    scratch_dir = generate_scratch_path(spark, "retry-filter")
    deduped_table = BatchTable(
        spark, f"{scratch_dir}/events", EVENT_WITH_ARRIVAL_SCHEMA
    )
    run = Run.catch_up(f"{scratch_dir}/progress")
    topic = open_message_topic(spark, data_dir)
    for messages in Replay.in_order(topic, scratch_dir):
        await_termination(
            start_retry_filter(
                parse_events_with_arrival(messages), deduped_table, run, within=10
            )
        )
    return (
        parse_events(topic.read(), ["event_id"])
        .selectExpr("event_id", "false AS let_through")
        .union(deduped_table.read().selectExpr("event_id", "true"))
        .groupBy("event_id")
        .agg(
            *aliased_exprs(
                copies="count_if(NOT let_through)", passed="count_if(let_through)"
            )
        )
    )
