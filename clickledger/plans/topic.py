"""Batch queries that consume, parse, validate, archive and republish topic messages."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.functions.expressions import aliased_exprs
from clickledger.jobs.archive import EventArchive
from clickledger.jobs.consume import Consumer
from clickledger.jobs.ingest import ingest_messages
from clickledger.operators.messages import (
    parse_events_with_arrival,
    encode_events,
    parse_events,
)
from clickledger.plans.shared_sql import PARSED_CTE, to_utc
from clickledger.schemas import EVENT_COLUMNS
from clickledger.sources.tables import open_message_topic, read_table
from clickledger.sources.topics import FolderTopic, Offsets
from clickledger.workspace import generate_scratch_path


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into a typed event, with nulls for unparseable fields."""
    return parse_events_with_arrival(open_message_topic(spark, data_dir).read()).drop(
        "broker_time"
    )


PARSE_MESSAGES_SQL = f"""
    WITH {PARSED_CTE} SELECT partition_id, msg_offset, {", ".join(EVENT_COLUMNS)} FROM parsed
"""


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages to event and quarantine tables and return the rejected ones with reasons."""
    messages = open_message_topic(spark, data_dir).read()
    quarantine = ingest_messages(
        messages, generate_scratch_path(spark, "screened-messages")
    ).rejected()
    return quarantine.select("partition_id", "msg_offset", "reason")


QUARANTINE_MESSAGES_SQL = f"""
    WITH {PARSED_CTE}
    SELECT partition_id, msg_offset, CASE
        WHEN body IS NULL THEN 'unparseable'
        WHEN '' IN (coalesce(event_id, ''), coalesce(campaign_id, ''), coalesce(ad_id, ''))
            THEN 'missing_id'
        WHEN coalesce(event_type, '') NOT IN ('click', 'impression') THEN 'unknown_type'
        WHEN event_time IS NULL THEN 'bad_time'
        WHEN event_type = 'click' AND coalesce(cost_per_click, -1) < 0 THEN 'bad_price'
        WHEN msg_key IS DISTINCT FROM encode(campaign_id) THEN 'key_mismatch'
    END AS reason
    FROM parsed WHERE reason IS NOT NULL
"""


def consume_topic_from_offsets(
    spark: SparkSession,
    data_dir: str,
    group_id: str = "inspector",
    ending_offsets: Offsets | None = None,
) -> DataFrame:
    """Decode a consumer group's unread messages and commit its new offsets to a separate table."""
    topic = open_message_topic(spark, data_dir, spread=False)
    consumer = Consumer(topic, group_id, generate_scratch_path(spark, "positions"))
    consumer.seek(read_table(spark, data_dir, "group_offsets"))
    with consumer.poll(
        ending_offsets, keep_in=generate_scratch_path(spark, "consumed")
    ) as messages:
        return messages


CONSUME_TOPIC_FROM_OFFSETS_SQL = f"""
    SELECT partition_id, msg_offset, {to_utc("broker_time")} AS broker_time,
        nullif(try(decode(msg_key)), '') AS key_text, try(decode(msg_value)) AS payload
    FROM ad_messages
    LEFT JOIN (FROM group_offsets WHERE group_id = 'inspector') USING (partition_id)
    WHERE next_offset IS NULL OR msg_offset >= next_offset
"""


def merge_topic_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's events into a copy of the archive, skipping those already archived."""
    archive = EventArchive(spark, generate_scratch_path(spark, "archive"))
    archive.load(read_table(spark, data_dir, "ad_events"))
    archive.merge(open_message_topic(spark, data_dir).read())
    return archive.events.read()


MERGE_TOPIC_INTO_ARCHIVE_SQL = f"""
    WITH {PARSED_CTE}
    SELECT * REPLACE ({to_utc("event_time")} AS event_time), 'archive' AS origin FROM ad_events
    UNION ALL
    SELECT {", ".join(EVENT_COLUMNS)}, 'topic' FROM parsed ANTI JOIN ad_events USING (event_id)
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived, partition_id, msg_offset) = 1
"""


def republish_archived_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish archived events with their original timestamps and return the decoded messages."""
    topic = FolderTopic(spark, generate_scratch_path(spark, "republished"), spread=True)
    topic.publish(encode_events(read_table(spark, data_dir, "ad_events", spread=True)))
    return parse_events(topic.read(), exact_time=True).select(
        *aliased_exprs(msg_key="string(msg_key)", payload="string(msg_value)"),
        *EVENT_COLUMNS,
    )
