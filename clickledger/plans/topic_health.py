"""Operational reports for monitoring the event topic."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators import topic_health
from clickledger.plans.shared_sql import CLICKS, PARSED_CTE, round_to_cents, to_utc
from clickledger.schemas import MESSAGE_FIELDS
from clickledger.sources.tables import open_message_topic, read_table


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in message payloads, with first and last seen times."""
    return topic_health.profile_payload_fields(
        open_message_topic(spark, data_dir).read()
    )


PAYLOAD_FIELD_PROFILE_SQL = f"""
    WITH {PARSED_CTE}
    SELECT field.key AS field_name,
        CASE WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
             WHEN field.type = 'VARCHAR' THEN 'string' ELSE lower(field.type) END AS json_type,
        count(*) AS messages, min(arrived) AS first_seen, max(arrived) AS last_seen,
        field_name IN {tuple(MESSAGE_FIELDS.values())} AS known_field
    FROM parsed, json_each(body) field GROUP BY 1, 2
"""


def topic_key_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the key distribution to identify hot keys and keys that span multiple partitions."""
    return topic_health.compute_key_distribution(
        read_table(spark, data_dir, "ad_messages")
    )


TOPIC_KEY_PLACEMENT_SQL = """
    SELECT nullif(try(decode(msg_key)), '') AS key_text, partition_id, count(*) AS messages,
        coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
        messages / sum(messages) OVER (PARTITION BY partition_id) AS partition_share,
        count(*) OVER (PARTITION BY key_text) AS key_partitions
    FROM ad_messages GROUP BY key_text, partition_id
"""


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag of each consumer group per partition."""
    return topic_health.compute_consumer_lag(
        read_table(spark, data_dir, "ad_messages"),
        read_table(spark, data_dir, "group_offsets"),
    )


CONSUMER_BACKLOG_SQL = f"""
    WITH marked AS (
        SELECT *, coalesce(msg_offset >= next_offset, true) AS pending
        FROM (
            SELECT *, unnest((SELECT list(DISTINCT group_id) FROM group_offsets)) AS group_id
            FROM ad_messages
        ) LEFT JOIN group_offsets USING (group_id, partition_id)
    )
    SELECT group_id, partition_id, next_offset, count(*) FILTER (pending) AS pending_messages,
        coalesce(sum(octet_length(msg_value)) FILTER (pending), 0)::BIGINT AS pending_bytes,
        min({to_utc("broker_time")}) FILTER (pending) AS oldest_pending
    FROM marked GROUP BY group_id, partition_id, next_offset
"""


def ingest_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message and click throughput per minute, including peak rates."""
    return topic_health.compute_throughput(open_message_topic(spark, data_dir).read())


INGEST_THROUGHPUT_SQL = f"""
    WITH {PARSED_CTE},
    counted AS (
        SELECT arrived, event_type, count(*) OVER second AS in_second,
            {CLICKS} OVER second AS clicks_in_second,
            count(*) OVER (PARTITION BY time_bucket(INTERVAL 5 SECONDS, arrived)) AS in_batch
        FROM parsed WINDOW second AS (PARTITION BY date_trunc('second', arrived))
    )
    SELECT date_trunc('minute', arrived) AS minute_start, count(*) AS messages, {CLICKS} AS clicks,
        max(in_second) AS peak_messages_per_second, max(clicks_in_second) AS peak_clicks_per_second,
        max(in_batch) AS peak_batch_messages
    FROM counted GROUP BY minute_start
"""


def arrival_vs_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's per-minute click counts by arrival time and by event time."""
    return topic_health.count_clicks_by_arrival_and_event_time(
        open_message_topic(spark, data_dir).read()
    )


ARRIVAL_VS_EVENT_TIME_SQL = f"""
    WITH {PARSED_CTE},
    clicks AS (
        SELECT campaign_id, date_trunc('minute', arrived) AS came,
            date_trunc('minute', event_time) AS happened
        FROM parsed WHERE event_type = 'click' AND event_time IS NOT NULL
    )
    SELECT campaign_id, minute_start, count(*) FILTER (by_arrival) AS clicks_by_arrival,
        count(*) FILTER (NOT by_arrival) AS clicks_by_event_time,
        count(*) FILTER (by_arrival AND came = happened) AS clicks_in_both
    FROM (
        SELECT *, came AS minute_start, true AS by_arrival FROM clicks
        UNION ALL SELECT *, happened, false FROM clicks
    )
    GROUP BY campaign_id, minute_start
"""


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per partition to help choose a watermark delay."""
    return topic_health.estimate_delay_quantiles(
        open_message_topic(spark, data_dir).read()
    )


_BY_DELAY_THRESHOLD_SQL = f"""
    SELECT list_min([wait FOR wait IN {list(topic_health.DELAY_THRESHOLDS)} IF delay <= wait])::BIGINT
            AS wait_seconds,
        count(*) AS events, {CLICKS} AS clicks,
        {round_to_cents("sum(cost_per_click) FILTER (event_type = 'click')")} AS cost
    FROM delayed GROUP BY 1
"""


def late_cost_by_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the events and spend gained at each watermark delay (10s, 1 minute, etc.).

    Each event is bucketed under the smallest threshold that covers it, or null if over a day late.
    """
    return topic_health.summarize_late_events_by_delay(
        open_message_topic(spark, data_dir).read()
    )


LATE_COST_BY_WAIT_SQL = f"""
    WITH {PARSED_CTE},
    delayed AS (
        SELECT *, (epoch_us(arrived) - epoch_us(event_time)) / 1000000 AS delay
        FROM parsed WHERE event_time IS NOT NULL
    )
    {_BY_DELAY_THRESHOLD_SQL}
"""


def resend_cost_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the duplicates and spend removed by each deduplication window (10s, etc.).

    Each duplicate is bucketed under the smallest window that covers it, or null if over a day late.
    """
    return topic_health.summarize_duplicates_by_delay(
        open_message_topic(spark, data_dir).read()
    )


RESEND_COST_BY_DELAY_SQL = f"""
    WITH {PARSED_CTE},
    delayed AS (
        SELECT *, (epoch_us(arrived) - epoch_us(first(arrived) OVER copies)) / 1000000 AS delay
        FROM parsed WHERE event_id IS NOT NULL
        WINDOW copies AS (PARTITION BY event_id ORDER BY arrived, partition_id, msg_offset)
        QUALIFY row_number() OVER copies > 1
    )
    {_BY_DELAY_THRESHOLD_SQL}
"""
