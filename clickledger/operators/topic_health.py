"""Event topic health reports: throughput, key skew, consumer lag, latency and schema drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, explode, expr, regexp_replace

from clickledger.functions.expressions import aliased_exprs, partition_bucket
from clickledger.functions.json_text import with_json_object
from clickledger.functions.measures import HAS_TIME, IS_CLICK, round_money_or_zero
from clickledger.functions.numbers import is_valid_epoch_seconds
from clickledger.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    time_bucket_start,
)
from clickledger.operators.lookup import join_lookup
from clickledger.operators.messages import key_text, parse_events, decode_payload
from clickledger.schemas import ARRIVAL_COLUMNS, MESSAGE_FIELDS
from clickledger.workspace import checkpointed

# Candidate watermark delays or deduplication windows, in seconds.
DELAY_THRESHOLDS = (10, MINUTE, 10 * MINUTE, HOUR, DAY)

# Matches a JSON string literal; the closing quote is optional.
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'

# Infers a JSON value's type from its first character. Strings must already be prefixed with "s".
_JSON_TYPE = """
    CASE left(coalesce(value, 'null'), 1)
        WHEN 's' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null'
        ELSE 'number'
    END
"""

# A KLL sketch is exact up to this many values; beyond that, its rank error is about 0.04%.
_SKETCH_SIZE = 8192

_VALUE_BYTES = "sum(coalesce(octet_length(msg_value), 0))"


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Return the message count and first and last seen times per top-level field and JSON type."""
    # Prefix strings first, because "1" and 1 are indistinguishable once parsed as text.
    tagged_payload = regexp_replace(decode_payload(), _JSON_STRING, '"s$1')
    distinct_entries = """
        if(
            size(array_distinct(map_keys(body))) = size(body),
            map_entries(body),
            transform(array_distinct(map_keys(body)), key -> struct(key, body[key] AS value))
        )
    """
    return (
        with_json_object(messages, "body", tagged_payload)
        .selectExpr("broker_time", f"inline({distinct_entries})")
        .groupBy(*aliased_exprs(field_name="substr(key, 2)", json_type=_JSON_TYPE))
        .agg(
            *aliased_exprs(
                messages="count(*)",
                first_seen="min(broker_time)",
                last_seen="max(broker_time)",
            )
        )
        .withColumn("known_field", col("field_name").isin(*MESSAGE_FIELDS.values()))
    )


def compute_key_distribution(messages: DataFrame) -> DataFrame:
    """Compute message volume per key and partition, and how many partitions each key spans."""
    partition_sizes = messages.groupBy("partition_id").agg(
        *aliased_exprs(all_messages="count(*)")
    )
    return (
        messages.groupBy(key_text().alias("key_text"), "partition_id")
        .agg(*aliased_exprs(messages="count(*)", value_bytes=_VALUE_BYTES))
        .join(partition_sizes, "partition_id")
        .selectExpr(
            "key_text",
            "partition_id",
            "messages",
            "value_bytes",
            "messages / all_messages AS partition_share",
            "count(*) OVER (PARTITION BY key_text) AS key_partitions",
        )
    )


def compute_consumer_lag(messages: DataFrame, group_offsets: DataFrame) -> DataFrame:
    """Compute the lag per consumer group and partition.

    Messages are pre-aggregated into segments between committed offsets, so only the segment
    totals, rather than individual messages, are replicated for each group.
    """
    committed_offsets = group_offsets.groupBy("partition_id").agg(
        *aliased_exprs(positions="collect_set(next_offset)")
    )
    segment_start = "array_max(filter(positions, position -> position <= msg_offset))"
    group_ids = group_offsets.agg(collect_set("group_id")).scalar()
    is_pending = "next_offset IS NULL OR segment_start >= next_offset"
    return (
        join_lookup(messages, committed_offsets, ["partition_id"])
        .groupBy("partition_id", *aliased_exprs(segment_start=segment_start))
        .agg(
            *aliased_exprs(
                messages="count(*)", value_bytes=_VALUE_BYTES, oldest="min(broker_time)"
            )
        )
        .withColumn("groups", group_ids)
        .withColumn("group_id", explode("groups"))
        .join(group_offsets, ["group_id", "partition_id"], "left")
        .groupBy("group_id", "partition_id", "next_offset")
        .agg(
            *aliased_exprs(
                pending_messages=f"sum(if({is_pending}, messages, 0))",
                pending_bytes=f"sum(if({is_pending}, value_bytes, 0))",
                oldest_pending=f"min(if({is_pending}, oldest, NULL))",
            )
        )
    )


def compute_throughput(messages: DataFrame, batch_seconds: int = 5) -> DataFrame:
    """Count messages and clicks per arrival minute, with per-second and per-batch peaks."""
    if MINUTE % batch_seconds:
        raise ValueError(f"Batches of {batch_seconds} seconds do not divide a minute")
    per_second = (
        parse_events(messages, ["event_type"])
        .groupBy(time_bucket_start("broker_time", 1).alias("second_start"))
        .agg(*aliased_exprs(messages="count(*)", clicks=f"count_if({IS_CLICK})"))
    )
    per_batch = per_second.groupBy(
        time_bucket_start("second_start", batch_seconds).alias("batch_start")
    ).agg(
        *aliased_exprs(
            batch_messages="sum(messages)",
            batch_clicks="sum(clicks)",
            peak_messages="max(messages)",
            peak_clicks="max(clicks)",
        )
    )
    return per_batch.groupBy(
        time_bucket_start("batch_start", MINUTE).alias("minute_start")
    ).agg(
        *aliased_exprs(
            messages="sum(batch_messages)",
            clicks="sum(batch_clicks)",
            peak_messages_per_second="max(peak_messages)",
            peak_clicks_per_second="max(peak_clicks)",
            peak_batch_messages="max(batch_messages)",
        )
    )


def count_clicks_by_arrival_and_event_time(messages: DataFrame) -> DataFrame:
    """Count clicks per campaign and minute by arrival time, by event time, and where both match."""
    minute_buckets = {
        "arrived": time_bucket_start("broker_time", MINUTE),
        "happened": time_bucket_start("event_time", MINUTE),
    }
    return (
        parse_events(messages, ["event_time", "event_type", "campaign_id"])
        .filter(f"{IS_CLICK} AND {HAS_TIME}")
        .withColumns(minute_buckets)
        .withColumn(
            "minute_start", expr("explode(array_distinct(array(arrived, happened)))")
        )
        .groupBy("campaign_id", "minute_start")
        .agg(
            *aliased_exprs(
                clicks_by_arrival="count_if(arrived = minute_start)",
                clicks_by_event_time="count_if(happened = minute_start)",
                clicks_in_both="count_if(arrived = happened)",
            )
        )
    )


def _arrival_delay_seconds(time_col: str) -> Column:
    """Return the delay in seconds from ``time_col`` to the message's ``broker_time``."""
    return expr(
        f"(unix_micros(broker_time) - unix_micros({time_col})) / {MICROS_PER_SECOND}"
    )


def estimate_delay_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate per-partition quantiles of the delay from event time to arrival, in seconds."""
    quantiles = {
        f"p{percentile}_seconds": f"kll_sketch_get_quantile_double(sketch, {percentile / 100}D)"
        for percentile in (50, 95, 99)
    }
    return (
        parse_events(messages, ["event_time"], exact_time=True)
        .filter(is_valid_epoch_seconds("unix_seconds(event_time)"))
        .withColumns(
            {"delay": _arrival_delay_seconds("event_time"), "tasks": partition_bucket()}
        )
        .groupBy("partition_id", "tasks")
        .agg(
            *aliased_exprs(
                timed="count(*)", part=f"kll_sketch_agg_double(delay, {_SKETCH_SIZE})"
            )
        )
        .groupBy("partition_id")
        .agg(
            *aliased_exprs(
                messages="sum(timed)",
                sketch=f"kll_merge_agg_double(part, {_SKETCH_SIZE})",
            )
        )
        .select("partition_id", "messages", *aliased_exprs(**quantiles))
    )


def _aggregate_by_delay_threshold(
    events: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Aggregate events and cost by the smallest threshold at or above ``delay`` (null if none)."""
    cases = " ".join(
        f"WHEN delay <= {threshold} THEN {threshold}L"
        for threshold in sorted(thresholds)
    )
    return events.groupBy(*aliased_exprs(wait_seconds=f"CASE {cases} END")).agg(
        *aliased_exprs(events="count(*)", clicks=f"count_if({IS_CLICK})"),
        round_money_or_zero(f"sum(cost_per_click) FILTER (WHERE {IS_CLICK})").alias(
            "cost"
        ),
    )


def summarize_late_events_by_delay(
    messages: DataFrame, thresholds: Sequence[int] = DELAY_THRESHOLDS
) -> DataFrame:
    """Summarize the additional events and cost that each longer watermark delay would include."""
    events = parse_events(
        messages, ["event_time", "event_type", "cost_per_click"]
    ).filter(HAS_TIME)
    return _aggregate_by_delay_threshold(
        events.withColumn("delay", _arrival_delay_seconds("event_time")), thresholds
    )


def summarize_duplicates_by_delay(
    messages: DataFrame, thresholds: Sequence[int] = DELAY_THRESHOLDS
) -> DataFrame:
    """Summarize the additional duplicates and cost each longer deduplication window would drop."""
    columns = ["event_id", "event_type", "cost_per_click"]
    events_with_id = parse_events(messages, columns).filter("event_id IS NOT NULL")
    events = checkpointed(events_with_id.select(*ARRIVAL_COLUMNS, *columns))
    arrival_key = f"struct({', '.join(ARRIVAL_COLUMNS)})"
    first_arrivals = events.groupBy("event_id").agg(
        *aliased_exprs(first=f"min({arrival_key})", copies="count(*)")
    )
    with_first_arrival = join_lookup(
        events, checkpointed(first_arrivals.filter("copies > 1")), ["event_id"]
    )
    duplicates = with_first_arrival.filter(f"{arrival_key} > first")
    return _aggregate_by_delay_threshold(
        duplicates.withColumn("delay", _arrival_delay_seconds("first.broker_time")),
        thresholds,
    )
