"""Encode, parse and validate messages: UTF-8 JSON objects of seven fields, keyed by campaign.

Every operator maps one row to one row, so each works on both batch and streaming DataFrames.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    current_timestamp,
    expr,
    lit,
    struct,
    timestamp_seconds,
    to_json,
)

from clickledger.functions.expressions import select_without_inlining
from clickledger.functions.json_text import quote_numbers, with_json_object
from clickledger.functions.measures import IS_CLICK, IS_INTERACTION
from clickledger.functions.numbers import (
    EXACT_SECONDS_TYPE,
    WHOLE_SECONDS_TYPE,
    parse_decimal,
    epoch_seconds,
    is_valid_epoch_seconds,
    price,
)
from clickledger.schemas import (
    EVENT_WITH_ARRIVAL_SCHEMA,
    EVENT_COLUMNS,
    MESSAGE_FIELDS,
    conform_to_schema,
)

# Columns required by the measures; pruning the others makes parsing faster.
CAMPAIGN_METRIC_COLUMNS = ("event_type", "campaign_id", "cost_per_click")
AD_METRIC_COLUMNS = (*CAMPAIGN_METRIC_COLUMNS, "ad_id")

_NUMERIC_COLUMNS = ("event_time", "cost_per_click")

_REJECT_REASON_SQL = f"""
    CASE
        WHEN NOT parseable THEN 'unparseable'
        WHEN (event_id <> '' AND campaign_id <> '' AND ad_id <> '') IS NOT TRUE THEN 'missing_id'
        WHEN ({IS_INTERACTION}) IS NOT TRUE THEN 'unknown_type'
        WHEN event_time IS NULL THEN 'bad_time'
        WHEN {IS_CLICK} AND (cost_per_click >= 0) IS NOT TRUE THEN 'bad_price'
        WHEN NOT msg_key <=> CAST(campaign_id AS binary) THEN 'key_mismatch'
    END
"""


def decode_payload() -> Column:
    """Decode the message value as a string; null if it is null or invalid UTF-8."""
    return expr("try_validate_utf8(CAST(msg_value AS string))")


def key_text() -> Column:
    """Decode the message key as a string; null if it is null, empty or invalid UTF-8."""
    return expr("nullif(try_validate_utf8(CAST(msg_key AS string)), '')")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Replace the binary key and value with ``key_text`` and ``payload``."""
    decoded = messages.withColumns(
        {"key_text": key_text(), "payload": decode_payload()}
    )
    return decoded.drop("msg_key", "msg_value")


def _parse_event_time(events: DataFrame, exact: bool) -> DataFrame:
    """Convert ``event_time`` from a string of epoch seconds to a timestamp."""
    if exact:
        seconds = parse_decimal("event_time", EXACT_SECONDS_TYPE)
        return events.withColumn("event_time", timestamp_seconds(seconds))
    rounded = events.withColumn(
        "seconds", parse_decimal("event_time", WHOLE_SECONDS_TYPE)
    )
    timestamp_sql = (
        f"if({is_valid_epoch_seconds('seconds')}, timestamp_seconds(seconds), NULL)"
    )
    return rounded.withColumn("event_time", expr(timestamp_sql))


def parse_events(
    messages: DataFrame,
    columns: Sequence[str] = EVENT_COLUMNS,
    exact_time: bool = False,
) -> DataFrame:
    """Add the requested event columns and ``parseable``, without failing on malformed messages.

    Missing fields, invalid numbers and all fields of a value that is not a JSON object are null.
    The event time is rounded to the nearest second and is null outside the years 1970 to 9999,
    unless ``exact_time`` is set, which preserves it as sent.
    """
    fields = {MESSAGE_FIELDS[name]: "string" for name in columns}
    numeric_fields = [
        MESSAGE_FIELDS[name] for name in _NUMERIC_COLUMNS if name in columns
    ]
    payload = (
        quote_numbers(decode_payload(), numeric_fields)
        if numeric_fields
        else decode_payload()
    )
    events = with_json_object(messages, "body", payload, fields).selectExpr(
        *messages.columns,
        "body IS NOT NULL AS parseable",
        *(f"body.{field} AS {name}" for field, name in zip(fields, columns)),
    )
    if "cost_per_click" in columns:
        events = events.withColumn("cost_per_click", price("cost_per_click"))
    if "event_time" in columns:
        events = _parse_event_time(events, exact_time)
    return select_without_inlining(events, messages.columns, ["parseable", *columns])


def parse_events_with_arrival(messages: DataFrame) -> DataFrame:
    """Parse each message into a full event with its position in the topic and arrival time."""
    return conform_to_schema(parse_events(messages), EVENT_WITH_ARRIVAL_SCHEMA)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse the messages and add ``reason``: the first failed check, or null if valid."""
    return parse_events(messages).withColumn("reason", expr(_REJECT_REASON_SQL))


def add_event_time(events: DataFrame, timestamp: datetime | None = None) -> DataFrame:
    """Set ``event_time`` to ``timestamp``, defaulting to the current time."""
    return events.withColumn(
        "event_time", current_timestamp() if timestamp is None else lit(timestamp)
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize events to ``msg_key`` and ``msg_value``, with explicit nulls and exact numbers."""
    body = to_json(struct(*MESSAGE_FIELDS.values()), {"ignoreNullFields": "false"})
    return events.withColumn("timestamp", epoch_seconds("event_time")).select(
        expr("CAST(campaign_id AS binary) AS msg_key"),
        body.cast("binary").alias("msg_value"),
    )
