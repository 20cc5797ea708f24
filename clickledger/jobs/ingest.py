"""Event ingestion jobs: load typed tables, publish CSV files to the topic and store metrics."""

from datetime import datetime

from pyspark.sql import DataFrame

from clickledger.operators.csv_events import REJECTED_LINE_COLUMNS, validate_lines
from clickledger.operators.messages import (
    encode_events,
    add_event_time,
    validate_messages,
)
from clickledger.operators.metrics import compute_delta_totals
from clickledger.schemas import AD, ARRIVAL_COLUMNS, CSV_COLUMNS, EVENT_COLUMNS
from clickledger.sources.topics import Topic
from clickledger.stores.metric_store import MetricStore
from clickledger.stores.screened import ScreenedTables
from clickledger.streaming.deltas import start_metrics_job
from clickledger.streaming.runs import Run, await_termination
from clickledger.workspace import Scratch


def load_csv(
    lines: DataFrame, path: str, event_time: datetime | None = None
) -> ScreenedTables:
    """Write valid CSV lines to a typed event table and quarantine invalid ones.

    ``event_time`` defaults to the current time.
    """
    return ScreenedTables.write(
        add_event_time(validate_lines(lines), event_time),
        path,
        accepted=("file_id", "line_no", *EVENT_COLUMNS),
        rejected=REJECTED_LINE_COLUMNS,
    )


def ingest_messages(messages: DataFrame, path: str) -> ScreenedTables:
    """Write valid messages to a typed event table and quarantine invalid ones unchanged."""
    return ScreenedTables.write(
        validate_messages(messages),
        path,
        accepted=(*ARRIVAL_COLUMNS, *EVENT_COLUMNS),
        rejected=(*ARRIVAL_COLUMNS, "msg_key", "msg_value", "reason"),
    )


def publish_csv(
    lines: DataFrame,
    topic: Topic,
    rejects_path: str,
    event_time: datetime | None = None,
) -> None:
    """Publish valid CSV lines to the topic and append invalid ones to ``rejects_path``.

    ``event_time`` defaults to the current time.
    """
    with Scratch(topic.spark, "publishing") as scratch:
        staged = ScreenedTables.write(
            validate_lines(lines),
            scratch.new_path(),
            CSV_COLUMNS,
            REJECTED_LINE_COLUMNS,
        )
        staged.rejected().write.parquet(rejects_path, mode="append")
        topic.publish(encode_events(add_event_time(staged.accepted(), event_time)))


def csv_to_ad_totals(
    lines: DataFrame, topic: Topic, store: MetricStore, progress: str, rejects_path: str
) -> DataFrame:
    """Publish CSV lines, stream the topic into the store, and return the stored totals per ad."""
    publish_csv(lines, topic, rejects_path)
    await_termination(start_metrics_job(topic, store, Run.catch_up(progress)))
    return compute_delta_totals(store.read_with_rejects(AD), AD)
