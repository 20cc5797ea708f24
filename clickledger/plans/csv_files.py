"""Queries that validate, load, publish and export event CSV files."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from clickledger.functions.expressions import aliased_exprs
from clickledger.jobs.ingest import csv_to_ad_totals, load_csv, publish_csv
from clickledger.operators.csv_events import build_file_report, find_duplicate_files
from clickledger.operators.messages import parse_events
from clickledger.operators.pricing import price_clicks
from clickledger.plans.shared_sql import CSV_LINES_CTE, event_measures
from clickledger.schemas import CSV_COLUMNS
from clickledger.sources.event_csv import read_events_csv, write_events_csv
from clickledger.sources.tables import read_table
from clickledger.sources.topics import FolderTopic
from clickledger.stores.metric_store import ParquetMetricStore
from clickledger.workspace import generate_scratch_path

# Use fixed timestamps instead of the current time to keep results deterministic.
INGESTION_TIME = datetime(2024, 3, 4, 2, tzinfo=UTC)
SEND_TIME = datetime(2024, 3, 4, 2, 0, 0, 250_000, UTC)


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing required columns and accepted and rejected line counts per file."""
    return build_file_report(read_table(spark, data_dir, "event_csv_lines"))


VALIDATE_CSV_FILES_SQL = f"""
    WITH {CSV_LINES_CTE}
    SELECT file_id, coalesce(array_to_string(missing, ','), '') AS missing_columns,
        count(*) FILTER (is_data) AS data_lines,
        count(*) FILTER (line_no > header_no AND line_text = '') AS empty_lines,
        count(*) FILTER (is_data AND is_sound) AS accepted_lines,
        data_lines - accepted_lines AS rejected_lines
    FROM lines GROUP BY file_id, missing
"""


def duplicate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were redelivered under a new id and would be double-counted."""
    return find_duplicate_files(read_table(spark, data_dir, "event_csv_lines"))


DUPLICATE_CSV_FILES_SQL = """
    WITH files AS (
        SELECT file_id, arg_min(line_text, line_no) AS header,
            list(line_text ORDER BY line_text) AS content
        FROM event_csv_lines GROUP BY file_id
    )
    SELECT file_id, min(file_id) OVER (PARTITION BY header, content) AS first_file_id,
        len(content) AS line_count
    FROM files WHERE line_count > 1 QUALIFY file_id > first_file_id
"""


def load_event_csv(
    spark: SparkSession, data_dir: str, ingestion_time: datetime = INGESTION_TIME
) -> DataFrame:
    """Load the CSV files into a typed event table, quarantining invalid lines."""
    lines = read_table(spark, data_dir, "event_csv_lines")
    return load_csv(
        lines, generate_scratch_path(spark, "loaded-events"), ingestion_time
    ).accepted()


LOAD_EVENT_CSV_SQL = f"""
    WITH {CSV_LINES_CTE}
    SELECT file_id, line_no, event_id, TIMESTAMP '2024-03-04 02:00:00' AS event_time,
        event_type, user_id, ad_id, campaign_id, cost_per_click
    FROM accepted
"""


def publish_csv_events(
    spark: SparkSession, data_dir: str, send_time: datetime = SEND_TIME
) -> DataFrame:
    """Publish CSV lines as messages keyed by campaign, then read them back and parse them."""
    scratch_dir = generate_scratch_path(spark, "published")
    topic = FolderTopic(spark, f"{scratch_dir}/topic", spread=True)
    publish_csv(
        read_table(spark, data_dir, "event_csv_lines"),
        topic,
        f"{scratch_dir}/rejects",
        send_time,
    )
    field_count = "size(json_object_keys(string(msg_value)))"
    return parse_events(topic.read(), exact_time=True).select(
        *aliased_exprs(msg_key="string(msg_key)"),
        *CSV_COLUMNS,
        *aliased_exprs(sent_time="event_time", field_count=field_count),
    )


PUBLISH_CSV_EVENTS_SQL = f"""
    WITH {CSV_LINES_CTE}
    SELECT campaign_id AS msg_key, {", ".join(CSV_COLUMNS)},
        TIMESTAMP '2024-03-04 02:00:00.25' AS sent_time, 7 AS field_count
    FROM accepted
"""


def csv_to_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: CSV files to messages to stored deltas to per-ad totals."""
    scratch_dir = generate_scratch_path(spark, "chain")
    return csv_to_ad_totals(
        read_table(spark, data_dir, "event_csv_lines"),
        FolderTopic(spark, f"{scratch_dir}/topic"),
        ParquetMetricStore(spark, f"{scratch_dir}/metrics"),
        progress=f"{scratch_dir}/progress",
        rejects_path=f"{scratch_dir}/rejects",
    )


CSV_TO_DASHBOARD_TOTALS_SQL = f"""
    WITH {CSV_LINES_CTE}
    SELECT campaign_id, ad_id, {event_measures("ad_")} FROM accepted GROUP BY campaign_id, ad_id
"""


def export_priced_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price archived clicks from the rate card, export all events as CSV and read them back."""
    export_dir = generate_scratch_path(spark, "exported-events")
    events = read_table(spark, data_dir, "ad_events", spread=True).select(*CSV_COLUMNS)
    write_events_csv(
        price_clicks(events, read_table(spark, data_dir, "rate_card")), export_dir
    )
    return read_events_csv(spark, export_dir)


EXPORT_PRICED_EVENTS_CSV_SQL = f"""
    SELECT {", ".join(f"nullif({name}, '') AS {name}" for name in CSV_COLUMNS[:-1])},
        if(event_type = 'click', cpc, NULL) AS cost_per_click
    FROM ad_events LEFT JOIN rate_card USING (campaign_id, ad_id)
"""
