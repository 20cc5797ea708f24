"""Read input tables, each stored as a ``<table>.parquet`` file or directory under ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.files import Location
from clickledger.schemas import (
    AD,
    BOOKING_SCHEMA,
    CAMPAIGN,
    EVENT_SCHEMA,
    GROUP_OFFSET_SCHEMA,
    MESSAGE_SCHEMA,
    RATE_CARD_SCHEMA,
)
from clickledger.sources.parquet import repartition_if_enabled, stream_parquet
from clickledger.sources.site_log import SITE_LOG_SCHEMA
from clickledger.sources.topics import FolderTopic

TABLE_SCHEMAS = {
    "ad_messages": MESSAGE_SCHEMA,
    "group_offsets": GROUP_OFFSET_SCHEMA,
    "event_csv_lines": "file_id bigint, line_no bigint, line_text string",
    "ad_events": EVENT_SCHEMA,
    "rate_card": RATE_CARD_SCHEMA,
    "ad_deltas": AD.delta_schema,
    "campaign_deltas": CAMPAIGN.delta_schema,
    "campaign_budgets": BOOKING_SCHEMA,
    "events": SITE_LOG_SCHEMA,
}

# Approximate micro-batch size per core when streaming a stored table.
_BATCH_BYTES_PER_CORE = 2 * 1024**3


def _table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = f"{data_dir}/{name}.parquet"
    if not Location(spark, path).exists():
        raise FileNotFoundError(path)
    return path


def _get_max_batch_bytes(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its schema. ``spread`` allows repartitioning for expensive per-row work."""
    path = _table_path(spark, data_dir, name)
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    return repartition_if_enabled(df) if spread else df


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the table's files in size-limited micro-batches, with no ordering guarantee."""
    path = _table_path(spark, data_dir, name)
    return stream_parquet(
        spark, path, TABLE_SCHEMAS[name], max_batch_bytes=_get_max_batch_bytes(spark)
    )


def open_message_topic(
    spark: SparkSession, data_dir: str, spread: bool = True
) -> FolderTopic:
    """Open ``ad_messages`` as a topic. ``spread`` is on by default because parsing is expensive."""
    path = _table_path(spark, data_dir, "ad_messages")
    return FolderTopic(
        spark, path, max_batch_bytes=_get_max_batch_bytes(spark), spread=spread
    )
