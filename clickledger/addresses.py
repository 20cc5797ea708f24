"""Factories that build topics and metric stores from URIs given in CLI args or config files."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from clickledger.schemas import Level
from clickledger.sources.topics import FolderTopic, KafkaTopic, Topic
from clickledger.stores.cassandra import CassandraMetricStore
from clickledger.stores.database import Database
from clickledger.stores.metric_store import (
    TABLE_NAMES,
    KeyedMetricStore,
    MetricStore,
    ParquetMetricStore,
)
from clickledger.stores.sql import InsertOnlySqlStore, SqlMetricStore


def _parse_hosts_and_name(uri: str) -> tuple[str, str]:
    scheme, _, rest = uri.partition("://")
    hosts, _, name = rest.partition("/")
    if not hosts or not name:
        raise ValueError(f"Expected {scheme}://HOSTS/NAME, not {uri!r}")
    return hosts, name


def open_topic(
    spark: SparkSession,
    uri: str,
    num_partitions: int = 8,
    max_batch: int | None = None,
    options: Mapping[str, str] | None = None,
) -> Topic:
    """Open a topic from ``kafka://SERVERS/TOPIC`` or a directory path.

    ``max_batch`` limits the messages per batch for Kafka and the files per batch for a directory.
    """
    if uri.startswith("kafka://"):
        return KafkaTopic(spark, *_parse_hosts_and_name(uri), max_batch, options or {})
    return FolderTopic(spark, uri, num_partitions, max_batch_files=max_batch)


def open_store(
    spark: SparkSession,
    uri: str,
    table_names: Mapping[Level, str] = TABLE_NAMES,
    options: Mapping[str, str] | None = None,
    rejects_folder: str | None = None,
    time_column: str = "batch_time",
    insert_only: bool = False,
) -> MetricStore:
    """Open a metric store from its URI.

    Accepts a JDBC URL, ``cassandra://HOSTS/KEYSPACE``, ``keyed:FOLDER``, or a directory path
    for an append-only Parquet store.
    """
    if uri.startswith("jdbc:"):
        store_cls = InsertOnlySqlStore if insert_only else SqlMetricStore
        return store_cls(Database(spark, uri, options or {}), table_names, time_column)
    if insert_only:
        raise ValueError("Only a relational store can be limited to inserting")
    if uri.startswith("cassandra://"):
        if rejects_folder is None:
            raise ValueError(
                "A Cassandra store needs a folder for rows that cannot be keys"
            )
        hosts, keyspace = _parse_hosts_and_name(uri)
        options = {"spark.cassandra.connection.host": hosts, **(options or {})}
        return CassandraMetricStore(
            spark, keyspace, rejects_folder, table_names, options, time_column
        )
    if uri.startswith("keyed:"):
        return KeyedMetricStore(spark, uri.removeprefix("keyed:"), table_names)
    return ParquetMetricStore(spark, uri, table_names)
