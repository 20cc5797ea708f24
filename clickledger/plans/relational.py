"""Relational metric store setup for the built-in queries."""

import logging
import uuid
from functools import cache

from pyspark.sql import SparkSession

from clickledger.stores.database import Database, can_embed
from clickledger.stores.metric_store import TABLE_NAMES, MetricStore, ParquetMetricStore
from clickledger.stores.sql import InsertOnlySqlStore, SqlMetricStore
from clickledger.workspace import generate_scratch_path, get_shared_dir

logger = logging.getLogger(__name__)

JDBC_URL_CONF_KEY = "spark.clickledger.jdbc.url"


@cache
def _create_embedded_database(spark: SparkSession) -> Database:
    return Database.embedded(spark, generate_scratch_path(spark, "database"))


def create_relational_store(
    spark: SparkSession, insert_only: bool = False
) -> MetricStore:
    """Create a metric store with new tables in the database set by ``JDBC_URL_CONF_KEY``.

    If the key is unset, local sessions use an embedded database. Cluster sessions fall back to
    Parquet in the shared directory, since executors cannot reach an embedded database. With
    ``insert_only``, tables have only the metric columns and store the batch time as ``timestamp``.
    """
    suffix = uuid.uuid4().hex[:12]
    table_names = {level: f"{name}_{suffix}" for level, name in TABLE_NAMES.items()}
    if url := spark.conf.get(JDBC_URL_CONF_KEY, None):
        database = Database(spark, url)
    elif can_embed(spark, get_shared_dir(spark)):
        database = _create_embedded_database(spark)
    else:
        logger.warning(
            "%s is not set, so metric tables are kept in Parquet", JDBC_URL_CONF_KEY
        )
        return ParquetMetricStore(spark, generate_scratch_path(spark, "metrics"))
    if not insert_only:
        return SqlMetricStore(database, table_names)
    store = InsertOnlySqlStore(database, table_names, time_column="timestamp")
    store.create_tables()
    return store
