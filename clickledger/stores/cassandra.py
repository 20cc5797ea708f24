"""Metric tables in Cassandra. Requires the Spark Cassandra connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickledger.schemas import Level
from clickledger.stores.batches import Batch
from clickledger.stores.metric_store import TABLE_NAMES, KeyedDeltaTable, MetricStore
from clickledger.stores.versioned import by_date

CONNECTOR = "org.apache.spark.sql.cassandra"


@dataclass(frozen=True)
class _CassandraTable:
    spark: SparkSession
    level: Level
    time_column: str
    options: Mapping[str, str] = field(repr=False)

    def write(self, df: DataFrame, batch: Batch) -> None:
        renamed_df = df.withColumnRenamed("batch_time", self.time_column)
        renamed_df.write.save(format=CONNECTOR, mode="append", **self.options)

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read all deltas. The connector pushes down any filters the caller applies."""
        df = self.spark.read.load(format=CONNECTOR, **self.options)
        renamed_df = df.withColumnRenamed(self.time_column, "batch_time")
        return renamed_df.select(*self.level.delta_columns)


class CassandraMetricStore(MetricStore):
    """Upserts metrics by ID columns and ``batch_time``. Rows with invalid keys go to Parquet.

    The tables must already exist; ``create_statement`` returns their DDL. ``options`` are passed
    through to the connector, for example ``spark.cassandra.connection.host``.
    ``time_column`` is the name of the ``batch_time`` column in Cassandra.
    """

    keyed = True

    # Cassandra rejects null and empty partition keys, and keys over 64 KB.
    _storable_id = "octet_length({0}) BETWEEN 1 AND 32000"

    def __init__(
        self,
        spark: SparkSession,
        keyspace: str,
        rejects_folder: str,
        names: Mapping[Level, str] = TABLE_NAMES,
        options: Mapping[str, str] | None = None,
        time_column: str = "batch_time",
    ):
        self._spark = spark
        self._keyspace = keyspace
        self._rejects_folder = rejects_folder
        self._names = names
        self._options = options or {}
        self._time_column = time_column
        super().__init__(names)

    def create_statement(self, level: Level) -> str:
        """Return the CQL to create a table partitioned by campaign or ad, newest batch first."""
        time_column = self._time_column
        columns = f"{level.totals_schema.replace(' string', ' text')}, {time_column} timestamp"
        return (
            f"CREATE TABLE IF NOT EXISTS {self._keyspace}.{self._names[level]} "
            f"({columns}, PRIMARY KEY (({', '.join(level.ids)}), {time_column})) "
            f"WITH CLUSTERING ORDER BY ({time_column} DESC)"
        )

    def _open(self, level: Level, name: str) -> _CassandraTable:
        options = {**self._options, "keyspace": self._keyspace, "table": name}
        return _CassandraTable(self._spark, level, self._time_column, options)

    def _open_rejects(self, level: Level, name: str) -> KeyedDeltaTable:
        return KeyedDeltaTable(
            self._spark, f"{self._rejects_folder}/{name}", level, by_date
        )
