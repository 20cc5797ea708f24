"""Base store for the dashboards' campaign and ad tables, and two Parquet implementations."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, lit

from clickledger.files import Location
from clickledger.operators.picking import max_row_per_key
from clickledger.schemas import AD, CAMPAIGN, Level, conform_to_schema, create_empty_df
from clickledger.stores.batches import BATCH_SCHEMA, Batch
from clickledger.stores.merge_on_read import MergeOnReadTable
from clickledger.stores.versioned import PartitionSpec, by_date, by_hour

# The table names that dashboards expect.
TABLE_NAMES: Mapping[Level, str] = {CAMPAIGN: "campaign_metrics", AD: "ad_metrics"}


class DeltaTable(Protocol):
    def write(self, df: DataFrame, batch: Batch) -> None:
        """Write one batch idempotently."""

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return all rows in the time range. Rows outside it may be included."""


class MetricStore(ABC):
    """One table of metric deltas per level, plus ``<table>_rejects`` for rows it cannot store."""

    # Whether writes upsert on ids and time instead of appending.
    keyed = False

    # SQL predicate template that checks whether an id can be stored. {0} is the id column.
    _storable_id = "{0} IS NOT NULL"

    def __init__(self, names: Mapping[Level, str]):
        self._tables = {level: self._open(level, name) for level, name in names.items()}
        self._rejects = {
            level: self._open_rejects(level, f"{name}_rejects")
            for level, name in names.items()
        }

    def write(self, level: Level, deltas: DataFrame, batch: Batch) -> None:
        """Write one batch idempotently. Cache ``deltas`` first if it is expensive to compute."""
        is_storable = " AND ".join(map(self._storable_id.format, level.ids))
        self._tables[level].write(deltas.filter(is_storable), batch)
        rejected_df = deltas.filter(f"({is_storable}) IS NOT TRUE")
        if not rejected_df.isEmpty():
            self._rejects[level].write(rejected_df, batch)

    def read(
        self,
        level: Level,
        start: datetime | None = None,
        end: datetime | None = None,
        campaign_ids: Sequence[str] | None = None,
        ad_ids: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the deltas in ``[start, end)`` for the given ids, using predicate pushdown.

        Rows with a null id are excluded. Rows rejected for any other unsupported id are included.
        """
        non_null_rejects = (
            self._rejects[level].read(start, end).dropna(subset=list(level.ids))
        )
        deltas = self._tables[level].read(start, end).unionByName(non_null_rejects)
        if start is not None:
            deltas = deltas.filter(col("batch_time") >= lit(start))
        if end is not None:
            deltas = deltas.filter(col("batch_time") < lit(end))
        for name, ids in (("campaign_id", campaign_ids), ("ad_id", ad_ids)):
            if ids is not None:
                # Some databases ignore case or trailing spaces, so also match exactly in Spark.
                exact_match = array_contains(
                    lit(list(ids)).cast("array<string>"), col(name)
                )
                deltas = deltas.filter(col(name).isin(*ids) & exact_match)
        return deltas

    def rejects(self, level: Level) -> DataFrame:
        return self._rejects[level].read()

    def read_with_rejects(self, level: Level) -> DataFrame:
        return self._tables[level].read().unionByName(self.rejects(level))

    @abstractmethod
    def _open(self, level: Level, name: str) -> DeltaTable:
        """Return the store's table with the given name."""

    def _open_rejects(self, level: Level, name: str) -> DeltaTable:
        return self._open(level, name)


def _may_overlap(prefix: str, start: datetime | None, end: datetime | None) -> bool:
    """Return whether timestamps with the given ISO 8601 prefix can fall within the range."""
    if start is not None and prefix < start.astimezone(UTC).isoformat()[: len(prefix)]:
        return False
    return (
        end is None or prefix <= (end.astimezone(UTC) - datetime.resolution).isoformat()
    )


class DatePartitionedDeltaTable:
    """Metric deltas in Parquet, partitioned by UTC date and then by batch."""

    def __init__(self, spark: SparkSession, path: str, level: Level):
        self._folder = Location(spark, path)
        self._schema = level.delta_schema

    def write(self, df: DataFrame, batch: Batch) -> None:
        partition_cols = {"date": by_date("batch_time").label}
        partition_cols |= {name: lit(value) for name, value in batch._asdict().items()}
        writer = (
            conform_to_schema(df, self._schema)
            .withColumns(partition_cols)
            .write.partitionBy(*partition_cols)
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._folder.path, "overwrite"
        )

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        return self.read_by_batch(start, end).drop(*Batch._fields)

    def read_by_batch(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return rows with their batch columns, pruning date partitions before listing files."""
        spark = self._folder.spark
        path = self._folder.path
        schema = f"{self._schema}, {BATCH_SCHEMA}"
        date_paths = [
            f"{path}/{name}"
            for name in self._folder.names()
            if not name.startswith("date=")
            or _may_overlap(name.removeprefix("date="), start, end)
        ]
        if not date_paths:
            return create_empty_df(spark, schema)
        return (
            spark.read.schema(schema)
            .option("basePath", path)
            .parquet(*date_paths)
            .drop("date")
        )


class ParquetMetricStore(MetricStore):
    """Appends each batch as a separate Parquet partition."""

    def __init__(
        self, spark: SparkSession, folder: str, names: Mapping[Level, str] = TABLE_NAMES
    ):
        self._spark = spark
        self._folder = folder
        super().__init__(names)

    def read_by_batch(self, level: Level) -> DataFrame:
        """Return all deltas, including rejects, with their ``run_id`` and ``batch_id``."""
        return (
            self._tables[level]
            .read_by_batch()
            .union(self._rejects[level].read_by_batch())
        )

    def _open(self, level: Level, name: str) -> DatePartitionedDeltaTable:
        return DatePartitionedDeltaTable(self._spark, f"{self._folder}/{name}", level)


class KeyedDeltaTable:
    """Metric deltas in Parquet, keyed by ids and ``batch_time``. The last write per key wins."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        level: Level,
        divide: Callable[[str], PartitionSpec],
    ):
        self._level = level
        schema = f"{level.delta_schema}, write_no bigint"
        self._table = MergeOnReadTable(
            spark, path, schema, self._latest, divide("batch_time")
        )

    def write(self, df: DataFrame, batch: Batch) -> None:
        self._table.add(df.withColumn("write_no", lit(self._table.appended.version())))

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        partitions = [
            p for p in self._table.appended.parts() if _may_overlap(p, start, end)
        ]
        return self._table.read(partitions).select(*self._level.delta_columns)

    def _latest(self, df: DataFrame) -> DataFrame:
        key_cols = [*self._level.ids, "batch_time"]
        measure_cols = [
            name for name in self._level.delta_columns if name not in key_cols
        ]
        return max_row_per_key(df, key_cols, ["write_no", *measure_cols])


class KeyedMetricStore(MetricStore):
    """Upserts rows on their ids and ``batch_time``, keeping one row per key.

    Writes are appended and then compacted per partition. ``divide`` sets the partitioning,
    which is hourly by default.
    """

    keyed = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        names: Mapping[Level, str] = TABLE_NAMES,
        divide: Callable[[str], PartitionSpec] = by_hour,
    ):
        self._spark = spark
        self._folder = folder
        self._divide = divide
        super().__init__(names)

    def _open(self, level: Level, name: str) -> KeyedDeltaTable:
        return KeyedDeltaTable(
            self._spark, f"{self._folder}/{name}", level, self._divide
        )
