"""Metric tables in a relational database, with exactly-once batch writes."""

import re
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from clickledger.schemas import Level, conform_to_schema, create_empty_df
from clickledger.stores.batches import Batch
from clickledger.stores.database import Database
from clickledger.stores.metric_store import TABLE_NAMES, MetricStore

MAX_ID_LENGTH = 32_000
_WRITE_ATTEMPTS = 3
_TABLE_NAME_PATTERN = re.compile(r"([A-Za-z_]\w*\.)?[A-Za-z_]\w*")


class _InsertOnlyTable:
    """One level's deltas without batch metadata. Replaying a batch inserts duplicate rows.

    With ``raw_ids``, ids are stored as UTF-8 bytes, so any content is valid.
    NaN and infinity are stored as null if the database does not support them.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        level: Level,
        time_column: str,
        raw_ids: bool = False,
    ):
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} is no plain table name")
        if not time_column.isidentifier():
            raise ValueError(f"{time_column!r} is no plain column name")
        self._database = database
        self._name = name
        self._time = time_column
        self._level = level
        self._raw_ids = level.ids if raw_ids else ()
        double_cols = (f"{level.name}_cost", f"{level.name}_ctr")
        self._finite_only = () if database.holds_non_finite_numbers else double_cols
        self._is_set_up = False

    def create(self) -> None:
        """Create the table if it does not exist."""
        empty_df = self._encode(
            create_empty_df(self._database.spark, self._level.delta_schema),
            Batch("", 0),
        )
        # By default, Spark maps strings to a type that some databases cannot compare.
        lengths = dict.fromkeys(self._level.ids, MAX_ID_LENGTH) | {"run_id": 64}
        varchar_cols = [
            c for c, dtype in empty_df.dtypes if dtype == "string" and c in lengths
        ]
        column_types = ", ".join(
            f"{name} VARCHAR({lengths[name]})" for name in varchar_cols
        )
        options = {"createTableColumnTypes": column_types} if column_types else {}
        self._database.append(self._name, empty_df, **options)

    def write(self, df: DataFrame, batch: Batch) -> None:
        self._is_set_up = self._is_set_up or self._database.has_table(self._name)
        if not self._is_set_up:
            raise LookupError(f"There is no table {self._name} to insert into")
        self._database.append(self._name, self._encode(df, batch))

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return all deltas, partitioning the JDBC read over the given or stored time range."""
        if not self._database.has_table(self._name):
            return create_empty_df(self._database.spark, self._level.delta_schema)
        lower = start.isoformat() if start else self._time_bound("min")
        upper = end.isoformat() if end else self._time_bound("max")
        partition_options = {}
        if lower and upper and _to_epoch_seconds(lower) < _to_epoch_seconds(upper):
            partition_options = {
                "partitionColumn": self._time,
                "lowerBound": lower,
                "upperBound": upper,
                "numPartitions": str(self._database.connections),
            }
        return self._decode(
            self._database.read(self._name, fetchsize="10000", **partition_options)
        )

    def _time_bound(self, agg_func: str) -> str | None:
        return self._database.scalar(
            f'SELECT {agg_func}("{self._time}") FROM {self._name}'
        )

    def _encode(self, deltas: DataFrame, batch: Batch) -> DataFrame:
        encoded = conform_to_schema(deltas, self._level.delta_schema).withColumns(
            self._stored_as(batch)
        )
        return encoded.withColumnRenamed("batch_time", self._time)

    def _decode(self, encoded: DataFrame) -> DataFrame:
        decode_exprs = self._read_as()
        return encoded.withColumnRenamed(self._time, "batch_time").selectExpr(
            *(
                f"{decode_exprs.get(name, name)} AS {name}"
                for name in self._level.delta_columns
            )
        )

    def _stored_as(self, batch: Batch) -> dict[str, Column]:
        columns = {name: expr(f"CAST({name} AS binary)") for name in self._raw_ids}
        return columns | {
            name: when(_is_finite(name), col(name)) for name in self._finite_only
        }

    def _read_as(self) -> dict[str, str]:
        return {name: f"CAST({name} AS string)" for name in self._raw_ids}


class _IdempotentTable(_InsertOnlyTable):
    """Adds the run and batch id to each row, so that a replayed batch replaces its own rows.

    NaN and infinity are stored in a ``<column>_text`` column if the database does not support them.
    """

    def write(self, df: DataFrame, batch: Batch) -> None:
        if not self._is_set_up:
            self.create()
        self._replace_batch(self._encode(df, batch), batch)
        if not self._is_set_up:
            # Creating the indexes after the first write makes a large backfill much faster.
            for column in ("batch_id", self._time):
                self._database.ensure_index(self._name, column)
            self._is_set_up = True

    def _replace_batch(self, df: DataFrame, batch: Batch) -> None:
        """Delete the batch's rows from earlier attempts, append it, and verify the row count.

        A task that commits and then loses its executor is retried and inserts duplicates.
        The row count check detects this, and the batch is then rewritten.
        """
        from_where = f'FROM {self._name} WHERE "run_id" = ? AND "batch_id" = ?'
        expected = df.count()
        for _ in range(_WRITE_ATTEMPTS):
            self._database.execute(f"DELETE {from_where}", *batch)
            self._database.append(self._name, df)
            if (
                int(self._database.scalar(f"SELECT count(*) {from_where}", *batch))
                == expected
            ):
                return
        raise RuntimeError(
            f"{self._name} does not hold the {expected} rows written for {batch}"
        )

    def _stored_as(self, batch: Batch) -> dict[str, Column]:
        columns = {
            f"{name}_text": when(~_is_finite(name), col(name).cast("string"))
            for name in self._finite_only
        }
        columns["run_id"] = lit(batch.run_id)
        columns["batch_id"] = lit(batch.batch_id).cast("bigint")
        return super()._stored_as(batch) | columns

    def _read_as(self) -> dict[str, str]:
        fallbacks = {
            name: f"coalesce({name}, double({name}_text))" for name in self._finite_only
        }
        return super()._read_as() | fallbacks


def _is_finite(name: str) -> Column:
    return expr(f"abs({name}) < double('inf')")


def _to_epoch_seconds(iso_timestamp: str) -> float:
    return datetime.fromisoformat(iso_timestamp).timestamp()


class SqlMetricStore(MetricStore):
    """Appends deltas to one table per level, which is created and indexed on first use.

    Rows with an id that is null, too long or contains NUL go to ``<table>_rejects``.
    ``time_column`` is the database column name for ``batch_time``.
    """

    _storable_id = (
        f"octet_length({{0}}) <= {MAX_ID_LENGTH} AND NOT contains({{0}}, chr(0))"
    )
    _table_kind: type[_InsertOnlyTable] = _IdempotentTable

    def __init__(
        self,
        database: Database,
        names: Mapping[Level, str] = TABLE_NAMES,
        time_column: str = "batch_time",
    ):
        self._database = database
        self._time_column = time_column
        super().__init__(names)

    def create_tables(self) -> None:
        """Create any missing metric and rejects tables."""
        for table in (*self._tables.values(), *self._rejects.values()):
            table.create()

    def _open(self, level: Level, name: str) -> _InsertOnlyTable:
        return self._table_kind(self._database, name, level, self._time_column)

    def _open_rejects(self, level: Level, name: str) -> _InsertOnlyTable:
        return self._table_kind(
            self._database, name, level, self._time_column, raw_ids=True
        )


class InsertOnlySqlStore(SqlMetricStore):
    """A store for existing tables with only the metric columns, using an insert-only account.

    Delivery is at-least-once: a batch or task that is retried after a crash is appended again.
    Call ``create_tables`` once with a more privileged account to create the rejects tables.
    """

    _table_kind = _InsertOnlyTable
