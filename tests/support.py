"""Helpers for building test rows and comparing results. All events are synthetic."""

import json
import math
import os
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickledger.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA, Level
from clickledger.sources.parquet import stream_parquet
from clickledger.sources.tables import TABLE_SCHEMAS
from clickledger.streaming.runs import Run

START_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def timestamp_at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds, **timedelta_kwargs)


def event(seconds: float | None = 0, event_type="click", price="0.5", **fields) -> dict:
    return {
        "event_id": None,
        "event_time": None if seconds is None else timestamp_at(seconds),
        "event_type": event_type,
        "user_id": "u",
        "ad_id": "a",
        "campaign_id": "c",
        "cost_per_click": None if price is None else Decimal(price),
        **fields,
    }


def make_raw_message(
    value: bytes | str | None, arrival: float = 0, key: bytes | None = b"c"
) -> dict:
    value = value.encode() if isinstance(value, str) else value
    return {
        "partition_id": 0,
        "broker_time": timestamp_at(arrival),
        "msg_key": key,
        "msg_value": value,
    }


def make_message(seconds: float = 0, arrival: float | None = None, **fields) -> dict:
    """Build a message for a click costing 0.50 at ``seconds``, also the default arrival time."""
    body = {
        "timestamp": timestamp_at(seconds).timestamp(),
        "event_type": "click",
        "user_id": "u",
        "ad_id": "a",
        "campaign_id": "c",
        "cost_per_click": 0.5,
        **fields,
    }
    return make_raw_message(json.dumps(body), seconds if arrival is None else arrival)


def make_delta(
    level: Level, batch_time: datetime, *ids, clicks=1, impressions=1, cost=0.5
) -> dict:
    total_events = clicks + impressions
    ctr = round(100 * clicks / total_events, 2) if total_events else None
    return dict(
        zip(
            level.delta_columns,
            (*ids, clicks, impressions, cost, total_events, ctr, batch_time),
        )
    )


def to_arrow_table(records: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark, records: list[dict], schema: str = EVENT_SCHEMA) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(records, schema))


def make_messages_df(spark, messages: list[dict]) -> DataFrame:
    with_offsets = [
        {"msg_offset": offset, **record} for offset, record in enumerate(messages)
    ]
    return make_df(spark, with_offsets, MESSAGE_SCHEMA)


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value + 0.0:.11g}")
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return sorted rows, nulls first, with UTC timestamps and doubles to 11 significant digits."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    if columns:
        table = table.select(columns)
    records = zip(
        *(map(_normalize_value, column.to_pylist()) for column in table.columns)
    )
    return sorted(
        records, key=lambda row: [(type(value).__name__, value) for value in row]
    )


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_duckdb_sql(sql, data_dir)
    assert actual_df.columns == expected.column_names
    actual_rows = Counter(rows(actual_df))
    expected_rows = Counter(rows(expected))
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class FileStreamHarness:
    """A file stream source and a run that reads it. Each ``deliver`` call adds one micro-batch."""

    def __init__(self, spark, folder: Path, schema: str = MESSAGE_SCHEMA):
        self.spark = spark
        self.path = folder / "inbox"
        self.output = str(folder / "output")
        self.run = Run.catch_up(str(folder / "progress"))
        self._schema = schema
        self._files = 0
        self._offset = 0
        self.path.mkdir()

    def deliver(self, *records: dict) -> None:
        with_offsets = [
            {"msg_offset": n, **record}
            for n, record in enumerate(records, self._offset)
        ]
        self._offset += len(records)
        self._files += 1
        file = self.path / f"{self._files}.parquet"
        pq.write_table(to_arrow_table(with_offsets, self._schema), file)
        os.utime(file, (START_TIME.timestamp() + self._files,) * 2)

    def stream(self) -> DataFrame:
        return stream_parquet(
            self.spark, str(self.path), self._schema, max_batch_files=1
        )

    def lose_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash right after the sink write."""
        for commits_dir in Path(self.run.progress).rglob("commits"):
            last_batch_id = max(
                int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
            )
            for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)
