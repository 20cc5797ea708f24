import math
import uuid
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from clickledger.addresses import open_store
from clickledger.schemas import AD, CAMPAIGN
from clickledger.stores.batches import Batch
from clickledger.stores.database import Database
from clickledger.stores.sql import MAX_ID_LENGTH, SqlMetricStore
from tests.support import timestamp_at, make_delta, make_df, get_physical_plan, rows


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory) -> Database:
    return Database.embedded(spark, str(tmp_path_factory.mktemp("database")))


@pytest.fixture
def names() -> dict:
    return {AD: f"ads.metrics_{uuid.uuid4().hex}"}


@pytest.fixture(params=["{folder}", "keyed:{folder}", "{url}"])
def store(request, spark, tmp_path, database, names):
    return open_store(
        spark, request.param.format(folder=tmp_path, url=database.url), names
    )


def ad_deltas(spark, *records):
    return make_df(spark, list(records), AD.delta_schema)


def test_batch_write_is_idempotent_and_routes_null_ids_to_rejects(spark, store):
    assert store.read_with_rejects(AD).isEmpty()
    deltas = ad_deltas(
        spark,
        make_delta(AD, timestamp_at(0.000001), "c", "", cost=math.nan),
        make_delta(AD, timestamp_at(0), "c", "é😀", clicks=0, impressions=0, cost=None),
        make_delta(AD, timestamp_at(0), "c", None, cost=-math.inf),
        make_delta(AD, timestamp_at(0), None, "a"),
    )
    for _ in range(2):
        store.write(AD, deltas, Batch("run", 0))
    assert rows(store.read_with_rejects(AD)) == rows(deltas)
    assert rows(store.rejects(AD), *AD.ids) == [(None, "a"), ("c", None)]


def test_read_filters_by_half_open_time_range_and_exact_ids(spark, store):
    records = [
        make_delta(AD, timestamp_at(hours=hour), campaign_id, "a")
        for hour in range(4)
        for campaign_id in ("c", "c ")
    ]
    store.write(AD, ad_deltas(spark, *records), Batch.single())
    filtered_df = store.read(
        AD, timestamp_at(hours=1), timestamp_at(hours=3), campaign_ids=["c", "it's"]
    )
    assert rows(filtered_df, "campaign_id", "batch_time") == [
        ("c", timestamp_at(hours=1)),
        ("c", timestamp_at(hours=2)),
    ]
    assert store.read(AD, start=timestamp_at(hours=3), ad_ids=["a"]).count() == 2
    assert store.read(AD, end=timestamp_at(1)).count() == 2
    assert store.read(AD, start=timestamp_at(days=9)).isEmpty()
    assert store.read(AD, campaign_ids=[]).isEmpty()


def test_separate_runs_upsert_in_keyed_store_and_append_otherwise(spark, store):
    for run_id, clicks in (("first", 1), ("second", 2)):
        deltas = ad_deltas(
            spark, make_delta(AD, timestamp_at(0), "c", "a", clicks=clicks)
        )
        store.write(AD, deltas, Batch(run_id, 0))
    assert rows(store.read(AD), "ad_clicks") == (
        [(2,)] if store.keyed else [(1,), (2,)]
    )


@pytest.mark.parametrize("time_column", ["batch_time", "timestamp"])
def test_filters_are_pushed_down_to_database(spark, database, names, time_column):
    for _ in range(2):
        store = SqlMetricStore(database, names, time_column)
        store.write(
            AD,
            ad_deltas(spark, make_delta(AD, timestamp_at(0), "c", "a")),
            Batch.single(),
        )
    filtered_df = store.read(AD, timestamp_at(0), timestamp_at(days=1), ["c"])
    assert f"*GreaterThanOrEqual({time_column}" in get_physical_plan(filtered_df)
    assert filtered_df.rdd.getNumPartitions() == database.connections
    assert filtered_df.count() == store.read(AD).count() == 2


def test_batch_is_rewritten_when_task_retry_duplicates_rows(spark, database, names):
    store = SqlMetricStore(database, names)
    deltas = ad_deltas(spark, make_delta(AD, timestamp_at(0), "c", "a"))
    store.write(AD, deltas, Batch("run", 0))
    append = Database.append
    append_counts = iter([2, 1])

    def append_with_retry(self, table, df):
        for _ in range(next(append_counts)):
            append(self, table, df)

    with patch.object(Database, "append", append_with_retry):
        store.write(AD, deltas, Batch("run", 1))
    assert store.read(AD).count() == 2


def test_ids_unsupported_by_database_are_routed_to_rejects(spark, database, names):
    store = SqlMetricStore(database, names)
    unsupported_ids = ["a\0b", "x" * (MAX_ID_LENGTH + 1)]
    deltas = ad_deltas(
        spark,
        *(make_delta(AD, timestamp_at(0), "c", ad_id) for ad_id in unsupported_ids),
    )
    store.write(AD, deltas, Batch.single())
    assert rows(store.rejects(AD)) == rows(store.read(AD)) == rows(deltas)
    assert rows(store.read_with_rejects(AD)) == rows(deltas)
    assert rows(
        store.read(AD, timestamp_at(0), timestamp_at(1), ["c"], unsupported_ids[:1]),
        "ad_id",
    ) == [(unsupported_ids[0],)]


def test_insert_only_mode_appends_to_existing_tables(spark, database, names):
    store = open_store(
        spark, database.url, names, time_column="timestamp", insert_only=True
    )
    deltas = ad_deltas(
        spark,
        make_delta(AD, timestamp_at(0), "c", "a"),
        make_delta(AD, timestamp_at(0), "c", None),
    )
    with pytest.raises(LookupError):
        store.write(AD, deltas, Batch("run", 0))
    store.create_tables()
    with patch.object(
        Database, "execute", autospec=True, side_effect=Database.execute
    ) as execute:
        for _ in range(2):
            store.write(AD, deltas, Batch("run", 0))
    assert all(call.args[1].startswith("SELECT") for call in execute.call_args_list)
    assert database.read(names[AD]).columns == [*AD.delta_columns[:-1], "timestamp"]
    assert rows(store.read_with_rejects(AD)) == rows(deltas.union(deltas))


@pytest.mark.parametrize("kind", ["", "keyed:"])
def test_single_day_read_prunes_other_partitions(spark, tmp_path, kind):
    store = open_store(spark, f"{kind}{tmp_path}")
    deltas = ad_deltas(
        spark, *(make_delta(AD, timestamp_at(days=day), "c", "a") for day in range(3))
    )
    store.write(AD, deltas, Batch.single())
    [file] = store.read(AD, timestamp_at(days=1), timestamp_at(days=2)).inputFiles()
    assert "=2024-01-02" in file


def test_invalid_table_name_raises(database):
    with pytest.raises(ValueError, match="plain table name"):
        SqlMetricStore(database, {AD: "metrics WHERE 1 = 1"})


def test_cassandra_write_routes_invalid_keys_to_rejects(spark, tmp_path):
    """Uses a mocked writer and a dummy address, so no Cassandra cluster is required."""
    store = open_store(spark, "cassandra://node:9042/ads", rejects_folder=str(tmp_path))
    records = [
        make_delta(CAMPAIGN, timestamp_at(0), campaign_id)
        for campaign_id in ("c", "", None)
    ]
    with patch.object(DataFrameWriter, "save", autospec=True) as save:
        store.write(
            CAMPAIGN, make_df(spark, records, CAMPAIGN.delta_schema), Batch.single()
        )
    assert rows(save.call_args.args[0]._df, "campaign_id") == [("c",)]
    assert save.call_args.kwargs == {
        "format": "org.apache.spark.sql.cassandra",
        "mode": "append",
        "spark.cassandra.connection.host": "node:9042",
        "keyspace": "ads",
        "table": "campaign_metrics",
    }
    assert rows(store.rejects(CAMPAIGN), "campaign_id") == [(None,), ("",)]
    assert "PRIMARY KEY ((campaign_id, ad_id), batch_time)" in store.create_statement(
        AD
    )


def test_cassandra_read_includes_rows_with_unsupported_keys(spark, tmp_path):
    """Uses a mocked reader and writer and a dummy address, so no Cassandra cluster is required."""
    store = open_store(
        spark, "cassandra://n/ads", rejects_folder=str(tmp_path), time_column="ts"
    )
    records = [
        make_delta(CAMPAIGN, timestamp_at(seconds), campaign_id)
        for seconds in (0, 5)
        for campaign_id in ("c", "")
    ]
    with patch.object(DataFrameWriter, "save", autospec=True) as save:
        store.write(
            CAMPAIGN, make_df(spark, records, CAMPAIGN.delta_schema), Batch.single()
        )
    with patch.object(
        DataFrameReader, "load", return_value=save.call_args.args[0]._df
    ) as load:
        filtered_df = store.read(CAMPAIGN, start=timestamp_at(5))
    assert load.call_args.kwargs["table"] == "campaign_metrics"
    assert rows(filtered_df, "campaign_id", "batch_time") == [
        ("", timestamp_at(5)),
        ("c", timestamp_at(5)),
    ]
