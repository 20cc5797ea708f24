import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from clickledger.files import Location
from clickledger.stores import merge_on_read
from clickledger.stores.batches import Batch
from clickledger.stores.merge_on_read import MergeOnReadTable
from clickledger.stores.versioned import (
    RETENTION_CONF_KEY,
    VersionedTable,
    by_date,
    by_hour,
    tier_of,
)
from clickledger.workspace import Scratch
from tests.support import timestamp_at, configured, make_df, rows

SCHEMA = "name string, time timestamp, amount bigint"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda partition_by=by_date: VersionedTable(
        spark, str(tmp_path), SCHEMA, partition_by("time")
    )


@pytest.fixture
def entries(spark):
    def build_df(*records):
        data = [
            {"name": name, "time": timestamp_at(days=day), "amount": amount}
            for name, day, amount in records
        ]
        return make_df(spark, data, SCHEMA)

    return build_df


def test_upsert_rewrites_only_affected_partitions(open_table, entries):
    table = open_table()
    table.append(entries(("a", 0, 1), (None, 0, 2), ("a", 1, 3)))
    snapshot_df = table.read()
    unaffected_files = table.read(["2024-01-02"]).inputFiles()
    open_table().upsert(entries((None, 0, 20), ("b", 0, 40)), ["name", "time"])
    assert rows(table.read(), "name", "amount") == [
        (None, 20),
        ("a", 1),
        ("a", 3),
        ("b", 40),
    ]
    assert table.read(["2024-01-02"]).inputFiles() == unaffected_files
    assert rows(snapshot_df, "amount") == [(1,), (2,), (3,)]
    assert [path.rpartition("/")[2] for path in table.superseded()] == [
        "date=2024-01-01"
    ]


def test_failed_write_leaves_table_unchanged(open_table, entries):
    table = open_table()
    table.append(entries(("a", 0, 1)))
    failing_df = entries(("b", 0, 2)).withColumn(
        "amount", raise_error("name").cast("bigint")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert rows(open_table().read(), "name") == [("a",)]


def test_batch_is_merged_once_per_run(open_table, entries):
    for batch in (Batch("x", 0), Batch("x", 1), Batch("x", 1), Batch("y", 0)):
        open_table().merge(
            entries(("a", 0, 1)), lambda target, source: target.union(source), batch
        )
    assert open_table().read().count() == 3


def test_concurrent_append_fails_without_overwriting_first_commit(open_table, entries):
    table = open_table()
    original_write = table._write

    def write_with_concurrent_append(*args):
        open_table().append(entries(("other", 1, 1)))
        return original_write(*args)

    table._write = write_with_concurrent_append
    with pytest.raises(FileExistsError):
        table.append(entries(("a", 0, 1)))
    assert rows(table.read(), "name") == [("other",)]


def test_merge_fails_on_concurrent_modification(open_table, entries):
    def merge_with_concurrent_append(target, source):
        open_table().append(entries(("other", 0, 1)))
        return target.union(source)

    with pytest.raises(FileExistsError):
        open_table().merge(entries(("a", 0, 1)), merge_with_concurrent_append)
    assert rows(open_table().read(), "name") == [("other",)]


def test_read_rejects_mismatched_partitioning(open_table, entries):
    open_table().append(entries(("a", 0, 1)))
    with pytest.raises(ValueError, match="divided by date"):
        open_table(by_hour).read()


def test_appended_batches_are_compacted_in_tiers(spark, tmp_path, entries, monkeypatch):
    def sum_amounts(df):
        return df.groupBy("name", "time").agg(F.sum("amount").alias("amount"))

    monkeypatch.setattr(merge_on_read, "FOLDERS_PER_TIER", 2)
    table = MergeOnReadTable(spark, str(tmp_path), SCHEMA, sum_amounts, by_date("time"))
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.add(entries(("a", 0, 1)), Batch("run", batch_id))
    assert rows(table.read(), "amount") == [(5,)]
    assert list(map(tier_of, table.appended.folders()["2024-01-01"])) == [2, 0]


def test_writer_expires_only_its_own_files(spark, tmp_path, open_table, entries):
    open_table().replace(entries(("a", 0, 0)))
    reader, writer = open_table(), open_table()
    [existing_file] = reader.read().inputFiles()
    with configured(spark, {RETENTION_CONF_KEY: "0"}):
        for amount in (1, 2, 3):
            writer.replace(entries(("a", 0, amount)))
    [retained_path] = writer.superseded()
    assert retained_path in existing_file
    assert len(list(tmp_path.glob("data/*"))) == 2
    assert rows(reader.read(), "amount") == [(3,)]


def test_scratch_tables_are_deleted_on_context_exit(spark, entries):
    with Scratch(spark, "test") as scratch:
        stored_df = scratch.store(entries(("a", 0, 1)))
        assert stored_df.count() == 1
    assert not any(Location(spark, file).exists() for file in stored_df.inputFiles())
