"""Scratch and checkpoint storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clickledger.files import Location
from clickledger.session import fallback_settings, is_single_machine

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_single_machine(spark):
        raise ValueError(
            f"Set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickledger-"))
    return sc.getCheckpointDir()


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/clickledger/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory."""
    shared_dir = get_shared_dir(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table, clean up its upstream shuffle files, and read it back."""
    spark = rows.sparkSession
    with fallback_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize like ``checkpointed``, but as compressed Parquet that supports column pruning."""
    return write_table(rows, generate_scratch_path(rows.sparkSession, prefix))


class Scratch:
    """Context manager that creates a directory for intermediate tables and deletes it on exit."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._folder = Location(spark, generate_scratch_path(spark, prefix))
        self._paths = 0

    def __enter__(self) -> "Scratch":
        self._folder.make_folder()
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        self._paths += 1
        return f"{self._folder.path}/{self._paths}"

    def store(self, rows: DataFrame) -> DataFrame:
        return write_table(rows, self.new_path())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for reuse across the actions in a ``with`` block.

    Lineage is preserved, so partitions lost with an executor are recomputed.
    """
    if rows.storageLevel.useMemory:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
