"""Streaming query lifecycle: startup, triggers, checkpoints and termination."""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickledger.files import Location
from clickledger.session import fallback_settings, is_single_machine, is_single_process
from clickledger.stores.batches import Batch

# Trigger interval for live streams, and therefore the finest granularity of the stored history.
BATCH_SECONDS = 5

# An autoscaling cluster may have few executors when a query first starts.
_MIN_CLUSTER_PARTITIONS = 200

# Keep state on disk, since it may outgrow the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return state store defaults. The partition count cannot change after a query first starts."""
    num_partitions = spark.sparkContext.defaultParallelism
    if not is_single_machine(spark):
        num_partitions = max(num_partitions, _MIN_CLUSTER_PARTITIONS)
    rocksdb_settings = {} if is_single_process(spark) else _ROCKSDB_STATE_SETTINGS
    return {"spark.sql.shuffle.partitions": str(num_partitions), **rocksdb_settings}


class CheckpointOwnershipError(ValueError):
    """Raised when the checkpoint directory belongs to another job."""


@dataclass(frozen=True)
class Run:
    """A query's checkpoint location (``progress``) and trigger interval in seconds (``every``).

    A run persists across restarts for as long as its checkpoint directory exists.
    """

    progress: str
    every: int | None = BATCH_SECONDS

    @classmethod
    def catch_up(cls, checkpoint_dir: str) -> "Run":
        """Create a run that processes all available data and then stops (``availableNow``)."""
        return cls(checkpoint_dir, every=None)

    def stage(self, name: str) -> "Run":
        """Return a run with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, progress=f"{self.progress}/{name}")

    def claim(self, spark: SparkSession, job: str) -> str:
        """Claim the checkpoint for ``job`` and return the run id.

        Ownership is checked because resuming from another job's offsets would silently skip events.
        """
        owner_file = Location(spark, f"{self.progress}/run.json")
        if not owner_file.exists():
            owner_file.create_text(json.dumps({"job": job, "run_id": uuid.uuid4().hex}))
        owner = json.loads(owner_file.read_text())
        if owner["job"] != job:
            raise CheckpointOwnershipError(
                f"{self.progress} belongs to {owner['job']!r}, not to {job!r}"
            )
        return owner["run_id"]

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        if self.every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.every} seconds")
        with fallback_settings(spark, _get_state_store_defaults(spark)):
            return writer.option("checkpointLocation", self.progress).start()


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, Batch], None],
    run: Run,
    job: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch. Failed batches replay on restart."""
    run_id = run.claim(df.sparkSession, job)
    writer = df.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch_df, batch_id: handler(batch_df, Batch(run_id, batch_id))
    )
    return run.start(df.sparkSession, writer)


def await_termination(
    query: StreamingQuery, *other_queries: StreamingQuery
) -> StreamingQuery:
    """Wait for all queries to terminate and return ``query``. An error or interrupt stops them all."""
    active_queries = [query, *other_queries]
    try:
        while active_queries:
            active_queries = [q for q in active_queries if not q.awaitTermination(1)]
    finally:
        for q in active_queries:
            q.stop()
    return query
