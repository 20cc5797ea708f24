"""Idempotent per-batch writes to Parquet tables."""

import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clickledger.files import Location
from clickledger.schemas import conform_to_schema, create_empty_df
from clickledger.sources.parquet import stream_parquet

BATCH_SCHEMA = "run_id string, batch_id bigint"


class Batch(NamedTuple):
    """A batch identifier. A fresh checkpoint starts a new run and resets batch IDs to 0."""

    run_id: str
    batch_id: int

    @classmethod
    def single(cls) -> "Batch":
        """Create the identifier for a new single-batch run, for non-streaming loads."""
        return cls(uuid.uuid4().hex, 0)


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by ``run_id`` and ``batch_id``."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, df: DataFrame, batch: Batch) -> None:
        """Write the batch, overwriting the output of any earlier attempt in the same run."""
        conform_to_schema(df, self.schema).write.parquet(
            self._folder(batch), mode="overwrite"
        )

    def write_once(self, df: DataFrame, batch: Batch) -> None:
        """Commit the batch atomically, unless an earlier attempt already committed it.

        Required for tables that feed another stream, which would reprocess overwritten files.
        """
        staging_dir = Location(self.spark, f"{self.path}/_drafts/{uuid.uuid4().hex}")
        # Always evaluate the batch, because that is when a stateful stream commits its state.
        conform_to_schema(df, self.schema).write.parquet(staging_dir.path)
        batch_dir = Location(self.spark, self._folder(batch))
        if not batch_dir.exists():
            staging_dir.move_to(batch_dir)

    def read(self, with_batch: bool = False) -> DataFrame:
        """Read all rows, including ``run_id`` and ``batch_id`` if ``with_batch`` is set."""
        schema = f"{self.schema}, {BATCH_SCHEMA}"
        if Location(self.spark, self.path).exists():
            df = self.spark.read.schema(schema).parquet(self.path)
        else:
            df = create_empty_df(self.spark, schema)
        return df if with_batch else df.drop(*Batch._fields)

    def stream(self) -> DataFrame:
        """Stream batches as they are committed by ``write_once``."""
        return stream_parquet(self.spark, self.path, self.schema)

    def _folder(self, batch: Batch) -> str:
        return f"{self.path}/run_id={batch.run_id}/batch_id={batch.batch_id}"
