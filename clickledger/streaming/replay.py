"""Replay stored messages as a stream in their original arrival order."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame

from clickledger.files import Location
from clickledger.functions.times import HOUR, time_bucket_index
from clickledger.schemas import MESSAGE_SCHEMA, conform_to_schema
from clickledger.sources.topics import FolderTopic


class Replay:
    """Partitions stored messages into numbered slices and releases them to a topic one at a time.

    A table's files are unordered, but jobs that close windows or expire deduplication state need
    ordered input. Partitioning needs no shuffle; a slice has one file per task that wrote to it.
    """

    def __init__(self, messages: DataFrame, folder: str, slice_number: Column):
        spark = messages.sparkSession
        self.topic = FolderTopic(spark, f"{folder}/topic")
        self._waiting = Location(spark, f"{folder}/waiting")
        sliced_df = conform_to_schema(messages, MESSAGE_SCHEMA).withColumn(
            "slice", slice_number
        )
        sliced_df.write.partitionBy("slice").parquet(self._waiting.path)

    @classmethod
    def in_order(
        cls, source: FolderTopic, folder: str, slice_seconds: int = 2 * HOUR
    ) -> "Replay":
        """Create a replay sliced into epoch-aligned ``broker_time`` buckets of ``slice_seconds``."""
        return cls(
            source.read(), folder, time_bucket_index("broker_time", slice_seconds)
        )

    def release(self, slice_number: int) -> None:
        """Move a whole staged slice into the topic at once. No-op if it has no messages."""
        staged_dir = self._waiting / f"slice={slice_number}"
        if staged_dir.exists():
            staged_dir.move_to(
                Location(staged_dir.spark, f"{self.topic.path}/slice={slice_number}")
            )

    def __iter__(self) -> Iterator[DataFrame]:
        """Release the remaining slices in order, yielding the topic's stream after each."""
        for slice_number in sorted(
            int(name.split("=")[1]) for name in self._waiting.names()
        ):
            self.release(slice_number)
            yield self.topic.stream()
