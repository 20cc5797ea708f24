"""Batch reads from a topic with consumer group offset tracking."""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickledger.operators.messages import decode_messages
from clickledger.schemas import GROUP_OFFSET_SCHEMA
from clickledger.sources.topics import Offsets, Topic
from clickledger.stores.versioned import VersionedTable
from clickledger.workspace import Scratch, write_table


class Consumer:
    """A batch consumer that stores its group's per-partition offsets in a table at ``path``."""

    def __init__(self, topic: Topic, group_id: str, path: str):
        self._topic = topic
        self._group_id = group_id
        self.positions = VersionedTable(topic.spark, path, GROUP_OFFSET_SCHEMA)

    def seek(self, group_offsets: DataFrame) -> None:
        """Upsert this group's committed offsets from ``group_offsets``, ignoring other groups."""
        self.positions.upsert(self._own(group_offsets), ["group_id", "partition_id"])

    @contextmanager
    def poll(
        self, ending: Offsets | None = None, keep_in: str | None = None
    ) -> Iterator[DataFrame]:
        """Yield decoded unread messages up to ``ending`` (exclusive), then commit the offsets.

        Messages are fetched once and materialized at ``keep_in`` if given, otherwise in a temporary
        table that is deleted on exit. If the ``with`` block raises, offsets are not committed and
        the next poll redelivers the same messages.
        """
        committed_offsets = self._own(self.positions.read())
        starting_offsets = dict(
            committed_offsets.select("partition_id", "next_offset").collect()
        )
        ending = {
            partition: max(offset, starting_offsets.get(partition, offset))
            for partition, offset in (ending or {}).items()
        }
        with Scratch(self._topic.spark, "poll") as scratch:
            unread_messages = decode_messages(
                self._topic.read(starting_offsets, ending)
            )
            messages = write_table(unread_messages, keep_in or scratch.new_path())
            next_offsets = dict(
                messages.groupBy("partition_id").agg(F.max("msg_offset") + 1).collect()
            )
            yield messages
        if next_offsets:
            self.seek(self._as_rows(next_offsets))

    def _as_rows(self, offsets: Offsets) -> DataFrame:
        columns = {
            "group_id": [self._group_id] * len(offsets),
            "partition_id": list(offsets),
            "next_offset": list(offsets.values()),
        }
        return self._topic.spark.createDataFrame(pa.table(columns))

    def _own(self, group_offsets: DataFrame) -> DataFrame:
        return group_offsets.filter(col("group_id") == self._group_id)
