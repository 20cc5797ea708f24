"""Event topic implementations, backed by Kafka or by a directory of Parquet files.

Both return messages with the same schema, so jobs are independent of the backend.
"""

import json
import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from typing import Literal, Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from clickledger.files import Location
from clickledger.schemas import MESSAGE_SCHEMA, conform_to_schema, create_empty_df
from clickledger.sources.parquet import repartition_if_enabled, stream_parquet

# Offsets by partition.
Offsets = Mapping[int, int]

# A stream's starting position. Partitions without an explicit offset start at the earliest. A
# timestamp resolves to the first message that arrived at or after it, or else the partition's end.
StartPosition = Literal["earliest", "latest"] | Offsets | datetime

# Kafka's sentinel values for a partition's earliest offset and its end offset (last + 1).
_EARLIEST, _LATEST = -2, -1

# Per-partition predicates can be pushed down to skip files, but hundreds overflow Spark's stack.
_MAX_PUSHDOWN_BOUNDS = 32

# A published directory is named with this prefix followed by its exclusive end offset.
_PUBLISHED_PREFIX = "before_"


class Topic(Protocol):
    spark: SparkSession

    def read(
        self, starting: Offsets | None = None, ending: Offsets | None = None
    ) -> DataFrame:
        """Read messages in ``[starting, ending)``. A partition without an entry is unbounded."""

    def stream(
        self, start: StartPosition = "earliest", checkpoint: str | None = None
    ) -> DataFrame:
        """Stream messages. An existing ``checkpoint`` keeps its original start position."""

    def publish(self, messages: DataFrame) -> None:
        """Publish rows of ``msg_key`` and ``msg_value``; equal keys go to the same partition."""


def _filter_by_offsets(
    messages: DataFrame, operator: str, offsets: Offsets | None
) -> DataFrame:
    """Filter messages by comparing each offset to its partition's bound, if one is given."""
    if not offsets:
        return messages
    if len(offsets) <= _MAX_PUSHDOWN_BOUNDS:
        predicates = (
            f"(partition_id <> {partition:d} OR msg_offset {operator} {offset:d})"
            for partition, offset in offsets.items()
        )
        return messages.filter(" AND ".join(predicates))
    entries = ", ".join(
        f"{partition:d}L, {offset:d}L" for partition, offset in offsets.items()
    )
    bound_expr = f"try_element_at(map({entries}), partition_id)"
    return messages.filter(f"(msg_offset {operator} {bound_expr}) IS NOT FALSE")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package.

    ``options`` are passed through to the connector, for example ``kafka.security.protocol``, or
    ``minPartitions`` to split a large campaign's partition across multiple tasks.
    Reading from expired offsets fails unless ``failOnDataLoss`` is disabled.
    """

    spark: SparkSession
    servers: str
    name: str = "ad_events"
    max_batch_messages: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(
        self, starting: Offsets | None = None, ending: Offsets | None = None
    ) -> DataFrame:
        bounds = {
            "startingOffsets": (
                self._offsets_json(starting, _EARLIEST) if starting else "earliest"
            ),
            "endingOffsets": (
                self._offsets_json(ending, _LATEST) if ending else "latest"
            ),
        }
        reader = self.spark.read.format("kafka")
        return self._as_messages(
            reader.load(subscribe=self.name, **self._connection() | bounds)
        )

    def stream(
        self, start: StartPosition = "earliest", checkpoint: str | None = None
    ) -> DataFrame:
        """Stream messages. ``checkpoint`` is unused: the connector persists its own start offsets."""
        reader = self.spark.readStream.format("kafka")
        if self.max_batch_messages:
            reader = reader.option("maxOffsetsPerTrigger", self.max_batch_messages)
        options = self._start_options(start) | self._connection()
        return self._as_messages(reader.load(subscribe=self.name, **options))

    def partition_count(self) -> int:
        """Fetch the partition count from the brokers using the connector's bundled admin client."""
        jvm = self.spark._jvm
        properties = getattr(jvm, "java.util.Properties")()
        for key, value in self._connection().items():
            if key.startswith("kafka."):
                properties.put(key.removeprefix("kafka."), value)
        client_class = getattr(jvm, "org.apache.kafka.clients.admin.AdminClient")
        with closing(client_class.create(properties)) as admin:
            topics = admin.describeTopics([self.name]).allTopicNames().get()
            return topics.get(self.name).partitions().size()

    def publish(self, messages: DataFrame) -> None:
        records = messages.selectExpr("msg_key AS key", "msg_value AS value")
        records.write.format("kafka").mode("append").save(
            topic=self.name, **self._connection()
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _start_options(self, start: StartPosition) -> dict[str, str]:
        if isinstance(start, datetime):
            delta_to_epoch = datetime.fromtimestamp(0, UTC) - start.astimezone(UTC)
            return {
                "startingTimestamp": str(
                    -(delta_to_epoch // timedelta(milliseconds=1))
                ),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        offsets = (
            start if isinstance(start, str) else self._offsets_json(start, _EARLIEST)
        )
        return {"startingOffsets": offsets}

    def _offsets_json(self, offsets: Offsets, default_offset: int) -> str:
        defaults = dict.fromkeys(range(self.partition_count()), default_offset)
        return json.dumps({self.name: {**defaults, **offsets}})

    @staticmethod
    def _as_messages(records: DataFrame) -> DataFrame:
        return records.selectExpr(
            "CAST(partition AS bigint) AS partition_id",
            "offset AS msg_offset",
            "timestamp AS broker_time",
            "key AS msg_key",
            "value AS msg_value",
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file or directory. Concurrent publishers are not supported.

    Set either ``max_batch_files`` or ``max_batch_bytes`` to limit the micro-batch size.
    ``partitions`` is the partition count for publishing; readers consume all existing partitions.
    With ``spread``, messages are repartitioned across all cores if enabled in the session.
    """

    spark: SparkSession
    path: str
    partitions: int = 8
    max_batch_files: int | None = None
    max_batch_bytes: int | None = None
    spread: bool = False

    def read(
        self, starting: Offsets | None = None, ending: Offsets | None = None
    ) -> DataFrame:
        if not Location(self.spark, self.path).exists():
            return create_empty_df(self.spark, MESSAGE_SCHEMA)
        reader = self.spark.read.schema(MESSAGE_SCHEMA)
        messages = reader.parquet(self.path, recursiveFileLookup=True)
        return self._spread(
            _filter_by_offsets(
                _filter_by_offsets(messages, ">=", starting), "<", ending
            )
        )

    def stream(
        self, start: StartPosition = "earliest", checkpoint: str | None = None
    ) -> DataFrame:
        offsets = (
            self._saved_offsets(start, checkpoint)
            if checkpoint
            else self._offsets_at(start)
        )
        messages = stream_parquet(
            self.spark,
            self.path,
            MESSAGE_SCHEMA,
            self.max_batch_files,
            self.max_batch_bytes,
        )
        return self._spread(_filter_by_offsets(messages, ">=", offsets))

    def publish(self, messages: DataFrame) -> None:
        """Publish messages atomically to a directory named after the next available offset."""
        # Offsets are increasing but not consecutive, so tasks can assign them without a shuffle.
        records = messages.selectExpr(
            f"pmod(xxhash64(coalesce(msg_key, msg_value)), {self.partitions}) AS partition_id",
            f"{self._next_offset()} + monotonically_increasing_id() AS msg_offset",
            "timestamp_millis(unix_millis(current_timestamp())) AS broker_time",
            "msg_key",
            "msg_value",
        )
        observation = Observation()
        records = records.observe(observation, expr("max(msg_offset) + 1 AS following"))
        topic_dir = Location(self.spark, self.path)
        staging_dir = topic_dir / f"_drafts/{uuid.uuid4().hex}"
        output_df = conform_to_schema(records, MESSAGE_SCHEMA).selectExpr(
            "*", "partition_id AS partition"
        )
        output_df.write.partitionBy("partition").parquet(staging_dir.path)
        if next_offset := observation.get["following"]:
            staging_dir.move_to(topic_dir / f"{_PUBLISHED_PREFIX}{next_offset:019d}")
        else:
            staging_dir.remove()

    def _next_offset(self) -> int:
        names = Location(self.spark, self.path).names()
        if published_dirs := [
            name for name in names if name.startswith(_PUBLISHED_PREFIX)
        ]:
            return int(published_dirs[-1].removeprefix(_PUBLISHED_PREFIX))
        return (
            self.read().selectExpr("nvl(max(msg_offset) + 1, 0)").first()[0]
            if names
            else 0
        )

    def _offsets_at(self, start: StartPosition) -> Offsets:
        if isinstance(start, Mapping):
            return dict(start)
        if start == "earliest":
            return {}
        start_offset = F.max("msg_offset") + 1
        if isinstance(start, datetime):
            candidate_offset = when(col("broker_time") >= lit(start), col("msg_offset"))
            start_offset = coalesce(F.min(candidate_offset), start_offset)
        elif start != "latest":
            raise ValueError(f"A stream cannot start at {start!r}")
        return dict(self.read().groupBy("partition_id").agg(start_offset).collect())

    def _saved_offsets(self, start: StartPosition, checkpoint: str) -> Offsets:
        offsets_file = Location(self.spark, f"{checkpoint}/start.json")
        if not offsets_file.exists():
            offsets_file.create_text(json.dumps(list(self._offsets_at(start).items())))
        return dict(json.loads(offsets_file.read_text()))

    def _spread(self, messages: DataFrame) -> DataFrame:
        return (
            repartition_if_enabled(messages, "msg_offset") if self.spread else messages
        )
