"""Aggregate tables that handle arbitrarily late events.

A watermark would drop late events, and state without one would grow unbounded. These jobs are
stateless instead: each batch is aggregated into exact sums, appended to a table and merged on
read. The batch id is committed with the data, so replaying a batch is idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from clickledger.functions.expressions import aliased_exprs
from clickledger.functions.measures import (
    HAS_TIME,
    rollup_sums,
    delta_sums,
    event_sums,
    round_money,
)
from clickledger.functions.times import HOUR, MINUTE, time_bucket_start
from clickledger.operators import sessions
from clickledger.operators.messages import (
    AD_METRIC_COLUMNS,
    CAMPAIGN_METRIC_COLUMNS,
    parse_events,
)
from clickledger.operators.metrics import finish
from clickledger.schemas import AD, SUMS_SCHEMA
from clickledger.stores.batches import Batch
from clickledger.stores.merge_on_read import MergeOnReadTable
from clickledger.stores.versioned import PartitionSpec, by_date
from clickledger.streaming.runs import Run, start_foreach_batch

_WINDOW_SUMS_SCHEMA = f"campaign_id string, window_start timestamp, {SUMS_SCHEMA}"


class ExactlyOnceTable(ABC):
    """Base class for tables that ingest each micro-batch exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        job: str,
        schema: str,
        partition_spec: PartitionSpec | None = None,
    ):
        self._table = MergeOnReadTable(
            spark, path, schema, self._combine, partition_spec
        )
        self._job = job

    def start(self, df: DataFrame, run: Run) -> StreamingQuery:
        return start_foreach_batch(self._events(df), self._add, run, self._job)

    def superseded(self) -> list[str]:
        return self._table.appended.superseded()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the latest batch."""

    @abstractmethod
    def _events(self, df: DataFrame) -> DataFrame:
        """Project the input stream to the columns that ``_reduce`` needs."""

    @abstractmethod
    def _reduce(self, events: DataFrame) -> DataFrame:
        """Convert one batch of events into partial aggregates for the table."""

    @abstractmethod
    def _combine(self, df: DataFrame) -> DataFrame:
        """Merge partial aggregates that belong to the same group."""

    def _add(self, events: DataFrame, batch: Batch) -> None:
        self._table.add(self._combine(self._reduce(events)), batch)


class CorrectedMinuteMetrics(ExactlyOnceTable):
    """Aggregates raw messages by campaign and event-time minute, updating as late events arrive.

    An event is late if it reaches the topic more than ``grace_seconds`` after its minute ends.
    """

    def __init__(self, spark: SparkSession, path: str, grace_seconds: int = 10):
        schema = f"{_WINDOW_SUMS_SCHEMA}, late_events bigint"
        super().__init__(
            spark, path, "corrected minutes", schema, by_date("window_start")
        )
        self._grace = grace_seconds

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .withColumn("cost", round_money("cost"))
            .drop("interactions")
        )

    def _events(self, df: DataFrame) -> DataFrame:
        columns = ["event_time", *CAMPAIGN_METRIC_COLUMNS]
        return (
            parse_events(df, columns).filter(HAS_TIME).select("broker_time", *columns)
        )

    def _reduce(self, events: DataFrame) -> DataFrame:
        is_late = (
            f"broker_time > window_start + INTERVAL {MINUTE + self._grace} SECONDS"
        )
        return (
            events.withColumn("window_start", time_bucket_start("event_time", MINUTE))
            .groupBy("campaign_id", "window_start")
            .agg(*event_sums(), *aliased_exprs(late_events=f"count_if({is_late})"))
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        late_events = aliased_exprs(late_events="sum(late_events)")
        return df.groupBy("campaign_id", "window_start").agg(
            *rollup_sums(), *late_events
        )


class SlidingMetrics(ExactlyOnceTable):
    """Aggregates parsed events by campaign over sliding windows, for a smooth trend line."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_seconds: int = HOUR,
        slide_seconds: int = 15 * MINUTE,
    ):
        if window_seconds % slide_seconds:
            raise ValueError(
                f"A window of {window_seconds} seconds is no whole number of {slide_seconds}"
            )
        job = f"windows of {window_seconds} seconds every {slide_seconds}"
        super().__init__(spark, path, job, _WINDOW_SUMS_SCHEMA, by_date("window_start"))
        self._length = window_seconds
        self._step = slide_seconds

    def read(self) -> DataFrame:
        return finish(self._table.read())

    def _events(self, df: DataFrame) -> DataFrame:
        return df.filter(HAS_TIME).select("event_time", *CAMPAIGN_METRIC_COLUMNS)

    def _reduce(self, events: DataFrame) -> DataFrame:
        # Pre-aggregate by slide interval so only the sums are expanded into overlapping windows.
        slide_start = time_bucket_start("event_time", self._step).alias("step")
        windows = window("step", f"{self._length} seconds", f"{self._step} seconds")
        sums = events.groupBy("campaign_id", slide_start).agg(*event_sums())
        return sums.withColumn("window_start", windows["start"])

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("campaign_id", "window_start").agg(*rollup_sums())


class LifetimeTotals(ExactlyOnceTable):
    """Aggregates raw messages into per-ad lifetime totals, optionally seeded from history."""

    _HISTORY = Batch("history", 0)

    def __init__(self, spark: SparkSession, path: str):
        schema = f"campaign_id string, ad_id string, {SUMS_SCHEMA}"
        super().__init__(spark, path, "lifetime totals", schema)

    def seed(self, ad_deltas: DataFrame) -> None:
        """Seed the table with historical deltas. No-op if it has already been seeded."""
        self._table.add(ad_deltas.groupBy(*AD.ids).agg(*delta_sums(AD)), self._HISTORY)

    def read(self) -> DataFrame:
        derived_columns = {
            "cost": expr("nvl(cost, 0)"),
            "interactions": expr("clicks + impressions"),
        }
        return AD.add_prefix(finish(self._table.read().withColumns(derived_columns)))

    def _events(self, df: DataFrame) -> DataFrame:
        return parse_events(df, AD_METRIC_COLUMNS).select(*AD_METRIC_COLUMNS)

    def _reduce(self, events: DataFrame) -> DataFrame:
        return events.groupBy(*AD.ids).agg(*event_sums())

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*AD.ids).agg(*rollup_sums())


class UserSessions(ExactlyOnceTable):
    """Sessionizes parsed events by user. A late event may extend a session or merge two.

    Stored sessions are split at midnight so each date partition can be compacted independently.
    """

    def __init__(self, spark: SparkSession, path: str):
        partition_spec = by_date("session_start")
        super().__init__(
            spark,
            path,
            "user sessions",
            sessions.PARTIAL_SESSION_SCHEMA,
            partition_spec,
        )

    def read(self) -> DataFrame:
        return sessions.merge_sessions_across_days(self._table.read())

    def _events(self, df: DataFrame) -> DataFrame:
        return df.select("user_id", "event_time", "event_type", "cost_per_click")

    def _reduce(self, events: DataFrame) -> DataFrame:
        return sessions.build_partial_sessions(events)

    def _combine(self, df: DataFrame) -> DataFrame:
        return sessions.merge_sessions_within_days(df)
