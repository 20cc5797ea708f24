"""Metrics over tumbling event-time windows. Each window is written once, when it closes."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, window
from pyspark.sql.streaming import StreamingQuery

from clickledger.functions.expressions import aliased_exprs
from clickledger.functions.measures import rollup_sums, event_sums
from clickledger.operators.metrics import finish
from clickledger.schemas import CAMPAIGN, MEASURE_SCHEMA, SUMS_SCHEMA, Level
from clickledger.session import fallback_settings
from clickledger.sources.parquet import stream_parquet
from clickledger.stores.batches import BatchTable
from clickledger.streaming.dedupe import start_first_arrivals
from clickledger.streaming.runs import Run, start_foreach_batch, await_termination
from clickledger.streaming.timing import TimingLog, TimingReport, filter_timely_events

_REPORT_INTERVAL_SECONDS = 60

# By default Spark retains progress for only the last 100 batches, which a backlog can exceed.
_PROGRESS_RETENTION_CONF = {"spark.sql.streaming.numRecentProgressUpdates": "100000"}

# Skip no-data batches: the query restarts immediately and its first batch closes any due windows.
_DISABLE_NO_DATA_BATCHES_CONF = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}


class WindowedMetrics:
    """Aggregates timely events by window and appends closed windows to a table.

    An event is timely if its ``event_time`` is within ``tolerance`` seconds of its ``broker_time``.
    This per-event check stops a producer with a fast clock from closing windows early. Timely
    events can be out of order by twice the tolerance, so the watermark is delayed by that much and
    none are lost, wherever batch boundaries fall. A further ``lag`` seconds of delay allows for
    lagging partitions; anything later is dropped and counted in the report. With ``dedupe``, only
    the first timely occurrence of an event counts: one query deduplicates and pre-aggregates each
    batch by window, and a second merges those partial sums.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        run: Run,
        *,
        seconds: int,
        tolerance: int,
        lag: int = 0,
        level: Level = CAMPAIGN,
        dedupe: bool = False,
    ):
        key_schema = ", ".join(f"{name} string" for name in level.ids)
        self.table = BatchTable(
            spark, path, f"{key_schema}, window_start timestamp, {MEASURE_SCHEMA}"
        )
        self._spark = spark
        self._run = run
        self._tolerance = tolerance
        self._wait = 2 * tolerance + lag
        self._level = level
        self._dedupe = dedupe
        self._columns = ["event_time", "event_type", "cost_per_click", *level.ids]
        self._window = window("event_time", f"{seconds} seconds")
        self._job = (
            f"{level.name} windows of {seconds} seconds{' from sums' if dedupe else ''}"
        )
        sums_schema = f"{key_schema}, event_time timestamp, {SUMS_SCHEMA}"
        self._sums = BatchTable(spark, f"{run.progress}/sums", sums_schema)
        self._ticks = f"{run.progress}/ticks"
        self._log = TimingLog(spark, f"{run.progress}/timing")

    def start(self, messages: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries. Messages must arrive in ``broker_time`` order.

        The first query reports timing counts in its progress. In a catch-up run, it runs to
        completion before any second query starts.
        """
        if not self._dedupe:
            events = filter_timely_events(messages, self._columns, self._tolerance)
            return [self._start_windows(events, event_sums())]
        dedupe_query = self._start_screening(messages)
        if self._run.every is None:
            await_termination(dedupe_query)
        return [dedupe_query, self._start_adding()]

    def run(self, messages: DataFrame) -> TimingReport:
        """Run the queries until they terminate, recording dropped-event counts every minute."""
        with fallback_settings(
            self._spark, _PROGRESS_RETENTION_CONF if self._run.every is None else {}
        ):
            queries = self.start(messages)
        self._follow(*queries)
        return self.report()

    def report(self) -> TimingReport:
        """Return the cumulative timing report for all runs that share this job's checkpoint."""
        return self._log.report()

    def run_to_end(self, increments: Iterable[DataFrame]) -> TimingReport:
        """Process a bounded input one increment at a time and return the overall timing report.

        Once the input is exhausted, windows that end at least ``tolerance`` seconds before the
        latest timely event are closed without the usual watermark delay.
        """
        if self._run.every is not None:
            raise ValueError("Only a run that catches up comes to an end")
        messages = None
        for index, messages in enumerate(increments):
            with fallback_settings(
                self._spark, _DISABLE_NO_DATA_BATCHES_CONF | _PROGRESS_RETENTION_CONF
            ):
                if self._dedupe:
                    # Keep the window query one increment behind so its last run also closes windows.
                    if index > 0:
                        self._follow(self._start_adding())
                    self._follow(self._start_screening(messages))
                else:
                    self.run(messages)
        report = self.report()
        if messages is None or report.latest is None:
            return report
        self._move_watermark(to=report.latest - self._tolerance)
        return self.run(messages)

    def _follow(self, *queries: StreamingQuery) -> None:
        try:
            while active_queries := [
                query for query in queries if not query.awaitTermination(1)
            ]:
                active_queries[0].awaitTermination(_REPORT_INTERVAL_SECONDS)
                for query in active_queries:
                    self._log.record(query)
        finally:
            for query in queries:
                query.stop()
                self._log.record(query)

    def _move_watermark(self, to: int) -> None:
        heartbeat = self._spark.sql(
            f"SELECT timestamp_seconds({to + self._wait}) AS event_time"
        )
        heartbeat.write.parquet(self._ticks, mode="append")

    def _start_screening(self, messages: DataFrame) -> StreamingQuery:
        # Fail before consuming any messages if the window query's checkpoint belongs to another job.
        self._run.stage("windows").claim(self._spark, self._job)
        events = filter_timely_events(
            messages, ["event_id", *self._columns], self._tolerance
        )
        return start_first_arrivals(
            events, self._sums, self._run.stage("ids"), self._batch_sums
        )

    def _batch_sums(self, events: DataFrame) -> DataFrame:
        # The max event time is in the same window and advances the watermark as the raw events would.
        max_event_time = aliased_exprs(event_time="max(event_time)")
        return events.groupBy(*self._level.ids, self._window).agg(
            *event_sums(), *max_event_time
        )

    def _start_adding(self) -> StreamingQuery:
        return self._start_windows(self._sums.stream(), rollup_sums())

    def _start_windows(self, df: DataFrame, measures: list[Column]) -> StreamingQuery:
        # Heartbeat rows carry only a timestamp. They advance the watermark but are not counted.
        heartbeats = stream_parquet(self._spark, self._ticks, "event_time timestamp")
        sums = (
            df.withColumn("counted", lit(True))
            .unionByName(heartbeats, allowMissingColumns=True)
            .withWatermark("event_time", f"{self._wait} seconds")
            .groupBy(*self._level.ids, self._window)
            .agg(*measures, *aliased_exprs(events="count(counted)"))
            .filter("events > 0")
            .withColumn("window_start", col("window.start"))
        )
        run = self._run.stage("windows")
        return start_foreach_batch(finish(sums), self.table.write_once, run, self._job)
