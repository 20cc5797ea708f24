"""Classify events as timely, late, early or missing a timestamp, and count each category."""

import json
import logging
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickledger.files import Location
from clickledger.functions.expressions import aliased_exprs
from clickledger.operators.messages import parse_events
from clickledger.schemas import ARRIVAL_COLUMNS

logger = logging.getLogger(__name__)

# Key for the timing counts in each batch's ``observedMetrics``.
TIMING_METRICS = "timing"
TIMING_CATEGORIES = ("timely", "too_late", "too_early", "untimed")


def filter_timely_events(
    messages: DataFrame, columns: Sequence[str], tolerance: int
) -> DataFrame:
    """Return events whose ``event_time`` is within ``tolerance`` seconds of their ``broker_time``."""
    tolerance_interval = f"INTERVAL {tolerance} SECONDS"
    timing_expr = f"""
        CASE WHEN event_time IS NULL THEN 'untimed'
             WHEN event_time < broker_time - {tolerance_interval} THEN 'too_late'
             WHEN event_time > broker_time + {tolerance_interval} THEN 'too_early'
             ELSE 'timely' END
    """
    count_exprs = {
        category: f"count_if(timing = '{category}')" for category in TIMING_CATEGORIES
    }
    latest_time_expr = "max(if(timing = 'timely', unix_seconds(event_time), NULL))"
    return (
        parse_events(messages, columns)
        .select(*ARRIVAL_COLUMNS, *columns, *aliased_exprs(timing=timing_expr))
        .observe(TIMING_METRICS, *aliased_exprs(**count_exprs, latest=latest_time_expr))
        .filter("timing = 'timely'")
        .drop("timing")
    )


class TimingReport(NamedTuple):
    """Event counts by timing category, and the latest timely event time in epoch seconds.

    ``missed_windows`` counts rows dropped by the watermark because their source partition lagged,
    even though the events were timely. Drops are counted once per window, id and batch, so each
    represents at least one event. All counts come from Spark's task metrics, so a task that runs
    twice may be double-counted.
    """

    events: Counter
    latest: int | None
    missed_windows: int

    def __str__(self) -> str:
        counts = {**self.events, "missed_windows": self.missed_windows}
        return ", ".join(f"{name}: {count}" for name, count in counts.items())


class TimingLog:
    """Persists timing counts and watermark drops across query and process restarts."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)
        self._recorded: dict[str, int] = {}

    def record(self, query: StreamingQuery) -> None:
        """Persist metrics for the batches completed since the query was last recorded."""
        last_recorded_id = self._recorded.get(query.runId, -1)
        batches = [
            p
            for p in query.recentProgress
            if p.numInputRows and p.batchId > last_recorded_id
        ]
        if not batches:
            return
        metrics = (batch.observedMetrics.get(TIMING_METRICS) for batch in batches)
        observed = [row for row in metrics if row]
        operators = (operator for batch in batches for operator in batch.stateOperators)
        report = TimingReport(
            Counter(
                {
                    category: sum(row[category] for row in observed)
                    for category in TIMING_CATEGORIES
                }
            ),
            max((row.latest for row in observed if row.timely), default=None),
            sum(operator.numRowsDroppedByWatermark for operator in operators),
        )
        self._recorded[query.runId] = latest_batch_id = batches[-1].batchId
        (self._folder / f"{query.runId}-{latest_batch_id}.json").create_text(
            json.dumps(report)
        )
        if report.missed_windows or report.events["timely"] < report.events.total():
            logger.warning(
                "Not all events up to batch %d were counted (%s)",
                latest_batch_id,
                report,
            )

    def report(self) -> TimingReport:
        payloads = ((self._folder / name).read_text() for name in self._folder.names())
        reports = [TimingReport(*json.loads(payload)) for payload in payloads]
        return TimingReport(
            Counter(
                {
                    category: sum(r.events[category] for r in reports)
                    for category in TIMING_CATEGORIES
                }
            ),
            max((r.latest for r in reports if r.latest is not None), default=None),
            sum(r.missed_windows for r in reports),
        )
