"""Main streaming job: per-batch metric deltas by campaign and by ad."""

import logging
import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, current_timestamp, expr, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from clickledger.functions.expressions import aliased_exprs
from clickledger.functions.measures import rollup_sums, event_sums
from clickledger.functions.times import round_to_second, time_bucket_start
from clickledger.operators.messages import AD_METRIC_COLUMNS, parse_events
from clickledger.operators.metrics import to_deltas
from clickledger.schemas import AD, LEVELS, SUMS_SCHEMA, Level
from clickledger.sources.topics import StartPosition, Topic
from clickledger.stores.batches import Batch
from clickledger.stores.merge_on_read import MergeOnReadTable
from clickledger.stores.metric_store import MetricStore
from clickledger.stores.versioned import by_hour
from clickledger.streaming.runs import BATCH_SECONDS, Run, start_foreach_batch
from clickledger.workspace import cached

logger = logging.getLogger(__name__)

# Receives a batch's deltas for one level. Any metric store's ``write`` method is a valid sink.
Sink = Callable[[Level, DataFrame, Batch], None]

_ROWS_PER_TASK = 500_000
_POLL_SECONDS = 0.1


@dataclass(frozen=True)
class BatchReport:
    """Counts and timings for one micro-batch. Times are epoch seconds."""

    batch: Batch
    stamp: int
    messages: int
    clicks: int
    first_arrival: float
    mean_arrival: float
    started: float
    stored: float


def _coalesce_by_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce so the sink does not open a file or connection per nearly empty partition."""
    return df.coalesce(math.ceil(row_count / _ROWS_PER_TASK))


def _roll_up_sums(sums: DataFrame, level: Level = AD) -> DataFrame:
    return sums.groupBy(*level.ids, "batch_time").agg(*rollup_sums())


def _to_level_deltas(ad_sums: DataFrame, level: Level) -> DataFrame:
    return to_deltas(ad_sums if level == AD else _roll_up_sums(ad_sums, level), level)


def start_delta_stream(
    messages: DataFrame,
    sink: Sink,
    run: Run,
    levels: Sequence[Level] = LEVELS,
    stamp: Column | None = None,
    on_stored: Callable[[BatchReport], None] | None = None,
) -> StreamingQuery:
    """Write each micro-batch's deltas to the sink for every level, skipping empty batches.

    Each batch is read and parsed once, aggregated into exact per-ad sums, then rolled up by
    campaign. ``batch_time`` defaults to the batch's processing time, rounded to the nearest second.
    Spark checkpoints that time with the offsets, so it is stable on replay. Backfills can pass a
    ``stamp`` derived from the messages instead.
    """

    def process_batch(events: DataFrame, batch: Batch) -> None:
        started_at = time.time()
        arrival_aggs = aliased_exprs(
            messages="count(*)", first="min(arrival)", total="sum(arrival)"
        )
        with cached(
            events.groupBy(*AD.ids, "batch_time").agg(*event_sums(), *arrival_aggs)
        ) as ad_sums:
            row_count, *batch_stats = ad_sums.selectExpr(
                "count(*)",
                "max(unix_seconds(batch_time))",
                "sum(messages)",
                "sum(clicks)",
                "min(first)",
                "sum(total) / sum(messages)",
            ).first()
            if not row_count:
                return
            for level in levels:
                sink(
                    level,
                    _to_level_deltas(_coalesce_by_row_count(ad_sums, row_count), level),
                    batch,
                )
        report = BatchReport(
            batch, *batch_stats, started=started_at, stored=time.time()
        )
        logger.info("Stored %s", report)
        if on_stored:
            on_stored(report)

    stamp = round_to_second(current_timestamp()) if stamp is None else stamp
    # Column pruning does not cross foreachBatch, so select only the required columns.
    events = parse_events(messages, AD_METRIC_COLUMNS).select(
        *AD_METRIC_COLUMNS,
        stamp.alias("batch_time"),
        *aliased_exprs(arrival="double(broker_time)"),
    )
    return start_foreach_batch(events, process_batch, run, "deltas")


def wait_until_stored(
    query: StreamingQuery, reports: list[BatchReport], min_messages: int
) -> None:
    """Block until the query appending to ``reports`` has stored ``min_messages`` or terminates.

    Unlike ``processAllAvailable``, this does not wait for an extra trigger with no new data.
    """
    while not query.awaitTermination(_POLL_SECONDS):
        stored_count = sum(report.messages for report in reports)
        if stored_count >= min_messages and not query.status["isTriggerActive"]:
            return


def start_slot_stream(
    messages: DataFrame, sink: Sink, run: Run, slot_seconds: int = BATCH_SECONDS
) -> StreamingQuery:
    """Write metrics per arrival-time slot to a keyed store, timestamped with the slot's end.

    In a keyed store, batches with the same timestamp would overwrite each other. To avoid that,
    each batch's exact sums are appended to a table in the checkpoint directory, and the sink
    receives the full totals of the changed slots. The query is stateless, so messages are counted
    no matter how late they are read.
    """
    schema = f"campaign_id string, ad_id string, batch_time timestamp, {SUMS_SCHEMA}"
    hourly_spec = by_hour("batch_time")
    slots = MergeOnReadTable(
        messages.sparkSession,
        f"{run.progress}/slots",
        schema,
        _roll_up_sums,
        hourly_spec,
    )

    def process_batch(events: DataFrame, batch: Batch) -> None:
        with cached(
            events.groupBy(*AD.ids, "batch_time").agg(*event_sums())
        ) as batch_sums:
            partitions, min_batch_time = batch_sums.select(
                collect_set(hourly_spec.label), F.min(unix_seconds("batch_time"))
            ).first()
            if not partitions:
                return
            changed_sums, has_overlap = batch_sums, not set(partitions).isdisjoint(
                slots.appended.parts()
            )
            slots.add(batch_sums, batch)
            if has_overlap:
                recent_sums = slots.read(partitions).filter(
                    f"batch_time >= timestamp_seconds({min_batch_time})"
                )
                changed_sums = recent_sums.join(batch_sums, "batch_time", "left_semi")
            with cached(changed_sums):
                row_count = changed_sums.count()
                for level in LEVELS:
                    sink(
                        level,
                        _to_level_deltas(
                            _coalesce_by_row_count(changed_sums, row_count), level
                        ),
                        batch,
                    )

    slot_end = time_bucket_start("broker_time", slot_seconds) + expr(
        f"INTERVAL {slot_seconds} SECONDS"
    )
    events = parse_events(messages, AD_METRIC_COLUMNS)
    events = events.select(*AD_METRIC_COLUMNS, slot_end.alias("batch_time"))
    return start_foreach_batch(
        events, process_batch, run, f"summed slots of {slot_seconds} seconds"
    )


def start_metrics_job(
    topic: Topic,
    store: MetricStore,
    run: Run,
    start_position: StartPosition = "earliest",
    on_stored: Callable[[BatchReport], None] | None = None,
) -> StreamingQuery:
    """Stream a topic into a store: slot totals if the store is keyed, otherwise per-batch deltas.

    ``start_position`` applies only to new runs; an existing run resumes from its checkpoint.
    """
    if store.keyed and on_stored:
        raise ValueError("Batches are reported only for stores that append them")
    messages = topic.stream(start_position, run.progress)
    if store.keyed:
        return start_slot_stream(messages, store.write, run)
    return start_delta_stream(messages, store.write, run, on_stored=on_stored)
