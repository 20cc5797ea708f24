"""Streaming deduplication by event id. Events without an id are always kept.

The state holds only a count per id. An id is new if the current batch accounts for its entire
count, in which case its first arrival is selected from the batch. Both steps use partial
aggregation to reduce duplicates before the shuffle, whereas ``dropDuplicates`` would send all
duplicates to one task, keep an arbitrary one and, with a watermark, drop events from a lagging
partition.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when, window
from pyspark.sql.streaming import StreamingQuery

from clickledger.functions.expressions import aliased_exprs
from clickledger.schemas import ARRIVAL_COLUMNS
from clickledger.stores.batches import Batch, BatchTable
from clickledger.streaming.runs import Run, start_foreach_batch


def _start_dedupe_query(
    events: DataFrame,
    counts: DataFrame,
    counts_per_event: int,
    table: BatchTable,
    run: Run,
    job_name: str,
    summarize: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    payload_cols = [
        name for name in events.columns if name not in ("event_id", *ARRIVAL_COLUMNS)
    ]

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        is_new = f"nvl(sum(count), 0) <= {counts_per_event} * count(event)"
        output_count = f"if(event_id IS NULL, count(*), int({is_new}))"
        deduped_df = (
            batch_df.groupBy("event_id", "unidentified")
            .agg(*aliased_exprs(first="min(event)", passing=output_count))
            .selectExpr(
                "event_id",
                "inline(array_repeat(nvl(first, unidentified), int(passing)))",
            )
        )
        table.write_once(summarize(deduped_df) if summarize else deduped_df, batch)

    # Events without an id use the whole event as their grouping key. This spreads them across
    # tasks and handles events with and without an id in a single pass over the batch.
    event_struct = struct(*ARRIVAL_COLUMNS, *payload_cols)
    has_id = col("event_id").isNotNull()
    keyed_df = events.select(
        "event_id",
        when(has_id, event_struct).alias("event"),
        when(~has_id, event_struct).alias("unidentified"),
    )
    combined_df = keyed_df.unionByName(
        counts.select("event_id", "count"), allowMissingColumns=True
    )
    return start_foreach_batch(combined_df, write_batch, run, job_name, "update")


def start_first_arrivals(
    events: DataFrame,
    table: BatchTable,
    run: Run,
    summarize: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Write the first arrival of each id, dropping duplicates however late they arrive.

    ``events`` are parsed messages, older batches first. The state for an id never expires.
    If given, ``summarize`` is applied to each batch's first arrivals before they are written.
    """
    counts = events.filter("event_id IS NOT NULL").groupBy("event_id").count()
    # An id without a count is treated as new, so only duplicate ids need their counts emitted.
    duplicates = counts.filter("count > 1")
    return _start_dedupe_query(
        events, duplicates, 1, table, run, "first arrivals by count", summarize
    )


def start_retry_filter(
    events: DataFrame, table: BatchTable, run: Run, within: int = 10
) -> StreamingQuery:
    """Write events, dropping duplicates up to ``within`` seconds apart in ``broker_time``.

    Ids are counted in sliding windows of twice that length, so two such duplicates share a window,
    and their state expires with the windows. An event from a lagging partition is always kept if
    its windows have expired: the filter may then let a retry through, but never loses an id.
    """
    sliding_window = window("broker_time", f"{2 * within} seconds", f"{within} seconds")
    counts = (
        events.filter("event_id IS NOT NULL")
        .withWatermark("broker_time", f"{within} seconds")
        .groupBy("event_id", sliding_window)
        .count()
    )
    return _start_dedupe_query(
        events, counts, 2, table, run, f"retries within {within} seconds"
    )
