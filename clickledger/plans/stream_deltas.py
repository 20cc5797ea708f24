"""Micro-batch metrics queries over stored messages, including restart and crash recovery."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from clickledger.functions.expressions import aliased_exprs
from clickledger.functions.measures import delta_sums, round_money
from clickledger.functions.times import HOUR, time_bucket_start
from clickledger.operators.metrics import union_levels, compute_delta_totals
from clickledger.plans.relational import create_relational_store
from clickledger.plans.shared_sql import (
    COUNTS_AND_COST,
    PARSED_CTE,
    event_measures,
    exact,
    percentage,
)
from clickledger.schemas import AD, CAMPAIGN, LEVELS, Level
from clickledger.sources.tables import open_message_topic, read_table
from clickledger.sources.topics import StartPosition
from clickledger.stores.batches import Batch, BatchTable
from clickledger.stores.metric_store import (
    KeyedMetricStore,
    MetricStore,
    ParquetMetricStore,
)
from clickledger.streaming.deltas import (
    BatchReport,
    Sink,
    start_delta_stream,
    start_metrics_job,
    wait_until_stored,
)
from clickledger.streaming.freshness import FreshnessLog
from clickledger.streaming.replay import Replay
from clickledger.streaming.runs import Run, await_termination
from clickledger.workspace import generate_scratch_path


def _run_live(
    spark: SparkSession, data_dir: str, store: MetricStore
) -> list[BatchReport]:
    """Run the metrics job on its five-second trigger until all messages are processed."""
    run = Run(generate_scratch_path(spark, "progress"))
    reports = []
    query = start_metrics_job(
        open_message_topic(spark, data_dir), store, run, on_stored=reports.append
    )
    try:
        wait_until_stored(
            query, reports, read_table(spark, data_dir, "ad_messages").count()
        )
    finally:
        query.stop()
    return reports


def _read_totals_by_level(store: MetricStore) -> DataFrame:
    return union_levels(
        *(
            compute_delta_totals(store.read_with_rejects(level), level)
            for level in LEVELS
        )
    )


def stream_metrics_to_sql_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream campaign and ad metrics to SQL tables every five seconds and return the totals."""
    store = create_relational_store(spark)
    _run_live(spark, data_dir, store)
    return _read_totals_by_level(store)


STREAM_METRICS_TO_SQL_STORE_SQL = f"""
    WITH {PARSED_CTE}
    SELECT if(grouping(ad_id) = 1, 'campaign', 'ad') AS level, campaign_id, ad_id,
        {event_measures()}
    FROM parsed GROUP BY campaign_id, ROLLUP (ad_id)
"""


def stream_append_to_existing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream metrics to two insert-only SQL tables seeded with history and return the totals."""
    store = create_relational_store(spark, insert_only=True)
    for level in LEVELS:
        store.write(
            level, read_table(spark, data_dir, f"{level.name}_deltas"), Batch.single()
        )
    _run_live(spark, data_dir, store)
    return _read_totals_by_level(store)


STREAM_APPEND_TO_EXISTING_TABLES_SQL = f"""
    WITH stored AS (
        SELECT * EXCLUDE (ctr) FROM ({STREAM_METRICS_TO_SQL_STORE_SQL})
        UNION ALL
        SELECT 'campaign', campaign_id, NULL, campaign_clicks, campaign_impressions,
            campaign_cost, campaign_interactions
        FROM campaign_deltas
        UNION ALL
        SELECT 'ad', campaign_id, ad_id, ad_clicks, ad_impressions, ad_cost, ad_interactions
        FROM ad_deltas
    )
    SELECT level, campaign_id, ad_id, sum(clicks)::BIGINT AS clicks,
        sum(impressions)::BIGINT AS impressions, round(sum({exact("cost")}), 2)::DOUBLE AS cost,
        sum(interactions)::BIGINT AS interactions,
        {percentage("sum(clicks)", "sum(interactions)")} AS ctr
    FROM stored GROUP BY level, campaign_id, ad_id
"""


def stream_live_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clicks per second and latency since arrival for each micro-batch of the metrics job.

    Stored messages are a backlog, so their latency includes all the time spent in the topic.
    """
    scratch_dir = generate_scratch_path(spark, "freshness")
    freshness_log = FreshnessLog(spark, f"{scratch_dir}/log")
    for report in _run_live(spark, data_dir, ParquetMetricStore(spark, scratch_dir)):
        freshness_log.record(report)
    return freshness_log.read()


def stream_from_start_position(
    spark: SparkSession,
    data_dir: str,
    group_id: str = "billing",
    start_time: datetime = datetime(2024, 3, 3, 22, 30, tzinfo=UTC),
) -> DataFrame:
    """Return campaign totals for runs from a consumer group's offsets and from ``start_time``."""
    committed_offsets = read_table(spark, data_dir, "group_offsets").filter(
        col("group_id") == group_id
    )

    def compute_totals_from(mode: str, start: StartPosition) -> DataFrame:
        scratch_dir = generate_scratch_path(spark, f"from-{mode}")
        store = ParquetMetricStore(spark, scratch_dir)
        run = Run.catch_up(f"{scratch_dir}/progress")
        await_termination(
            start_metrics_job(open_message_topic(spark, data_dir), store, run, start)
        )
        totals = compute_delta_totals(store.read_with_rejects(CAMPAIGN), CAMPAIGN)
        return CAMPAIGN.drop_prefix(totals).select(lit(mode).alias("start_mode"), "*")

    offsets = dict(committed_offsets.select("partition_id", "next_offset").collect())
    return compute_totals_from("offsets", offsets).union(
        compute_totals_from("time", start_time)
    )


STREAM_FROM_START_POSITION_SQL = f"""
    WITH {PARSED_CTE},
    taken AS (
        SELECT 'offsets' AS start_mode, parsed.*
        FROM parsed LEFT JOIN (FROM group_offsets WHERE group_id = 'billing') USING (partition_id)
        WHERE next_offset IS NULL OR msg_offset >= next_offset
        UNION ALL
        SELECT 'time', * FROM parsed
        QUALIFY msg_offset >= min(msg_offset) FILTER (arrived >= '2024-03-03 22:30:00')
            OVER (PARTITION BY partition_id)
    )
    SELECT start_mode, campaign_id, {event_measures()} FROM taken GROUP BY start_mode, campaign_id
"""


def stream_metrics_to_keyed_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream campaign and ad metrics to tables keyed by ID and five-second arrival window."""
    scratch_dir = generate_scratch_path(spark, "keyed-metrics")
    store = KeyedMetricStore(spark, scratch_dir)
    run = Run.catch_up(f"{scratch_dir}/progress")
    await_termination(
        start_metrics_job(open_message_topic(spark, data_dir), store, run)
    )
    return union_levels(*map(store.read_with_rejects, LEVELS))


STREAM_METRICS_TO_KEYED_STORE_SQL = f"""
    WITH {PARSED_CTE}
    SELECT if(grouping(ad_id) = 1, 'campaign', 'ad') AS level, campaign_id, ad_id,
        {event_measures()},
        time_bucket(INTERVAL 5 SECONDS, arrived) + INTERVAL 5 SECONDS AS batch_time
    FROM parsed GROUP BY batch_time, campaign_id, ROLLUP (ad_id)
"""


def stream_batch_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each hour of messages as one micro-batch and return the stored campaign deltas."""
    scratch_dir = generate_scratch_path(spark, "hourly-batches")
    deltas_table = BatchTable(spark, f"{scratch_dir}/deltas", CAMPAIGN.delta_schema)
    run = Run(f"{scratch_dir}/progress", every=0)
    arrival_hour = time_bucket_start("broker_time", HOUR)

    def write_deltas(level: Level, deltas: DataFrame, batch: Batch) -> None:
        deltas_table.write(deltas, batch)

    hourly_replay = Replay.in_order(
        open_message_topic(spark, data_dir), scratch_dir, HOUR
    )
    query = start_delta_stream(
        hourly_replay.topic.stream(), write_deltas, run, [CAMPAIGN], stamp=arrival_hour
    )
    try:
        for _ in hourly_replay:
            # Call twice: the first call may return after a poll that began before the data arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    return deltas_table.read().selectExpr(
        "batch_time AS batch_hour", "* EXCEPT (batch_time)"
    )


STREAM_BATCH_DELTAS_SQL = f"""
    WITH {PARSED_CTE}
    SELECT date_trunc('hour', arrived) AS batch_hour, campaign_id, {event_measures("campaign_")}
    FROM parsed GROUP BY batch_hour, campaign_id
"""


def stream_restart_resume(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = datetime(2024, 3, 4, tzinfo=UTC),
    max_batch_files: int | None = None,
) -> DataFrame:
    """Stop the stream at ``stop_at``, resume from its checkpoint, and return totals per run.

    The second run processes the remaining messages. A third has no input and must write nothing.
    """
    scratch_dir = generate_scratch_path(spark, "restart-drill")
    deltas_table = BatchTable(
        spark, f"{scratch_dir}/deltas", f"run_no int, {CAMPAIGN.delta_schema}"
    )
    run = Run.catch_up(f"{scratch_dir}/progress")

    def make_sink(run_no: int) -> Sink:
        return lambda _, deltas, batch: deltas_table.write(
            deltas.withColumn("run_no", lit(run_no)), batch
        )

    assigned_run_no = when(col("broker_time") < lit(stop_at), 1).otherwise(2)
    replay = Replay(
        open_message_topic(spark, data_dir).read(), scratch_dir, assigned_run_no
    )
    topic = replace(replay.topic, max_batch_files=max_batch_files)
    for run_no in (1, 2, 3):
        replay.release(run_no)
        await_termination(
            start_delta_stream(topic.stream(), make_sink(run_no), run, [CAMPAIGN])
        )
    totals = compute_delta_totals(deltas_table.read(), CAMPAIGN, "run_no")
    return totals.selectExpr("run_no", "* EXCEPT (run_no)")


STREAM_RESTART_RESUME_SQL = f"""
    WITH {PARSED_CTE}
    SELECT if(arrived < '2024-03-04', 1, 2) AS run_no, campaign_id, {event_measures("campaign_")}
    FROM parsed GROUP BY run_no, campaign_id
"""


class DrillFailure(RuntimeError):
    """Raised deliberately to test crash recovery."""


def _audit_stored_deltas(store: ParquetMetricStore, level: Level) -> DataFrame:
    """Return the stored totals and the number of duplicate-key rows for each campaign."""
    duplicate_count_expr = (
        f"count(*) - count(DISTINCT struct(run_id, batch_id, {', '.join(level.ids)}))"
    )
    return (
        store.read_by_batch(level)
        .groupBy(lit(level.name).alias("level"), "campaign_id")
        .agg(*delta_sums(level), *aliased_exprs(surplus_rows=duplicate_count_expr))
        .withColumn("cost", round_money("cost"))
        .drop("interactions")
    )


def stream_crash_replay_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the stream between the campaign and ad writes, restart it, and audit both tables."""
    scratch_dir = generate_scratch_path(spark, "crash-drill")
    store = ParquetMetricStore(spark, scratch_dir)
    messages = open_message_topic(spark, data_dir).stream()
    run = Run.catch_up(f"{scratch_dir}/progress")

    def failing_sink(level: Level, deltas: DataFrame, batch: Batch) -> None:
        if level == AD:
            raise DrillFailure(f"Crashing before the ad write of {batch}")
        store.write(level, deltas, batch)

    try:
        await_termination(start_delta_stream(messages, failing_sink, run))
    except StreamingQueryException as error:
        if DrillFailure.__name__ not in str(error):
            raise
    await_termination(start_delta_stream(messages, store.write, run))
    return _audit_stored_deltas(store, CAMPAIGN).union(_audit_stored_deltas(store, AD))


STREAM_CRASH_REPLAY_ONCE_SQL = f"""
    WITH {PARSED_CTE}
    SELECT unnest(['campaign', 'ad']) AS level, campaign_id, {COUNTS_AND_COST},
        0::BIGINT AS surplus_rows
    FROM parsed GROUP BY campaign_id
"""
