import time

import pytest
from pyspark.errors import StreamingQueryException

from clickledger.functions.times import DAY
from clickledger.plans.shared_sql import CLICKS, PARSED_CTE
from clickledger.plans.stream_deltas import stream_live_freshness
from clickledger.schemas import AD, CAMPAIGN, LEVELS
from clickledger.sources.topics import FolderTopic
from clickledger.stores.metric_store import KeyedMetricStore, ParquetMetricStore
from clickledger.streaming.deltas import (
    start_delta_stream,
    start_metrics_job,
    start_slot_stream,
    wait_until_stored,
)
from clickledger.streaming.freshness import FreshnessLog
from clickledger.streaming.runs import CheckpointOwnershipError, Run, await_termination
from tests.support import START_TIME, timestamp_at, make_message, rows, run_duckdb_sql


class RecordingSink(list):
    """A sink that records each call as (batch ID, level name, rows without ``batch_time``)."""

    def __call__(self, level, deltas_df, batch):
        self.append((batch.batch_id, level.name, rows(deltas_df.drop("batch_time"))))


def test_each_batch_emits_deltas_once_with_campaign_level_first(inbox):
    sink = RecordingSink()
    inbox.deliver(make_message())
    inbox.deliver()
    await_termination(start_delta_stream(inbox.stream(), sink, inbox.run))
    inbox.deliver(make_message(), *[make_message(event_type="impression")] * 8)
    for _ in range(2):
        await_termination(start_delta_stream(inbox.stream(), sink, inbox.run))
    assert sink == [
        (0, "campaign", [("c", 1, 0, 0.5, 1, 100.0)]),
        (0, "ad", [("c", "a", 1, 0, 0.5, 1, 100.0)]),
        (2, "campaign", [("c", 1, 8, 0.5, 9, 11.11)]),
        (2, "ad", [("c", "a", 1, 8, 0.5, 9, 11.11)]),
    ]


def test_campaign_cost_sums_unrounded_ad_costs(inbox):
    sink = RecordingSink()
    inbox.deliver(*(make_message(ad_id=ad_id, cost_per_click=0.004) for ad_id in "abc"))
    query = await_termination(start_delta_stream(inbox.stream(), sink, inbox.run))
    assert sink[0] == (0, "campaign", [("c", 3, 0, 0.01, 3, 100.0)])
    assert (
        query.recentProgress[0].numInputRows == 3
    ), "the batch was read more than once"


def test_batch_replay_after_crash_overwrites_rows_with_same_batch_time(spark, inbox):
    store = ParquetMetricStore(spark, inbox.output)

    def failing_sink(level, deltas_df, batch):
        if level == AD:
            raise OSError("lost the connection")
        store.write(level, deltas_df, batch)

    inbox.deliver(make_message())
    with pytest.raises(StreamingQueryException, match="lost the connection"):
        await_termination(start_delta_stream(inbox.stream(), failing_sink, inbox.run))
    [(batch_time,)] = rows(store.read(CAMPAIGN), "batch_time")
    assert batch_time.microsecond == 0
    time.sleep(1)
    await_termination(start_delta_stream(inbox.stream(), store.write, inbox.run))
    assert [rows(store.read(level), "batch_time") for level in LEVELS] == [
        [(batch_time,)]
    ] * 2

    await_termination(
        start_delta_stream(inbox.stream(), store.write, inbox.run.stage("fresh"))
    )
    assert len(set(rows(store.read_by_batch(AD), "run_id", "batch_id"))) == 2


def test_checkpoint_cannot_be_shared_between_jobs(inbox):
    await_termination(start_delta_stream(inbox.stream(), RecordingSink(), inbox.run))
    with pytest.raises(CheckpointOwnershipError):
        start_slot_stream(inbox.stream(), RecordingSink(), inbox.run)


def test_slot_spanning_batches_is_fully_aggregated(spark, inbox):
    store = KeyedMetricStore(spark, inbox.output)
    inbox.deliver(make_message(4.999), make_message(5))
    await_termination(start_slot_stream(inbox.stream(), store.write, inbox.run))
    inbox.lose_last_commit()
    inbox.deliver(make_message(0, ad_id=None))
    await_termination(start_slot_stream(inbox.stream(), store.write, inbox.run))
    assert rows(store.read(CAMPAIGN), "batch_time", "campaign_clicks") == [
        (timestamp_at(5), 2),
        (timestamp_at(10), 1),
    ]
    assert rows(store.read(AD), "batch_time", "ad_clicks") == [
        (timestamp_at(5), 1),
        (timestamp_at(10), 1),
    ]
    assert rows(store.rejects(AD), "batch_time", "ad_clicks") == [(timestamp_at(5), 1)]


def test_late_partition_is_fully_stored_without_streaming_state(spark, inbox):
    store = KeyedMetricStore(spark, inbox.output)
    for seconds in (0, 2 * DAY, 2 * DAY, 1):
        inbox.deliver(make_message(seconds, cost_per_click=0.004))
    query = await_termination(start_slot_stream(inbox.stream(), store.write, inbox.run))
    assert not query.lastProgress.stateOperators
    assert rows(store.read(AD), "ad_clicks", "ad_cost") == [(2, 0.01)] * 2


@pytest.mark.parametrize(
    ("start", "clicks"),
    [("latest", 1), ({0: 2}, 2), (timestamp_at(5), 3), (timestamp_at(99), 1)],
)
def test_start_position_applies_only_to_new_runs(spark, inbox, start, clicks):
    topic = FolderTopic(spark, str(inbox.path))
    store = ParquetMetricStore(spark, inbox.output)
    inbox.deliver(make_message(0), make_message(5), make_message(1))
    await_termination(start_metrics_job(topic, store, inbox.run, start))
    inbox.deliver(make_message(2))
    await_termination(start_metrics_job(topic, store, inbox.run, "latest"))
    assert rows(store.read(AD).selectExpr("sum(ad_clicks)")) == [(clicks,)]


def test_freshness_report_covers_every_message(spark, tiny_dir):
    batches = stream_live_freshness(spark, tiny_dir).collect()
    [totals] = rows(
        run_duckdb_sql(
            f"WITH {PARSED_CTE} SELECT count(*), {CLICKS} FROM parsed", tiny_dir
        )
    )
    assert (sum(b.messages for b in batches), sum(b.clicks for b in batches)) == totals
    for batch in batches:
        assert (
            0
            < batch.processing_seconds
            < batch.mean_delay_seconds
            < batch.max_delay_seconds
        )


def test_live_stream_logs_freshness_metrics(spark, inbox):
    log = FreshnessLog(spark, inbox.output)
    now = time.time() - START_TIME.timestamp()
    inbox.deliver(make_message(now - 100), make_message(now, event_type="impression"))
    run, reports = Run(inbox.run.progress), []
    store = ParquetMetricStore(spark, f"{inbox.output}-metrics")
    query = start_delta_stream(
        inbox.stream(), store.write, run, on_stored=reports.append
    )
    try:
        wait_until_stored(query, reports, 2)
    finally:
        query.stop()
    log.record(*reports)
    assert rows(log.read(), "batch_time") == rows(store.read(AD), "batch_time")
    [batch] = log.read().collect()
    assert (batch.batch_id, batch.messages, batch.clicks) == (0, 2, 1)
    assert batch.clicks_per_second == pytest.approx(1 / batch.processing_seconds)
    assert batch.max_delay_seconds > 100 + batch.processing_seconds
    assert batch.mean_delay_seconds == pytest.approx(
        batch.max_delay_seconds - 50, abs=0.001
    )
