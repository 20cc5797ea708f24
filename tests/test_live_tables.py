"""Tests for streaming tables across micro-batch boundaries, restarts and batch replays."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from clickledger.functions.times import DAY
from clickledger.operators.pricing import AmbiguousRateCardError
from clickledger.plans import stream_totals, stream_windows
from clickledger.schemas import AD, EVENT_SCHEMA, RATE_CARD_SCHEMA
from clickledger.sources.tables import TABLE_SCHEMAS
from clickledger.streaming.ledgers import (
    CorrectedMinuteMetrics,
    LifetimeTotals,
    SlidingMetrics,
    UserSessions,
)
from clickledger.streaming.runs import await_termination
from clickledger.streaming.totals import LiveReach, LiveSpend, RunningTotals
from tests.support import (
    FileStreamHarness,
    assert_matches_sql,
    timestamp_at,
    make_delta,
    event,
    make_df,
    make_message,
    rows,
)

JOBS = {
    RunningTotals: ("ad_messages", stream_totals.STREAM_RUNNING_TOTALS_SQL),
    CorrectedMinuteMetrics: ("ad_messages", stream_windows.STREAM_LATE_CORRECTIONS_SQL),
    SlidingMetrics: ("ad_events", stream_windows.STREAM_SLIDING_CTR_SQL),
    UserSessions: ("ad_events", stream_windows.STREAM_USER_SESSIONS_SQL),
}


@pytest.mark.parametrize("job", JOBS)
def test_out_of_order_input_restart_and_replay_do_not_affect_results(
    spark, awkward_dir, tmp_path, job
):
    table, sql = JOBS[job]
    inbox = FileStreamHarness(spark, tmp_path, TABLE_SCHEMAS[table])
    records = pq.read_table(f"{awkward_dir}/{table}.parquet").to_pylist()
    inbox.deliver(*records[0::3])
    inbox.deliver(*records[1::3])
    await_termination(job(spark, inbox.output).start(inbox.stream(), inbox.run))
    inbox.lose_last_commit()
    inbox.deliver()
    inbox.deliver(*records[2::3])
    await_termination(job(spark, inbox.output).start(inbox.stream(), inbox.run))
    assert_matches_sql(job(spark, inbox.output).read(), sql, awkward_dir)


def test_late_event_merges_two_sessions_across_midnight(spark, tmp_path):
    inbox = FileStreamHarness(spark, tmp_path, EVENT_SCHEMA)
    sessions = UserSessions(spark, inbox.output)
    inbox.deliver(event(DAY - 1800), event(DAY + 1800), event(DAY + 3600.000001))
    inbox.deliver(event(DAY))
    await_termination(sessions.start(inbox.stream(), inbox.run))
    assert rows(sessions.read(), "session_start", "event_rows") == [
        (timestamp_at(DAY - 1800), 3),
        (timestamp_at(DAY + 3600.000001), 1),
    ]


def test_single_event_batch_writes_one_row_regardless_of_table_size(spark, tmp_path):
    inbox = FileStreamHarness(spark, tmp_path, EVENT_SCHEMA)
    inbox.deliver(*(event(0, user_id=f"u{i}") for i in range(1000)))
    for seconds in (1, 2):
        inbox.deliver(event(seconds, user_id="u0"))
    sessions = UserSessions(spark, inbox.output)
    await_termination(sessions.start(inbox.stream(), inbox.run))
    files = tmp_path.glob("output/**/*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in files) == 1002
    assert sessions.read().count() == 1000


def test_lifetime_totals_apply_history_and_each_batch_exactly_once(spark, inbox):
    history = make_df(
        spark,
        [make_delta(AD, timestamp_at(0), "c", "a", clicks=10, cost=5.0)],
        AD.delta_schema,
    )
    for ad_id in ("a", "new"):
        inbox.deliver(make_message(ad_id=ad_id))
        totals = LifetimeTotals(spark, inbox.output)
        totals.seed(history)
        await_termination(totals.start(inbox.stream(), inbox.run))
        inbox.lose_last_commit()
    assert rows(totals.read(), "ad_id", "ad_clicks", "ad_cost") == [
        ("a", 11, 5.5),
        ("new", 1, 0.5),
    ]


def test_live_spend_accumulates_and_rejects_ambiguous_rate_card(spark, inbox):
    entry = {"campaign_id": "c", "ad_id": "a", "cpc": Decimal("0.004")}
    rate_card = make_df(spark, [entry], RATE_CARD_SCHEMA)
    spend = LiveSpend(spark, inbox.output)
    with pytest.raises(AmbiguousRateCardError):
        spend.start(inbox.stream(), rate_card.union(rate_card), inbox.run)
    for _ in range(2):
        inbox.deliver(make_message())
        await_termination(spend.start(inbox.stream(), rate_card, inbox.run))
    assert rows(spend.read(), "clicks", "card_cost", "claimed_cost") == [(2, 0.01, 1.0)]


def test_live_reach_resumes_after_restart_with_bounded_state(spark, inbox):
    reach = LiveReach(spark, inbox.output)
    state_bytes = []
    for users, event_type in (
        (range(30_000), "click"),
        (range(20_000, 50_000), "impression"),
    ):
        inbox.deliver(
            *(make_message(user_id=user, event_type=event_type) for user in users)
        )
        await_termination(reach.start(inbox.stream(), inbox.run))
        [state] = spark.read.format("statestore").load(inbox.run.progress).collect()
        state_bytes.append(
            sum(len(field) for field in state.value if not isinstance(field, int))
        )
    [estimate] = reach.read().collect()
    assert estimate.interactions == 60_000
    assert (estimate.reach, estimate.clickers) == pytest.approx(
        (50_000, 30_000), rel=0.03
    )
    assert state_bytes[0] == state_bytes[1] < 34_000
