import pytest

from clickledger.functions.times import DAY
from clickledger.operators.messages import parse_events_with_arrival
from clickledger.plans.shared_sql import PARSED_CTE
from clickledger.plans.stream_events import stream_dedupe_within_delay
from clickledger.schemas import EVENT_WITH_ARRIVAL_SCHEMA
from clickledger.stores.batches import BatchTable
from clickledger.streaming.archive import read_archive, start_archiving
from clickledger.streaming.dedupe import start_first_arrivals, start_retry_filter
from clickledger.streaming.runs import await_termination
from tests.support import (
    timestamp_at,
    make_message,
    get_physical_plan,
    make_raw_message,
    rows,
    run_duckdb_sql,
)


@pytest.fixture
def table(spark, inbox) -> BatchTable:
    return BatchTable(spark, inbox.output, EVENT_WITH_ARRIVAL_SCHEMA)


def read_state_store(inbox) -> list:
    return inbox.spark.read.format("statestore").load(inbox.run.progress).collect()


def test_first_arrival_state_persists_across_restarts(inbox, table):
    inbox.deliver(
        make_message(2, event_id="x"),
        make_message(1, event_id="x"),
        make_message(1),
        make_message(1),
    )
    await_termination(
        start_first_arrivals(
            parse_events_with_arrival(inbox.stream()), table, inbox.run
        )
    )
    inbox.lose_last_commit()
    inbox.deliver(
        make_message(30 * DAY, event_id="x"), make_message(30 * DAY, event_id="0@2")
    )
    await_termination(
        start_first_arrivals(
            parse_events_with_arrival(inbox.stream()), table, inbox.run
        )
    )
    deduplicated = rows(table.read(), "msg_offset", "event_id")
    assert deduplicated == [(1, "x"), (2, None), (3, None), (5, "0@2")]
    state = sorted((*entry.key, *entry.value) for entry in read_state_store(inbox))
    assert state == [("0@2", 1), ("x", 3)]


@pytest.mark.parametrize("start", [start_first_arrivals, start_retry_filter])
def test_micro_batch_is_scanned_once_and_not_cached(inbox, table, start, monkeypatch):
    plans, write_once = [], BatchTable.write_once

    def capture_plan(self, df, batch):
        plans.append(get_physical_plan(df))
        write_once(self, df, batch)

    monkeypatch.setattr(BatchTable, "write_once", capture_plan)
    inbox.deliver(make_message(1, event_id="x"), make_message(2))
    await_termination(
        start(parse_events_with_arrival(inbox.stream()), table, inbox.run)
    )
    assert "InMemory" not in plans[0]
    assert plans[0].count("Scan") == 1


@pytest.mark.parametrize("start", [start_first_arrivals, start_retry_filter])
def test_events_with_null_id_are_not_deduplicated(inbox, table, start):
    # The malformed messages and duplicate offsets are synthetic test data.
    null_id_messages = [
        make_message(1),
        make_message(1, user_id="v"),
        make_raw_message("{"),
        make_raw_message(None),
    ]
    same_offset_messages = [
        {**record, "msg_offset": 0}
        for record in (*null_id_messages, make_message(1, event_id=""))
    ]
    inbox.deliver()
    inbox.deliver(*same_offset_messages * 2)
    await_termination(
        start(parse_events_with_arrival(inbox.stream()), table, inbox.run)
    )
    null_id_rows = [(None, None)] * 4 + [(None, "u")] * 2 + [(None, "v")] * 2
    assert rows(table.read(), "event_id", "user_id") == [*null_id_rows, ("", "u")]


def test_null_event_ids_do_not_cause_partition_skew(inbox, table):
    inbox.deliver(*[make_message(1)] * 400)
    await_termination(
        start_first_arrivals(
            parse_events_with_arrival(inbox.stream()), table, inbox.run
        )
    )
    counts_by_file = (
        table.read().selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    row_counts = [count for (count,) in rows(counts_by_file, "count")]
    assert sum(row_counts) == 400
    assert max(row_counts) < 200


def test_retry_filter_deduplicates_across_restart_and_evicts_expired_ids(inbox, table):
    inbox.deliver(make_message(1, event_id="x"), make_message(1), make_message(1))
    await_termination(
        start_retry_filter(parse_events_with_arrival(inbox.stream()), table, inbox.run)
    )
    inbox.lose_last_commit()
    inbox.deliver(
        *[make_message(10.9, event_id="x")] * 200,
        make_message(-DAY, arrival=11, event_id="old"),
    )
    inbox.deliver(make_message(100, event_id="y"))
    await_termination(
        start_retry_filter(parse_events_with_arrival(inbox.stream()), table, inbox.run)
    )
    assert rows(table.read(), "event_id") == [
        (None,),
        (None,),
        ("old",),
        ("x",),
        ("y",),
    ]
    assert {state.key.event_id for state in read_state_store(inbox)} == {"y"}


def test_retry_filter_keeps_events_from_lagging_partition(inbox, table):
    inbox.deliver(make_message(1000, event_id="a"))
    inbox.deliver(make_message(1001, event_id="b"))
    inbox.deliver(
        make_message(979, event_id="near"),
        *[make_message(0, event_id="far"), make_message(0)] * 2,
    )
    await_termination(
        start_retry_filter(parse_events_with_arrival(inbox.stream()), table, inbox.run)
    )
    output_ids = [event_id for (event_id,) in rows(table.read(), "event_id")]
    assert output_ids == [None, None, "a", "b", "far", "near"]


def test_retry_filter_keeps_every_id_and_drops_duplicates_within_delay(spark, data_dir):
    duplicate_stats_sql = f"""
        WITH {PARSED_CTE}
        SELECT event_id, count(*), max(arrived) < min(arrived) + INTERVAL 10 SECONDS
        FROM parsed GROUP BY event_id
    """
    expected = rows(run_duckdb_sql(duplicate_stats_sql, data_dir))
    result = rows(stream_dedupe_within_delay(spark, data_dir))
    for actual, (event_id, input_count, within_delay) in zip(
        result, expected, strict=True
    ):
        min_count = input_count if event_id is None else 1
        max_count = 1 if within_delay and event_id is not None else input_count
        assert actual[:2] == (event_id, input_count)
        assert min_count <= actual[2] <= max_count


def test_archive_stores_each_message_exactly_once_after_replay(spark, inbox):
    inbox.deliver(make_message(0), make_raw_message("ping"))
    await_termination(start_archiving(inbox.stream(), inbox.output, inbox.run))
    inbox.lose_last_commit()
    inbox.deliver(make_message(DAY - 0.5))
    await_termination(start_archiving(inbox.stream(), inbox.output, inbox.run))
    stored = rows(read_archive(spark, inbox.output), "msg_offset", "event_date")
    assert stored == [
        (0, timestamp_at(0).date()),
        (1, None),
        (2, timestamp_at(DAY).date()),
    ]
