from pathlib import Path

import pytest

from clickledger.schemas import AD
from clickledger.streaming.runs import CheckpointOwnershipError, Run, await_termination
from clickledger.streaming.windows import WindowedMetrics
from tests.support import timestamp_at, make_message, make_raw_message, rows


def windows(inbox, run=None, **options) -> WindowedMetrics:
    run = run or inbox.run
    return WindowedMetrics(
        inbox.spark, inbox.output, run, seconds=5, tolerance=10, **options
    )


def catch_up(job: WindowedMetrics, inbox) -> list[tuple]:
    await_termination(*job.start(inbox.stream()))
    return rows(job.table.read(), "window_start", "clicks")


def test_clock_skew_does_not_close_windows_prematurely(inbox):
    inbox.deliver(make_message(0), make_message(10), make_message(30, arrival=20))
    assert catch_up(windows(inbox), inbox) == [(timestamp_at(0), 1)]
    inbox.lose_last_commit()
    inbox.deliver(make_message(10, arrival=20))
    inbox.deliver(make_message(35))
    assert catch_up(windows(inbox), inbox) == [
        (timestamp_at(0), 1),
        (timestamp_at(10), 2),
    ]


def test_end_of_input_closes_windows_and_reports_dropped_events(inbox):
    def generate_batches():
        inbox.deliver(
            make_message(4.4), make_message(4.5), make_message(0, arrival=10.001)
        )
        yield inbox.stream()
        inbox.deliver(make_message(11), make_message(20), make_message(99, arrival=20))
        yield inbox.stream()
        inbox.deliver(make_message(500, timestamp="soon"))
        yield inbox.stream()

    job = windows(inbox, level=AD)
    report = job.run_to_end(generate_batches())
    assert report.events == {"timely": 4, "too_late": 1, "too_early": 1, "untimed": 1}
    closed_windows = [(timestamp_at(0), 1), (timestamp_at(5), 1)]
    assert rows(job.table.read(), "window_start", "clicks") == closed_windows

    inbox.deliver(make_message(600))
    assert catch_up(job, inbox) == [
        *closed_windows,
        (timestamp_at(10), 1),
        (timestamp_at(20), 1),
    ]


def test_new_job_resumes_interrupted_run(inbox):
    def generate_batch_then_interrupt():
        inbox.deliver(make_message(0), make_message(15), make_message(-20, arrival=15))
        yield inbox.stream()
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        windows(inbox).run_to_end(generate_batch_then_interrupt())
    job = windows(inbox)
    assert job.run_to_end([inbox.stream()]).events["too_late"] == 1
    assert rows(job.table.read(), "window_start") == [(timestamp_at(0),)]


def test_watermark_allows_for_partition_lag(inbox):
    for seconds in (70, 71, 12, 100):
        inbox.deliver(make_message(seconds))
    assert catch_up(windows(inbox, lag=60), inbox) == [(timestamp_at(10), 1)]


@pytest.mark.parametrize("dedupe", [False, True])
def test_events_arriving_after_window_closes_are_reported(inbox, dedupe):
    job = windows(inbox, dedupe=dedupe)
    inbox.deliver(make_message(70))
    assert job.run(inbox.stream()).missed_windows == 0
    inbox.deliver(make_message(12))
    report = job.run(inbox.stream())
    assert (report.events["timely"], report.missed_windows) == (2, 1)


def test_dedupe_keeps_first_on_time_event(inbox):
    inbox.deliver(
        make_message(-60, arrival=0, event_id="x"),
        make_message(1, arrival=3, event_id="x"),
        make_message(6, arrival=2, event_id="x"),
    )
    assert catch_up(windows(inbox, dedupe=True), inbox) == []
    inbox.lose_last_commit()
    inbox.deliver(make_message(100, event_id="x"), make_message(200, event_id="y"))
    assert catch_up(windows(inbox, dedupe=True), inbox) == [(timestamp_at(5), 1)]


def test_deduplicated_windows_read_partial_aggregates(inbox):
    inbox.deliver(
        *(make_message(n % 10, event_id=str(n % 50)) for n in range(100)),
        make_message(100)
    )
    job = windows(inbox, dedupe=True)
    _, window_query = job.start(inbox.stream())
    assert (
        sum(
            batch.numInputRows
            for batch in await_termination(window_query).recentProgress
        )
        == 3
    )
    assert rows(job.table.read(), "window_start", "clicks") == [
        (timestamp_at(0), 25),
        (timestamp_at(5), 25),
    ]


def test_edge_case_events_aggregate_with_one_micro_batch_per_input_batch(inbox):
    def generate_batches():
        null_cost = make_message(1, campaign_id=None, cost_per_click=None)
        sub_cent_cost = make_message(2, cost_per_click=0.004)
        # The malformed message is synthetic test data.
        inbox.deliver(
            null_cost,
            sub_cent_cost,
            make_raw_message("{"),
            make_message(3, event_id="", event_type=None),
        )
        yield inbox.stream()
        hover = make_message(3, campaign_id="d", event_type="hover")
        inbox.deliver(
            null_cost,
            sub_cent_cost,
            hover,
            make_message(4, event_id=""),
            make_message(15),
        )
        yield inbox.stream()

    job = windows(inbox, dedupe=True)
    report = job.run_to_end(generate_batches())
    assert report.events == {"timely": 8, "too_late": 0, "too_early": 0, "untimed": 1}
    assert rows(job.table.read()) == [
        (None, timestamp_at(0), 2, 0, None, 2, 100.0),
        ("c", timestamp_at(0), 2, 0, 0.01, 2, 100.0),
        ("d", timestamp_at(0), 0, 0, 0.0, 0, None),
    ]
    assert set(rows(job.table.read(with_batch=True), "batch_id")) == {(2,)}


@pytest.mark.parametrize(("times", "missed"), [((70, 12), 0), ((70, 71, 12), 1)])
def test_final_batch_reports_missed_windows_with_dedupe(inbox, times, missed):
    def generate_batches():
        for seconds in times:
            inbox.deliver(make_message(seconds))
            yield inbox.stream()

    assert (
        windows(inbox, dedupe=True).run_to_end(generate_batches()).missed_windows
        == missed
    )


def test_dedupe_rejects_non_dedupe_checkpoint_before_consuming_events(spark, inbox):
    inbox.run.stage("windows").claim(spark, "campaign windows of 5 seconds")
    inbox.deliver(make_message(1, event_id="x"))
    with pytest.raises(CheckpointOwnershipError):
        windows(inbox, dedupe=True).start(inbox.stream())
    assert not Path(inbox.run.stage("ids").progress).exists()


def test_dedupe_and_window_queries_run_with_processing_time_trigger(inbox):
    job = windows(inbox, Run(inbox.run.progress, every=1), dedupe=True)
    inbox.deliver(
        make_message(1, event_id="x"), make_message(2, event_id="x"), make_message(100)
    )
    queries = job.start(inbox.stream())
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert rows(job.table.read(), "window_start", "clicks") == [(timestamp_at(0), 1)]
