from pathlib import Path
from unittest.mock import patch

import pytest

from clickledger.cli import main as cli
from clickledger.jobs.history import History
from clickledger.plans.budgets import CAMPAIGN_BUDGET_PACING_SQL
from clickledger.plans.dashboards import CAMPAIGN_TOTALS_SQL
from clickledger.plans.shared_sql import event_measures
from clickledger.schemas import CAMPAIGN, CSV_COLUMNS
from clickledger.streaming.archive import read_archive
from clickledger.streaming.csv_folder import CsvFolderMetrics
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    event,
    make_df,
    make_message,
    rows,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that replaces ``@`` with the test's temporary directory."""

    def run_command(command: str) -> None:
        with patch.object(cli, "build_session", return_value=spark):
            cli.main([arg.replace("@", str(tmp_path)) for arg in command.split()])

    return run_command


@pytest.fixture
def read(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_dashboard_totals_match_exported_events(run, read, tiny_dir):
    run(
        f"export-csv --events {tiny_dir}/ad_events.parquet "
        f"--rate-card {tiny_dir}/rate_card.parquet --into @/csv"
    )
    run(
        "csv-to-totals --csv @/csv --topic @/topic --store @/store --progress @/progress "
        "--rejects @/rejects --output @/totals"
    )
    expected_sql = f"""
        SELECT nullif(campaign_id, '') AS campaign_id, nullif(ad_id, '') AS ad_id,
            {event_measures("ad_")}
        FROM (
            SELECT * REPLACE (cpc AS cost_per_click)
            FROM ad_events LEFT JOIN rate_card USING (campaign_id, ad_id)
        )
        GROUP BY 1, 2
    """
    assert_matches_sql(read("totals"), expected_sql, tiny_dir)


def test_csv_file_is_watched_published_consumed_and_archived(
    spark, run, read, inbox, tmp_path
):
    (inbox.path / "events.csv").write_text(
        ",".join(CSV_COLUMNS) + "\ne,click,u,a,c,1\n"
    )
    run("watch-csv --csv @/inbox --into @/output --progress @/watching --catch-up")
    assert CsvFolderMetrics(spark, inbox.output).metrics.read().count() == 1
    run(
        "publish-csv --csv @/inbox --topic @/topic --rejects @/rejects --send-time 2024-01-01"
    )
    for _ in range(2):
        run(
            "consume --topic @/topic --group g --positions @/positions --into @/consumed"
        )
    assert rows(read("consumed"), "key_text") == [("c",)]
    run(
        "archive-topic --topic @/topic --into @/archive --progress @/archiving --catch-up"
    )
    assert rows(read_archive(spark, str(tmp_path / "archive")), "event_time") == [
        (timestamp_at(0),)
    ]


@pytest.mark.parametrize("store", ["@/store", "keyed:@/store"])
def test_streamed_metrics_are_reported_and_loaded_into_history(
    spark, run, read, inbox, store
):
    inbox.deliver(make_message(0), make_message(1, campaign_id="other"))
    inbox.deliver(make_message(2))
    options = f"--store {store} --campaign-table by_campaign"
    run(
        f"stream-metrics --topic @/inbox --max-batch 1 {options} --progress @/progress --catch-up"
    )
    run(
        f"report {options} --level campaign --campaigns c --start 2024-01-01 --output @/report"
    )
    assert rows(read("report")) == [("c", 2, 0, 1.0, 2, 100.0)]
    date_options = "--start-date 2024-01-01 --end-date 3000-01-01"
    for _ in range(2):
        run(
            f"load-history {options} --history @/output --level campaign {date_options}"
        )
    history_df = History(spark, inbox.output, CAMPAIGN).read()
    assert rows(history_df.selectExpr("sum(campaign_clicks)")) == [(3,)]


@pytest.mark.parametrize("memory", ["", "--within 10"])
def test_topic_is_deduplicated(run, read, inbox, memory):
    inbox.deliver(make_message(0, event_id="x"), make_message(1, event_id="x"))
    run(
        f"dedupe-topic --topic @/inbox --into @/events --progress @/progress --catch-up {memory}"
    )
    assert rows(read("events"), "event_id") == [("x",)]


def test_closed_windows_are_appended(run, read, inbox, capsys):
    inbox.deliver(make_message(0), make_message(3600))
    run(
        "stream-windows --topic @/inbox --into @/out --level ad --progress @/progress --catch-up"
    )
    assert rows(read("out"), "ad_id", "window_start", "clicks") == [
        ("a", timestamp_at(0), 1)
    ]
    assert "timely: 2, too_late: 0" in capsys.readouterr().out


@pytest.mark.parametrize("kind", ["minutes", "sessions"])
def test_live_table_is_maintained_and_read(run, read, inbox, kind, capsys):
    inbox.deliver(make_message(0), make_message(1))
    run(
        f"keep-table {kind} --table @/table --topic @/inbox --progress @/progress --catch-up"
    )
    run(f"read-table {kind} --table @/table --output @/result")
    assert rows(read("result"), "clicks", "cost") == [(2, 1.0)]
    uncommitted_dir = (
        Path(inbox.output).with_name("table") / "data/unfinished/date=2024-01-01"
    )
    uncommitted_dir.mkdir(parents=True)
    run(f"list-superseded {kind} --table @/table")
    assert capsys.readouterr().out.split() == [str(uncommitted_dir)]


def test_stream_starts_at_given_offset(run, read, inbox):
    inbox.deliver(make_message(0), make_message(1), make_message(2))
    run(
        'stream-metrics --topic @/inbox --store @/s --progress @/p --catch-up --start-at {"0":1}'
    )
    assert rows(read("s/ad_metrics"), "ad_clicks") == [(2,)]


def test_budget_pacing_and_alerts(run, read, awkward_dir, capsys):
    table_options = (
        f"--budgets {awkward_dir}/campaign_budgets.parquet "
        f"--spent {awkward_dir}/campaign_deltas.parquet"
    )
    run(f"pace-budgets {table_options} --as-of 2024-03-02 --output @/pacing")
    assert_matches_sql(read("pacing"), CAMPAIGN_BUDGET_PACING_SQL, awkward_dir)
    topic_option = f"--topic {awkward_dir}/ad_messages.parquet"
    run(
        f"watch-budgets {table_options} {topic_option} --thresholds 55 --into @/a --progress @/p --catch-up"
    )
    assert "|55 " in capsys.readouterr().out


def test_history_backfill_restatement_and_compaction(spark, run, tmp_path):
    events_df = make_df(
        spark, [event(3600), event(7200), event(event_time=timestamp_at(days=5))]
    )
    events_df.write.parquet(str(tmp_path / "events"))
    options = "--history @/history --level campaign"
    run(f"backfill {options} --events @/events")
    run(
        f"restate {options} --events @/events --start-date 2024-01-06 --end-date 2024-01-07"
    )
    run(f"compact {options} --keep-days 2")
    history_df = History(spark, str(tmp_path / "history"), CAMPAIGN).read()
    assert rows(history_df, "campaign_clicks", "grain", "restated") == [
        (1, "batch", True),
        (2, "day", False),
    ]


def test_queries_are_listed_and_run(run, read, tiny_dir, capsys):
    run("queries")
    assert "campaign_totals: Each campaign's totals" in capsys.readouterr().out
    run(f"query campaign_totals --data {tiny_dir} --output @/result")
    assert_matches_sql(read("result"), CAMPAIGN_TOTALS_SQL, tiny_dir)
    with pytest.raises(SystemExit):
        run(f"query nonsense --data {tiny_dir}")
