from datetime import date
from unittest.mock import patch

import pytest

from clickledger.files import Location
from clickledger.functions.times import DAY
from clickledger.jobs.history import (
    History,
    upsert_to_keyed_store,
    deduplicate_campaign_deltas,
)
from clickledger.schemas import AD, CAMPAIGN
from clickledger.stores.metric_store import KeyedMetricStore
from tests.support import timestamp_at, make_delta, event, make_df, rows


@pytest.fixture
def history(spark, tmp_path) -> History:
    return History(spark, str(tmp_path), CAMPAIGN)


def make_single_click_deltas(spark, *times):
    return make_df(
        spark,
        [make_delta(CAMPAIGN, time, "c") for time in times],
        CAMPAIGN.delta_schema,
    )


def clicks(history: History, *extra_columns: str) -> list[tuple]:
    return rows(history.read(), "batch_time", "campaign_clicks", *extra_columns)


def test_backfill_is_idempotent_and_counts_null_event_times(spark, history):
    events = make_df(
        spark, [event(10), event(3599.9), event(DAY), event(None), event(None)]
    )
    for _ in range(2):
        assert history.backfill(events) == 2
        assert clicks(history) == [(timestamp_at(0), 2), (timestamp_at(DAY), 1)]
    assert history.table.parts() == ["2024-01-01", "2024-01-02"]


def test_backfill_overwrites_compacted_partitions(spark, history):
    history.append(
        make_single_click_deltas(
            spark, timestamp_at(5), timestamp_at(DAY), timestamp_at(days=30)
        )
    )
    history.compact()
    history.backfill(make_df(spark, [event(3600)]))
    assert clicks(history) == [
        (timestamp_at(3600), 1),
        (timestamp_at(DAY), 1),
        (timestamp_at(days=30), 1),
    ]


def test_restate_also_clears_partitions_without_events(spark, history):
    history.append(
        make_single_click_deltas(
            spark, *(timestamp_at(5, days=day) for day in range(4))
        )
    )
    out_of_range_files = history.read(start=date(2024, 1, 4)).inputFiles()
    events = make_df(spark, [event(0), event(DAY), event(DAY + 1), event(3 * DAY)])
    for _ in range(2):
        history.restate(events, date(2024, 1, 2), date(2024, 1, 4))
        assert clicks(history, "restated") == [
            (timestamp_at(5), 1, False),
            (timestamp_at(DAY), 2, True),
            (timestamp_at(5, days=3), 1, False),
        ]
    assert history.read(start=date(2024, 1, 4)).inputFiles() == out_of_range_files


def test_compaction_recovers_from_failure_and_merges_late_batches(spark, history):
    history.append(
        make_single_click_deltas(
            spark,
            timestamp_at(5),
            timestamp_at(DAY - 1),
            timestamp_at(DAY),
            timestamp_at(5, days=8),
        )
    )
    rows_before = clicks(history)
    with patch.object(Location, "move_to", side_effect=OSError), pytest.raises(OSError):
        history.compact()
    assert clicks(history) == rows_before

    history.compact()
    recent_rows = [
        (timestamp_at(DAY), 1, "batch"),
        (timestamp_at(5, days=8), 1, "batch"),
    ]
    assert clicks(history, "grain") == [(timestamp_at(0), 2, "day"), *recent_rows]
    files = set(history.read().inputFiles())
    history.compact()
    assert set(history.read().inputFiles()) == files

    history.append(make_single_click_deltas(spark, timestamp_at(10)))
    history.compact()
    assert clicks(history, "grain") == [(timestamp_at(0), 3, "day"), *recent_rows]


def test_deduplication_records_every_removed_row_as_rejected(spark, tmp_path):
    campaigns = make_single_click_deltas(
        spark,
        timestamp_at(0),
        timestamp_at(0),
        timestamp_at(5),
        timestamp_at(5),
        timestamp_at(5),
    )
    ads = make_df(
        spark, [make_delta(AD, timestamp_at(5), "other", "a")], AD.delta_schema
    )
    first_pass = deduplicate_campaign_deltas(campaigns, ads, str(tmp_path / "once"))
    assert rows(first_pass.accepted(), "batch_time") == [(timestamp_at(5),)]
    assert rows(first_pass.rejected(), "batch_time", "reason", "copies") == [
        (timestamp_at(0), "crashed_batch", 2),
        (timestamp_at(5), "retried_write", 2),
    ]
    second_pass = deduplicate_campaign_deltas(
        first_pass.accepted(), ads, str(tmp_path / "twice")
    )
    assert rows(second_pass.accepted()) == rows(first_pass.accepted())
    assert second_pass.rejected().isEmpty()


def test_upsert_to_keyed_store_is_idempotent(spark, tmp_path):
    records = [
        make_delta(CAMPAIGN, timestamp_at(0), campaign_id, clicks=n)
        for campaign_id in ("c", None)
        for n in (1, 3, 2)
    ]
    store = KeyedMetricStore(spark, str(tmp_path))
    for _ in range(2):
        upsert_to_keyed_store(
            make_df(spark, records, CAMPAIGN.delta_schema), CAMPAIGN, store
        )
    assert rows(store.read(CAMPAIGN), "campaign_id", "campaign_clicks") == [("c", 3)]
    assert rows(store.rejects(CAMPAIGN), "campaign_id", "campaign_clicks") == [
        (None, 3)
    ]
