import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickledger.functions.times import DAY, HOUR
from clickledger.operators.history import find_outages
from clickledger.operators.messages import parse_events
from clickledger.operators.metrics import (
    compute_batch_metrics,
    compute_event_totals,
    aggregate_by_event_time,
    compute_delta_totals,
)
from clickledger.operators.pricing import AmbiguousRateCardError, price_clicks
from clickledger.operators.resends import drop_duplicate_events
from clickledger.schemas import AD, CAMPAIGN, RATE_CARD_SCHEMA
from clickledger.sources.tables import read_table
from tests.support import (
    timestamp_at,
    configured,
    make_delta,
    event,
    make_df,
    make_message,
    make_messages_df,
    make_raw_message,
    rows,
)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_metrics_for_edge_case_messages(spark, ansi):
    messages = [
        make_message(campaign_id="mixed", cost_per_click=0.35),
        make_message(campaign_id="mixed", cost_per_click="1.20", event_id="twice"),
        make_message(campaign_id="mixed", cost_per_click=1.2, event_id="twice"),
        make_message(campaign_id="mixed", event_type="impression", cost_per_click=None),
        make_message(campaign_id="mixed", event_type="impression", cost_per_click=9.99),
        make_message(campaign_id="unpriced", cost_per_click="abc"),
        make_message(campaign_id="unpriced and shown", cost_per_click=None),
        make_message(campaign_id="unpriced and shown", event_type="impression"),
        make_message(campaign_id="wrong case", event_type="Click"),
        make_raw_message("not json"),
    ]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        totals = rows(
            compute_event_totals(
                parse_events(make_messages_df(spark, messages)), CAMPAIGN
            )
        )
    assert totals == [
        (None, 0, 0, 0.0, 0, None),
        ("mixed", 3, 2, 2.75, 5, 60.0),
        ("unpriced", 1, 0, None, 1, 100.0),
        ("unpriced and shown", 1, 1, 0.0, 2, 50.0),
        ("wrong case", 0, 0, 0.0, 0, None),
    ]


def test_cost_is_summed_exactly(spark):
    clicks = spark.range(1_000_000).selectExpr(
        "'c' AS campaign_id", "'click' AS event_type", "0.35 AS cost_per_click"
    )
    assert rows(compute_event_totals(clicks, CAMPAIGN), "campaign_cost") == [
        (350_000.0,)
    ]


def test_half_cents_round_away_from_zero(spark):
    events = [event(price="1.005", ad_id="up"), event(price="-1.005", ad_id="down")]
    totals = compute_event_totals(make_df(spark, events), AD)
    assert rows(totals, "ad_id", "ad_cost") == [("down", -1.01), ("up", 1.01)]


@pytest.mark.parametrize(("seconds", "stamp"), [(0.499999, 0), (0.5, 1)])
def test_batch_time_is_rounded_to_nearest_second(spark, seconds, stamp):
    deltas = compute_batch_metrics(
        make_df(spark, [event()]), CAMPAIGN, timestamp_at(seconds)
    )
    assert rows(deltas, "batch_time") == [(timestamp_at(stamp),)]


def test_total_ctr_is_computed_from_summed_counts(spark):
    deltas = [make_delta(CAMPAIGN, timestamp_at(n), "c", impressions=n) for n in (0, 8)]
    totals = compute_delta_totals(
        make_df(spark, deltas, CAMPAIGN.delta_schema), CAMPAIGN
    )
    assert rows(totals) == [("c", 2, 8, 1.0, 10, 20.0)]


@given(
    events=st.lists(
        st.builds(
            event,
            seconds=st.integers(0, DAY),
            event_type=st.sampled_from(["click", "impression", "other", None]),
            price=st.none() | st.decimals(-5, 5, places=2),
            ad_id=st.sampled_from(["a", "b", None]),
        ),
        min_size=30,
    ),
    batch_seconds=st.integers(1, DAY),
)
def test_batch_boundaries_do_not_affect_totals(spark, events, batch_seconds):
    events = make_df(spark, events)
    deltas = aggregate_by_event_time(events, AD, batch_seconds)
    assert rows(compute_delta_totals(deltas, AD)) == rows(
        compute_event_totals(events, AD)
    )


def test_drop_duplicate_events_is_idempotent(spark, awkward_dir):
    deduplicated = drop_duplicate_events(read_table(spark, awkward_dir, "ad_events"))
    assert rows(drop_duplicate_events(deduplicated)) == rows(deduplicated)


def test_rate_card_with_duplicate_ad_raises(spark):
    rate_card = make_df(
        spark, [{"campaign_id": "c", "ad_id": "a"}] * 2, RATE_CARD_SCHEMA
    )
    with pytest.raises(AmbiguousRateCardError, match="'a' of campaign 'c' 2 times"):
        price_clicks(make_df(spark, [event()]), rate_card)


def test_outages_are_detected_for_long_gaps_and_across_the_epoch(spark):
    times = [
        timestamp_at(days=-40_000),
        timestamp_at(days=-9000),
        timestamp_at(0),
        timestamp_at(HOUR),
        timestamp_at(2 * HOUR + 1),
        timestamp_at(days=9000),
    ]
    deltas = make_df(
        spark,
        [make_delta(CAMPAIGN, time, "c") for time in times],
        CAMPAIGN.delta_schema,
    )
    expected_gaps = [
        pair
        for pair in zip(times, times[1:])
        if pair != (timestamp_at(0), timestamp_at(HOUR))
    ]
    assert rows(find_outages(deltas), "gap_start", "gap_end") == expected_gaps
