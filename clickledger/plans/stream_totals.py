"""Streaming queries that maintain running aggregates per campaign or ad."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.plans.shared_sql import (
    PARSED_CTE,
    round_to_cents,
    event_measures,
    exact,
    percentage,
)
from clickledger.sources.tables import open_message_topic, read_table
from clickledger.streaming.ledgers import LifetimeTotals
from clickledger.streaming.runs import Run, await_termination
from clickledger.streaming.totals import LiveReach, LiveSpend, RunningTotals
from clickledger.workspace import generate_scratch_path


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's cumulative metrics after processing all messages."""
    scratch_dir = generate_scratch_path(spark, "running-totals")
    totals = RunningTotals(spark, f"{scratch_dir}/totals")
    run = Run.catch_up(f"{scratch_dir}/progress")
    await_termination(totals.start(open_message_topic(spark, data_dir).stream(), run))
    return totals.read()


STREAM_RUNNING_TOTALS_SQL = f"""
    WITH {PARSED_CTE}
    SELECT campaign_id, ad_id, {event_measures("ad_")} FROM parsed GROUP BY campaign_id, ad_id
"""


def stream_priced_ad_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's running spend at rate card prices alongside the producer-reported cost."""
    scratch_dir = generate_scratch_path(spark, "live-spend")
    spend = LiveSpend(spark, f"{scratch_dir}/spend")
    run = Run.catch_up(f"{scratch_dir}/progress")
    rate_card = read_table(spark, data_dir, "rate_card")
    await_termination(
        spend.start(open_message_topic(spark, data_dir).stream(), rate_card, run)
    )
    return spend.read()


STREAM_PRICED_AD_COST_SQL = f"""
    WITH {PARSED_CTE}
    SELECT campaign_id, ad_id, count(*) AS clicks, cpc, round(sum(cpc), 2)::DOUBLE AS card_cost,
        round(sum(cost_per_click), 2)::DOUBLE AS claimed_cost
    FROM parsed LEFT JOIN rate_card USING (campaign_id, ad_id)
    WHERE event_type = 'click' GROUP BY campaign_id, ad_id, cpc
"""


def stream_approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track approximate distinct counts of users reached and users who clicked, per campaign."""
    scratch_dir = generate_scratch_path(spark, "live-reach")
    reach = LiveReach(spark, f"{scratch_dir}/reach")
    run = Run.catch_up(f"{scratch_dir}/progress")
    await_termination(reach.start(open_message_topic(spark, data_dir).stream(), run))
    return reach.read()


def upsert_lifetime_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed each ad's lifetime totals from the stored history and upsert updates from the stream."""
    scratch_dir = generate_scratch_path(spark, "lifetime-totals")
    totals = LifetimeTotals(spark, f"{scratch_dir}/totals")
    totals.seed(read_table(spark, data_dir, "ad_deltas"))
    run = Run.catch_up(f"{scratch_dir}/progress")
    await_termination(totals.start(open_message_topic(spark, data_dir).stream(), run))
    return totals.read()


UPSERT_LIFETIME_TOTALS_SQL = f"""
    WITH {PARSED_CTE},
    entries AS (
        SELECT campaign_id, ad_id, ad_clicks AS clicks, ad_impressions AS impressions,
            {exact("ad_cost")} AS cost
        FROM ad_deltas
        UNION ALL
        SELECT campaign_id, ad_id, if(event_type = 'click', 1, 0),
            if(event_type = 'impression', 1, 0), if(event_type = 'click', cost_per_click, 0)
        FROM parsed
    )
    SELECT campaign_id, ad_id, sum(clicks)::BIGINT AS ad_clicks,
        sum(impressions)::BIGINT AS ad_impressions, {round_to_cents("sum(cost)")} AS ad_cost,
        ad_clicks + ad_impressions AS ad_interactions,
        {percentage("ad_clicks", "ad_interactions")} AS ad_ctr
    FROM entries GROUP BY campaign_id, ad_id
"""
