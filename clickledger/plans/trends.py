"""Daily and weekly campaign trend reports."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators import trends
from clickledger.plans.shared_sql import (
    round_to_cents,
    event_measures,
    exact,
    percentage,
    to_utc,
    z_score,
)
from clickledger.sources.tables import read_table

_DAILY_SUMS_CTE = f"""
    days AS (
        SELECT campaign_id, {to_utc("batch_time")}::DATE AS metric_date,
            sum(campaign_clicks)::BIGINT AS clicks,
            sum(campaign_interactions)::BIGINT AS interactions,
            sum({exact("campaign_cost")}) AS spent
        FROM campaign_deltas GROUP BY ALL
    )
"""


def campaign_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per campaign with cumulative spend and rolling 7-day CTR."""
    return trends.compute_daily_trend(read_table(spark, data_dir, "campaign_deltas"))


CAMPAIGN_DAILY_TREND_SQL = f"""
    WITH {_DAILY_SUMS_CTE},
    calendar AS (
        SELECT campaign_id,
            unnest(generate_series(min(metric_date), max(metric_date), INTERVAL 1 DAY))::DATE AS day
        FROM days GROUP BY campaign_id
    ),
    aged AS (
        SELECT calendar.*, day - metric_date AS age, clicks, interactions, spent
        FROM calendar JOIN days
            ON calendar.campaign_id IS NOT DISTINCT FROM days.campaign_id AND metric_date <= day
    )
    SELECT campaign_id, day AS metric_date,
        sum(if(age = 0, clicks, 0))::BIGINT AS clicks,
        sum(if(age = 0, interactions, 0))::BIGINT AS interactions,
        {round_to_cents("sum(spent) FILTER (age = 0)")} AS cost, {round_to_cents("sum(spent)")} AS cost_to_date,
        {percentage("sum(clicks) FILTER (age < 7)", "sum(interactions) FILTER (age < 7)")} AS ctr_7d
    FROM aged GROUP BY campaign_id, day
"""


def campaign_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's week-over-week change in cost and click-through rate."""
    return trends.compute_week_over_week(read_table(spark, data_dir, "campaign_deltas"))


CAMPAIGN_WEEK_OVER_WEEK_SQL = f"""
    WITH {_DAILY_SUMS_CTE},
    weeks AS (
        SELECT campaign_id, date_trunc('week', metric_date)::DATE AS week_start,
            sum(clicks)::BIGINT AS clicks, sum(interactions)::BIGINT AS interactions,
            {round_to_cents("sum(spent)")} AS cost, {percentage("sum(clicks)", "sum(interactions)")} AS ctr
        FROM days GROUP BY campaign_id, week_start
    )
    SELECT this.*, round(this.cost - prior.cost, 2) AS cost_change,
        round(this.ctr - prior.ctr, 2) AS ctr_change
    FROM weeks this LEFT JOIN weeks prior
        ON this.campaign_id IS NOT DISTINCT FROM prior.campaign_id
        AND this.week_start = prior.week_start + 7
"""


def ctr_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a campaign's CTR deviates significantly from its trailing 7-day baseline."""
    return trends.detect_ctr_anomalies(read_table(spark, data_dir, "campaign_deltas"))


CTR_ANOMALIES_SQL = f"""
    WITH {_DAILY_SUMS_CTE},
    compared AS (
        SELECT day.* EXCLUDE spent, sum(base.clicks)::BIGINT AS base_clicks,
            sum(base.interactions)::BIGINT AS base_interactions
        FROM days day JOIN days base ON day.campaign_id IS NOT DISTINCT FROM base.campaign_id
            AND day.metric_date - base.metric_date BETWEEN 1 AND 7
        GROUP BY ALL
    )
    SELECT *, {z_score("clicks", "interactions", "base_clicks", "base_interactions")} AS z_score
    FROM compared WHERE interactions >= 30 AND base_interactions >= 30 AND abs(z_score) > 3
"""


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each campaign's traffic, clicks and cost by day of week and hour."""
    return trends.aggregate_by_hour_of_week(read_table(spark, data_dir, "ad_events"))


HOUR_OF_WEEK_PROFILE_SQL = f"""
    SELECT campaign_id, isodow({to_utc("event_time")})::INT AS weekday_no,
        hour({to_utc("event_time")})::INT AS hour_no, {event_measures()}
    FROM ad_events WHERE event_time IS NOT NULL GROUP BY campaign_id, weekday_no, hour_no
"""
