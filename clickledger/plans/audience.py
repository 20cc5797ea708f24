"""Audience queries: reach, frequency, overlap and attribution."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators import audience
from clickledger.operators.clicks import attribute_clicks
from clickledger.operators.exposure import compute_exposure_curve
from clickledger.plans.shared_sql import CLICKS, round_to_cents, percentage, to_utc
from clickledger.sources.tables import read_table
from clickledger.stores.versioned import VersionedTable
from clickledger.workspace import generate_scratch_path

_USER_INTERACTIONS = (
    "ad_events WHERE event_type IN ('click', 'impression') AND user_id <> ''"
)


def campaign_reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reach, frequency and unique clickers per campaign."""
    return audience.reach_and_frequency(read_table(spark, data_dir, "ad_events"))


CAMPAIGN_REACH_FREQUENCY_SQL = f"""
    WITH users AS (
        SELECT campaign_id, count(*) AS seen, {CLICKS} AS clicks
        FROM {_USER_INTERACTIONS} GROUP BY campaign_id, user_id
    )
    SELECT campaign_id, sum(seen)::BIGINT AS interactions, count(*) AS reach,
        count(*) FILTER (clicks > 0) AS clickers, avg(seen) AS avg_frequency,
        max(seen) AS max_frequency, count(*) FILTER (seen = 1) AS users_once,
        count(*) FILTER (seen IN (2, 3, 4)) AS users_2_to_4,
        count(*) FILTER (seen > 4) AS users_5_plus
    FROM users GROUP BY campaign_id
"""


def campaign_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audience overlap between pairs of campaigns."""
    return audience.audience_overlap(read_table(spark, data_dir, "ad_events"))


CAMPAIGN_AUDIENCE_OVERLAP_SQL = f"""
    WITH members AS (
        SELECT campaign_id, user_id, count(*) OVER (PARTITION BY campaign_id) AS reach
        FROM {_USER_INTERACTIONS} GROUP BY campaign_id, user_id
    )
    SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b,
        a.reach AS reach_a, b.reach AS reach_b, count(*) AS shared_users,
        shared_users / (reach_a + reach_b - shared_users) AS jaccard
    FROM members a JOIN members b ON a.user_id = b.user_id AND a.campaign_id < b.campaign_id
    GROUP BY 1, 2, 3, 4
"""


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each click to the latest matching impression, if any, in a 30-minute lookback."""
    return attribute_clicks(read_table(spark, data_dir, "ad_events"))


CLICK_ATTRIBUTION_SQL = f"""
    WITH clicks AS (SELECT *, row_number() OVER () AS n FROM ad_events WHERE event_type = 'click')
    SELECT c.event_id, c.user_id, c.campaign_id, c.ad_id, {to_utc("c.event_time")} AS click_time,
        i.event_id AS impression_id, {to_utc("i.event_time")} AS impression_time,
        epoch_us(c.event_time) - epoch_us(i.event_time) AS delay_micros
    FROM clicks c LEFT JOIN (FROM ad_events WHERE event_type = 'impression' AND user_id <> '') i
        ON c.user_id = i.user_id AND c.campaign_id = i.campaign_id AND c.ad_id = i.ad_id
        AND epoch_us(c.event_time) - epoch_us(i.event_time) BETWEEN 0 AND 1800000000
    QUALIFY row_number() OVER (PARTITION BY n ORDER BY i.event_time DESC, i.event_id) = 1
"""


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 7-day distinct users per campaign from stored daily sketches."""
    summary_table = VersionedTable(
        spark, generate_scratch_path(spark, "reach"), audience.REACH_SUMMARY_SCHEMA
    )
    summary_table.append(
        audience.daily_reach_summaries(read_table(spark, data_dir, "ad_events"))
    )
    return audience.rolling_reach(summary_table.read())


def approx_heavy_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely bots: users who each account for at least 0.5% of all clicks."""
    return audience.find_heavy_clickers(read_table(spark, data_dir, "ad_events"))


def ctr_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's click-through rate by per-user exposure number."""
    return compute_exposure_curve(read_table(spark, data_dir, "ad_events"))


CTR_BY_EXPOSURE_SQL = f"""
    WITH numbered AS (
        SELECT *, dense_rank() OVER (PARTITION BY campaign_id, user_id ORDER BY event_time)
            AS exposure_no
        FROM {_USER_INTERACTIONS} AND event_time IS NOT NULL
    ),
    curve AS (
        SELECT campaign_id, exposure_no, count(DISTINCT user_id) AS users, count(*) AS interactions,
            {CLICKS} AS clicks, sum(cost_per_click) FILTER (event_type = 'click') AS paid
        FROM numbered GROUP BY campaign_id, exposure_no
    )
    SELECT * EXCLUDE (paid), {percentage("clicks", "interactions")} AS ctr, {round_to_cents("paid")} AS cost,
        coalesce(sum(clicks) OVER later, 0)::BIGINT AS clicks_beyond,
        {round_to_cents("sum(paid) OVER later")} AS cost_beyond
    FROM curve WINDOW later AS (
        PARTITION BY campaign_id ORDER BY exposure_no
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    )
"""
