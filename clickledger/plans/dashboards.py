"""Dashboard queries over the stored metric deltas."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from clickledger.functions.times import DAY, HOUR
from clickledger.operators import dashboards
from clickledger.operators.metrics import aggregate_by_time_bucket, compute_delta_totals
from clickledger.plans.relational import create_relational_store
from clickledger.plans.shared_sql import (
    round_to_cents,
    delta_measures,
    exact,
    to_utc,
    z_score,
)
from clickledger.schemas import AD, CAMPAIGN, Level
from clickledger.sources.tables import read_table
from clickledger.stores.batches import Batch


def campaign_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's totals and overall click-through rate over the whole history."""
    return compute_delta_totals(
        read_table(spark, data_dir, "campaign_deltas"), CAMPAIGN
    )


CAMPAIGN_TOTALS_SQL = f"""
    SELECT campaign_id, {delta_measures("campaign")} FROM campaign_deltas GROUP BY campaign_id
"""


def ad_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time totals and click-through rate per ad."""
    return compute_delta_totals(read_table(spark, data_dir, "ad_deltas"), AD)


AD_TOTALS_SQL = f"""
    SELECT campaign_id, ad_id, {delta_measures("ad")} FROM ad_deltas GROUP BY campaign_id, ad_id
"""


def campaign_metrics_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate campaign metrics by UTC day."""
    return aggregate_by_time_bucket(
        read_table(spark, data_dir, "campaign_deltas"), CAMPAIGN, DAY
    )


CAMPAIGN_METRICS_OVER_TIME_SQL = f"""
    SELECT campaign_id, date_trunc('day', {to_utc("batch_time")})::TIMESTAMP AS bucket_start,
        {delta_measures("campaign")}
    FROM campaign_deltas GROUP BY campaign_id, bucket_start
"""


def ad_metrics_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ad metrics by hour for line charts of click-through rate and cost."""
    return aggregate_by_time_bucket(read_table(spark, data_dir, "ad_deltas"), AD, HOUR)


AD_METRICS_OVER_TIME_SQL = f"""
    SELECT campaign_id, ad_id, date_trunc('hour', {to_utc("batch_time")}) AS bucket_start,
        {delta_measures("ad")}
    FROM ad_deltas GROUP BY campaign_id, ad_id, bucket_start
"""


def read_stored_metrics(
    spark: SparkSession,
    data_dir: str,
    level: Level = AD,
    start: datetime | None = datetime(2024, 2, 1, tzinfo=UTC),
    end: datetime | None = datetime(2024, 2, 15, tzinfo=UTC),
    campaign_ids: Sequence[str] | None = ("camp_7", "camp_44", "camp_81"),
) -> DataFrame:
    """Load the deltas into a relational table and query it by time range and campaign."""
    store = create_relational_store(spark)
    store.write(
        level, read_table(spark, data_dir, f"{level.name}_deltas"), Batch.single()
    )
    return store.read(level, start, end, campaign_ids)


READ_STORED_METRICS_SQL = f"""
    SELECT * REPLACE ({to_utc("batch_time")} AS batch_time) FROM ad_deltas
    WHERE ad_id IS NOT NULL AND campaign_id IN ('camp_7', 'camp_44', 'camp_81')
        AND {to_utc("batch_time")} >= '2024-02-01' AND {to_utc("batch_time")} < '2024-02-15'
"""


def latest_ad_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics from each ad's latest batch, with their staleness in seconds."""
    return dashboards.get_latest_per_ad(read_table(spark, data_dir, "ad_deltas"))


LATEST_AD_METRICS_SQL = f"""
    SELECT * REPLACE ({to_utc("batch_time")} AS batch_time),
        (max(epoch_us(batch_time)) OVER () - epoch_us(batch_time)) // 1000000 AS age_seconds
    FROM ad_deltas
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id, ad_id
        ORDER BY batch_time DESC, ad_interactions DESC, ad_clicks DESC, ad_impressions DESC,
            ad_cost DESC, ad_ctr DESC
    ) = 1
"""


def top_ads_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's top three ads by CTR, among those with at least 100 interactions."""
    return dashboards.rank_top_ads(read_table(spark, data_dir, "ad_deltas"))


TOP_ADS_PER_CAMPAIGN_SQL = f"""
    SELECT campaign_id,
        row_number() OVER (
            PARTITION BY campaign_id ORDER BY ad_ctr DESC, ad_clicks DESC, ad_id
        )::INT AS ad_rank,
        * EXCLUDE campaign_id
    FROM ({AD_TOTALS_SQL})
    WHERE campaign_id IS NOT NULL AND ad_id IS NOT NULL AND ad_interactions >= 100
    QUALIFY ad_rank <= 3
"""


def ad_ctr_vs_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each ad's CTR is significantly above or below the rest of its campaign."""
    return dashboards.compare_with_campaign(read_table(spark, data_dir, "ad_deltas"))


AD_CTR_VS_CAMPAIGN_SQL = f"""
    WITH ads AS (
        SELECT campaign_id, ad_id, ad_clicks AS clicks, ad_interactions AS interactions,
            (sum(ad_clicks) OVER campaign - ad_clicks)::BIGINT AS other_clicks,
            (sum(ad_interactions) OVER campaign - ad_interactions)::BIGINT AS other_interactions
        FROM ({AD_TOTALS_SQL}) WHERE campaign_id IS NOT NULL AND ad_id IS NOT NULL
        WINDOW campaign AS (PARTITION BY campaign_id)
    )
    SELECT *, {z_score("clicks", "interactions", "other_clicks", "other_interactions")} AS z_score,
        CASE WHEN z_score > 1.96 THEN 'better' WHEN z_score < -1.96 THEN 'worse'
             ELSE 'unclear' END AS verdict
    FROM ads
"""


def cost_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost, cost share and average cost per click by ad, by campaign and overall."""
    return dashboards.compute_cost_shares(read_table(spark, data_dir, "ad_deltas"))


COST_BREAKDOWN_SQL = f"""
    WITH levels AS (
        SELECT ['ad', 'campaign', NULL, 'all'][grouping(campaign_id, ad_id) + 1] AS level,
            campaign_id, ad_id, coalesce(sum(ad_clicks), 0)::BIGINT AS clicks,
            coalesce(sum(ad_interactions), 0)::BIGINT AS interactions,
            {round_to_cents(f"sum({exact('ad_cost')})")} AS cost
        FROM ad_deltas GROUP BY ROLLUP (campaign_id, ad_id)
    )
    SELECT child.*, child.cost / nullif(child.clicks, 0) AS avg_cpc,
        child.cost / nullif(parent.cost, 0) AS cost_share
    FROM levels child JOIN levels parent
        ON parent.level = if(child.level = 'ad', 'campaign', 'all')
        AND parent.campaign_id IS NOT DISTINCT FROM if(child.level = 'ad', child.campaign_id, NULL)
"""
