"""Campaign and ad metrics for a single batch of events."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators.metrics import compute_batch_metrics, compute_event_totals
from clickledger.plans.shared_sql import event_measures
from clickledger.schemas import AD, CAMPAIGN
from clickledger.sources.site_log import to_ad_events
from clickledger.sources.tables import read_table

# Use a fixed timestamp instead of the wall clock to keep results deterministic.
PROCESSING_TIME = datetime(2024, 3, 4, 2, 0, 0, 500_000, UTC)


def campaign_metrics(
    spark: SparkSession, data_dir: str, processing_time: datetime = PROCESSING_TIME
) -> DataFrame:
    """Compute campaign metrics over the event archive as one batch at ``processing_time``."""
    return compute_batch_metrics(
        read_table(spark, data_dir, "ad_events"), CAMPAIGN, processing_time
    )


CAMPAIGN_METRICS_SQL = f"""
    SELECT campaign_id, {event_measures("campaign_")},
        TIMESTAMP '2024-03-04 02:00:01' AS batch_time
    FROM ad_events GROUP BY campaign_id
"""


def ad_metrics(
    spark: SparkSession, data_dir: str, processing_time: datetime = PROCESSING_TIME
) -> DataFrame:
    """Compute ad metrics over the event archive as one batch at ``processing_time``."""
    return compute_batch_metrics(
        read_table(spark, data_dir, "ad_events"), AD, processing_time
    )


AD_METRICS_SQL = f"""
    SELECT campaign_id, ad_id, {event_measures("ad_")},
        TIMESTAMP '2024-03-04 02:00:01' AS batch_time
    FROM ad_events GROUP BY campaign_id, ad_id
"""


def site_log_campaign_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute campaign metrics from the website's event log."""
    site_log = read_table(spark, data_dir, "events", spread=True)
    return compute_event_totals(to_ad_events(site_log), CAMPAIGN)


SITE_LOG_CAMPAIGN_METRICS_SQL = f"""
    WITH slots AS (
        SELECT *, CASE WHEN try(json_type(props, '$.k')) IN ('BIGINT', 'UBIGINT')
                       THEN TRY_CAST(props ->> 'k' AS BIGINT) END AS k
        FROM events
    ),
    mapped AS (
        SELECT if(k BETWEEN 0 AND 99, 'camp_' || (k // 5 + 1), NULL) AS campaign_id,
            if(event_type = 'view', 'impression', event_type) AS event_type,
            TRY_CAST(value AS DECIMAL(18, 6)) AS cost_per_click
        FROM slots
    )
    SELECT campaign_id, {event_measures("campaign_")} FROM mapped GROUP BY campaign_id
"""
