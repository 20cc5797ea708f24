"""Billing queries: billable campaign cost, and click and price audits."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators import pricing
from clickledger.operators.clicks import repeat_clicks
from clickledger.operators.resends import drop_duplicate_events, resent_clicks
from clickledger.plans.shared_sql import CLICKS, round_to_cents, to_utc
from clickledger.sources.tables import read_table


def _read_events_and_rate_card(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ad_events"), read_table(
        spark, data_dir, "rate_card"
    )


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate archived events, keeping the earliest row per ``event_id``."""
    return drop_duplicate_events(read_table(spark, data_dir, "ad_events"))


DEDUPE_EVENTS_SQL = f"""
    SELECT * REPLACE ({to_utc("event_time")} AS event_time) FROM ad_events
    QUALIFY event_id IS NULL OR row_number() OVER (
        PARTITION BY event_id
        ORDER BY event_time, event_type, user_id, ad_id, campaign_id, cost_per_click
    ) = 1
"""


def resend_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate events inflate each campaign's clicks and cost."""
    return resent_clicks(read_table(spark, data_dir, "ad_events"))


RESEND_OVERCOUNT_SQL = f"""
    WITH marked AS (
        SELECT *, event_id IS NOT NULL AND row_number() OVER (
            PARTITION BY event_id ORDER BY event_time, campaign_id, cost_per_click
        ) > 1 AS resent
        FROM ad_events WHERE event_type = 'click'
    )
    SELECT campaign_id, count(*) AS clicks, count(*) FILTER (resent) AS resent_clicks,
        {round_to_cents("sum(cost_per_click)")} AS cost,
        {round_to_cents("sum(cost_per_click) FILTER (resent)")} AS resent_cost
    FROM marked GROUP BY campaign_id
"""


def daily_billable_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily billable cost per campaign from deduplicated clicks and rate card prices."""
    return pricing.compute_billable_cost(*_read_events_and_rate_card(spark, data_dir))


DAILY_BILLABLE_COST_SQL = f"""
    WITH counted AS (
        FROM ad_events WHERE event_type = 'click'
        QUALIFY event_id IS NULL
            OR row_number() OVER (PARTITION BY event_id ORDER BY event_time, campaign_id, ad_id) = 1
    )
    SELECT campaign_id, {to_utc("event_time")}::DATE AS event_date, count(cpc) AS billable_clicks,
        count(*) - count(cpc) AS unlisted_clicks, {round_to_cents("sum(cpc)")} AS cost
    FROM counted LEFT JOIN rate_card USING (campaign_id, ad_id) GROUP BY campaign_id, event_date
"""


def derive_rate_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each ad's cost per click from its logged clicks."""
    return pricing.infer_rate_card(read_table(spark, data_dir, "ad_events"))


DERIVE_RATE_CARD_SQL = """
    SELECT campaign_id, ad_id, cost_per_click AS cpc, count(*) AS cpc_clicks,
        (sum(count(*)) OVER ad)::BIGINT AS priced_clicks, count(*) OVER ad AS distinct_prices
    FROM ad_events
    WHERE event_type = 'click' AND cost_per_click > 0
        AND campaign_id IS NOT NULL AND ad_id IS NOT NULL
    GROUP BY campaign_id, ad_id, cost_per_click
    WINDOW ad AS (PARTITION BY campaign_id, ad_id)
    QUALIFY row_number() OVER (ad ORDER BY count(*) DESC, cost_per_click) = 1
"""


def click_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unpriced clicks, mispriced clicks and priced non-click events per ad."""
    return pricing.audit_prices(*_read_events_and_rate_card(spark, data_dir))


CLICK_PRICE_AUDIT_SQL = f"""
    WITH compared AS (
        SELECT *, if(event_type = 'click', cost_per_click::DECIMAL(20, 6) - cpc, NULL) AS excess
        FROM ad_events LEFT JOIN rate_card USING (campaign_id, ad_id)
    )
    SELECT campaign_id, ad_id, cpc, {CLICKS} AS clicks,
        count(*) FILTER (event_type = 'click' AND cost_per_click IS NULL) AS unpriced_clicks,
        if(cpc IS NULL, NULL, count(*) FILTER (excess <> 0)) AS mispriced_clicks,
        if(cpc IS NULL, NULL, {round_to_cents("sum(excess)")}) AS overcharge,
        count(cost_per_click) FILTER (event_type IS DISTINCT FROM 'click') AS priced_others
    FROM compared GROUP BY campaign_id, ad_id, cpc
"""


def ad_catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ads that are missing from the rate card, idle, or logged under the wrong campaign."""
    return pricing.audit_catalog(*_read_events_and_rate_card(spark, data_dir))


AD_CATALOG_AUDIT_SQL = """
    SELECT ad_id, card.campaign_id AS listed_campaign, count(seen.ad_id) AS event_rows,
        count(DISTINCT seen.campaign_id) AS campaigns_seen,
        CASE WHEN listed_campaign IS NOT NULL
             THEN event_rows - count(*) FILTER (seen.campaign_id = card.campaign_id)
        END AS stray_rows,
        CASE WHEN listed_campaign IS NULL THEN 'unlisted' WHEN event_rows = 0 THEN 'idle'
             WHEN stray_rows > 0 THEN 'conflict' ELSE 'ok' END AS status
    FROM (FROM ad_events WHERE ad_id IS NOT NULL) seen FULL JOIN rate_card card USING (ad_id)
    GROUP BY 1, 2
"""


def repeat_click_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ad's cost from repeat clicks by the same user within ten seconds."""
    return repeat_clicks(read_table(spark, data_dir, "ad_events"))


REPEAT_CLICK_COST_SQL = f"""
    WITH marked AS (
        SELECT *, user_id <> '' AND epoch_us(event_time) - lag(epoch_us(event_time)) OVER (
            PARTITION BY campaign_id, ad_id, user_id ORDER BY event_time, cost_per_click
        ) <= 10000000 AS repeated
        FROM ad_events WHERE event_type = 'click'
    )
    SELECT campaign_id, ad_id, count(*) AS clicks, count(*) FILTER (repeated) AS repeat_clicks,
        count(DISTINCT user_id) FILTER (repeated) AS repeat_users,
        {round_to_cents("sum(cost_per_click)")} AS cost,
        {round_to_cents("sum(cost_per_click) FILTER (repeated)")} AS repeat_cost
    FROM marked GROUP BY campaign_id, ad_id
"""
