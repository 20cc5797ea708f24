"""Convert a website event log, whose entries reference one of 100 ad slots, to ad events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from clickledger.functions.json_text import with_json_object
from clickledger.schemas import PRICE_TYPE

SITE_LOG_SCHEMA = "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string"
AD_SLOTS = 100
ADS_PER_CAMPAIGN = 5


def to_ad_events(site_log: DataFrame) -> DataFrame:
    """Map each log entry to an ad event. Views become impressions; ``props.k`` is the ad slot."""
    slot_expr = f"if(props.k >= 0 AND props.k < {AD_SLOTS}, props.k, NULL)"
    campaign_id_expr = f"'camp_' || (slot div {ADS_PER_CAMPAIGN} + 1)"
    return (
        with_json_object(site_log, "props", col("props"), {"k": "bigint"})
        .withColumn("slot", expr(slot_expr))
        .selectExpr(
            "CAST(event_id AS string) AS event_id",
            "ts AS event_time",
            "if(event_type = 'view', 'impression', event_type) AS event_type",
            "'user_' || user_id AS user_id",
            f"'ad_' || {campaign_id_expr} || '_' || (slot % {ADS_PER_CAMPAIGN} + 1) AS ad_id",
            f"{campaign_id_expr} AS campaign_id",
            f"try_cast(value AS {PRICE_TYPE}) AS cost_per_click",
        )
    )
