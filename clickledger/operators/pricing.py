"""Pricing and audits using the rate card, which lists each ad's campaign and fixed cost per click.

Reports aggregate events per ad before joining the rate card. Only ``price_clicks`` has to
join individual events.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clickledger.functions.expressions import aliased_exprs
from clickledger.functions.measures import IS_CLICK, round_money, round_money_or_zero
from clickledger.functions.times import utc_date
from clickledger.operators.lookup import join_lookup
from clickledger.operators.resends import drop_duplicate_events
from clickledger.schemas import AD


class AmbiguousRateCardError(ValueError):
    """The rate card lists a campaign and ad more than once."""


def validate_rate_card(rate_card: DataFrame) -> DataFrame:
    """Return the rate card's ids and ``cpc``, raising on duplicate keys to prevent join fan-out."""
    duplicate = rate_card.groupBy(*AD.ids).count().filter("count > 1").first()
    if duplicate:
        raise AmbiguousRateCardError(
            f"The rate card lists ad {duplicate.ad_id!r} of campaign {duplicate.campaign_id!r} "
            f"{duplicate['count']} times"
        )
    return rate_card.select(*AD.ids, "cpc")


def price_clicks(events: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Replace logged prices with ``cpc`` for clicks on listed ads, and with null otherwise."""
    return (
        join_lookup(events, validate_rate_card(rate_card), AD.ids)
        .withColumn("cost_per_click", expr(f"if({IS_CLICK}, cpc, NULL)"))
        .select(*events.columns)
    )


def compute_billable_cost(events: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Count deduplicated clicks per campaign and day, and sum their cost at rate card prices."""
    return (
        drop_duplicate_events(events.filter(IS_CLICK), ["event_time", *AD.ids])
        .groupBy(*AD.ids, utc_date("event_time").alias("event_date"))
        .agg(*aliased_exprs(clicks="count(*)"))
        .join(validate_rate_card(rate_card), list(AD.ids), "left")
        .groupBy("campaign_id", "event_date")
        .agg(
            *aliased_exprs(
                billable_clicks="sum(if(cpc IS NULL, 0, clicks))",
                unlisted_clicks="sum(if(cpc IS NULL, clicks, 0))",
            ),
            round_money_or_zero("sum(clicks * cpc)").alias("cost"),
        )
    )


def infer_rate_card(events: DataFrame) -> DataFrame:
    """Infer a rate card from each ad's most frequent positive click price (the lowest on a tie)."""
    return (
        events.filter(f"{IS_CLICK} AND cost_per_click > 0")
        .dropna(subset=AD.ids)
        .groupBy(*AD.ids, "cost_per_click")
        .agg(*aliased_exprs(clicks="count(*)"))
        .groupBy(*AD.ids)
        .agg(
            *aliased_exprs(
                cpc="min(struct(-clicks, cost_per_click)).cost_per_click",
                cpc_clicks="max(clicks)",
                priced_clicks="sum(clicks)",
                distinct_prices="count(*)",
            )
        )
    )


def audit_prices(events: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Report per ad how often logged prices differ from the rate card, and the net overcharge."""
    by_price = events.groupBy(*AD.ids, "cost_per_click").agg(
        *aliased_exprs(
            clicks=f"count_if({IS_CLICK})", others=f"count(*) - count_if({IS_CLICK})"
        )
    )
    overcharge = "coalesce(sum(clicks * (cost_per_click - cpc)), 0)"
    return (
        by_price.join(validate_rate_card(rate_card), list(AD.ids), "left")
        .groupBy(*AD.ids, "cpc")
        .agg(
            *aliased_exprs(
                clicks="sum(clicks)",
                unpriced_clicks="sum(if(cost_per_click IS NULL, clicks, 0))",
                mispriced_clicks="nvl2(cpc, sum(if(cost_per_click <> cpc, clicks, 0)), NULL)",
            ),
            round_money(f"nvl2(cpc, {overcharge}, NULL)").alias("overcharge"),
            *aliased_exprs(priced_others="sum(if(cost_per_click IS NULL, 0, others))"),
        )
    )


def audit_catalog(events: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Report whether each ad id is listed, has traffic, and runs only under its listed campaign."""
    traffic = (
        events.filter("ad_id IS NOT NULL")
        .groupBy(*AD.ids)
        .agg(*aliased_exprs(seen="count(*)"))
    )
    listed_ads = rate_card.selectExpr("ad_id", "campaign_id AS listed_campaign")
    mismatch_count = "coalesce(sum(if(campaign_id = listed_campaign, 0, seen)), 0)"
    status = """
        CASE WHEN listed_campaign IS NULL THEN 'unlisted'
             WHEN event_rows = 0 THEN 'idle'
             WHEN stray_rows > 0 THEN 'conflict'
             ELSE 'ok' END
    """
    return (
        traffic.join(listed_ads, "ad_id", "full")
        .groupBy("ad_id", "listed_campaign")
        .agg(
            *aliased_exprs(
                event_rows="coalesce(sum(seen), 0)",
                campaigns_seen="count(campaign_id)",
                stray_rows=f"nvl2(listed_campaign, {mismatch_count}, NULL)",
            )
        )
        .withColumn("status", expr(status))
    )
