"""Dashboard panels over the stored ad deltas.

Each panel first aggregates the history to one row per ad, so its window partitions hold only a
campaign's ads and do not grow with traffic or time.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, row_number

from clickledger.functions.expressions import aliased_exprs
from clickledger.functions.measures import (
    rollup_sums,
    delta_sums,
    round_money_or_zero,
    rate_z_score,
)
from clickledger.functions.times import MICROS_PER_SECOND
from clickledger.operators.history import get_dedupe_order
from clickledger.operators.metrics import compute_delta_totals
from clickledger.operators.picking import max_row_per_key
from clickledger.schemas import AD, conform_to_schema
from clickledger.workspace import checkpointed

# Critical z-score for a two-sided test at the 5% significance level.
SIGNIFICANT_Z = 1.96


def get_latest_per_ad(ad_deltas: DataFrame) -> DataFrame:
    """Return each ad's latest delta and its age in seconds relative to the latest batch overall."""
    max_batch_time = ad_deltas.agg(F.max("batch_time")).scalar()
    latest = max_row_per_key(ad_deltas, AD.ids, ["batch_time", *get_dedupe_order(AD)])
    age = f"(unix_micros(newest) - unix_micros(batch_time)) div {MICROS_PER_SECOND}"
    return (
        conform_to_schema(latest, AD.delta_schema)
        .withColumn("newest", max_batch_time)
        .withColumn("age_seconds", expr(age))
        .drop("newest")
    )


def rank_top_ads(
    ad_deltas: DataFrame, top_n: int = 3, min_interactions: int = 100
) -> DataFrame:
    """Return each campaign's top ads by click-through rate, subject to ``min_interactions``."""
    rank_window = Window.partitionBy("campaign_id").orderBy(
        desc("ad_ctr"), desc("ad_clicks"), "ad_id"
    )
    totals = compute_delta_totals(ad_deltas.dropna(subset=AD.ids), AD)
    return (
        totals.filter(f"ad_interactions >= {min_interactions}")
        .withColumn("ad_rank", row_number().over(rank_window))
        .filter(f"ad_rank <= {top_n}")
        .select("campaign_id", "ad_rank", *totals.columns[1:])
    )


def compare_with_campaign(
    ad_deltas: DataFrame, min_z: float = SIGNIFICANT_Z
) -> DataFrame:
    """Z-test each ad's click-through rate against the pooled rate of its campaign's other ads."""
    z_score = rate_z_score(
        "clicks", "interactions", "other_clicks", "other_interactions"
    )
    verdict = f"""
        CASE WHEN z_score > {min_z} THEN 'better'
             WHEN z_score < -{min_z} THEN 'worse'
             ELSE 'unclear' END
    """
    other_ad_totals = aliased_exprs(
        other_clicks="sum(clicks) OVER (PARTITION BY campaign_id) - clicks",
        other_interactions="sum(interactions) OVER (PARTITION BY campaign_id) - interactions",
    )
    return (
        ad_deltas.dropna(subset=AD.ids)
        .groupBy(*AD.ids)
        .agg(*delta_sums(AD))
        .select(*AD.ids, "clicks", "interactions", *other_ad_totals)
        .withColumn("z_score", z_score)
        .withColumn("verdict", expr(verdict))
    )


def compute_cost_shares(ad_deltas: DataFrame) -> DataFrame:
    """Roll up cost per ad, per campaign and overall, with each row's share of its parent level."""
    ads = checkpointed(ad_deltas.groupBy(*AD.ids).agg(*delta_sums(AD)))
    overall_cost = ads.agg(round_money_or_zero("sum(cost)")).scalar()
    campaign_cost = round_money_or_zero("sum(cost) OVER (PARTITION BY campaign_id)")
    campaigns = ads.groupBy("campaign_id").agg(
        *rollup_sums(), *aliased_exprs(level="'campaign'")
    )
    overall = ads.agg(*rollup_sums(), *aliased_exprs(level="'all'"))
    subtotals = campaigns.unionByName(overall, allowMissingColumns=True)
    return (
        ads.withColumns({"level": lit("ad"), "parent_cost": campaign_cost})
        .unionByName(
            subtotals.withColumn("parent_cost", overall_cost), allowMissingColumns=True
        )
        .withColumn("cost", round_money_or_zero("cost"))
        .selectExpr(
            "level",
            *AD.ids,
            "coalesce(clicks, 0) AS clicks",
            "coalesce(interactions, 0) AS interactions",
            "cost",
            "try_divide(cost, clicks) AS avg_cpc",
            "try_divide(cost, parent_cost) AS cost_share",
        )
    )
