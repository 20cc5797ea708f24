"""Canonical definitions of clicks, impressions, cost, interactions and click-through rate.

Intermediate results hold additive *sums*: three counts and an exact decimal cost. These can be
re-aggregated in any order and grouping. Cost is rounded and CTR is derived only in final results.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from clickledger.functions.expressions import aliased_exprs
from clickledger.schemas import EXACT_COST_TYPE, Level

IS_CLICK = "event_type = 'click'"
IS_IMPRESSION = "event_type = 'impression'"
IS_INTERACTION = "event_type IN ('click', 'impression')"
HAS_USER = "user_id <> ''"
HAS_TIME = "event_time IS NOT NULL"


def event_sums() -> list[Column]:
    """Return aggregates that sum events. Cost is null only if every row is an unpriced click."""
    return aliased_exprs(
        clicks=f"count_if({IS_CLICK})",
        impressions=f"count_if({IS_IMPRESSION})",
        cost=f"sum(if({IS_CLICK}, cost_per_click, 0))",
        interactions=f"count_if({IS_CLICK}) + count_if({IS_IMPRESSION})",
    )


def delta_sums(level: Level) -> list[Column]:
    """Return aggregates that sum stored deltas, skipping null and non-finite costs."""
    return aliased_exprs(
        clicks=f"sum({level.name}_clicks)",
        impressions=f"sum({level.name}_impressions)",
        cost=f"sum(try_cast({level.name}_cost AS {EXACT_COST_TYPE}))",
        interactions=f"sum({level.name}_interactions)",
    )


def rollup_sums() -> list[Column]:
    """Return aggregates that roll up sums to a coarser grain."""
    return aliased_exprs(
        clicks="sum(clicks)",
        impressions="sum(impressions)",
        cost="sum(cost)",
        interactions="sum(interactions)",
    )


def round_money(amount: str) -> Column:
    """Round an exact amount to whole cents for reporting, with ties away from zero."""
    return expr(f"CAST(round({amount}, 2) AS double)")


def round_money_or_zero(amount: str) -> Column:
    return round_money(f"coalesce({amount}, 0)")


def ctr(clicks: str = "clicks", interactions: str = "interactions") -> Column:
    """Return clicks as a percentage of interactions, rounded to two decimal places.

    An event is logged as a click *or* an impression, so their sum is the number of ads shown.
    The result is null if there are no interactions.
    """
    return expr(f"round(try_divide({clicks}, {interactions}) * 100, 2)")


def rate_z_score(
    clicks: str, interactions: str, other_clicks: str, other_interactions: str
) -> Column:
    """Return the pooled two-proportion z-score comparing two CTRs, or null if undefined."""
    pooled_rate = (
        f"try_divide({clicks} + {other_clicks}, {interactions} + {other_interactions})"
    )
    return expr(f"""
        CASE WHEN {interactions} > 0 AND {other_interactions} > 0 AND {pooled_rate} > 0 AND {pooled_rate} < 1
        THEN ({clicks} / {interactions} - {other_clicks} / {other_interactions})
             / sqrt({pooled_rate} * (1 - {pooled_rate}) * (1 / {interactions} + 1 / {other_interactions})) END
    """)
