"""Deduplication of re-sent events by ``event_id``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickledger.functions.expressions import aliased_exprs
from clickledger.functions.measures import IS_CLICK, round_money_or_zero
from clickledger.operators.picking import min_row_per_key
from clickledger.schemas import EVENT_COLUMNS


def drop_duplicate_events(
    events: DataFrame, order_by: Sequence[str] = EVENT_COLUMNS[1:]
) -> DataFrame:
    """Keep the first row per ``event_id`` in ``order_by`` order, and all rows with a null id.

    Returns ``event_id`` and the ``order_by`` columns, which default to all other event columns,
    starting with the event time. Rows with a null id are not shuffled.
    """
    deduplicated = min_row_per_key(
        events.filter("event_id IS NOT NULL"), ["event_id"], order_by
    )
    return deduplicated.unionByName(
        events.filter("event_id IS NULL").select("event_id", *order_by)
    )


def resent_clicks(events: DataFrame) -> DataFrame:
    """Return total clicks and cost per campaign, and the portion caused by duplicates.

    Duplicates are measured by subtracting the deduplicated clicks from all logged clicks, which
    avoids shuffling every copy of an event to a single task.
    """
    clicks = events.filter(IS_CLICK)
    deduplicated = drop_duplicate_events(
        clicks, ["event_time", "campaign_id", "cost_per_click"]
    )
    signed_clicks = clicks.selectExpr(
        "campaign_id", "cost_per_click", "1 AS sign"
    ).union(deduplicated.selectExpr("campaign_id", "cost_per_click", "-1 AS sign"))
    return signed_clicks.groupBy("campaign_id").agg(
        *aliased_exprs(clicks="count_if(sign > 0)", resent_clicks="sum(sign)"),
        round_money_or_zero("sum(cost_per_click) FILTER (WHERE sign > 0)").alias(
            "cost"
        ),
        round_money_or_zero("sum(if(sign > 0, cost_per_click, -cost_per_click))").alias(
            "resent_cost"
        ),
    )
