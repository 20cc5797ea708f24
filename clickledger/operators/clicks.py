"""Click-to-impression attribution and repeat click detection.

Both use a short lookback over one user's events on one ad. Bots can heavily skew these keys,
so events are pre-aggregated and then sorted within separate time buckets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import equal_null, explode_outer, expr, lag, last, sequence

from clickledger.functions.expressions import aliased_exprs
from clickledger.functions.measures import (
    HAS_TIME,
    HAS_USER,
    IS_CLICK,
    IS_IMPRESSION,
    IS_INTERACTION,
    round_money_or_zero,
)
from clickledger.functions.times import MINUTE, time_bucket_index
from clickledger.operators.lookup import join_lookup
from clickledger.schemas import AD
from clickledger.workspace import checkpointed

_USER_AD_KEYS = ("user_id", *AD.ids)
_USER_AD_TIME_KEYS = (*_USER_AD_KEYS, "event_time")
_HAS_ATTRIBUTION_KEYS = (
    f"{HAS_USER} AND {HAS_TIME} AND campaign_id IS NOT NULL AND ad_id IS NOT NULL"
)

# Smaller buckets spread a hot key over more tasks, but copy more rows across bucket boundaries.
_LOOKBACKS_PER_BUCKET = 4
_SLOTS_PER_BUCKET = 1000


def _assign_time_buckets(
    df: DataFrame, time_col: str, bucket_seconds: int, lookback: int
) -> DataFrame:
    """Assign each row a time bucket (``stretch``), copying rows near its end into the next one.

    Each bucket then covers the full lookback of its own rows. Copies are flagged with ``lent``.
    """
    own_bucket = time_bucket_index(time_col, bucket_seconds)
    last_bucket = time_bucket_index(
        f"{time_col} + INTERVAL {lookback} SECONDS", bucket_seconds
    )
    bucketed = df.withColumn(
        "stretch", explode_outer(sequence(own_bucket, last_bucket))
    )
    return bucketed.withColumn("lent", ~equal_null("stretch", own_bucket))


def _match_clicks_to_impressions(events: DataFrame, lookback: int) -> DataFrame:
    """Return the click count, lowest ``event_id`` and ``match`` per user, ad and click time."""
    by_timestamp = (
        events.filter(f"{IS_INTERACTION} AND {_HAS_ATTRIBUTION_KEYS}")
        .groupBy(*_USER_AD_TIME_KEYS)
        .agg(
            *aliased_exprs(
                clicks=f"count_if({IS_CLICK})",
                event_id=f"min(if({IS_CLICK}, event_id, NULL))",
                shown=f"bool_or({IS_IMPRESSION})",
                impression_id=f"min(if({IS_IMPRESSION}, event_id, NULL))",
            )
        )
    )
    running_window = (
        Window.partitionBy(*_USER_AD_KEYS, "stretch")
        .orderBy("event_time")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    impression = expr(
        "if(shown, struct(impression_id, event_time AS impression_time), NULL)"
    )
    in_lookback = f"latest.impression_time >= event_time - INTERVAL {lookback} SECONDS"
    return (
        _assign_time_buckets(
            by_timestamp, "event_time", _LOOKBACKS_PER_BUCKET * lookback, lookback
        )
        .withColumn("latest", last(impression, ignorenulls=True).over(running_window))
        .filter("clicks > 0 AND NOT lent")
        .selectExpr(
            "event_id",
            *_USER_AD_TIME_KEYS,
            "clicks",
            f"if({in_lookback}, latest, NULL) AS match",
        )
    )


def attribute_clicks(events: DataFrame, lookback: int = 30 * MINUTE) -> DataFrame:
    """Attribute each click to its user's latest impression of the ad within ``lookback`` seconds.

    Unmatched clicks are kept. Ties between impressions go to the lowest ``event_id``. Simultaneous
    clicks are matched once as a group, and the result is joined back to each click.
    """
    matches = checkpointed(_match_clicks_to_impressions(events, lookback))
    clicks = events.filter(IS_CLICK).select("event_id", *_USER_AD_TIME_KEYS)
    multi_click_matches = matches.filter("clicks > 1").drop("event_id")
    return (
        join_lookup(clicks, multi_click_matches, _USER_AD_TIME_KEYS)
        .filter(f"clicks > 1 OR ({_HAS_ATTRIBUTION_KEYS}) IS NOT TRUE")
        .unionByName(matches.filter("clicks = 1"))
        .selectExpr(
            "event_id",
            *_USER_AD_KEYS,
            "event_time AS click_time",
            "match.*",
            "unix_micros(event_time) - unix_micros(match.impression_time) AS delay_micros",
        )
    )


def repeat_clicks(events: DataFrame, within_seconds: int = 10) -> DataFrame:
    """Count repeat clicks and sum their cost per ad.

    A repeat comes at most ``within_seconds`` after the same user's previous click on the ad.
    In a slot of that length every click but the first is a repeat, so slots can be aggregated
    without sorting. Whether the first is also a repeat depends only on the user's previous slot.
    """
    # Clicks without a user or time share one slot per ad, whose user and time are null.
    has_user_and_time = f"{HAS_USER} AND {HAS_TIME}"
    slots = (
        events.filter(IS_CLICK)
        .selectExpr(
            *AD.ids,
            f"if({has_user_and_time}, user_id, NULL) AS user_id",
            f"if({has_user_and_time}, event_time, NULL) AS click_time",
            "cost_per_click IS NULL AS unpriced",
            "coalesce(cost_per_click, 0) AS price",
        )
        .groupBy(
            *_USER_AD_KEYS,
            time_bucket_index("click_time", within_seconds).alias("slot"),
        )
        .agg(
            *aliased_exprs(
                clicks="count(*)",
                cost="sum(price)",
                opening="min(struct(click_time, unpriced, price))",
                last_time="max(click_time)",
            )
        )
    )
    slot_window = Window.partitionBy(*_USER_AD_KEYS, "stretch").orderBy("slot")
    first_is_repeat = (
        f"opening.click_time <= previous_time + INTERVAL {within_seconds} SECONDS"
    )

    def build_repeat_sql(slot_total: str, first_click_value: str) -> str:
        return f"nvl2(slot, {slot_total} - if({first_is_repeat}, 0, {first_click_value}), 0)"

    slot_repeats = (
        _assign_time_buckets(
            slots, "last_time", _SLOTS_PER_BUCKET * within_seconds, within_seconds
        )
        .withColumn("previous_time", lag("last_time").over(slot_window))
        .filter("NOT lent")
        .select(
            "*",
            *aliased_exprs(
                repeats=build_repeat_sql("clicks", "1"),
                wasted=build_repeat_sql("cost", "opening.price"),
            ),
        )
    )
    return slot_repeats.groupBy(*AD.ids).agg(
        *aliased_exprs(
            clicks="sum(clicks)",
            repeat_clicks="sum(repeats)",
            repeat_users="count(DISTINCT if(repeats > 0, user_id, NULL))",
        ),
        round_money_or_zero("sum(cost)").alias("cost"),
        round_money_or_zero("sum(wasted)").alias("repeat_cost"),
    )
