"""Campaign performance by exposure frequency."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clickledger.functions.expressions import aliased_exprs
from clickledger.functions.measures import (
    HAS_TIME,
    HAS_USER,
    IS_CLICK,
    IS_INTERACTION,
    ctr,
    round_money,
)
from clickledger.functions.times import MICROS_PER_SECOND, MINUTE
from clickledger.operators.running import with_prefix_sums
from clickledger.workspace import checkpointed

_EXPOSURES_PER_BLOCK = 100_000


def compute_exposure_curve(events: DataFrame) -> DataFrame:
    """Aggregate users, clicks and cost per campaign and ``exposure_no``.

    A user's simultaneous interactions with a campaign count as one exposure. ``clicks_beyond``
    and ``cost_beyond`` total all later exposures: the clicks lost and the cost saved by a
    per-user frequency cap of ``exposure_no``.
    """
    exposures = (
        events.filter(f"{IS_INTERACTION} AND {HAS_TIME} AND {HAS_USER}")
        .groupBy("campaign_id", "user_id", "event_time")
        .agg(
            *aliased_exprs(
                interactions="count(*)",
                clicks=f"count_if({IS_CLICK})",
                cost=f"sum(if({IS_CLICK}, nvl(cost_per_click, 0), 0))",
            )
        )
    )
    numbered_exposures = with_prefix_sums(
        exposures,
        ["campaign_id", "user_id"],
        "unix_micros(event_time)",
        MINUTE * MICROS_PER_SECOND,
        earlier=lit(1),
    )
    sums = {name: f"sum({name})" for name in ("interactions", "clicks", "cost")}
    curve = numbered_exposures.groupBy(
        "campaign_id", *aliased_exprs(exposure_no="earlier + 1")
    ).agg(*aliased_exprs(users="count(*)", **sums))
    suffix_sums = {"clicks_beyond": col("clicks"), "cost_beyond": col("cost")}
    return with_prefix_sums(
        checkpointed(curve),
        ["campaign_id"],
        "-exposure_no",
        _EXPOSURES_PER_BLOCK,
        **suffix_sums,
    ).select(
        "campaign_id",
        "exposure_no",
        "users",
        "interactions",
        "clicks",
        ctr().alias("ctr"),
        round_money("cost").alias("cost"),
        "clicks_beyond",
        round_money("cost_beyond").alias("cost_beyond"),
    )
