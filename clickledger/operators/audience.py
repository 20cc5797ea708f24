"""Audience metrics: reach, frequency, audience overlap and heavy clickers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, lit

from clickledger.functions.expressions import aliased_exprs, partition_bucket
from clickledger.functions.measures import HAS_TIME, HAS_USER, IS_CLICK, IS_INTERACTION
from clickledger.functions.times import utc_date
from clickledger.workspace import checkpointed

# 2**14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
REACH_SUMMARY_SCHEMA = (
    "campaign_id string, event_date date, interactions bigint, users binary"
)

# A frequent-items sketch of this size has a count error of at most 0.022% of total clicks.
_MAX_TRACKED_CLICKERS = 10_000
_CLICK_SHARE_ERROR = 0.00022


def filter_user_interactions(events: DataFrame) -> DataFrame:
    """Keep only clicks and impressions with a known user."""
    return events.filter(f"{IS_INTERACTION} AND {HAS_USER}")


def user_sketch(user_col: str = "user_id") -> Column:
    """Aggregate users into a bounded-size HyperLogLog sketch for approximate distinct counts."""
    return expr(f"hll_sketch_agg({user_col}, {SKETCH_BITS})")


def reach_and_frequency(events: DataFrame) -> DataFrame:
    """Compute exact reach, frequency and unique clickers per campaign."""
    return (
        filter_user_interactions(events)
        .groupBy("campaign_id", "user_id")
        .agg(*aliased_exprs(frequency="count(*)", clicked=f"bool_or({IS_CLICK})"))
        .groupBy("campaign_id")
        .agg(
            *aliased_exprs(
                interactions="sum(frequency)",
                reach="count(*)",
                clickers="count_if(clicked)",
                avg_frequency="sum(frequency) / count(*)",
                max_frequency="max(frequency)",
                users_once="count_if(frequency = 1)",
                users_2_to_4="count_if(frequency BETWEEN 2 AND 4)",
                users_5_plus="count_if(frequency >= 5)",
            )
        )
    )


def daily_reach_summaries(events: DataFrame) -> DataFrame:
    """Compute the interaction count and ``users`` sketch per campaign and date."""
    return (
        filter_user_interactions(events)
        .filter(HAS_TIME)
        .groupBy("campaign_id", utc_date("event_time").alias("event_date"))
        .agg(*aliased_exprs(interactions="count(*)"), user_sketch().alias("users"))
    )


def rolling_reach(summaries: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day reach for each campaign and date in ``summaries``."""
    return (
        summaries.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy("campaign_id", *aliased_exprs(event_date="date_add(event_date, age)"))
        .agg(
            *aliased_exprs(
                interactions="max(if(age = 0, interactions, NULL))",
                reach_1d="max(if(age = 0, hll_sketch_estimate(users), NULL))",
                reach_7d="hll_sketch_estimate(hll_union_agg(users))",
            )
        )
        .filter("interactions IS NOT NULL")
        .withColumn("reach_7d", greatest("reach_1d", "reach_7d"))
    )


def _count_shared_users(user_campaigns: DataFrame) -> DataFrame:
    """Count shared users per campaign pair, including self-pairs, from each user's ``campaigns``.

    This is the co-occurrence matrix ``A.T @ A`` of the user-by-campaign matrix ``A``. Each task
    processes its batches one campaign at a time and emits only partial counts, avoiding a row
    per user and campaign pair.
    """

    # Nested so it is pickled by value and executors do not need the package installed.
    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            campaign_lists = batch.column("campaigns")
            encoded = campaign_lists.flatten().dictionary_encode()
            campaign_ids = encoded.dictionary
            codes = encoded.indices.to_numpy()
            sizes = campaign_lists.value_lengths().to_numpy()
            codes_by_user = pa.LargeListArray.from_arrays(
                np.r_[0, sizes.cumsum()], codes
            )
            user_indices = np.repeat(np.arange(len(sizes)), sizes)[
                codes.argsort(kind="stable")
            ]
            users_by_campaign = np.split(user_indices, np.bincount(codes).cumsum()[:-1])
            for campaign_id, users in zip(campaign_ids, users_by_campaign):
                other_codes, counts = (
                    codes_by_user.take(users).flatten().value_counts().flatten()
                )
                yield pa.record_batch(
                    [
                        pa.repeat(campaign_id, len(other_codes)),
                        campaign_ids.take(other_codes),
                        counts,
                    ],
                    names=["campaign_a", "campaign_b", "users"],
                )

    return (
        user_campaigns.mapInArrow(
            count_cooccurrences, "campaign_a string, campaign_b string, users bigint"
        )
        .filter("campaign_a <= campaign_b")
        .groupBy("campaign_a", "campaign_b")
        .agg(*aliased_exprs(shared_users="sum(users)"))
    )


def audience_overlap(events: DataFrame) -> DataFrame:
    """Compute exact reach and Jaccard similarity for each pair of campaigns that share users."""
    # collect_set deduplicates campaigns, so the set stays bounded even for very active users.
    user_campaigns_df = (
        filter_user_interactions(events)
        .filter("campaign_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*aliased_exprs(campaigns="collect_set(campaign_id)"))
        .select("campaigns")
    )
    overlap_df = checkpointed(_count_shared_users(user_campaigns_df))
    reach_df = overlap_df.filter("campaign_a = campaign_b")
    return (
        overlap_df.filter("campaign_a < campaign_b")
        .join(
            reach_df.selectExpr("campaign_a", "shared_users AS reach_a"), "campaign_a"
        )
        .join(
            reach_df.selectExpr("campaign_b", "shared_users AS reach_b"), "campaign_b"
        )
        .selectExpr(
            "campaign_a",
            "campaign_b",
            "reach_a",
            "reach_b",
            "shared_users",
            "shared_users / (reach_a + reach_b - shared_users) AS jaccard",
        )
    )


def find_heavy_clickers(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all users with at least ``min_share`` of total clicks.

    The result may include false positives just below the threshold. Each task aggregates its
    clicks into one sketch, and the sketches are merged in two stages, so per-user rows are never
    shuffled.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError(f"The sketch resolves shares from 0.001 to 1, not {min_share}")
    threshold = min_share - _CLICK_SHARE_ERROR
    max_candidates = int(1 / (threshold - _CLICK_SHARE_ERROR)) + 1
    partial_aggs = aliased_exprs(
        sketch=f"approx_top_k_accumulate(user_id, {_MAX_TRACKED_CLICKERS})",
        clicks="count(*)",
    )
    final_aggs = aliased_exprs(
        sketch=f"approx_top_k_combine(sketch, {_MAX_TRACKED_CLICKERS})",
        total_clicks="sum(clicks)",
    )
    return (
        events.filter(f"{IS_CLICK} AND {HAS_USER}")
        .withColumn("tasks", partition_bucket())
        .groupBy("tasks")
        .agg(*partial_aggs)
        # Unlike a global aggregation, a constant key yields no row (and no sketch) on empty input.
        .groupBy(lit("all"))
        .agg(*final_aggs)
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_candidates}))", "total_clicks"
        )
        .filter(f"count >= {threshold} * total_clicks")
        .toDF("user_id", "clicks_estimate", "total_clicks")
    )
