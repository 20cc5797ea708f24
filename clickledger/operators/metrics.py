"""Metrics per campaign and per ad, from events and from stored deltas.

Ids are matched exactly, null ids form their own group, and rows are not deduplicated. Every
operator here is a single aggregation with map-side partial aggregation before the shuffle.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, lit

from clickledger.functions.measures import (
    HAS_TIME,
    ctr,
    delta_sums,
    event_sums,
    round_money,
)
from clickledger.functions.times import round_to_second, time_bucket_start
from clickledger.schemas import AD, CAMPAIGN, MEASURE_TYPES, Level


def finish(sums: DataFrame) -> DataFrame:
    """Round the summed cost to cents and add the click-through rate."""
    return sums.withColumns({"cost": round_money("cost"), "ctr": ctr()})


def to_deltas(sums: DataFrame, level: Level) -> DataFrame:
    """Convert sums that have a ``batch_time`` to the level's delta schema."""
    return level.add_prefix(
        finish(sums).select(*level.ids, *MEASURE_TYPES, "batch_time")
    )


def aggregate_event_metrics(events: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute the five measures for batch or streaming events, grouped by ``keys``."""
    return finish(events.groupBy(*keys).agg(*event_sums()))


def compute_event_totals(events: DataFrame, level: Level) -> DataFrame:
    """Aggregate all events to one row per campaign or ad."""
    return level.add_prefix(aggregate_event_metrics(events, *level.ids))


def compute_batch_metrics(
    events: DataFrame, level: Level, batch_time: datetime | None = None
) -> DataFrame:
    """Compute one batch's deltas. ``batch_time`` is its processing time and defaults to now."""
    timestamp = current_timestamp() if batch_time is None else lit(batch_time)
    return compute_event_totals(events, level).withColumn(
        "batch_time", round_to_second(timestamp)
    )


def aggregate_by_event_time(
    events: DataFrame, level: Level, bucket_seconds: int
) -> DataFrame:
    """Rebuild deltas from timestamped events, with event-time bucket starts as ``batch_time``."""
    bucket_start = time_bucket_start("event_time", bucket_seconds).alias("batch_time")
    return to_deltas(
        events.filter(HAS_TIME).groupBy(*level.ids, bucket_start).agg(*event_sums()),
        level,
    )


def compute_delta_totals(
    deltas: DataFrame, level: Level, *extra_keys: str | Column
) -> DataFrame:
    """Sum stored deltas per campaign or ad, recomputing CTR from the summed counts."""
    return level.add_prefix(
        finish(deltas.groupBy(*level.ids, *extra_keys).agg(*delta_sums(level)))
    )


def aggregate_by_time_bucket(
    deltas: DataFrame, level: Level, bucket_seconds: int
) -> DataFrame:
    """Sum stored deltas per time bucket. Empty buckets are omitted."""
    return compute_delta_totals(
        deltas,
        level,
        time_bucket_start("batch_time", bucket_seconds).alias("bucket_start"),
    )


def union_levels(campaign_rows: DataFrame, ad_rows: DataFrame) -> DataFrame:
    """Union campaign and ad rows, tagged by ``level``; campaign rows get a null ``ad_id``."""
    ads = AD.drop_prefix(ad_rows).selectExpr(f"'{AD.name}' AS level", "*")
    campaigns = CAMPAIGN.drop_prefix(campaign_rows).selectExpr(
        f"'{CAMPAIGN.name}' AS level", "*"
    )
    return ads.unionByName(campaigns, allowMissingColumns=True)
