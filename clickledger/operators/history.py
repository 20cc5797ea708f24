"""Detect and repair the effects of retries, crashes and outages on the stored metric history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lag, lit, shiftrightunsigned

from clickledger.functions.expressions import aliased_exprs
from clickledger.functions.measures import delta_sums, round_money
from clickledger.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    time_bucket_index,
    time_bucket_start,
)
from clickledger.operators.lookup import join_lookup
from clickledger.operators.metrics import to_deltas
from clickledger.operators.picking import max_row_per_key
from clickledger.schemas import AD, CAMPAIGN, EXACT_COST_TYPE, Level, conform_to_schema
from clickledger.workspace import checkpointed

# Outage detection uses a tree of time spans with 2**13 children per span. After the last shift,
# any 64-bit slot number has fewer than 13 bits left, so all spans share one parent.
_SPAN_BITS = 13
_SPAN_SHIFTS = (0, 13, 26, 39, 52)


def get_dedupe_order(level: Level) -> list[str]:
    """Return the sort columns used to pick the most complete of the rows sharing a key."""
    measures = ("interactions", "clicks", "impressions", "cost", "ctr")
    return [f"{level.name}_{name}" for name in measures]


def dedupe_deltas(deltas: DataFrame, level: Level) -> DataFrame:
    """Deduplicate deltas by ids and ``batch_time``, keeping the most complete row."""
    deduped = max_row_per_key(
        deltas, [*level.ids, "batch_time"], get_dedupe_order(level)
    )
    return conform_to_schema(deduped, level.delta_schema)


def downsample_deltas(
    deltas: DataFrame, level: Level, bucket_seconds: int
) -> DataFrame:
    """Sum deltas per time bucket, using the bucket start as ``batch_time``."""
    bucket_start = time_bucket_start("batch_time", bucket_seconds).alias("batch_time")
    return to_deltas(
        deltas.groupBy(*level.ids, bucket_start).agg(*delta_sums(level)), level
    )


def mark_replays(campaign_deltas: DataFrame, ad_deltas: DataFrame) -> DataFrame:
    """Label campaign rows with a removal ``reason``, which is null for rows to keep.

    ``copies`` is the number of input rows an output row represents. All but one copy of a row are
    a 'retried_write'. A batch without ad rows is a 'crashed_batch' that was replayed later.
    """
    completed_batches = ad_deltas.selectExpr(
        "batch_time", "true AS completed"
    ).distinct()
    row_counts = campaign_deltas.groupBy(*campaign_deltas.columns).agg(
        *aliased_exprs(stored="count(*)")
    )
    reasons_sql = """
        stack(
            2,
            if(completed, NULL, 'crashed_batch'), if(completed, 1, stored),
            'retried_write', if(completed, stored - 1, 0)
        ) AS (reason, copies)
    """
    return (
        join_lookup(row_counts, checkpointed(completed_batches), ["batch_time"])
        .selectExpr(*campaign_deltas.columns, reasons_sql)
        .filter("copies > 0")
    )


def find_level_mismatches(
    campaign_deltas: DataFrame, ad_deltas: DataFrame
) -> DataFrame:
    """Reconcile ad totals with campaign totals per batch and campaign, returning mismatches."""
    sums = []
    for name in (CAMPAIGN.name, AD.name):
        cost = f"coalesce(sum(try_cast({name}_cost AS {EXACT_COST_TYPE})), 0)"
        sums += [
            F.sum(f"{name}_clicks").alias(f"{name}_clicks"),
            F.sum(f"{name}_impressions").alias(f"{name}_impressions"),
            round_money(f"nvl2(sum({name}_clicks), {cost}, NULL)").alias(
                f"{name}_cost"
            ),
        ]
    issue = """
        CASE WHEN ad_clicks IS NULL THEN 'no_ad_rows'
             WHEN campaign_clicks IS NULL THEN 'no_campaign_row'
             WHEN campaign_clicks <> ad_clicks OR campaign_impressions <> ad_impressions
                  OR campaign_cost <> ad_cost THEN 'differs' END AS issue
    """
    return (
        campaign_deltas.unionByName(ad_deltas, allowMissingColumns=True)
        .groupBy("batch_time", "campaign_id")
        .agg(*sums)
        .selectExpr(
            "batch_time", "campaign_id", issue, "* EXCEPT (batch_time, campaign_id)"
        )
        .filter("issue IS NOT NULL")
    )


def find_outages(
    campaign_deltas: DataFrame, threshold_seconds: int = HOUR
) -> DataFrame:
    """Find gaps between batches longer than ``threshold_seconds``, and the batch that ended each.

    To avoid a global sort, batches are grouped into slots too short to contain such a gap, slots
    into spans, and spans into longer spans. Any two consecutive slots lie at the boundary between
    two consecutive spans with a common parent, so only siblings need to be sorted.
    """
    batches = campaign_deltas.groupBy("batch_time").agg(
        *aliased_exprs(interactions="sum(campaign_interactions)")
    )
    spans = (
        batches.withColumn("slot", time_bucket_index("batch_time", threshold_seconds))
        .withColumn("shift", explode(lit(list(_SPAN_SHIFTS))))
        .groupBy("shift", *aliased_exprs(span="shiftrightunsigned(slot, shift)"))
        .agg(
            *aliased_exprs(
                opening="min(struct(batch_time, interactions))",
                closing="max(batch_time)",
            )
        )
    )
    sibling_window = Window.partitionBy("shift", shiftrightunsigned("span", _SPAN_BITS))
    gap_micros = "(unix_micros(opening.batch_time) - unix_micros(gap_start))"
    return (
        spans.withColumn(
            "gap_start", lag("closing").over(sibling_window.orderBy("closing"))
        )
        .filter(f"{gap_micros} > {threshold_seconds * MICROS_PER_SECOND}")
        .selectExpr(
            "gap_start",
            "opening.batch_time AS gap_end",
            f"{gap_micros} div {MICROS_PER_SECOND} AS gap_seconds",
            "opening.interactions AS catchup_interactions",
        )
    )
