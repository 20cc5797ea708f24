"""Stateful running totals per campaign or ad, published after every micro-batch.

The state store holds one bounded-size entry per campaign or ad. Each batch upserts full totals,
so replaying a batch is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hll_sketch_estimate
from pyspark.sql.streaming import StreamingQuery

from clickledger.functions.expressions import aliased_exprs
from clickledger.functions.measures import IS_CLICK, round_money
from clickledger.operators.audience import filter_user_interactions, user_sketch
from clickledger.operators.messages import AD_METRIC_COLUMNS, parse_events
from clickledger.operators.metrics import compute_event_totals
from clickledger.operators.pricing import validate_rate_card
from clickledger.schemas import AD, CAMPAIGN, PRICE_TYPE, Level
from clickledger.stores.batches import Batch
from clickledger.stores.versioned import VersionedTable
from clickledger.streaming.runs import Run, start_foreach_batch


class _StreamingUpsertTable:
    """A table with one row per campaign or ad, into which a stream upserts the changed rows."""

    def __init__(self, spark: SparkSession, path: str, level: Level, schema: str):
        self._table = VersionedTable(spark, path, schema)
        self._level = level

    def read(self) -> DataFrame:
        """Return the totals as of the latest batch."""
        return self._table.read()

    def superseded(self) -> list[str]:
        return self._table.superseded()

    def _start(self, totals: DataFrame, run: Run, job: str) -> StreamingQuery:
        return start_foreach_batch(totals, self._publish, run, job, "update")

    def _publish(self, updates_df: DataFrame, batch: Batch) -> None:
        self._table.upsert(updates_df, self._level.ids)


class RunningTotals(_StreamingUpsertTable):
    """Cumulative metrics over all messages. Rounding is applied to the total, never per batch."""

    def __init__(self, spark: SparkSession, path: str, level: Level = AD):
        super().__init__(spark, path, level, level.totals_schema)

    def start(self, messages: DataFrame, run: Run) -> StreamingQuery:
        totals = compute_event_totals(
            parse_events(messages, AD_METRIC_COLUMNS), self._level
        )
        return self._start(totals, run, f"running {self._level.name} totals")


class LiveSpend(_StreamingUpsertTable):
    """Per-ad click spend at rate card prices, alongside the cost reported by producers."""

    SCHEMA = (
        f"campaign_id string, ad_id string, clicks bigint, cpc {PRICE_TYPE}, "
        "card_cost double, claimed_cost double"
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, AD, self.SCHEMA)

    def start(
        self, messages: DataFrame, rate_card: DataFrame, run: Run
    ) -> StreamingQuery:
        """Start the query. Fails if the rate card has duplicate (campaign, ad) keys."""
        spend = (
            parse_events(messages, AD_METRIC_COLUMNS)
            .filter(IS_CLICK)
            .groupBy(*AD.ids)
            .agg(
                *aliased_exprs(clicks="count(*)"),
                round_money("sum(cost_per_click)").alias("claimed_cost"),
            )
            .join(validate_rate_card(rate_card), list(AD.ids), "left")
            .withColumn("card_cost", round_money("clicks * cpc"))
        )
        return self._start(spend, run, "live spend")


class LiveReach(_StreamingUpsertTable):
    """Approximate distinct users and clickers per campaign, from two fixed-size HLL sketches."""

    SCHEMA = "campaign_id string, interactions bigint, reach bigint, clickers bigint"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, CAMPAIGN, self.SCHEMA)

    def start(self, messages: DataFrame, run: Run) -> StreamingQuery:
        events = parse_events(messages, ["event_type", "user_id", "campaign_id"])
        clicker_sketch = user_sketch(f"if({IS_CLICK}, user_id, NULL)")
        reach = (
            filter_user_interactions(events)
            .groupBy("campaign_id")
            .agg(
                *aliased_exprs(interactions="count(*)"),
                hll_sketch_estimate(user_sketch()).alias("reach"),
                hll_sketch_estimate(clicker_sketch).alias("clickers"),
            )
        )
        return self._start(reach, run, "live reach")
