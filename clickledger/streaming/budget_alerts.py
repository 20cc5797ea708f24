"""Track each flight's spend in real time and alert once per budget threshold reached."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from clickledger.functions.expressions import aliased_exprs
from clickledger.functions.measures import IS_CLICK, round_money
from clickledger.functions.times import time_bucket_start, utc_date
from clickledger.operators.budgets import (
    FLIGHT_KEY,
    daily_cost,
    flights,
    join_flight_costs,
)
from clickledger.operators.messages import CAMPAIGN_METRIC_COLUMNS, parse_events
from clickledger.schemas import EXACT_COST_TYPE
from clickledger.stores.batches import Batch
from clickledger.stores.merge_on_read import MergeOnReadTable
from clickledger.stores.versioned import VersionedTable
from clickledger.streaming.runs import BATCH_SECONDS, Run, start_foreach_batch
from clickledger.workspace import cached, checkpointed

_ALERT_SCHEMA = (
    "campaign_id string, first_date date, last_date date, threshold_pct int, budget double, "
    "alert_time timestamp, spent double"
)
_DAILY_SCHEMA = f"campaign_id string, day date, cost {EXACT_COST_TYPE}"


def _aggregate_spend(spend: DataFrame) -> DataFrame:
    return spend.groupBy("campaign_id", "day", "slot").agg(
        *aliased_exprs(cost="nvl(sum(cost), 0)")
    )


class BudgetAlerts:
    """Appends an alert when a flight's spend first reaches a budget threshold it started below.

    Spend is initialized from the campaign ``history`` given at the first start, and each click's
    cost is added on its arrival date. Thresholds are evaluated per five-second arrival window
    (``slot``) once a later message closes that window, so micro-batch boundaries do not matter.
    A late message for a closed window still counts and is evaluated immediately.

    The state between batches is one row per campaign and date, plus the rows of the open window.
    """

    def __init__(
        self,
        path: str,
        bookings: DataFrame,
        history: DataFrame,
        thresholds: Sequence[int] = (80, 100),
    ):
        spark = bookings.sparkSession
        self._thresholds = sorted(set(thresholds))
        self._alerts = MergeOnReadTable(
            spark, f"{path}/alerts", _ALERT_SCHEMA, lambda df: df
        )
        self._spend = VersionedTable(
            spark, f"{path}/spend", f"{_DAILY_SCHEMA}, slot timestamp"
        )
        opening_spend = VersionedTable(spark, f"{path}/opening", _DAILY_SCHEMA)
        opening_spend.append(daily_cost(history), Batch("history", 0))
        by_flight = join_flight_costs(flights(bookings), opening_spend.read()).groupBy(
            *FLIGHT_KEY, "budget"
        )
        self._flights = checkpointed(
            by_flight.agg(*aliased_exprs(opening="nvl(sum(cost), 0)"))
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def start(self, messages: DataFrame, run: Run) -> StreamingQuery:
        """Start the alert query. Messages are expected in ``broker_time`` order."""
        spend = parse_events(messages, CAMPAIGN_METRIC_COLUMNS).select(
            "campaign_id",
            utc_date("broker_time").alias("day"),
            time_bucket_start("broker_time", BATCH_SECONDS).alias("slot"),
            *aliased_exprs(cost=f"if({IS_CLICK}, cost_per_click, 0)"),
        )
        return start_foreach_batch(spend, self._add, run, "budget alerts")

    def finish(self) -> None:
        """Evaluate the final window. Call once the stream has stopped and no more data will come."""
        self._alert(self._spend.read(), col("slot").isNotNull())

    def _add(self, spend: DataFrame, batch: Batch) -> None:
        if self._spend.has_batch(batch):
            return
        with cached(
            _aggregate_spend(self._spend.read().unionByName(spend))
        ) as total_spend:
            latest_slot = total_spend.selectExpr("max(unix_seconds(slot))").first()[0]
            is_closed = unix_seconds("slot") < lit(latest_slot)
            # Write alerts before state: after a crash in between, the replay skips existing alerts.
            self._alert(total_spend, is_closed)
            next_state = total_spend.withColumn("slot", when(~is_closed, col("slot")))
            self._spend.replace(_aggregate_spend(next_state), batch=batch)

    def _alert(self, spend: DataFrame, is_closed: Column) -> None:
        prior_spend = (
            join_flight_costs(self._flights, spend.filter("slot IS NULL"))
            .groupBy(*self._flights.columns)
            .agg(*aliased_exprs(before="opening + nvl(sum(cost), 0)"))
        )
        running_total = f"before + sum(cost) OVER (PARTITION BY {', '.join(FLIGHT_KEY)} ORDER BY slot)"
        alerts = (
            join_flight_costs(prior_spend, spend.filter(is_closed), "inner")
            .withColumn("spent", expr(running_total))
            .withColumn(
                "threshold_pct", explode(lit(self._thresholds).cast("array<int>"))
            )
            .filter("100 * opening < threshold_pct * budget")
            .filter("100 * spent >= threshold_pct * budget")
            .groupBy(
                *FLIGHT_KEY, "threshold_pct", round_money("budget").alias("budget")
            )
            .agg(
                *aliased_exprs(
                    alert_time=f"min(slot) + INTERVAL {BATCH_SECONDS} SECONDS"
                ),
                round_money("min_by(spent, slot)").alias("spent"),
            )
        )
        self._alerts.add(
            alerts.join(self.read(), [*FLIGHT_KEY, "threshold_pct"], "left_anti")
        )
