"""Budget pacing. A *flight* is a campaign over an inclusive range of UTC dates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from clickledger.functions.expressions import aliased_exprs
from clickledger.functions.measures import round_money
from clickledger.functions.times import utc_date
from clickledger.schemas import EXACT_COST_TYPE

FLIGHT_KEY = ("campaign_id", "first_date", "last_date")

# These expressions use integer millionths of the currency unit so that division by days is exact.
_PROJECTED_SPEND = """
    if(days_elapsed > 0,
       (2 * spent_units * days + if(spent < 0, -10000L, 10000L) * days_elapsed)
           div (20000L * days_elapsed) * 0.01BD,
       NULL)
"""
_PROJECTED_EXHAUSTION_DATE = """
    if(spent > 0 AND spent_units * days >= budget_units * days_elapsed,
       date_add(first_date, int((budget_units * days_elapsed - 1) div spent_units)),
       NULL)
"""
_PACING_STATUS = """
    CASE WHEN days_elapsed = 0 THEN 'not_started'
         WHEN ran_out IS NOT NULL THEN 'exhausted'
         WHEN run_out_date < last_date THEN 'runs_out_early'
         ELSE 'ok' END
"""


def flights(bookings: DataFrame) -> DataFrame:
    """Sum ``budget`` per flight, ignoring incomplete or invalid bookings."""
    valid_bookings = bookings.dropna().filter("budget > 0 AND first_date <= last_date")
    return valid_bookings.groupBy(*FLIGHT_KEY).agg(F.sum("budget").alias("budget"))


def daily_cost(campaign_deltas: DataFrame) -> DataFrame:
    """Aggregate deltas to ``campaign_id, day, cost``. Null and non-finite costs count as 0."""
    cost = f"nvl(sum(try_cast(campaign_cost AS {EXACT_COST_TYPE})), 0)"
    day = utc_date("batch_time").alias("day")
    return campaign_deltas.groupBy("campaign_id", day).agg(*aliased_exprs(cost=cost))


def join_flight_costs(
    flight_budgets: DataFrame, costs: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each flight to its campaign's aggregated costs whose ``day`` is in its date range."""
    join_condition = "campaign_id = spender AND day BETWEEN first_date AND last_date"
    renamed_costs = costs.withColumnRenamed("campaign_id", "spender")
    return flight_budgets.join(renamed_costs, expr(join_condition), how).drop("spender")


def compute_budget_pacing(
    bookings: DataFrame, campaign_deltas: DataFrame, as_of: date
) -> DataFrame:
    """Compute each flight's spend through ``as_of`` and project it from its mean daily spend."""
    as_of_sql = f"DATE '{as_of.isoformat()}'"
    cumulative_cost = (
        f"sum(cost) OVER (PARTITION BY {', '.join(FLIGHT_KEY)} ORDER BY day)"
    )
    return (
        join_flight_costs(
            flights(bookings), daily_cost(campaign_deltas).filter(f"day <= {as_of_sql}")
        )
        .withColumn("so_far", expr(cumulative_cost))
        .groupBy(*FLIGHT_KEY, "budget")
        .agg(
            *aliased_exprs(
                spent="nvl(sum(cost), 0)",
                ran_out="min(if(so_far >= budget, day, NULL))",
            )
        )
        .select(
            "*",
            *aliased_exprs(
                days="datediff(last_date, first_date) + 1",
                days_elapsed=f"greatest(datediff(least(last_date, {as_of_sql}), first_date) + 1, 0)",
                spent_units="CAST(spent * 1000000 AS decimal(38, 0))",
                budget_units="CAST(budget * 1000000 AS decimal(38, 0))",
            ),
        )
        .withColumn(
            "run_out_date", expr(f"coalesce(ran_out, {_PROJECTED_EXHAUSTION_DATE})")
        )
        .select(
            *FLIGHT_KEY,
            round_money("budget").alias("budget"),
            "days_elapsed",
            round_money("spent").alias("spent"),
            round_money(_PROJECTED_SPEND).alias("projected_spend"),
            "run_out_date",
            *aliased_exprs(status=_PACING_STATUS),
        )
    )
