"""Budget queries: pacing per campaign flight and streaming alerts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators.budgets import compute_budget_pacing
from clickledger.plans.shared_sql import PARSED_CTE, round_to_cents, exact, to_utc
from clickledger.sources.tables import open_message_topic, read_table
from clickledger.streaming.budget_alerts import BudgetAlerts
from clickledger.streaming.replay import Replay
from clickledger.streaming.runs import Run, await_termination
from clickledger.workspace import generate_scratch_path

# Defines the CTEs ``flights`` and ``flight_days``, which joins each flight to its stored daily cost.
_FLIGHT_DAYS_CTE = f"""
    flights AS (
        SELECT campaign_id, first_date, last_date, sum(budget) AS budget FROM campaign_budgets
        WHERE campaign_id IS NOT NULL AND budget > 0 AND first_date <= last_date GROUP BY ALL
    ),
    daily AS (
        SELECT campaign_id AS spender, {to_utc("batch_time")}::DATE AS day,
            coalesce(sum({exact("campaign_cost")}), 0) AS cost
        FROM campaign_deltas GROUP BY ALL
    ),
    flight_days AS (
        FROM flights
        LEFT JOIN daily ON campaign_id = spender AND day BETWEEN first_date AND last_date
    )
"""


def campaign_budget_pacing(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 3, 2)
) -> DataFrame:
    """Compare each flight's spend to date with its budget and project the exhaustion date."""
    budgets = read_table(spark, data_dir, "campaign_budgets")
    return compute_budget_pacing(
        budgets, read_table(spark, data_dir, "campaign_deltas"), as_of
    )


CAMPAIGN_BUDGET_PACING_SQL = f"""
    WITH {_FLIGHT_DAYS_CTE},
    running AS (
        SELECT *, day <= '2024-03-02' AS is_past,
            sum(cost) OVER (PARTITION BY campaign_id, first_date, last_date ORDER BY day) AS so_far
        FROM flight_days
    ),
    standing AS (
        SELECT campaign_id, first_date, last_date, budget AS booked,
            last_date - first_date + 1 AS days,
            greatest(least(last_date, DATE '2024-03-02') - first_date + 1, 0)::INT AS elapsed,
            coalesce(sum(cost) FILTER (is_past), 0) AS used,
            min(day) FILTER (is_past AND so_far >= budget) AS ran_out
        FROM running GROUP BY campaign_id, first_date, last_date, budget
    )
    SELECT campaign_id, first_date, last_date, {round_to_cents("booked")} AS budget,
        elapsed AS days_elapsed, {round_to_cents("used")} AS spent,
        sign(used) * ((abs(used * 1000000)::HUGEINT * days // nullif(elapsed, 0) + 5000) // 10000)
            / 100 AS projected_spend,
        coalesce(ran_out, first_date - 1 + list_min([
            n::INT FOR n IN range(elapsed + 1, days + 1)
            IF elapsed > 0 AND used * n >= booked * elapsed
        ])) AS run_out_date,
        CASE WHEN elapsed = 0 THEN 'not_started' WHEN run_out_date <= '2024-03-02' THEN 'exhausted'
             WHEN run_out_date < last_date THEN 'runs_out_early' ELSE 'ok' END AS status
    FROM standing
"""


def stream_budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming alerts raised when a flight's spend reaches 80% and 100% of its budget.

    The stream is restarted during the replay.
    """
    scratch_dir = generate_scratch_path(spark, "budget-alerts")
    budgets = read_table(spark, data_dir, "campaign_budgets")
    alerts = BudgetAlerts(
        scratch_dir, budgets, read_table(spark, data_dir, "campaign_deltas")
    )
    for messages in Replay.in_order(open_message_topic(spark, data_dir), scratch_dir):
        await_termination(
            alerts.start(messages, Run.catch_up(f"{scratch_dir}/progress"))
        )
    alerts.finish()
    return alerts.read()


STREAM_BUDGET_ALERTS_SQL = f"""
    WITH {PARSED_CTE}, {_FLIGHT_DAYS_CTE},
    opened AS (
        SELECT campaign_id, first_date, last_date, budget AS booked,
            coalesce(sum(cost), 0) AS opening
        FROM flight_days GROUP BY ALL
    ),
    slots AS (
        SELECT campaign_id, time_bucket(INTERVAL 5 SECONDS, arrived) AS slot,
            coalesce(sum(cost_per_click), 0) AS cost
        FROM parsed WHERE event_type = 'click' GROUP BY ALL
    ),
    checks AS (
        SELECT *, unnest([80, 100]) AS threshold_pct, opening + sum(cost) OVER (
            PARTITION BY campaign_id, first_date, last_date ORDER BY slot
        ) AS used
        FROM opened JOIN slots USING (campaign_id) WHERE slot::DATE BETWEEN first_date AND last_date
    )
    SELECT campaign_id, first_date, last_date, threshold_pct, {round_to_cents("booked")} AS budget,
        min(slot) + INTERVAL 5 SECONDS AS alert_time, {round_to_cents("arg_min(used, slot)")} AS spent
    FROM checks
    WHERE 100 * opening < threshold_pct * booked AND 100 * used >= threshold_pct * booked
    GROUP BY campaign_id, first_date, last_date, threshold_pct, booked
"""
