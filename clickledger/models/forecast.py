"""Forecast each campaign's daily cost for one week from its trend and weekly seasonality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.expressions import aliased_exprs
from clickledger.functions.times import utc_date
from clickledger.operators.trends import compute_daily_sums


def forecast_cost(campaign_deltas: DataFrame, weeks: int = 8) -> DataFrame:
    """Forecast seven days of cost per campaign, starting on the latest stored date.

    The model is a least-squares fit with one slope and an intercept per weekday, trained on the
    preceding ``weeks`` weeks and excluding the latest date. Using whole weeks gives a closed-form
    solution: the slope comes from regressing cost on the centred week index, and each weekday's
    line passes through its mean. Both are plain sums to which days without cost contribute zero,
    so all campaigns are fitted in one aggregation.
    """
    if weeks < 2:
        raise ValueError("A trend takes at least two weeks to fit")
    latest_date = campaign_deltas.agg(F.max(utc_date("batch_time"))).scalar()
    mean_week = (weeks - 1) / 2
    sum_of_squares = 7 * sum((week - mean_week) ** 2 for week in range(weeks))
    mean_exprs = ", ".join(
        f"sum(if(day % 7 = {weekday}, cost, 0)) / {weeks}" for weekday in range(7)
    )
    return (
        compute_daily_sums(campaign_deltas.filter("campaign_id IS NOT NULL"))
        .withColumn("today", latest_date)
        .selectExpr(
            "campaign_id",
            "today",
            f"datediff(metric_date, today) + {7 * weeks} AS day",
            "double(coalesce(cost, 0)) AS cost",
        )
        .filter(f"day >= 0 AND day < {7 * weeks}")
        .groupBy("campaign_id")
        .agg(
            *aliased_exprs(
                today="max(today)",
                weekly_slope=f"sum((day div 7 - {mean_week}) * cost) / {sum_of_squares}",
                weekday_means=f"array({mean_exprs})",
            )
        )
        .selectExpr("*", "posexplode(weekday_means) AS (ahead, mean)")
        .selectExpr(
            "campaign_id",
            "date_add(today, ahead) AS forecast_date",
            f"greatest(mean + weekly_slope * {weeks - mean_week}, 0) AS forecast_cost",
        )
    )
