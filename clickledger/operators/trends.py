"""Campaign trends by UTC calendar period.

The history is aggregated to one row per campaign and day or week before window functions run.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, first, lead, unix_date, weekday

from clickledger.functions.measures import (
    HAS_TIME,
    ctr,
    delta_sums,
    round_money_or_zero,
    rate_z_score,
)
from clickledger.functions.times import utc_date, utc_hour
from clickledger.operators.metrics import aggregate_event_metrics
from clickledger.schemas import CAMPAIGN


def compute_daily_sums(campaign_deltas: DataFrame) -> DataFrame:
    """Sum deltas per campaign and ``metric_date``. Dates without data are omitted."""
    metric_date = utc_date("batch_time").alias("metric_date")
    return campaign_deltas.groupBy("campaign_id", metric_date).agg(
        *delta_sums(CAMPAIGN)
    )


def _campaign_date_window() -> WindowSpec:
    return Window.partitionBy("campaign_id").orderBy(unix_date("metric_date"))


def _fill_missing_days(daily_sums: DataFrame) -> DataFrame:
    """Zero-fill missing dates between each campaign's first and last date."""
    fill_end_date = "coalesce(date_sub(next_date, 1), stored_date)"
    measures = ("clicks", "interactions", "cost")
    return (
        daily_sums.withColumn(
            "next_date", lead("metric_date").over(_campaign_date_window())
        )
        .withColumnRenamed("metric_date", "stored_date")
        .selectExpr(
            "*",
            f"explode(sequence(0, datediff({fill_end_date}, stored_date))) AS later",
        )
        .selectExpr(
            "campaign_id",
            "date_add(stored_date, later) AS metric_date",
            *(f"if(later = 0, {name}, 0) AS {name}" for name in measures),
        )
    )


def compute_daily_trend(campaign_deltas: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per campaign with cumulative cost and rolling 7-day CTR."""
    rolling_window = _campaign_date_window().rangeBetween(-6, 0)
    window_sums = {
        "spent": F.sum("cost").over(_campaign_date_window()),
        "week_clicks": F.sum("clicks").over(rolling_window),
        "week_interactions": F.sum("interactions").over(rolling_window),
    }
    return (
        _fill_missing_days(compute_daily_sums(campaign_deltas))
        .withColumns(window_sums)
        .select(
            "campaign_id",
            "metric_date",
            "clicks",
            "interactions",
            round_money_or_zero("cost").alias("cost"),
            round_money_or_zero("spent").alias("cost_to_date"),
            ctr("week_clicks", "week_interactions").alias("ctr_7d"),
        )
    )


def compute_week_over_week(campaign_deltas: DataFrame) -> DataFrame:
    """Compare each campaign's weekly metrics with the previous calendar week (Monday start)."""
    metric_date = utc_date("batch_time")
    previous_week_window = (
        Window.partitionBy("campaign_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )

    def compute_change(measure: str) -> Column:
        return F.round(col(measure) - first(measure).over(previous_week_window), 2)

    return (
        campaign_deltas.groupBy(
            "campaign_id",
            date_sub(metric_date, weekday(metric_date)).alias("week_start"),
        )
        .agg(*delta_sums(CAMPAIGN))
        .withColumns({"cost": round_money_or_zero("cost"), "ctr": ctr()})
        .select("campaign_id", "week_start", "clicks", "interactions", "cost", "ctr")
        .withColumns(
            {"cost_change": compute_change("cost"), "ctr_change": compute_change("ctr")}
        )
    )


def detect_ctr_anomalies(
    campaign_deltas: DataFrame, min_z: float = 3.0, min_interactions: int = 30
) -> DataFrame:
    """Return the days when a campaign's CTR deviates significantly from the previous seven days."""
    baseline_window = _campaign_date_window().rangeBetween(-7, -1)
    baseline_sums = {
        "base_clicks": F.sum("clicks").over(baseline_window),
        "base_interactions": F.sum("interactions").over(baseline_window),
    }
    return (
        compute_daily_sums(campaign_deltas)
        .select("campaign_id", "metric_date", "clicks", "interactions")
        .withColumns(baseline_sums)
        .withColumn("z_score", rate_z_score("clicks", "interactions", *baseline_sums))
        .filter(f"least(interactions, base_interactions) >= {min_interactions}")
        .filter(f"abs(z_score) > {min_z}")
    )


def aggregate_by_hour_of_week(events: DataFrame) -> DataFrame:
    """Aggregate campaign metrics by weekday (1 is Monday) and hour of the event time."""
    return aggregate_event_metrics(
        events.filter(HAS_TIME),
        "campaign_id",
        (weekday(utc_date("event_time")) + 1).alias("weekday_no"),
        utc_hour("event_time").alias("hour_no"),
    )
