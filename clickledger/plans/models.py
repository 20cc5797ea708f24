"""Statistical and ML queries: CTR estimation, forecasting, segmentation and click prediction."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickledger.models.click_model import ClickModel, label_interactions
from clickledger.models.forecast import forecast_cost
from clickledger.models.hour_effects import adjust_for_hours
from clickledger.models.segments import segment_users
from clickledger.models.smoothing import smooth_ad_rates
from clickledger.sources.tables import read_table
from clickledger.workspace import checkpointed, generate_scratch_path


def smoothed_ad_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ad's underlying CTR, shrinking low-traffic ads toward the baseline rate."""
    return smooth_ad_rates(read_table(spark, data_dir, "ad_events"))


def hour_adjusted_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's CTR, controlling for the hours in which it ran."""
    return adjust_for_hours(read_table(spark, data_dir, "ad_events"))


def campaign_cost_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each campaign's daily cost for the next week from its last eight weeks."""
    return forecast_cost(read_table(spark, data_dir, "campaign_deltas"))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five segments, from casual to heavy, by impression and click activity."""
    return segment_users(read_table(spark, data_dir, "ad_events"))


def click_probability_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 2, 26, tzinfo=UTC),
) -> DataFrame:
    """Train on interactions before ``cutoff`` and predict click probabilities from then on.

    Logs the log loss of the model and of a constant baseline.
    """
    interactions = label_interactions(read_table(spark, data_dir, "ad_events"))
    is_before_cutoff = col("event_time") < lit(cutoff)
    model = ClickModel(spark, generate_scratch_path(spark, "click-model"))
    model.fit(interactions.filter(is_before_cutoff))
    predictions = checkpointed(model.score(interactions.filter(~is_before_cutoff)))
    model.evaluate(predictions)
    return predictions
