"""Adjust campaign click rates for hour-of-day effects.

Expected clicks are interactions times the campaign rate times the hour factor. Given the 24
factors, each campaign's optimal rate has a closed form, so only the factors need fitting. This
takes a few Newton iterations, in each of which the executors aggregate their campaigns into a
24x24 matrix.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from clickledger.functions.expressions import aliased_exprs
from clickledger.functions.measures import HAS_TIME, IS_CLICK, IS_INTERACTION
from clickledger.functions.times import utc_hour
from clickledger.workspace import checkpointed

HOURS_PER_DAY = 24
_TOLERANCE = 1e-10
_MAX_PASSES = 100
_MAX_STEP_SIZE = 3.0


def _compute_fitted_clicks_and_jacobian(
    campaigns: DataFrame, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fitted clicks per hour and their Jacobian with respect to the log factors."""

    # Nested so it is pickled by value and executors do not need the package installed.
    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((HOURS_PER_DAY, HOURS_PER_DAY))
        for batch in batches:
            hourly_stats = batch.column("hours")
            hours, clicks, interactions = (
                field.to_numpy() for field in hourly_stats.flatten().flatten()
            )
            campaign_indices = np.repeat(
                np.arange(len(hourly_stats)), hourly_stats.value_lengths().to_numpy()
            )
            exposure = np.zeros((len(hourly_stats), HOURS_PER_DAY))
            exposure[campaign_indices, hours] = interactions * factors[hours]
            shares = exposure / exposure.sum(axis=1, keepdims=True)
            moments += (shares.T * np.bincount(campaign_indices, clicks)) @ shares
        yield pa.record_batch(
            [np.arange(moments.size), moments.ravel()], names=["cell", "moment"]
        )

    moments_df = (
        campaigns.filter("exists(hours, hour -> hour.clicks > 0)")
        .select("hours")
        .mapInArrow(compute_partition_moments, "cell bigint, moment double")
        .groupBy("cell")
        .sum("moment")
    )
    moments = np.array([moment for _, moment in sorted(moments_df.collect())]).reshape(
        HOURS_PER_DAY, HOURS_PER_DAY
    )
    fitted_clicks = moments.sum(axis=1)
    return fitted_clicks, np.diag(fitted_clicks) - moments


def _fit_hour_factors(campaigns: DataFrame) -> np.ndarray:
    """Fit hour factors to match observed clicks, scaled to an interaction-weighted mean of 1."""
    clicks = np.zeros(HOURS_PER_DAY)
    interactions = np.zeros(HOURS_PER_DAY)
    hourly_df = (
        campaigns.selectExpr("inline(hours)")
        .groupBy("hour_no")
        .sum("clicks", "interactions")
    )
    for hour, hour_clicks, hour_interactions in hourly_df.collect():
        clicks[hour], interactions[hour] = hour_clicks, hour_interactions
    if not clicks.any():
        return np.ones(HOURS_PER_DAY)

    scale = np.sqrt(np.maximum(clicks, 1))
    factors = clicks / np.maximum(interactions, 1)
    step = np.zeros(HOURS_PER_DAY)
    error = np.inf
    for _ in range(_MAX_PASSES):
        trial_factors = factors * np.exp(step)
        fitted_clicks, jacobian = _compute_fitted_clicks_and_jacobian(
            campaigns, trial_factors
        )
        trial_error = np.linalg.norm((clicks - fitted_clicks) / scale**2)
        if trial_error >= error:
            step /= 2
            continue
        factors, error = trial_factors, trial_error
        if error < _TOLERANCE:
            break
        # Factors are identifiable only up to a common scale, so the system has no unique solution.
        scaled_jacobian = jacobian / np.outer(scale, scale)
        step = (
            np.linalg.lstsq(
                scaled_jacobian, (clicks - fitted_clicks) / scale, rcond=1e-13
            )[0]
            / scale
        )
        step /= max(1, np.abs(step).max() / _MAX_STEP_SIZE)
    else:
        raise ArithmeticError(
            f"Hour factors still miss the clicks by a relative {error:.1e}"
        )
    return factors / np.average(factors, weights=interactions)


def adjust_for_hours(events: DataFrame) -> DataFrame:
    """Return counts, adjusted campaign CTR and hour factor per campaign and UTC hour of day."""
    campaigns_df = checkpointed(
        events.filter(f"{IS_INTERACTION} AND {HAS_TIME} AND campaign_id IS NOT NULL")
        .groupBy("campaign_id", utc_hour("event_time").alias("hour_no"))
        .agg(*aliased_exprs(clicks=f"count_if({IS_CLICK})", interactions="count(*)"))
        .groupBy("campaign_id")
        .agg(
            *aliased_exprs(hours="collect_list(struct(hour_no, clicks, interactions))")
        )
    )
    factors = lit(_fit_hour_factors(campaigns_df).tolist())
    clicks = "aggregate(hours, 0L, (total, hour) -> total + hour.clicks)"
    exposure = "aggregate(hours, 0D, (total, hour) -> total + hour.interactions * factors[hour.hour_no])"
    return (
        campaigns_df.withColumn("factors", factors)
        .withColumn(
            "adjusted_ctr", expr(f"coalesce(100 * try_divide({clicks}, {exposure}), 0)")
        )
        .selectExpr("campaign_id", "inline(hours)", "adjusted_ctr", "factors")
        .selectExpr("* EXCEPT (factors)", "factors[hour_no] AS hour_factor")
    )
