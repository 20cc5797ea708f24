"""Estimate each ad's click rate using empirical Bayes with a beta prior shared by all ads."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from clickledger.functions.expressions import aliased_exprs
from clickledger.functions.measures import IS_CLICK, IS_INTERACTION
from clickledger.schemas import AD
from clickledger.workspace import checkpointed

# Lower and upper bounds for the prior's alpha and beta.
WEAKEST, STRONGEST = 0.01, 10_000.0

_GRID_POINTS = 25
_GRID_REFINEMENTS = 7
_BISECTION_STEPS = 50

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma with its asymptotic series, shifting ``x`` up for ten-digit accuracy."""
    shifted = x + 8
    tail = (
        1 / (2 * shifted)
        + 1 / (12 * shifted**2)
        - 1 / (120 * shifted**4)
        + 1 / (252 * shifted**6)
    )
    return np.log(shifted) - tail - sum(1 / (x + offset) for offset in range(8))


class _Histogram(NamedTuple):
    """Number of ads for each distinct count value."""

    values: np.ndarray
    ads: np.ndarray

    def rise(self, func: Callable, params: np.ndarray) -> np.ndarray:
        """Sum ``func(count + p) - func(p)`` over all ads for each parameter p."""
        param_column = params[:, None]
        return (func(self.values + param_column) - func(param_column)) @ self.ads


def _build_histograms(counts: DataFrame) -> list[_Histogram]:
    """Build click, impression and interaction histograms, the likelihood's sufficient statistics.

    For N events, the distinct count values sum to at most N, so each histogram has at most about
    sqrt(2 N) entries regardless of the number of ads: 1.4 million for a trillion events.
    """
    table = (
        counts.selectExpr(
            "posexplode(array(clicks, interactions - clicks, interactions))"
        )
        .groupBy("pos", "col")
        .count()
        .toArrow()
        .sort_by("col")
    )
    metric_ids, values, ad_counts = (
        column.to_numpy().astype(float) for column in table.columns
    )
    return [
        _Histogram(values[metric_ids == i], ad_counts[metric_ids == i])
        for i in range(3)
    ]


def _find_optimal_alphas(
    clicks: _Histogram, impressions: _Histogram, concentrations: np.ndarray
) -> np.ndarray:
    """Find the best alpha per ``alpha + beta`` by bisection; the log-likelihood is concave in it."""
    low = np.maximum(WEAKEST, concentrations - STRONGEST)
    high = np.minimum(STRONGEST, concentrations - WEAKEST)
    for _ in range(_BISECTION_STEPS):
        alphas = (low + high) / 2
        is_increasing = clicks.rise(_digamma, alphas) > impressions.rise(
            _digamma, concentrations - alphas
        )
        low = np.where(is_increasing, alphas, low)
        high = np.where(is_increasing, high, alphas)
    return (low + high) / 2


def fit_prior(counts: DataFrame) -> tuple[float, float]:
    """Fit beta-binomial alpha and beta to ``clicks`` and ``interactions`` by maximum likelihood.

    The concentration ``alpha + beta`` is found by coarse-to-fine grid search, since the
    log-likelihood is not necessarily concave in it.
    """
    clicks, impressions, interactions = _build_histograms(counts)
    low, high = 2 * WEAKEST, 2 * STRONGEST
    for _ in range(_GRID_REFINEMENTS):
        concentrations = np.geomspace(low, high, _GRID_POINTS)
        alphas = _find_optimal_alphas(clicks, impressions, concentrations)
        log_likelihoods = (
            clicks.rise(_log_gamma, alphas)
            + impressions.rise(_log_gamma, concentrations - alphas)
            - interactions.rise(_log_gamma, concentrations)
        )
        best_idx = int(log_likelihoods.argmax())
        low = concentrations[max(best_idx - 1, 0)]
        high = concentrations[min(best_idx + 1, _GRID_POINTS - 1)]
    alpha, beta = np.clip(
        [alphas[best_idx], concentrations[best_idx] - alphas[best_idx]],
        WEAKEST,
        STRONGEST,
    )
    return float(alpha), float(beta)


def smooth_ad_rates(events: DataFrame) -> DataFrame:
    """Return each ad's smoothed CTR in percent. Low-traffic ads shrink most to the prior mean."""
    counts_df = checkpointed(
        events.filter(IS_INTERACTION)
        .dropna(subset=AD.ids)
        .groupBy(*AD.ids)
        .agg(*aliased_exprs(clicks=f"count_if({IS_CLICK})", interactions="count(*)"))
    )
    alpha, beta = fit_prior(counts_df)
    smoothed_ctr = (
        "100 * (clicks + prior_alpha) / (interactions + prior_alpha + prior_beta)"
    )
    with_prior_df = counts_df.withColumns(
        {"prior_alpha": lit(alpha), "prior_beta": lit(beta)}
    )
    return with_prior_df.withColumn("smoothed_ctr", expr(smoothed_ctr))
