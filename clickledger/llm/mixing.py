"""Corpus resampling to match target domain weights, given probabilistic domain assignments.

A document with ``t`` tokens, posterior ``p`` and sampling rate ``r`` contributes an expected
``r t p`` tokens to the domains. The rates minimize the squared errors against the domain targets,
each divided by the domain's available tokens, and are bounded between zero and a cap.

The solver is projected gradient descent with Nesterov momentum. Rates are never materialized or
shuffled: tasks recompute them from the step history, which holds one value per domain per step,
and return one total per domain. With this error weighting, and each document's step divided by its
token count, a step size of one is always stable.
"""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from clickledger.llm.domains import TRAINING_ROWS, train_classifier
from clickledger.llm.texts import doc_key
from clickledger.workspace import stored

MAX_RATE = 4.0

# Convergence tolerance, as a fraction of the total target token count.
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 1_000


@dataclass(frozen=True)
class MixPlan:
    """Fitted sampling ``rates`` with the available, target and expected token counts per domain."""

    rates: DataFrame
    available: dict[str, float]
    wanted: dict[str, float]
    expected: dict[str, float]


@dataclass(frozen=True)
class _DescentHistory:
    """The uniform initial sampling rate, and the momentum and gradient of each descent step."""

    even: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rates = prev_rates = np.full(len(posteriors), self.even)
        for momentum, gradient in self.steps:
            updated = (
                rates
                + momentum * (rates - prev_rates)
                - (posteriors * gradient).sum(axis=1)
            )
            rates, prev_rates = updated.clip(0, self.max_rate), rates
        return rates


def _to_posterior_matrix(posteriors: pa.ListArray, num_domains: int) -> np.ndarray:
    return posteriors.flatten().to_numpy().reshape(len(posteriors), num_domains)


def _sum_tokens_by_domain(
    df: DataFrame, num_domains: int, history: _DescentHistory
) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_domains)
        for batch in batches:
            posteriors = _to_posterior_matrix(batch["posterior"], num_domains)
            totals += (
                history.rates(posteriors) * batch["n_tokens"].to_numpy() @ posteriors
            )
        yield pa.record_batch({"totals": pa.array([totals], pa.list_(pa.float64()))})

    partial_sums = df.select("n_tokens", "posterior").mapInArrow(
        sum_partition, "totals array<double>"
    )
    return sum((row.totals for row in partial_sums.collect()), np.zeros(num_domains))


def _run_gradient_descent(
    df: DataFrame, available: np.ndarray, target: np.ndarray, max_rate: float
) -> tuple[_DescentHistory, np.ndarray]:
    """Optimize the rates and return the descent history and expected token counts per domain."""
    history = _DescentHistory(
        float(min(target.sum() / available.sum(), max_rate)), max_rate
    )
    totals = prev_totals = history.even * available
    weights = np.divide(1, available, out=np.zeros_like(available), where=available > 0)
    steps_since_restart = 0
    for _ in range(_MAX_ITERATIONS):
        momentum = steps_since_restart / (steps_since_restart + 3)
        # Round off floating-point differences caused by partitioning.
        gradient = np.round(
            (totals + momentum * (totals - prev_totals) - target) * weights, 9
        )
        history = replace(history, steps=(*history.steps, (momentum, gradient)))
        prev_totals = totals
        totals = _sum_tokens_by_domain(df, len(target), history)
        delta = np.abs(totals - prev_totals).sum()
        residual = np.abs(totals - target).sum()
        is_stalled = delta <= _TOLERANCE * target.sum()
        if residual <= _TOLERANCE * target.sum() or (
            is_stalled and not steps_since_restart
        ):
            return history, totals
        # Restart momentum on overshoot, or on a stall to tell a turning point from convergence.
        loss_increased = (totals - target) ** 2 @ weights > (
            prev_totals - target
        ) ** 2 @ weights
        steps_since_restart = (
            0 if loss_increased or is_stalled else steps_since_restart + 1
        )
    raise RuntimeError(f"The sampling rates did not settle in {_MAX_ITERATIONS} steps")


def _compute_target_weights(
    domains: list[str],
    available: np.ndarray,
    targets: Mapping[str, float],
    ceilings: Collection[str],
) -> np.ndarray:
    """Return target weights, zeroing empty domains and capping ceilings at their natural share."""
    weights = np.array([targets.get(domain, 0.0) for domain in domains]) * (
        available > 0
    )
    is_fixed = (weights > 0) & ~np.array(
        [domain in ceilings for domain in domains], bool
    )
    if not is_fixed.any():
        return weights
    natural_weights = available * weights[is_fixed].sum() / available[is_fixed].sum()
    return np.where(is_fixed, weights, np.minimum(weights, natural_weights))


def fit_sampling_rates(
    classified: DataFrame,
    domains: list[str],
    targets: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = MAX_RATE,
    ceilings: Collection[str] = (),
) -> MixPlan:
    """Fit a sampling ``rate`` for each row from its ``n_tokens`` and domain ``posterior``.

    ``targets`` are relative weights. Omitted domains get zero weight, and the weights of domains
    without tokens are redistributed. ``total_tokens`` defaults to the largest total that every
    target domain can supply at ``max_rate``, capped at the corpus size. Infeasible targets are
    approximated as closely as possible. If no target domain has tokens, all rates are
    ``min(1, max_rate)``.

    For domains in ``ceilings``, the weight is an upper bound. A domain below its bound keeps its
    natural share instead of being upsampled or forcing the others to be downsampled.

    The input is scanned once per iteration, so materialize it if it is expensive to compute.
    """
    if not targets or min(targets.values()) < 0 or not 0 < max_rate < float("inf"):
        raise ValueError(
            "There must be targets, none negative, and a positive, finite cap"
        )
    if total_tokens is not None and total_tokens <= 0:
        raise ValueError("The total must be positive")
    available = _sum_tokens_by_domain(
        classified, len(domains), _DescentHistory(1.0, max_rate)
    )
    weights = _compute_target_weights(domains, available, targets, ceilings)
    if weights.any():
        weights = weights / weights.sum()
        max_total = (max_rate * available[weights > 0] / weights[weights > 0]).min()
        target_tokens = weights * (
            total_tokens or float(f"{min(max_total, available.sum()):.9g}")
        )
        history, expected = _run_gradient_descent(
            classified, available, target_tokens, max_rate
        )
    else:
        history = _DescentHistory(float(min(1, max_rate)), max_rate)
        target_tokens, expected = weights, history.even * available

    @arrow_udf("double")
    def compute_rate(posteriors: pa.Array) -> pa.Array:
        return pa.array(history.rates(_to_posterior_matrix(posteriors, len(domains))))

    totals = (
        dict(zip(domains, tokens.tolist()))
        for tokens in (available, target_tokens, expected)
    )
    return MixPlan(classified.withColumn("rate", compute_rate("posterior")), *totals)


def _sample_copy_count(seed: int) -> Column:
    """Stochastically round the rate. The result is deterministic for a given document and seed."""
    uniform = shiftrightunsigned(xxhash64("doc_key", lit(seed)), 11) / 2.0**53
    return (floor("rate") + (uniform < col("rate") % 1).cast("int")).cast("int")


def plan_mix(
    docs: DataFrame,
    labels: DataFrame,
    targets: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = MAX_RATE,
    seed: int = 0,
    training_rows: int = TRAINING_ROWS,
    ceilings: Collection[str] = (),
) -> MixPlan:
    """Classify all documents, fit their sampling rates to the targets and sample copy counts.

    ``labels`` maps a subset of ``doc_id`` values to a ``domain``; the classifier trains on up to
    ``training_rows`` of them. The plan's ``rates`` has one row per document: ``doc_id``,
    ``doc_key``, ``n_tokens``, ``posterior`` keyed by domain, ``rate`` and ``copies``.
    See ``fit_sampling_rates`` for ``targets``, ``total_tokens`` and ``ceilings``.

    Null and empty texts have no tokens, and their rate comes from the intercept-only prediction.
    Texts are never truncated. Duplicate rows are all counted and share the same random draw, and
    a null id is treated like any other id. Without usable labels, every document is sampled once.
    Empty input yields an empty plan.
    """
    classifier = train_classifier(docs, labels, training_rows)
    classified = stored(classifier.classify(docs), "posteriors")
    plan = fit_sampling_rates(
        classified, classifier.domains, targets, total_tokens, max_rate, ceilings
    )
    posterior_map = map_from_arrays(
        lit(classifier.domains).cast("array<string>"), "posterior"
    )
    rates = plan.rates.withColumns(
        {"posterior": posterior_map, "copies": _sample_copy_count(seed)}
    )
    return MixPlan(rates, plan.available, plan.wanted, plan.expected)


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Replicate or drop each document according to its copy count, preserving all columns."""
    copy_counts = plan.rates.filter("copies > 0").select("doc_key", "copies").distinct()
    joined = docs.select(doc_key(), struct("*").alias("row")).join(
        copy_counts, "doc_key"
    )
    return joined.selectExpr("row", "explode(sequence(1, copies))").select("row.*")
