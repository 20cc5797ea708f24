"""Exact binomial probabilities and confidence bounds as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    sequence,
    struct,
    when,
)

_BISECTION_STEPS = 30


def binomial_cdf(successes: Column, trials: Column, prob: Column) -> Column:
    """Return P(X <= successes) for a success probability strictly between 0 and 1.

    Each term is computed from the previous one, and terms are summed in log space to avoid
    underflow.
    """

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc["term"] + log((trials - k + 1) / k * prob / (1 - prob))
        log_cdf = greatest(acc["total"], log_pmf) + log1p(
            exp(-F.abs(acc["total"] - log_pmf))
        )
        return struct(log_pmf.alias("term"), log_cdf.alias("total"))

    log_pmf_zero = trials * log1p(-prob)
    return aggregate(
        array_remove(sequence(lit(0), successes), 0),
        struct(log_pmf_zero.alias("term"), log_pmf_zero.alias("total")),
        add_term,
        lambda acc: least(exp(acc["total"]), lit(1.0)),
    )


def clopper_pearson_upper_bound(
    successes: Column, trials: Column, alpha: float
) -> Column:
    """Return the Clopper-Pearson upper bound: the success probability where the CDF is ``alpha``.

    The bound is found by bisection and overestimates the exact value by less than 1e-9.
    """

    def bisect_step(upper: Column, step: Column) -> Column:
        midpoint = upper - F.pow(lit(0.5), step)
        return when(
            binomial_cdf(successes, trials, midpoint) <= alpha, midpoint
        ).otherwise(upper)

    return aggregate(sequence(lit(1), lit(_BISECTION_STEPS)), lit(1.0), bisect_step)
