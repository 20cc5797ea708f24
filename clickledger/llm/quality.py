"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Each rule has a fixed grid of cutoffs from lenient to strict, and a *level* selects the same grid
index for every rule. The grids are independent of the labels, so all labelled documents can serve
as a holdout set.

For each stratum and level, an exact binomial test checks whether the combined rules exceed the
tolerated false rejection rate. Levels are nested, so this is fixed-sequence testing with a single
error budget, which is split across strata (Bonferroni correction). Each rule then uses the passing
level that best separates bad documents from good ones. The result cannot reject more documents
than the strictest passing level, so the guarantee still holds. This follows "Learn then Test"
(Angelopoulos et al., 2021).

Only built-in functions run on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_min,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    sequence,
    size,
    when,
)

from clickledger.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from clickledger.llm.quality_signals import compute_text_signals
from clickledger.llm.texts import doc_id, doc_key, exclude_docs
from clickledger.operators.lookup import join_lookup
from clickledger.workspace import Scratch, stored

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
LEVELS = 32

# Sentinel rule name for all rules combined.
_ALL_RULES = ""


class QualityRule(NamedTuple):
    """Reject a document if ``measure``, a SQL expression on signals, exceeds a positive cutoff."""

    name: str
    measure: str
    lenient: float
    strict: float

    def ladder(self) -> str:
        ratio = (self.strict / self.lenient) ** (1 / (LEVELS - 1))
        return f"array({', '.join(f'{self.lenient * ratio**n:.6g}D' for n in range(LEVELS))})"

    def first_rejecting_level(self) -> Column:
        """Return the lowest rejecting level (1 to ``LEVELS``), or ``LEVELS + 1`` if none."""
        num_exceeded_sql = (
            f"size(filter({self.ladder()}, cutoff -> ({self.measure}) > cutoff))"
        )
        return expr(f"{LEVELS + 1} - {num_exceeded_sql}")


QUALITY_RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 1.0, 0.05),
    QualityRule("non_letters", "try_divide(n_non_letters, word_chars)", 0.7, 0.15),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.8, 0.15),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 30.0, 10.0),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.95, 0.3),
    QualityRule(
        "few_different_words",
        "1 - try_divide(ln(n_distinct_words), ln(n_words))",
        0.7,
        0.2,
    ),
)


@dataclass(frozen=True)
class FalseRejectionGuarantee:
    """A limit on every stratum's false rejection rate that holds with probability ``confidence``.

    It applies to documents that pass the base rules, and assumes that the labelled good documents
    are an independent sample of the good documents among them.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "The share must lie between 0 and 1, the confidence above a half"
            )


def _fails_base_rules() -> Column:
    return expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )


def _count_rejections(
    signals: DataFrame, labels: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Count rejected ``good`` and ``bad`` labelled documents per stratum, rule and level."""
    doc_labels = labels.groupBy(doc_id()).agg(
        (F.min(col("quality").cast("int")) > 0).alias("good")
    )
    holdout = signals.filter(~_fails_base_rules()).join(doc_labels.dropna(), "doc_id")
    rule_names = lit([rule.name for rule in rules] + [_ALL_RULES])
    levels = array(*(rule.first_rejecting_level() for rule in rules))
    level_by_rule = map_from_arrays(
        rule_names, array_append("levels", array_min("levels"))
    )
    return (
        holdout.select("doc_key", "stratum", "good", levels.alias("levels"))
        .distinct()
        .select("stratum", "good", explode(level_by_rule).alias("rule", "since"))
        .groupBy("stratum", "rule", "since")
        .agg(count_if("good").alias("good"), count_if(~col("good")).alias("bad"))
        .withColumn("level", explode(sequence("since", lit(LEVELS + 1))))
        .groupBy("stratum", "rule", "level")
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    )


def _find_passing_levels(
    rejections: DataFrame, max_rate: float, alpha: float
) -> DataFrame:
    """Return each stratum's levels with a false rejection rate significantly below ``max_rate``."""
    combined_rejections = rejections.filter(col("rule") == _ALL_RULES).select(
        "stratum",
        "level",
        col("good").alias("n_rejected"),
        F.max("good").over(Window.partitionBy("stratum")).alias("n_good"),
    )
    n_rejected = col("n_rejected")
    n_good = col("n_good")
    # At or above the mean the CDF is at least 0.5, so there is no need to compute it.
    p_value = when(
        n_rejected < max_rate * n_good, binomial_cdf(n_rejected, n_good, lit(max_rate))
    )
    return combined_rejections.filter((col("level") <= LEVELS) & (p_value <= alpha))


def calibrate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee(),
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Calibrate the rule cutoffs for each stratum.

    Returns ``stratum``, ``cutoffs`` by rule, ``n_good`` (the number of labelled good documents) and
    ``risk_bound`` (the exact upper confidence bound on the false rejection rate). A rule that
    rejects no more bad documents than good ones gets no cutoff. Ties between levels resolve to the
    median level. Strata without cutoffs, e.g. those with too few labels, are omitted.
    """
    with Scratch(signals.sparkSession, "calibration") as scratch:
        rejections = scratch.store(_count_rejections(signals, labels, rules))
        num_strata = rejections.select("stratum").distinct().count()
        alpha = (1 - guarantee.confidence) / max(num_strata, 1)
        passing_levels = _find_passing_levels(
            rejections, guarantee.false_rejection, alpha
        )
        cutoff_grids_sql = ", ".join(
            f"'{rule.name}', {rule.ladder()}" for rule in rules
        )
        median_level_sql = "sort_array(collect_list(level))[int((count(*) - 1) / 2)]"
        rule_cutoffs = (
            passing_levels.withColumn(
                "n_rejected", F.max("n_rejected").over(Window.partitionBy("stratum"))
            )
            .join(rejections.filter(col("rule") != _ALL_RULES), ["stratum", "level"])
            .withColumn(
                "best", expr("max(bad - good) OVER (PARTITION BY stratum, rule)")
            )
            .filter("bad - good = best AND best > 0")
            .groupBy("stratum", "n_good", "n_rejected", "rule")
            .agg(
                expr(
                    f"element_at(map({cutoff_grids_sql})[rule], {median_level_sql}) AS cutoff"
                )
            )
        )
        stratum_cutoffs = rule_cutoffs.groupBy("stratum", "n_good", "n_rejected").agg(
            expr(
                "map_from_entries(sort_array(collect_list(struct(rule, cutoff)))) AS cutoffs"
            )
        )
        risk_bound = clopper_pearson_upper_bound(
            col("n_rejected"), col("n_good"), alpha
        ).alias("risk_bound")
        return stored(
            stratum_cutoffs.select("stratum", "cutoffs", "n_good", risk_bound),
            "cutoffs",
        )


def measure(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``doc_key``, ``stratum`` and the quality signals for each document."""
    stratum = coalesce(col(stratum_col).cast("string"), lit("")).alias("stratum")
    return compute_text_signals(docs, doc_id(), doc_key(), stratum)


def apply_cutoffs(
    signals: DataFrame, cutoffs: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Add ``risk_bound``, ``base_failed``, ``failed_rules`` and ``kept`` to the signals."""
    failed_rules = (
        when(expr(rule.measure) > col("cutoffs")[rule.name], rule.name)
        for rule in rules
    )
    return (
        join_lookup(
            signals, cutoffs.select("stratum", "cutoffs", "risk_bound"), ["stratum"]
        )
        .withColumn("base_failed", _fails_base_rules())
        .withColumn("failed_rules", array_compact(array(*failed_rules)))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop("cutoffs")
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee(),
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Return each document's signals and filter result, using cutoffs calibrated on ``labels``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). The base rules reject texts
    with fewer than 20 words, including null and empty ones, and texts with over 30% repeated words.
    A measure equal to its cutoff passes. Texts are never truncated.

    A null stratum is treated as ``""``. In strata with too few labels for the guarantee, only the
    base rules apply. Calibration ignores null labels and ids, and treats a document with
    conflicting labels as bad. Duplicate rows each get a result but count once in calibration.
    Empty input returns an empty result.
    """
    signals = stored(measure(docs, stratum_col), "signals")
    return apply_cutoffs(
        signals, calibrate_cutoffs(signals, labels, guarantee, rules), rules
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee(),
) -> DataFrame:
    """Return the documents that pass the quality rules, with all their columns.

    Rows with the same id and text are kept or dropped together.
    """
    return exclude_docs(
        docs, evaluate_quality(docs, labels, stratum_col, guarantee).filter("NOT kept")
    )
