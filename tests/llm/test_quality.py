import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from clickledger.llm import queries
from clickledger.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from clickledger.llm.quality import (
    FalseRejectionGuarantee,
    QualityRule,
    calibrate_cutoffs,
    drop_low_quality,
    measure,
)
from clickledger.llm.texts import NON_WHITESPACE_PATTERN
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    normalize_rows,
    documents,
    prose,
    split_on_whitespace,
    stored_rows,
)
from tests.support import make_df, get_physical_plan

SCORE_RULE = (QualityRule("score", "score", 1.0, 0.5),)


def compute_reference_signals(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def exact_binomial_cdf(events: int, trials: int, probability: float) -> float:
    p = Fraction(probability).limit_denominator(10**9)
    success_weight = p.numerator
    failure_weight = p.denominator - p.numerator
    numerator = sum(
        math.comb(trials, k) * success_weight**k * failure_weight ** (trials - k)
        for k in range(events + 1)
    )
    return numerator / p.denominator**trials


def calibrate_from_scores(
    spark, scores: list[tuple[str, bool, float]], guarantee: FalseRejectionGuarantee
) -> dict:
    """Calibrate cutoffs per stratum from synthetic (stratum, is_good, score) tuples."""
    records = [
        {
            "doc_id": n,
            "doc_key": str(n),
            "stratum": stratum,
            "quality": int(is_good),
            "score": score,
        }
        for n, (stratum, is_good, score) in enumerate(scores)
    ]
    schema = "doc_id bigint, doc_key string, stratum string, quality int, score double"
    labeled_docs = make_df(spark, records, schema)
    signals = labeled_docs.selectExpr(
        "* EXCEPT (quality)", "100 AS n_words", "0 AS n_repeat_words"
    )
    return {
        row.stratum: row
        for row in calibrate_cutoffs(
            signals, labeled_docs, guarantee, SCORE_RULE
        ).collect()
    }


def test_signals_match_reference(spark, corpus_dir):
    docs = stored_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [(doc_id, *compute_reference_signals(text)) for doc_id, text in docs]
    report = queries.quality_verdicts(spark, corpus_dir).collect()
    assert normalize_rows(row[:7] for row in report) == normalize_rows(expected)
    assert all(row.kept != row.base_failed and row.risk_bound is None for row in report)


def test_measure_tokenizes_once_without_python_udfs_or_shuffle(spark, corpus_dir):
    plan = get_physical_plan(
        measure(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert plan.count(f"{NON_WHITESPACE_PATTERN}, 0)") == 1


def test_binomial_cdf_and_upper_bound_match_exact_values(spark):
    cases = [(0, 1), (0, 59), (3, 100), (7, 8), (130, 3000)]
    counts = spark.createDataFrame(cases, "events bigint, trials bigint")
    events, trials = col("events"), col("trials")
    results = counts.select(
        "*",
        binomial_cdf(events, trials, lit(0.05)),
        clopper_pearson_upper_bound(events, trials, 0.01),
    )
    for n_events, n_trials, cdf, upper_bound in results.collect():
        assert cdf == pytest.approx(
            exact_binomial_cdf(n_events, n_trials, 0.05), rel=1e-9
        )
        assert exact_binomial_cdf(n_events, n_trials, upper_bound) == pytest.approx(
            0.01, rel=1e-4
        )


def test_risk_is_bounded_per_stratum_even_if_stricter_cutoffs_drop_more_bad_documents(
    spark,
):
    """Good documents have uniform scores, so the true false rejection rate is 1 - cutoff."""
    rng = random.Random(1)
    scores = [
        (f"s{stratum}", is_good, rng.random() if is_good else rng.uniform(0.5, 1))
        for stratum in range(40)
        for is_good in [True] * 600 + [False] * 900
    ]
    cutoffs = calibrate_from_scores(
        spark, scores, FalseRejectionGuarantee(false_rejection=0.2, confidence=0.9)
    )
    assert len(cutoffs) == 40
    for row in cutoffs.values():
        assert 0.05 < 1 - row.cutoffs["score"] <= row.risk_bound <= 0.2


def test_strata_share_the_error_budget(spark):
    """Zero rejections in 70 good documents meets the guarantee with one stratum, but not two."""
    scores = [("a", True, 0.1)] * 70 + [("a", False, 2.0)] * 5
    assert list(calibrate_from_scores(spark, scores, FalseRejectionGuarantee())) == [
        "a"
    ]
    assert (
        calibrate_from_scores(
            spark, [*scores, ("b", True, 0.1)], FalseRejectionGuarantee()
        )
        == {}
    )


def test_drops_unlabeled_low_quality_rows_and_preserves_clean_rows_and_columns(spark):
    clean_rows = [(n, prose(n, 60)) for n in range(150)]
    symbol_rows = [
        (200 + n, prose(200 + n, 60).replace(" ", "### ")) for n in range(20)
    ]
    uppercase_rows = [(300 + n, prose(300 + n, 60).upper()) for n in range(20)]
    labels = [
        (n, int(n < 200))
        for n, _ in clean_rows[:100] + symbol_rows[:9] + uppercase_rows[:9]
    ]
    labels += [(0, 1), (1, None), (None, 0)]
    labels = spark.createDataFrame(labels, "doc_id int, quality int")
    expected = [
        *clean_rows,
        clean_rows[0],
        (None, prose(400, 60)),
        (219, prose(401, 30_000)),
    ]
    docs = documents(
        spark,
        [*expected, *symbol_rows, *uppercase_rows, *enumerate(EDGE_CASE_TEXTS, 140)],
    )
    filtered_docs = drop_low_quality(docs, labels)
    assert filtered_docs.columns == docs.columns
    assert normalize_rows(filtered_docs.select("doc_id", "text")) == normalize_rows(
        expected
    )
