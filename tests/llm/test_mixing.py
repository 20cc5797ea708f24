import numpy as np
import pytest

from clickledger.llm import queries
from clickledger.llm.domains import train_classifier
from clickledger.llm.mixing import apply_mix, fit_sampling_rates, plan_mix
from clickledger.llm.tables import load_domain_labels, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_edge_case_rows,
    normalize_rows,
    documents,
    prose,
)
from tests.support import make_df

DOMAINS = ["a", "b", "c"]


def make_soft_label_corpus(spark):
    rng = np.random.default_rng(1)
    token_counts = rng.integers(0, 900, 500)
    posteriors = rng.dirichlet([0.6, 0.2, 0.1], 500)
    records = [
        {"n_tokens": n, "posterior": p} for n, p in zip(token_counts, posteriors)
    ]
    return make_df(spark, records, "n_tokens bigint, posterior array<double>")


def fitted(mix) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sampling rates, posteriors and expected token totals per domain."""
    rows = mix.rates.collect()
    rates = np.array([r.rate for r in rows])
    posteriors = np.array([r.posterior for r in rows])
    return rates, posteriors, rates * [row.n_tokens for row in rows] @ posteriors


def test_classifier_is_accurate_on_held_out_labels(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    labels = load_domain_labels(spark, sample_dir)
    classifier = train_classifier(docs, labels.where("doc_id % 4 > 0"))
    held_out = (
        classifier.classify(docs)
        .join(labels.where("doc_id % 4 = 0"), "doc_id")
        .collect()
    )
    is_correct = [
        classifier.domains[np.argmax(row.posterior)] == row.domain for row in held_out
    ]
    baseline_accuracy = np.mean([row.domain == "clean" for row in held_out])
    assert np.mean(is_correct) > max(0.92, baseline_accuracy + 0.12)


def test_feasible_targets_are_met(spark):
    mix = fit_sampling_rates(
        make_soft_label_corpus(spark),
        DOMAINS,
        {"a": 2, "b": 1, "c": 1, "absent": 9},
        100_000,
    )
    rates, _, totals = fitted(mix)
    assert totals == pytest.approx([50_000, 25_000, 25_000], rel=2e-3)
    assert list(mix.expected.values()) == pytest.approx(totals)
    assert rates.min() >= 0


def test_infeasible_targets_yield_least_squares_optimum(spark):
    """The projected gradient is approximately zero at the constrained optimum."""
    mix = fit_sampling_rates(
        make_soft_label_corpus(spark), DOMAINS, {"b": 1, "c": 3}, 200_000, max_rate=2
    )
    rates, posteriors, totals = fitted(mix)
    gradient = posteriors @ (
        (totals - list(mix.wanted.values())) / list(mix.available.values())
    )
    assert (rates.min(), rates.max()) == (0, 2)
    assert np.abs(np.clip(rates - gradient, 0, 2) - rates).mean() < 2e-3


@pytest.mark.parametrize(("found", "taken"), [(0, 0), (20, 20), (100, 100), (500, 100)])
def test_ceiling_downsamples_only_the_capped_domain(spark, found, taken):
    records = [
        {"n_tokens": 900, "posterior": [1, 0]},
        {"n_tokens": found, "posterior": [0, 1]},
    ]
    corpus = make_df(spark, records, "n_tokens bigint, posterior array<double>")
    mix = fit_sampling_rates(
        corpus, ["a", "b"], {"a": 9, "b": 1}, max_rate=1, ceilings=["b"]
    )
    assert fitted(mix)[2] == pytest.approx([900, taken], rel=1e-3)


def test_report_meets_target_shares(spark, tiny_dir):
    report = queries.domain_mix(spark, tiny_dir).toArrow().to_pandas()
    sampled_tokens = report.n_tokens * report.rate
    for domain, share in queries.DOMAIN_TARGETS.items():
        assert sampled_tokens @ report[
            f"p_{domain}"
        ] / sampled_tokens.sum() == pytest.approx(share, abs=2e-3)
    assert (report.copies - report.rate).abs().max() < 1
    assert report.copies.mean() == pytest.approx(report.rate.mean(), abs=0.1)


def test_edge_case_rows_are_resampled_to_planned_counts(spark):
    texts = [prose(n, 40) if n % 4 else f"{n} + {n} = {2 * n}; " * 8 for n in range(80)]
    rows = generate_edge_case_rows([*EDGE_CASE_TEXTS, prose(0, 30_000), *texts])
    label_rows = [
        (n, "sums" if "=" in (text or "") else "prose") for n, text in rows[:50]
    ]
    labels = spark.createDataFrame(
        [*label_rows, label_rows[0], (None, "x"), (rows[60][0], None), (10**6, "y")],
        "doc_id bigint, domain string",
    )
    docs = documents(spark, rows)
    mix = plan_mix(docs, labels, {"sums": 1, "prose": 5})
    assert list(mix.wanted) == ["prose", "sums"]
    plan = mix.rates.collect()
    assert len(plan) == len(rows) and max(row.copies for row in plan) > 1
    mixed_docs = apply_mix(docs, mix)
    assert mixed_docs.columns == docs.columns
    assert normalize_rows(mixed_docs.select("doc_id")) == normalize_rows(
        [r.doc_id] for r in plan for _ in range(r.copies)
    )


def test_empty_labels_keep_every_document_once(spark):
    docs = documents(spark, generate_edge_case_rows(EDGE_CASE_TEXTS))
    mix = plan_mix(
        docs, spark.createDataFrame([], "doc_id bigint, domain string"), {"a": 1}
    )
    assert normalize_rows(apply_mix(docs, mix)) == normalize_rows(docs)
