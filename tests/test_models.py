"""Validate models against brute-force results, fit invariants, and held-out data."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import lit

from clickledger.models.click_model import ClickModel, label_interactions
from clickledger.models.hour_effects import adjust_for_hours
from clickledger.models.segments import segment_users
from clickledger.models.smoothing import STRONGEST, WEAKEST, fit_prior
from clickledger.plans import models
from clickledger.plans.shared_sql import CLICKS, IMPRESSIONS, to_utc
from tests.support import assert_matches_sql, event, make_df, rows, run_duckdb_sql

INTERACTIONS = "ad_events WHERE event_type IN ('click', 'impression')"


def log_likelihood(counts, alpha: float, beta: float) -> float:
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    return sum(
        log_beta(k + alpha, n - k + beta) - log_beta(alpha, beta) for k, n in counts
    )


def assert_maximizes_likelihood(counts, alpha: float, beta: float) -> None:
    assert WEAKEST <= min(alpha, beta) <= max(alpha, beta) <= STRONGEST
    grid = np.geomspace(WEAKEST, STRONGEST, 19)
    scales = (0.999, 1, 1.001)
    candidates = [(a, b) for a in grid for b in grid]
    candidates += [
        np.clip((alpha * a, beta * b), WEAKEST, STRONGEST)
        for a in scales
        for b in scales
    ]
    max_log_likelihood = max(
        log_likelihood(counts, *candidate) for candidate in candidates
    )
    assert log_likelihood(counts, alpha, beta) >= max_log_likelihood - 1e-7


def test_smoothed_ctr_uses_maximum_likelihood_prior(spark, data_dir):
    result = models.smoothed_ad_ctr(spark, data_dir)
    [(alpha, beta)] = result.select("prior_alpha", "prior_beta").distinct().collect()
    assert_maximizes_likelihood(rows(result, "clicks", "interactions"), alpha, beta)
    expected_sql = f"""
        SELECT campaign_id, ad_id, {CLICKS} AS clicks, count(*) AS interactions,
            100 * (clicks + {alpha:.17e}) / (interactions + {alpha + beta:.17e}) AS smoothed_ctr
        FROM {INTERACTIONS} AND campaign_id IS NOT NULL AND ad_id IS NOT NULL GROUP BY 1, 2
    """
    assert_matches_sql(result.drop("prior_alpha", "prior_beta"), expected_sql, data_dir)


@pytest.mark.parametrize(
    "counts",
    [
        [(0, 5), (0, 9)],
        [(5, 5)],
        [(0, 9), (9, 9)],
        [(30, 100)] * 9,
        [(1, 10**6), (900, 10**6)],
    ],
    ids=["no clicks", "only clicks", "all or nothing", "alike", "rare clicks"],
)
def test_prior_maximizes_likelihood_at_parameter_bounds(spark, counts):
    records = [{"clicks": k, "interactions": n} for k, n in counts]
    assert_maximizes_likelihood(
        counts, *fit_prior(make_df(spark, records, "clicks long, interactions long"))
    )


def assert_fitted_clicks_match_totals(result) -> None:
    cells = result.toArrow().to_pandas()
    cells["fitted"] = cells.interactions * cells.adjusted_ctr / 100 * cells.hour_factor
    for key, effect in (("campaign_id", "adjusted_ctr"), ("hour_no", "hour_factor")):
        groups = cells.groupby(key)
        np.testing.assert_allclose(groups.fitted.sum(), groups.clicks.sum(), rtol=1e-8)
        assert (groups[effect].nunique() == 1).all()
        assert ((groups[effect].max() > 0) == (groups.clicks.sum() > 0)).all()
    assert np.average(cells.hour_factor, weights=cells.interactions) == pytest.approx(1)


@pytest.mark.parametrize("folder", ["tiny_dir", "sample_dir", "awkward_dir"])
def test_hour_effects_match_observed_totals(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = models.hour_adjusted_ctr(spark, data_dir)
    assert_fitted_clicks_match_totals(result)
    counts_sql = f"""
        SELECT campaign_id, hour({to_utc("event_time")}) AS hour_no, {CLICKS} AS clicks,
            count(*) AS interactions
        FROM {INTERACTIONS} AND campaign_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
    """
    assert_matches_sql(result.drop("adjusted_ctr", "hour_factor"), counts_sql, data_dir)


def make_hourly_events(spark, cells):
    return make_df(
        spark,
        [
            event(
                3600 * hour,
                "click" if n < clicks else "impression",
                campaign_id=campaign,
            )
            for campaign, hour, clicks, interactions in cells
            for n in range(interactions)
        ],
    )


def test_hour_effects_raise_when_fit_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr("clickledger.models.hour_effects._MAX_PASSES", 1)
    cells = [("a", 1, 1, 20), ("a", 2, 2, 5), ("b", 1, 2, 3), ("b", 2, 18, 20)]
    with pytest.raises(ArithmeticError, match="still miss"):
        adjust_for_hours(make_hourly_events(spark, cells))


def test_hour_effects_handle_disconnected_groups_and_boundary_solutions(spark):
    cells = [
        ("a", 1, 2, 4),
        ("a", 2, 0, 3),
        ("b", 2, 1, 2),
        ("c", 7, 1, 90),
        ("c", 8, 50, 51),
    ]
    cells += [("c", 9, 0, 5), ("idle", 1, 0, 4)]
    assert_fitted_clicks_match_totals(
        adjust_for_hours(make_hourly_events(spark, cells))
    )


def test_hour_factors_are_one_without_clicks(spark):
    result = adjust_for_hours(
        make_hourly_events(spark, [("a", 1, 0, 2), ("a", 2, 0, 1)])
    )
    assert rows(result, "adjusted_ctr", "hour_factor") == [(0, 1), (0, 1)]


def test_forecast_matches_numpy_least_squares(spark, data_dir):
    daily_costs_sql = f"""
        SELECT campaign_id, {to_utc("batch_time")}::DATE,
            coalesce(sum(campaign_cost) FILTER (isfinite(campaign_cost)), 0)
        FROM campaign_deltas GROUP BY ALL
    """
    daily_costs = rows(run_duckdb_sql(daily_costs_sql, data_dir))
    latest_date = max(day for _, day, _ in daily_costs)
    series = {}
    for campaign, day, cost in daily_costs:
        if campaign is not None and 1 <= (latest_date - day).days <= 56:
            series.setdefault(campaign, np.zeros(56))[(day - latest_date).days] = cost
    design = np.column_stack([np.arange(63), np.tile(np.eye(7), (9, 1))])
    expected = {
        (campaign, latest_date + timedelta(days_ahead)): max(value, 0)
        for campaign, costs in series.items()
        for days_ahead, value in enumerate(
            design[56:] @ np.linalg.lstsq(design[:56], costs)[0]
        )
    }
    result = rows(models.campaign_cost_forecast(spark, data_dir))
    assert {row[:2]: row[2] for row in result} == pytest.approx(expected, abs=1e-7)


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    result = models.user_segments(spark, data_dir)
    profiles_sql = f"""
        SELECT user_id, {CLICKS} AS clicks, {IMPRESSIONS} AS impressions,
            count(DISTINCT campaign_id) AS campaigns
        FROM {INTERACTIONS} AND user_id <> '' GROUP BY user_id
    """
    assert_matches_sql(result.drop("segment"), profiles_sql, data_dir)
    table = np.array(rows(result.drop("user_id")))
    points = np.log1p(table[:, :3])
    segments = table[:, 3]
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.98
    assert ((points - centroids[segments]) ** 2).sum() <= 0.25 * len(
        points
    ) * points.var(axis=0).sum()


def test_high_activity_outliers_do_not_dominate_segments(spark):
    typical_df = spark.range(60_000).selectExpr(
        "id", "id % 4 AS clicks", "3 - id % 4 AS shown"
    )
    outliers_df = spark.range(-400, 0).selectExpr(
        "id", "20 + pmod(id * 7, 60) AS clicks", "20 - id div 7 AS shown"
    )
    types_expr = (
        "array_repeat('click', int(clicks)) || array_repeat('impression', int(shown))"
    )
    events = typical_df.union(outliers_df).selectExpr(
        "string(id) AS user_id",
        "'c' AS campaign_id",
        f"explode({types_expr}) AS event_type",
    )
    assert len(set(rows(segment_users(events).where("clicks < 4"), "segment"))) == 4


@pytest.mark.parametrize("profiles", [1, 4, 6])
def test_segment_count_matches_distinct_profiles_up_to_limit(spark, profiles):
    events = [
        event(user_id=f"{user_prefix}{clicks}")
        for clicks in range(1, profiles + 1)
        for user_prefix in "ab" * clicks
    ]
    assignments = set(rows(segment_users(make_df(spark, events)), "clicks", "segment"))
    assert len(assignments) == profiles
    assert {segment for _, segment in assignments} == set(range(min(profiles, 5)))


@pytest.mark.parametrize(
    ("folder", "ratio"),
    [("sample_dir", 0.96), ("tiny_dir", 1.03), ("awkward_dir", 1.03)],
)
def test_click_model_log_loss_on_holdout_week(spark, request, folder, ratio):
    data_dir = request.getfixturevalue(folder)
    result = models.click_probability_model(spark, data_dir)
    training_filter = f"{to_utc('event_time')} < '2024-02-26'"
    holdout_sql = f"""
        SELECT event_id, {to_utc("event_time")} AS event_time, user_id, campaign_id, ad_id,
            event_type = 'click' AS is_click
        FROM {INTERACTIONS} AND NOT {training_filter}
    """
    assert_matches_sql(result.drop("p_click"), holdout_sql, data_dir)
    base_rate_sql = (
        f"SELECT {CLICKS} / count(*) FROM {INTERACTIONS} AND {training_filter}"
    )
    [(base_rate,)] = rows(run_duckdb_sql(base_rate_sql, data_dir))
    labels, predicted = np.array(rows(result, "is_click", "p_click")).T
    assert ((0 < predicted) & (predicted < 1)).all()
    loss, baseline = (
        -np.log(np.where(labels, p, 1 - p)).mean() for p in (predicted, base_rate)
    )
    assert loss <= ratio * baseline


def test_saved_click_model_ignores_labels_when_scoring(spark, tmp_path):
    training = [
        event(user_id="keen"),
        event(event_type="impression", user_id="shy"),
    ] * 20
    ClickModel(spark, str(tmp_path)).fit(label_interactions(make_df(spark, training)))
    model = ClickModel(spark, str(tmp_path))
    users = ["keen", "shy", "new", None]
    test_df = label_interactions(
        make_df(spark, [event(user_id=user) for user in users])
    )
    scores = dict(rows(model.score(test_df), "user_id", "p_click"))
    assert scores["shy"] < scores["new"] == scores[None] == 0.5 < scores["keen"]
    flipped_labels_df = test_df.withColumn("is_click", lit(False))
    assert dict(rows(model.score(flipped_labels_df), "user_id", "p_click")) == scores
    loss = model.evaluate(model.score(test_df.where("user_id = 'keen'")))
    assert loss == pytest.approx((-math.log(scores["keen"]), math.log(2)))


def test_click_model_is_calibrated_when_clicks_are_rare(spark, tmp_path):
    interactions = spark.range(100_000).selectExpr(
        "timestamp_seconds(0) AS event_time",
        "if(id < 2000, 'bot', 'human') AS user_id",
        "'c' AS campaign_id",
        "'a' AS ad_id",
        "id % if(id < 2000, 2, 200) = 0 AS is_click",
    )
    model = ClickModel(spark, str(tmp_path))
    model.fit(interactions)
    scores = dict(
        rows(model.score(interactions).select("user_id", "p_click").distinct())
    )
    assert scores == pytest.approx({"bot": 0.5, "human": 0.005}, rel=0.15)
