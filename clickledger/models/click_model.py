"""Predict an interaction's click probability from its user, ad and hour.

The log odds are an intercept plus one effect per feature. Effects are fitted sequentially, each
with a single aggregation that compares observed clicks with those predicted by the earlier
effects. They are stored as tables, so the model scales with the number of users and never has
to fit in one process's memory. Unseen or null IDs contribute no effect.
"""

import json
import logging
import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from clickledger.files import Location
from clickledger.functions.expressions import aliased_exprs
from clickledger.functions.measures import HAS_TIME, IS_CLICK, IS_INTERACTION
from clickledger.functions.times import utc_hour
from clickledger.operators.lookup import join_lookup
from clickledger.workspace import checkpointed

logger = logging.getLogger(__name__)


class _Effect(NamedTuple):
    """Specification of a model effect. ``penalty`` is its prior precision (inverse variance)."""

    name: str
    key_schema: str
    penalty: float

    @property
    def keys(self) -> list[str]:
        return [column.split()[0] for column in self.key_schema.split(",")]


_USER_EFFECT = _Effect("user", "user_id string", penalty=3)
_AD_EFFECT = _Effect("ad", "campaign_id string, ad_id string", penalty=8)
_HOUR_EFFECT = _Effect("hour", "hour_no int", penalty=30)

# Training row count at which effects are shrunk by half. Small-sample effects are mostly noise.
_SHRINKAGE_PRIOR_ROWS = 500

# Clip log odds to this bound to keep probabilities strictly between 0 and 1.
_MAX_LOG_ODDS = 20


class _TrainingSummary(NamedTuple):
    rows: int
    click_share: float


class LogLoss(NamedTuple):
    """Mean log loss of the model and of a baseline that always predicts the training click rate."""

    model: float | None
    baseline: float | None


def label_interactions(events: DataFrame) -> DataFrame:
    """Label timestamped clicks and impressions with ``is_click``, dropping type and price."""
    return events.filter(f"{IS_INTERACTION} AND {HAS_TIME}").selectExpr(
        "event_id",
        "event_time",
        "user_id",
        "campaign_id",
        "ad_id",
        f"{IS_CLICK} AS is_click",
    )


def _sigmoid(log_odds: str) -> str:
    return f"1 / (1 + exp(-least(greatest({log_odds}, -{_MAX_LOG_ODDS}), {_MAX_LOG_ODDS})))"


def _logit(probability: str) -> str:
    return f"ln({probability} / (1 - {probability}))"


def _aggregate_click_stats(examples: DataFrame, keys: list[str]) -> DataFrame:
    """Sum ``clicks`` and ``shown`` per key, with the ``expected`` click rate from the log odds."""
    return examples.groupBy(*keys).agg(
        *aliased_exprs(
            clicks="sum(clicks)",
            shown="sum(shown)",
            expected=f"sum(shown * {_sigmoid('log_odds')}) / sum(shown)",
        )
    )


class ClickModel:
    """Click model persisted in a directory. Scoring always reads the saved model."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._summary = Location(spark, f"{path}/model.json")

    def fit(self, interactions: DataFrame) -> None:
        """Fit on labelled interactions and save. The directory must not already contain a model."""
        num_rows, clicks = interactions.selectExpr(
            "count(*)", "count_if(is_click)"
        ).first()
        # Smooth a rate of 0 or 1, which would assign zero probability to an unobserved outcome.
        base_rate = (
            clicks / num_rows
            if 0 < clicks < num_rows
            else (clicks + 0.5) / (num_rows + 1)
        )
        examples_df = self._with_base(interactions, base_rate).select(
            "*", *aliased_exprs(clicks="int(is_click)", shown="1")
        )
        self._fit_effect(_USER_EFFECT, examples_df)
        # Ad and hour effects are fitted on aggregates, so the raw events are no longer needed.
        ad_hour_df = _aggregate_click_stats(
            self._add_effect(_USER_EFFECT, examples_df),
            _AD_EFFECT.keys + _HOUR_EFFECT.keys,
        )
        ad_hour_df = checkpointed(
            ad_hour_df.withColumn("log_odds", expr(_logit("expected")))
        )
        self._fit_effect(_AD_EFFECT, ad_hour_df)
        self._fit_effect(_HOUR_EFFECT, self._add_effect(_AD_EFFECT, ad_hour_df))
        self._summary.create_text(
            json.dumps(_TrainingSummary(num_rows, base_rate)._asdict())
        )

    def score(self, interactions: DataFrame) -> DataFrame:
        """Add the click probability ``p_click``, using only each row's IDs and timestamp."""
        num_rows, base_rate = self._training()
        scored_df = self._with_base(interactions, base_rate)
        for effect in (_USER_EFFECT, _AD_EFFECT, _HOUR_EFFECT):
            scored_df = self._add_effect(
                effect, scored_df, trust=num_rows / (num_rows + _SHRINKAGE_PRIOR_ROWS)
            )
        return scored_df.selectExpr(
            *interactions.columns, f"{_sigmoid('log_odds')} AS p_click"
        )

    def evaluate(self, predictions: DataFrame) -> LogLoss:
        """Log and return the model and baseline log loss. Both are ``None`` for empty input."""
        baseline = f"{self._training().click_share!r}D"
        loss_exprs = (
            f"-avg(ln(if(is_click, {p}, 1 - {p})))" for p in ("p_click", baseline)
        )
        loss = LogLoss(*predictions.selectExpr(*loss_exprs).first())
        logger.info("Click model: %s", loss)
        return loss

    def _training(self) -> _TrainingSummary:
        return _TrainingSummary(**json.loads(self._summary.read_text()))

    @staticmethod
    def _with_base(interactions: DataFrame, base_rate: float) -> DataFrame:
        intercept = lit(math.log(base_rate / (1 - base_rate)))
        return interactions.withColumns(
            {"hour_no": utc_hour("event_time"), "log_odds": intercept}
        )

    def _fit_effect(self, effect: _Effect, examples: DataFrame) -> None:
        """Shrink each key's click rate toward its expected rate and save their log odds ratio."""
        prior_weight = f"{effect.penalty} / (expected * (1 - expected))"
        smoothed_rate = (
            f"(clicks + {prior_weight} * expected) / (shown + {prior_weight})"
        )
        (
            _aggregate_click_stats(examples.dropna(subset=effect.keys), effect.keys)
            .withColumn("rate", expr(smoothed_rate))
            .select(
                *effect.keys,
                *aliased_exprs(effect=f"{_logit('rate')} - {_logit('expected')}"),
            )
            .write.parquet(f"{self._path}/{effect.name}")
        )

    def _add_effect(
        self, effect: _Effect, df: DataFrame, trust: float = 1.0
    ) -> DataFrame:
        reader = self._spark.read.schema(f"{effect.key_schema}, effect double")
        joined_df = join_lookup(
            df, reader.parquet(f"{self._path}/{effect.name}"), effect.keys
        )
        log_odds = expr(f"log_odds + {trust!r}D * nvl(effect, 0)")
        return joined_df.withColumn("log_odds", log_odds).drop("effect")
