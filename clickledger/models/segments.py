"""Segment users with k-means on their click, impression and campaign counts."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from clickledger.functions.expressions import aliased_exprs
from clickledger.functions.measures import IS_CLICK, IS_IMPRESSION
from clickledger.operators.audience import filter_user_interactions
from clickledger.workspace import checkpointed

_COUNT_COLUMNS = ("clicks", "impressions", "campaigns")
_FEATURE_EXPRS = tuple(f"ln(1 + {name})" for name in _COUNT_COLUMNS)

# K-means can hit a poor local optimum. Retry while cost / total sum of squares exceeds this.
_ACCEPTABLE_COST = 0.25
_MAX_ATTEMPTS = 6
_TOLERANCE = 0.005

# Maximum number of training rows beyond one per distinct profile.
_EXTRA_ROWS = 100_000


def build_user_profiles(events: DataFrame) -> DataFrame:
    """Count clicks, impressions and distinct campaigns per user."""
    count_exprs = aliased_exprs(
        clicks=f"count_if({IS_CLICK})",
        impressions=f"count_if({IS_IMPRESSION})",
        campaigns="count(DISTINCT campaign_id)",
    )
    return filter_user_interactions(events).groupBy("user_id").agg(*count_exprs)


def _to_weighted_features(points: DataFrame, users_per_row: float) -> DataFrame:
    """Build feature vectors, replicating frequent points and splitting their ``weight`` evenly.

    Spark's k-means uses weights for centroid updates but not for initialization. With one row
    per profile, the initial centroids would be biased toward the many rare heavy-user profiles.
    """
    return (
        points.withColumn("copies", expr(f"int(ceil(users / {users_per_row!r}D))"))
        .selectExpr(
            "*",
            "explode(sequence(1, copies))",
            f"array({', '.join(_FEATURE_EXPRS)}) AS point",
        )
        .select(
            array_to_vector(col("point")).alias("features"),
            *aliased_exprs(weight="users / copies"),
        )
    )


def _fit_centroids(points: DataFrame, num_segments: int) -> list[list[float]]:
    """Fit centroids to distinct points, weighted by their ``users`` count."""
    total_ss_expr = " + ".join(
        f"sum(users * pow({feature}, 2)) - pow(sum(users * {feature}), 2) / sum(users)"
        for feature in _FEATURE_EXPRS
    )
    num_points, num_users, total_ss = points.selectExpr(
        "count(*)", "sum(users)", total_ss_expr
    ).first()
    if num_points <= num_segments:
        return [list(point) for point in points.selectExpr(*_FEATURE_EXPRS).collect()]

    def evaluate_model(model: KMeansModel) -> tuple[int, float]:
        num_nonempty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        return num_segments - num_nonempty_clusters, model.summary.trainingCost

    features_df = _to_weighted_features(points, max(1.0, num_users / _EXTRA_ROWS))
    models = []
    for seed in range(_MAX_ATTEMPTS):
        kmeans = KMeans(
            k=num_segments, weightCol="weight", seed=seed, maxIter=100, tol=_TOLERANCE
        )
        models.append(kmeans.fit(features_df))
        if evaluate_model(models[-1]) <= (0, _ACCEPTABLE_COST * total_ss):
            break
    return [
        centroid.tolist()
        for centroid in min(models, key=evaluate_model).clusterCenters()
    ]


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distance_exprs = ", ".join(
        " + ".join(
            f"pow({feature} - {value!r}D, 2)"
            for feature, value in zip(_FEATURE_EXPRS, centroid)
        )
        for centroid in centroids
    )
    distance_array = f"CAST(array({distance_exprs}) AS array<double>)"
    return expr(
        f"int(array_position({distance_array}, array_min({distance_array}))) - 1"
    )


def segment_users(events: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each user's profile and ``segment``, numbered from least to most active.

    Counts are log-transformed. Many users have the same profile, so clustering runs on weighted
    distinct profiles rather than on individual users.
    """
    profiles_df = checkpointed(build_user_profiles(events))
    points_df = checkpointed(
        profiles_df.groupBy(*_COUNT_COLUMNS)
        .agg(*aliased_exprs(users="count(*)"))
        .sort(*_COUNT_COLUMNS)
    )
    centroids = sorted(_fit_centroids(points_df, num_segments), key=sum)
    return profiles_df.withColumn("segment", _nearest_centroid(centroids))
