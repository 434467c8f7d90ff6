"""K-means clustering of tickers by volatility, price range and search interest."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.numeric import safe_divide
from quotelake.operators.series import with_returns
from quotelake.runtime import materialize

CLUSTER_FEATURES = ("mean_abs_return", "price_range", "mean_interest")


def compute_ticker_features(df: DataFrame) -> DataFrame:
    """Compute the three clustering features for each ticker with at least one return and search interest reading."""
    features = (
        with_returns(df)
        .groupBy("ticker")
        .agg(
            F.avg(F.abs("log_return")).alias("mean_abs_return"),
            safe_divide(F.min("price"), F.max("price")).alias("price_range"),
            F.avg("g_trend").alias("mean_interest"),
        )
    )
    return features.dropna()


def _standardise_features(features: DataFrame) -> Column:
    """Build a vector with each feature scaled to zero mean and unit variance. Constant features become 0."""
    stats = [
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
        for name in CLUSTER_FEATURES
    ]
    scaled = [
        (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(
            CLUSTER_FEATURES, features.agg(*stats).first(), strict=True
        )
    ]
    return array_to_vector(F.array(*scaled))


def _fit_kmeans(
    points: DataFrame, k: int, max_unexplained: float, max_attempts: int
) -> KMeansModel:
    """Fit k-means, restarting on empty clusters or a poor local optimum. Fall back to the best attempt."""
    total_sum_of_squares = points.count() * len(CLUSTER_FEATURES)
    candidates = []
    for attempt in range(max_attempts):
        model = KMeans(
            k=k, seed=attempt, initSteps=2 + 3 * attempt, maxIter=300, tol=1e-3
        ).fit(points)
        num_empty = k - sum(size > 0 for size in model.summary.clusterSizes)
        if (
            num_empty == 0
            and model.summary.trainingCost <= max_unexplained * total_sum_of_squares
        ):
            return model
        candidates.append((num_empty, model.summary.trainingCost, attempt, model))
    return min(candidates)[-1]


def cluster_tickers(
    df: DataFrame, k: int = 8, max_unexplained: float = 0.33, max_attempts: int = 6
) -> DataFrame:
    """Return each ticker's features and 1-based ``cluster_id``. ``k`` is capped at the number of distinct points."""
    features = materialize(compute_ticker_features(df), "traits")
    effective_k = features.select(*CLUSTER_FEATURES).distinct().limit(k).count()
    if effective_k < 2:
        return features.withColumn("cluster_id", F.lit(1))
    points = features.withColumn("features", _standardise_features(features))
    assignments = _fit_kmeans(
        points, effective_k, max_unexplained, max_attempts
    ).transform(points)
    return assignments.select(
        *features.columns, (F.col("prediction") + 1).alias("cluster_id")
    )
