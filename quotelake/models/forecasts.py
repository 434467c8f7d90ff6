"""Week-ahead forecasts of volatility, relative performance and search interest.

Each forecast uses one MLlib linear model for all tickers. Features are relative to each ticker's own
history, so the model also applies to unseen tickers. To prevent leakage, features use no data dated
after their week, and training uses only weeks whose label was known before the cutoff.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from quotelake.functions.numeric import clamp, safe_divide
from quotelake.operators.medians import exact_median
from quotelake.operators.series import with_returns
from quotelake.operators.windows import (
    date_window,
    calendar_range_window,
    value_at_day_offset,
    cumulative_window,
)
from quotelake.runtime import materialize, store_report

log = logging.getLogger(__name__)

# Daily log returns beyond this threshold are bad quotes or unit changes and have no predictive value.
_OUTLIER_THRESHOLD = 0.25
# Keeps log volatility finite when the price is constant.
_MIN_VOLATILITY = 1e-3


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions for held-out rows and their evaluation metrics."""

    predictions: DataFrame
    scores: dict[str, float | None]

    @classmethod
    def report(
        cls, name: str, predictions: DataFrame, scores: dict[str, float | None]
    ) -> EvaluationResult:
        """Log the scores and return them with the predictions."""
        log.info("%s on held-out rows: %s", name, scores)
        return cls(predictions, scores)

    def store_scores(self, path: str) -> DataFrame:
        """Write the scores to a new table at ``path``, and return the predictions."""
        store_report(self.predictions.sparkSession, self.scores, path)
        return self.predictions


def _train_test_split(
    weekly_df: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split weeks into train and test sets. Weeks whose label falls on or after the cutoff are not trained on."""
    df = materialize(weekly_df.withColumnRenamed("date", "week_date"), "weeks")
    return df.filter(F.date_add("week_date", 7) < cutoff), df.filter(
        F.col("week_date") >= cutoff
    )


def _fit(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
) -> Column:
    """Fit a model and return its linear score as a column, or 0 ("no change") with fewer than two distinct labels."""
    vector = array_to_vector(F.array(*features))
    examples = train_df.select(
        vector.alias("features"), label.cast("double").alias("label")
    )
    row_count, min_label, max_label = examples.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        log.warning(
            "No model is fitted: the %d training rows have no two different outcomes.",
            row_count,
        )
        return F.lit(0.0)
    model = estimator.fit(examples)
    terms = [
        float(weight) * feature
        for weight, feature in zip(model.coefficients, features, strict=True)
    ]
    return sum(terms, F.lit(model.intercept))


def _mean_absolute_errors(predictions: DataFrame) -> dict[str, float | None]:
    actual = F.col("actual").cast("double")
    errors = [
        F.avg(F.abs(F.col(name) - actual)).alias(f"{name}_error")
        for name in ("predicted", "baseline")
    ]
    return predictions.agg(*errors).first().asDict()


def _add_interest_features(weekly_df: DataFrame) -> DataFrame:
    """Add log search interest and its deviations from the previous week's, previous month's and cumulative means."""
    level = F.col("interest_level")

    def deviation_from_mean(window: WindowSpec) -> Column:
        return F.coalesce(level - F.avg(level).over(window), F.lit(0.0))

    return weekly_df.withColumn(
        "interest_level", F.log1p(clamp(F.col("g_trend"), 0, 100))
    ).withColumns(
        {
            "above_last_week": deviation_from_mean(calendar_range_window(-13, -7)),
            "above_last_month": deviation_from_mean(calendar_range_window(-34, -7)),
            "above_usual": deviation_from_mean(cumulative_window(date_window())),
        }
    )


def forecast_volatility(rows: DataFrame, cutoff: date) -> EvaluationResult:
    """Forecast next week's mean absolute log return for each Sunday with a full week of returns on either side.

    ``rows`` contains closing prices and search interest. The model is fitted in log space, so it targets the median.
    """
    abs_return = F.abs("log_return")
    weekly_df = (
        with_returns(rows)
        .groupBy("ticker", F.date_add("date", 6 - F.weekday("date")).alias("date"))
        .agg(
            F.when(F.count(abs_return) == 7, F.avg(abs_return)).alias("baseline"),
            F.avg(clamp(abs_return, 0.0, _OUTLIER_THRESHOLD)).alias("this_week"),
            F.max("g_trend").alias("g_trend"),
        )
    )
    examples = _add_interest_features(weekly_df).withColumns(
        {
            "actual": value_at_day_offset("baseline", 7),
            "this_month": F.avg("this_week").over(calendar_range_window(-27, 0)),
            "usual": F.avg("this_week").over(cumulative_window(date_window())),
        }
    )
    train_df, test_df = _train_test_split(
        examples.dropna(subset=["baseline", "actual"]), cutoff
    )

    def log_scale(volatility: Column) -> Column:
        return F.log(clamp(volatility, 0.0, _OUTLIER_THRESHOLD) + _MIN_VOLATILITY)

    log_mean = log_scale(F.col("usual"))
    features = [
        log_scale(F.col("this_week")) - log_mean,
        log_scale(F.col("this_month")) - log_mean,
        log_mean,
    ]
    features += [
        clamp(F.col(name), -1.0, 1.0)
        for name in ("above_last_week", "above_last_month")
    ]
    score = _fit(
        LinearRegression(regParam=1e-4),
        train_df,
        features,
        log_scale(F.col("actual")) - log_mean,
    )
    predicted = clamp(
        F.exp(log_mean + score) - _MIN_VOLATILITY, 0.0, _OUTLIER_THRESHOLD
    )
    predictions = test_df.select(
        "ticker", "week_date", "baseline", "actual", predicted.alias("predicted")
    )
    return EvaluationResult.report(
        "Volatility forecast", predictions, _mean_absolute_errors(predictions)
    )


def classify_outperformance(rows: DataFrame, cutoff: date) -> EvaluationResult:
    """Predict the probability that a ticker outperforms the median in the week after each search interest reading."""

    def momentum(days: int) -> Column:
        return F.coalesce(
            clamp(
                F.log(safe_divide(F.col("price"), value_at_day_offset("price", -days))),
                -0.5,
                0.5,
            ),
            F.lit(0.0),
        )

    price_features = rows.withColumns(
        {
            "growth": safe_divide(value_at_day_offset("price", 7), F.col("price")),
            "week_momentum": momentum(7),
            "month_momentum": momentum(28),
        }
    )
    examples = _add_interest_features(
        price_features.filter(F.col("g_trend").isNotNull())
    )
    weekly_df = materialize(examples.dropna(subset=["growth"]), "growths")
    medians = exact_median(weekly_df, ["date"], "growth", "median_growth")
    label = (F.col("growth") > F.col("median_growth")).cast("int")
    train_df, test_df = _train_test_split(
        weekly_df.join(F.broadcast(medians), "date").withColumn("label", label), cutoff
    )

    features = [
        clamp(F.col(name), -0.5, 0.5)
        for name in ("above_last_week", "above_last_month", "above_usual")
    ]
    features += [F.col("week_momentum"), F.col("month_momentum")]
    score = _fit(
        LogisticRegression(regParam=1e-3, tol=1e-4), train_df, features, F.col("label")
    )
    predictions = test_df.select(
        "ticker", "week_date", "label", (1 / (1 + F.exp(-score))).alias("probability")
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", metricName="areaUnderROC"
    )
    auc = None if predictions.isEmpty() else evaluator.evaluate(predictions)
    return EvaluationResult.report(
        "Outperformance classifier", predictions, {"area_under_roc": auc}
    )


def _predict_interest(train_df: DataFrame) -> Column:
    level = F.col("interest_level")
    deviations = [
        F.col(name) for name in ("above_last_week", "above_last_month", "above_usual")
    ]
    # Spikes revert to the mean faster than dips, and a reading of 0 is usually a transient gap in the data.
    is_zero = (level == 0).cast("double")
    features = [
        level,
        *deviations,
        *[F.greatest(deviation, F.lit(0.0)) for deviation in deviations],
    ]
    features += [is_zero, is_zero * F.col("above_last_month")]
    score = _fit(
        LinearRegression(regParam=1e-4),
        train_df,
        features,
        F.log1p(clamp(F.col("actual"), 0, 100)) - level,
    )
    return clamp(F.expm1(level + score), 0.0, 100.0).alias("predicted")


def forecast_interest(readings: DataFrame, cutoff: date) -> EvaluationResult:
    """Forecast next week's search interest for each reading that has another reading seven days later."""
    examples = _add_interest_features(readings).withColumn(
        "actual", value_at_day_offset("g_trend", 7)
    )
    train_df, test_df = _train_test_split(examples.dropna(subset=["actual"]), cutoff)
    baseline = F.col("g_trend").alias("baseline")
    predictions = test_df.select(
        "ticker", "week_date", baseline, "actual", _predict_interest(train_df)
    )
    return EvaluationResult.report(
        "Interest forecast", predictions, _mean_absolute_errors(predictions)
    )


def forecast_next_week_interest(readings: DataFrame) -> DataFrame:
    """Train the search interest model on all data and forecast the week after each ticker's latest reading."""
    lookahead_cols = {
        "actual": value_at_day_offset("g_trend", 7),
        "is_latest": F.lead("date").over(date_window()).isNull(),
    }
    weekly_df = materialize(
        _add_interest_features(readings).withColumns(lookahead_cols), "weeks"
    )
    return weekly_df.filter("is_latest").select(
        "ticker",
        F.date_add("date", 7).alias("week_date"),
        F.col("g_trend").alias("latest"),
        _predict_interest(weekly_df.dropna(subset=["actual"])),
    )
