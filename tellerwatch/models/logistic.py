"""Logistic regression fraud model with row-level features, for stateless stream scoring."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.numbers import is_finite
from tellerwatch.functions.times import utc_hour
from tellerwatch.operators.transactions import is_pin_failed
from tellerwatch.sources.folders import ScratchSpace

_NIGHT_END_HOUR = 6

# L2 regularization strength: loss = mean log loss + REG_PARAM * sum of squared weights.
REG_PARAM = 0.0005


def is_night() -> Column:
    """Check whether the event time is before 06:00 UTC."""
    return utc_hour("event_time") < _NIGHT_END_HOUR


def _feature_columns() -> list[Column]:
    scaled_log_amount = F.log1p(F.greatest("amount", F.lit(0.0))) / 10
    return [
        scaled_log_amount,
        is_pin_failed().cast("double"),
        is_night().cast("double"),
    ]


def predict_probability(
    model: LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Return the predicted probability as a column expression, avoiding a vector per row."""
    weights = model.coefficients.toArray().tolist()
    margin = sum(
        (weight * x for weight, x in zip(weights, features)), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-margin))


def fit(labeled: DataFrame) -> LogisticRegressionModel | None:
    """Fit the model to withdrawals with an ``is_fraud`` label and a finite amount.

    Return None unless both classes are present. Identical examples are aggregated into one
    weighted row, so each solver iteration scans far fewer rows than the archive contains.
    """
    examples = (
        labeled.filter(is_finite(F.col("amount")))
        .groupBy(
            F.array(*_feature_columns()).alias("values"),
            F.expr("double(is_fraud) AS label"),
        )
        .count()
    )
    with ScratchSpace(labeled.sparkSession) as scratch:
        train_df, has_both_classes = scratch.store_measured(
            examples, F.min("label") < F.max("label")
        )
        if not has_both_classes:
            return None
        estimator = LogisticRegression(
            weightCol="count",
            regParam=2 * REG_PARAM,
            standardization=False,
            tol=1e-14,
            maxIter=500,
        )
        return estimator.fit(
            train_df.withColumn("features", array_to_vector(F.col("values")))
        )


def score(model: LogisticRegressionModel | None, withdrawals: DataFrame) -> DataFrame:
    """Filter to withdrawals with a finite amount and add ``score``, null if ``model`` is None."""
    probability = (
        F.lit(None).cast("double")
        if model is None
        else predict_probability(model, _feature_columns())
    )
    return withdrawals.filter(is_finite(F.col("amount"))).withColumn(
        "score", probability
    )
