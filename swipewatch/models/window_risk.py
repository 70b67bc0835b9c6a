"""Estimate fraud probability per card and window with logistic regression on the four window statistics."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, ln, log1p

# L2 regularisation strength: loss = mean log loss + PENALTY / 2 * sum of squared weights.
PENALTY = 0.01


def _features() -> list[Column]:
    return [
        ln("transaction_count"),
        log1p("amount_sum"),
        ln("country_count"),
        ln("merchant_count"),
    ]


def fit(windows: DataFrame, penalty: float = PENALTY) -> LogisticRegressionModel | None:
    """Fit on materialized window statistics with an `is_fraud` label. Return None unless both classes are present."""
    features = array_to_vector(array(*_features())).alias("features")
    training = windows.select(
        features, col("is_fraud").cast("double").alias("label")
    ).dropna(subset="label")
    if training.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(
        regParam=penalty, standardization=False, maxIter=500, tol=1e-10
    ).fit(training)


def score(windows: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add each window's `risk`, which is null if there is no model. Also supports streaming DataFrames."""
    if model is None:
        return windows.withColumn("risk", lit(None).cast("double"))
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients, _features(), strict=True)
    )
    return windows.withColumn("risk", 1 / (1 + exp(-sum(terms, lit(model.intercept)))))
