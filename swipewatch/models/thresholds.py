"""Tune rule thresholds by exhaustive search over the metric values of labelled windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from swipewatch.functions.rules import METRICS
from swipewatch.operators.hot_keys import KeySplit, running_sum
from swipewatch.operators.ranking import first_per_key
from swipewatch.sources.folders import materialize


def tune_thresholds(windows: DataFrame) -> DataFrame:
    """Return each metric's inclusive threshold with the highest F1 score on labelled window statistics.

    Ties go to the highest threshold, since it raises the fewest alerts.
    """
    metric_values = windows.where(col("is_fraud").isNotNull()).unpivot(
        "is_fraud", list(METRICS), "metric", "threshold"
    )
    counts = count("*").alias("windows"), count_if("is_fraud").alias("frauds")
    candidates = materialize(
        metric_values.groupBy("metric", "threshold").agg(*counts), "candidates"
    )
    total_frauds = (
        candidates.where(col("metric") == METRICS[0]).agg(F.sum("frauds")).scalar()
    )

    with_sort_key = candidates.withColumn("strictness", -col("threshold"))
    split = KeySplit.plan(with_sort_key, ["metric"], ["strictness"])
    cumulative = split.running(
        with_sort_key, flagged=running_sum("windows"), true_alerts=running_sum("frauds")
    )
    scored = cumulative.withColumn(
        "f1", 2 * col("true_alerts") / (col("flagged") + total_frauds)
    )
    best = first_per_key(scored, ["metric"], [desc("f1"), "strictness"])
    return best.select("metric", "threshold", "flagged", "true_alerts", "f1")
