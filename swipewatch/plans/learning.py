"""Thresholds, scores, segments and profiles learned from payment history and analyst labels."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch.models import payment_scores, profiles, segments, window_risk
from swipewatch.models.thresholds import tune_thresholds
from swipewatch.plans.history import (
    read_history,
    read_labelled_history,
    read_labelled_window_stats,
    read_window_stats,
)
from swipewatch.settings import Thresholds
from swipewatch.sources.folders import materialize, output_path
from swipewatch.sources.outputs import SnapshotTable


def _model_store(spark: SparkSession, output: str | None) -> SnapshotTable:
    return SnapshotTable(spark, output_path(spark, output, "model"))


def learn_rule_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that best matches the analyst labels for each window statistic."""
    return tune_thresholds(read_labelled_window_stats(spark, data_dir))


def window_risk_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a fraud probability per card and minute for ranking alerts, and save the model under `output`."""
    windows = materialize(
        read_labelled_window_stats(spark, data_dir).drop("countries"), "windows"
    )
    if model := window_risk.fit(windows):
        _model_store(spark, output).publish(model.save)
    return window_risk.score(windows, model).select(
        "card_key", "window_start", "is_fraud", "risk"
    )


def payment_fraud_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each payment using features as of its arrival time and a model trained on the earlier labels."""
    payments = read_labelled_history(spark, data_dir).select(
        *payment_scores.INPUT_COLUMNS, "is_fraud"
    )
    payments = materialize(payments, "payments")
    features = payment_scores.with_features(payments).withColumn(
        "data_split", payment_scores.time_split(payments)
    )
    examples = materialize(
        features.select("event_id", "data_split", "is_fraud", *payment_scores.FEATURES),
        "examples",
    )
    if model := payment_scores.fit(
        examples.where(examples.data_split == payment_scores.TRAIN)
    ):
        _model_store(spark, output).publish(model.save)
    return payment_scores.score(examples, model).select(
        "event_id", "data_split", "score"
    )


def card_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster cards into four behavioural segments, and save the centroids and scaling under `output`."""
    features = materialize(
        segments.card_features(read_history(spark, data_dir)), "cards"
    )
    model = segments.Segments.fit(features)
    _model_store(spark, output).publish(lambda path: model.save(spark, path))
    return model.assign(features)


def card_behaviour_anomalies(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Find windows that are anomalous for their card but below all four fixed thresholds."""
    windows = read_window_stats(spark, data_dir, **profiles.categorical_aggregates())
    return profiles.find_unalerted_anomalies(
        materialize(windows, "windows"), thresholds
    )
