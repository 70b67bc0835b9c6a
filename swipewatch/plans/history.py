"""Shared views of stored payments, used as inputs to the reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or

from swipewatch.operators.dedup import deduplicate_events
from swipewatch.operators.labels import with_labels
from swipewatch.operators.windows import assign_windows, window_stats
from swipewatch.sources.tables import read_table


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all decoded payment deliveries, including duplicates."""
    return read_table(spark, data_dir, "card_payments")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated history, keeping the first delivery of each event regardless of lateness."""
    return deduplicate_events(read_deliveries(spark, data_dir))


def read_labelled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated history with analyst labels in `is_fraud`."""
    return with_labels(
        read_history(spark, data_dir), read_table(spark, data_dir, "payment_verdicts")
    )


def read_window_stats(spark: SparkSession, data_dir: str, **extra: Column) -> DataFrame:
    """Return statistics and any `extra` aggregates per card and one-minute window of the deduplicated history."""
    deliveries = assign_windows(read_deliveries(spark, data_dir))
    return window_stats(
        assign_windows(read_history(spark, data_dir)), deliveries, **extra
    )


def read_labelled_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return window statistics with `is_fraud`: true if any payment is labelled fraud, null if none is labelled."""
    deliveries = assign_windows(read_deliveries(spark, data_dir))
    labelled = assign_windows(read_labelled_history(spark, data_dir))
    return window_stats(labelled, deliveries, is_fraud=bool_or("is_fraud"))
