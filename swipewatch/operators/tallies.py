"""Consumer metrics for the alert and reject topics, built from partial counts that merge across micro-batches.

A partial count covers the messages of one alert id. All non-alert messages are counted under a null id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from swipewatch.operators.ranking import deduplicate_with_aggregates
from swipewatch.settings import ARRIVAL_ORDER

_ALERT_METRIC_COLUMNS = ("alert_id", "transaction_count", "amount_sum")


def to_partial_counts(routed_messages: DataFrame) -> DataFrame:
    """Convert each routed message to a single-message partial count."""
    return routed_messages.select(
        *ARRIVAL_ORDER,
        *(f"alert.{name}" for name in _ALERT_METRIC_COLUMNS),
        struct(*ARRIVAL_ORDER).alias("first"),
        lit(1).alias("messages"),
        col("reject").isNotNull().cast("int").alias("rejects"),
    )


def merge_partial_counts(partial_counts: DataFrame, *within: str) -> DataFrame:
    """Merge partial counts by the `within` columns and alert id, keeping the latest message's position and metrics."""
    aggregates = {
        "first": F.min("first"),
        "messages": F.sum("messages"),
        "rejects": F.sum("rejects"),
    }
    return deduplicate_with_aggregates(
        partial_counts, [*within, "alert_id"], ARRIVAL_ORDER, last=True, **aggregates
    )


def summarize_counts(
    merged_counts: DataFrame, *within: str, **extra: Column
) -> DataFrame:
    """Compute any `extra` aggregates and the five summary counts; without `within`, always return one row."""
    is_alert = col("alert_id").isNotNull()
    message_count = col("messages")
    reject_count = col("rejects")
    count_exprs = {
        "alert_messages": when(is_alert, message_count),
        "distinct_alerts": when(is_alert, 1),
        "updates": when(is_alert, message_count - 1),
        "invalid_events": reject_count,
        "damaged": when(~is_alert, message_count - reject_count),
    }
    aggregates = extra | {
        name: zeroifnull(F.sum(expr)) for name, expr in count_exprs.items()
    }
    return merged_counts.groupBy(*within).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def get_latest_alert_metrics(merged_counts: DataFrame, *within: str) -> DataFrame:
    """Return the transaction count and amount from each alert's latest message, given merged counts."""
    return merged_counts.where(col("alert_id").isNotNull()).select(
        *within, *_ALERT_METRIC_COLUMNS
    )
