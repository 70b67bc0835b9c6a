"""Fraud labels for payments, derived from analyst verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from swipewatch.operators.ranking import last_per_key


def with_labels(payments: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add `is_fraud` to deduplicated payments from their latest non-null verdict, or null if there is none."""
    decided_verdicts = verdicts.where(col("is_fraud").isNotNull())
    labels = last_per_key(decided_verdicts, ["event_id"], ["decided_at", "verdict_id"])
    return payments.join(labels.select("event_id", "is_fraud"), "event_id", "left")
