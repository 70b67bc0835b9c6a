"""Sessionization of card activity by inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from swipewatch.functions.clock import floor_time, add_seconds
from swipewatch.operators.hot_keys import salted_join

SESSION_KEYS = ("card_key", "session_start", "session_end")


def merge_sessions(
    intervals: DataFrame,
    gap_seconds: int,
    salt_cols: Sequence[str],
    key_col: str = "card_key",
) -> DataFrame:
    """Extend each row's `session_start` and `session_end` to the bounds of its merged session.

    A card's intervals share a session unless they are more than `gap_seconds` apart. Intervals that
    start in the same gap-sized time bucket always do, so they are pre-aggregated: the window
    functions process one row per card and bucket, even for a hot key.

    Args:
        intervals: Materialized or cached rows with the `SESSION_KEYS` columns; a single event is a zero-length interval.
        gap_seconds: The maximum inactivity gap within a session; must be positive.
        salt_cols: High-cardinality columns used to salt skewed buckets.
        key_col: The column that identifies the card.
    """
    bucket_keys = [key_col, "_period"]
    bucketed = intervals.withColumn("_period", floor_time("session_start", gap_seconds))
    buckets = bucketed.groupBy(*bucket_keys).agg(
        F.min("session_start").alias("_first"), F.max("session_end").alias("_last")
    )

    window_spec = Window.partitionBy(key_col).orderBy("_period")
    previous_end = F.max("_last").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = when(
        col("_first") <= add_seconds(previous_end, gap_seconds), None
    ).otherwise(col("_first"))
    session_bounds = (
        buckets.withColumn("_opening", new_session_start)
        .withColumn("session_start", F.max("_opening").over(window_spec))
        .withColumn(
            "session_end",
            F.max("_last").over(Window.partitionBy(key_col, "session_start")),
        )
        .select(*bucket_keys, "session_start", "session_end")
    )
    return salted_join(
        bucketed.drop("session_start", "session_end"),
        session_bounds,
        bucket_keys,
        salt_cols,
    ).drop("_period")
