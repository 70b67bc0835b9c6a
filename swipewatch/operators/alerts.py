"""Generate alerts from window statistics using the four built-in rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    current_timestamp,
    explode,
    greatest,
    lit,
    when,
    xxhash64,
)

from swipewatch.functions.clock import format_utc
from swipewatch.functions.rules import Rule, builtin_rules, is_alerting, rules_met
from swipewatch.operators.prefilter import apply_bloom_filter
from swipewatch.operators.windows import STAT_COLUMNS, WINDOW_KEYS
from swipewatch.settings import Thresholds

ALERT_COLUMNS = ("alert_id", *WINDOW_KEYS, "alert_type", *STAT_COLUMNS)

_CELLS_PER_WORD = 32


def generate_alerts(
    stats: DataFrame, thresholds: Thresholds = Thresholds(), *extra_cols: str
) -> DataFrame:
    """Return one alert per window statistics row and triggered rule, passing through any `extra_cols`.

    The `alert_id` identifies the card, window and rule, so a later version of an alert replaces the earlier one.
    """
    formatted_bounds = {
        name: format_utc(name) for name in ("window_start", "window_end")
    }
    alerting = stats.where(is_alerting(thresholds)).withColumns(formatted_bounds)
    alerts = alerting.withColumn("alert_type", explode(rules_met(thresholds)))
    return alerts.withColumn(
        "alert_id", concat_ws("|", *WINDOW_KEYS, "alert_type")
    ).select(*ALERT_COLUMNS, *extra_cols)


def filter_candidate_cells(
    cells: DataFrame,
    thresholds: Thresholds,
    estimated_rows: int,
    incomplete: DataFrame | None = None,
) -> DataFrame:
    """Keep all materialized or cached `cells` of windows that may trigger a rule, in full or in part.

    Most windows contain one ordinary payment. Fixed-size upper bounds prune them far more cheaply than
    exact statistics would. Hash collisions between windows can only raise the bounds. The `incomplete`
    windows, which may have more cells elsewhere, are never pruned.
    """
    window_hash = xxhash64(*WINDOW_KEYS)
    country_hash = xxhash64("country")
    upper_bounds = cells.groupBy(window_hash.alias("window_hash")).agg(
        F.sum("payments").alias("transaction_count"),
        F.sum(greatest("amount", lit(0))).alias("amount_sum"),
        when(F.min(country_hash) == F.max(country_hash), 1)
        .otherwise(count("*"))
        .alias("country_count"),
        count("*").alias("merchant_count"),
    )
    candidates = upper_bounds.where(is_alerting(thresholds)).select("window_hash")
    if incomplete is not None:
        candidates = candidates.union(incomplete.select(window_hash))
    return apply_bloom_filter(
        cells, window_hash, candidates, estimated_rows // _CELLS_PER_WORD
    )


def with_generated_at(alerts: DataFrame) -> DataFrame:
    """Add `generated_at`, the wall-clock time at which the alerts are computed."""
    return alerts.withColumn(
        "generated_at", format_utc(current_timestamp(), with_micros=True)
    )


def first_crossings(
    stats: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the `running_stats` rows at which a rule first triggers, with its `alert_type`."""
    increments = {
        "transaction_count": col("payments"),
        "amount_sum": col("amount"),
        "country_count": col("new_country").cast("long"),
        "merchant_count": col("new_merchant").cast("long"),
    }
    is_first_in_window = col("transaction_count") == col("payments")

    def detect_crossing(rule: Rule) -> Column:
        was_met = ~is_first_in_window & rule.is_met(
            col(rule.metric) - increments[rule.metric]
        )
        return when(rule.is_met() & ~was_met, rule.alert_type)

    crossings = explode(array(*map(detect_crossing, builtin_rules(thresholds))))
    return (
        stats.where(is_alerting(thresholds))
        .withColumn("alert_type", crossings)
        .dropna(subset="alert_type")
    )
