"""Alert rules that analysts configure in a table, each with its own metric, window length and threshold."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count_distinct,
    explode,
    greatest,
    inline,
    lead,
    lit,
    struct,
    when,
)

from swipewatch.functions.clock import DAY
from swipewatch.functions.rules import METRICS, builtin_rules
from swipewatch.operators.ranking import last_per_key
from swipewatch.operators.windows import WINDOW_KEYS, assign_windows, window_length
from swipewatch.settings import Thresholds
from swipewatch.sources.tables import SCHEMAS, literal_table

MAX_WINDOW_SECONDS = 7 * DAY
MAX_BROADCAST_RULES = 10_000
_MEASURE_KEYS = ["window_seconds", "metric"]


def default_settings(
    spark: SparkSession, thresholds: Thresholds, window_seconds: int
) -> DataFrame:
    """Return the four built-in rules as a settings table. Their null id distinguishes them from analyst rules."""
    rows = [
        (
            None,
            rule.alert_type,
            rule.metric,
            window_seconds,
            rule.threshold,
            rule.is_inclusive,
            True,
        )
        for rule in builtin_rules(thresholds)
    ]
    return literal_table(spark, rows, SCHEMAS["rule_settings"])


def filter_valid_rules(settings: DataFrame) -> DataFrame:
    """Return the enabled rules from manually edited settings, dropping those with missing or invalid values."""
    valid_rules = settings.where(
        col("is_enabled")
        & col("metric").isin(*METRICS)
        & col("threshold").isNotNull()
        & col("window_seconds").between(1, MAX_WINDOW_SECONDS)
    )
    return valid_rules.fillna(False, "is_inclusive").drop("is_enabled")


def build_rule_history(snapshots: DataFrame) -> DataFrame:
    """Return the valid rules of each settings snapshot, in effect from `effective_at` until `replaced_at`.

    Each snapshot is a complete rule set. Only its last written row per rule id is considered, even if invalid.
    """
    # One row per manual edit, so this unpartitioned window stays small.
    replaced_at = lead("effective_at").over(Window.orderBy("effective_at"))
    validity_periods = (
        snapshots.select("effective_at")
        .distinct()
        .withColumn("replaced_at", replaced_at)
    )
    return filter_valid_rules(
        last_per_key(snapshots, ["effective_at", "rule_id"], ["setting_id"])
    ).join(validity_periods, "effective_at")


def window_lengths(rules: DataFrame) -> set[int]:
    """Collect the distinct window lengths of valid rules; there are at most `MAX_WINDOW_SECONDS` of them."""
    return set(rules.agg(collect_set("window_seconds")).first()[0])


def assign_rule_windows(payments: DataFrame, lengths: Iterable[int]) -> DataFrame:
    """Explode each payment into one row per window length, so that rules of the same length share windows."""
    exploded = payments.withColumn(
        "_length", explode(lit(sorted(lengths)).cast("array<long>"))
    )
    return assign_windows(exploded, col("_length")).drop("_length")


def compute_window_metrics(
    cells: DataFrame, rules: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Compute `metric_value` and `extra_aggs` for each window and `metric` that a rule uses at that window length.

    No sets are collected per window, so these are plain hash aggregations that distribute even skewed windows.
    """
    (required_metrics,) = rules.agg(collect_set(struct(*_MEASURE_KEYS))).first()
    extra_exprs = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]

    def is_required(*metrics: str) -> Column:
        return window_length().isin(
            sorted(
                {seconds for seconds, metric in required_metrics if metric in metrics}
            )
        )

    def unpivot_metrics(df: DataFrame, **metric_cols: str) -> DataFrame:
        renamed = df.withColumnsRenamed(
            {column: metric for metric, column in metric_cols.items()}
        )
        unpivoted = renamed.unpivot(
            renamed.drop(*metric_cols).columns,
            list(metric_cols),
            "metric",
            "metric_value",
        )
        return unpivoted.where(
            greatest(
                *(
                    (col("metric") == metric) & is_required(metric)
                    for metric in metric_cols
                )
            )
        )

    sum_metrics = {"transaction_count": "payments", "amount_sum": "amount"}
    distinct_metrics = {"country_count": "country", "merchant_count": "merchant_id"}
    sum_exprs = (F.sum(column).alias(column) for column in sum_metrics.values())
    sums = (
        cells.where(is_required(*sum_metrics))
        .groupBy(*WINDOW_KEYS)
        .agg(*sum_exprs, *extra_exprs)
    )
    groups = unpivot_metrics(
        cells.where(is_required(*distinct_metrics)), **distinct_metrics
    ).groupBy(*WINDOW_KEYS, "metric")
    distinct_counts = groups.agg(
        count_distinct("metric_value").alias("metric_value"), *extra_exprs
    )
    return unpivot_metrics(sums, **sum_metrics).unionByName(distinct_counts)


def evaluate_on_metrics(
    metrics: DataFrame, rules: DataFrame, *within: str
) -> DataFrame:
    """Return one row per valid rule and `compute_window_metrics` window that triggers it; `within` adds join keys."""
    return _find_triggered_rules(
        metrics.withColumn("window_seconds", window_length()), rules, within=within
    )


def evaluate_on_payments(
    payments: DataFrame, rules: DataFrame, *extra_cols: str
) -> DataFrame:
    """Like `evaluate_on_metrics`, but directly on payments, passing through any `extra_cols` of the rules."""
    required_metrics = rules.agg(collect_set(struct(*_MEASURE_KEYS))).scalar()
    exploded = payments.withColumn("_wanted", required_metrics).select(
        *payments.columns, inline("_wanted")
    )
    metric = col("metric")
    sum_input = (
        when(metric == "transaction_count", 1)
        .when(metric == "amount_sum", col("amount"))
        .otherwise(0)
    )
    distinct_input = when(metric == "country_count", col("country")).when(
        metric == "merchant_count", col("merchant_id")
    )
    groups = assign_windows(exploded, col("window_seconds")).groupBy(
        *WINDOW_KEYS, *_MEASURE_KEYS
    )
    return _find_triggered_rules(
        groups.agg(
            (F.sum(sum_input) + count_distinct(distinct_input)).alias("metric_value")
        ),
        rules,
        *extra_cols,
    )


def _find_triggered_rules(
    metrics: DataFrame, rules: DataFrame, *extra_cols: str, within: Sequence[str] = ()
) -> DataFrame:
    # The join keys have low cardinality, so broadcast the rules to avoid skew unless there are too many.
    if rules.count() <= MAX_BROADCAST_RULES:
        rules = broadcast(rules)
    value = col("metric_value")
    threshold = col("threshold")
    joined = metrics.join(rules, [*_MEASURE_KEYS, *within])
    triggered = joined.where(
        (value > threshold) | (col("is_inclusive") & (value == threshold))
    )
    return triggered.select(
        "rule_id", *WINDOW_KEYS, "alert_type", value, threshold, *extra_cols
    )
