"""Detector tuning reports: rule overlap, alert volume, accuracy, data cleaning impact and state size."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    stack,
    struct,
    try_divide,
    when,
)

from swipewatch.functions.clock import HOUR, floor_time, add_seconds
from swipewatch.functions.rules import (
    HIGH_AMOUNT,
    HIGH_FREQUENCY,
    MULTI_COUNTRY,
    MULTI_MERCHANT,
    builtin_rules,
    is_alerting,
    rules_met,
)
from swipewatch.operators.hot_keys import KeySplit, lead_value
from swipewatch.operators.screening import PROCESSED, classify_events
from swipewatch.operators.sweeps import aggregate_by_scenario
from swipewatch.operators.windows import (
    assign_windows,
    window_close_time,
    filter_open_windows,
    window_stats,
)
from swipewatch.plans.history import (
    read_deliveries,
    read_labelled_window_stats,
    read_window_stats,
)
from swipewatch.settings import ARRIVAL_ORDER, Limits, Thresholds
from swipewatch.sources.folders import materialize
from swipewatch.streaming.stages import PAYMENT_COLUMNS

ANY_RULE = "ANY"
CANDIDATE_THRESHOLDS = {
    HIGH_FREQUENCY: (4, 6, 8, 12),
    HIGH_AMOUNT: (2_500_000, 5_000_000, 10_000_000, 20_000_000),
    MULTI_COUNTRY: (2, 3, 4, 5),
    MULTI_MERCHANT: (3, 4, 6, 8),
}


def rule_overlap(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Count how often the four rules fire alone and in combination, to identify redundant rules."""
    rule_flags = [
        rule.is_met().alias(rule.alert_type.lower())
        for rule in builtin_rules(thresholds)
    ]
    combinations = read_window_stats(spark, data_dir).groupBy(*rule_flags)
    return combinations.agg(
        F.count("*").alias("window_count"),
        count_distinct("card_key").alias("cards"),
        F.sum("amount_sum").alias("amount_sum"),
    )


def rule_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    candidates: Mapping[str, Sequence[int]] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Count the alerts and flagged cards for each rule at each candidate threshold."""
    scenarios = {
        (rule.alert_type, threshold): rule._replace(threshold=threshold).is_met()
        for rule in builtin_rules()
        for threshold in candidates.get(rule.alert_type, ())
    }
    totals = {"alerts": F.count("*"), "cards": count_distinct("card_key")}
    return aggregate_by_scenario(
        read_window_stats(spark, data_dir),
        "alert_type string, threshold long",
        scenarios,
        **totals,
    )


def rule_precision_recall(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute precision and recall for each rule and for all rules combined, on windows with a labelled payment."""
    is_fraud = col("is_fraud")
    labelled = read_labelled_window_stats(spark, data_dir).where(is_fraud.isNotNull())
    predicates = {
        rule.alert_type: rule.is_met() for rule in builtin_rules(thresholds)
    } | {ANY_RULE: is_alerting(thresholds)}
    confusion_counts = [
        struct(
            lit(alert_type).alias("alert_type"),
            count_if(fires & is_fraud).alias("true_alerts"),
            count_if(fires & ~is_fraud).alias("false_alerts"),
            count_if(~fires & is_fraud).alias("missed"),
        )
        for alert_type, fires in predicates.items()
    ]
    true_positives = col("true_alerts")
    rates = {
        "precision_rate": try_divide(
            true_positives, true_positives + col("false_alerts")
        ),
        "recall_rate": try_divide(true_positives, true_positives + col("missed")),
    }
    return (
        labelled.agg(array(*confusion_counts).alias("scores"))
        .select(inline("scores"))
        .withColumns(rates)
    )


def cleaning_alert_impact(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Find alerts on raw deliveries that lateness filtering, deduplication and window closing remove or change."""
    join_keys = ["card_key", "window_start"]
    deliveries = read_deliveries(spark, data_dir).select(*PAYMENT_COLUMNS)
    processed = classify_events(deliveries, materialize).where(
        col("outcome") == PROCESSED
    )

    count = col("transaction_count")
    fired_rules = rules_met(thresholds)
    windowed = assign_windows(deliveries)
    raw_stats = window_stats(windowed, windowed)
    raw_alerts = raw_stats.select(
        *join_keys, explode(fired_rules).alias("alert_type"), count.alias("naive_count")
    )
    clean_stats = window_stats(filter_open_windows(assign_windows(processed)), windowed)
    clean_results = clean_stats.select(
        *join_keys, count.alias("clean_count"), fired_rules.alias("met")
    )
    still_fires = array_contains("met", col("alert_type"))
    compared = raw_alerts.join(clean_results, join_keys, "left").withColumn(
        "still_fires", still_fires
    )
    filled = compared.drop("met").fillna({"clean_count": 0, "still_fires": False})
    return filled.where(col("naive_count") != col("clean_count"))


def detector_state_sizing(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Count the card watermarks, event ids and windows in detector state at the end of each hour with arrivals.

    Use this to estimate state size under different limits before applying them to the stream.
    """
    deliveries = read_deliveries(spark, data_dir).select(
        *ARRIVAL_ORDER, "event_id", "card_key", "event_time"
    )
    classified = materialize(
        classify_events(deliveries, materialize, limits).drop("event_id"), "sifted"
    )
    processed = assign_windows(
        classified.where(col("outcome") == PROCESSED), limits.window_seconds
    )
    watermarks = KeySplit.plan(classified, ["card_key"], ARRIVAL_ORDER).running(
        classified, replaced_at=lead_value("arrival_time")
    )
    windows = processed.groupBy("card_key", "window_end").agg(
        F.min("arrival_time").alias("arrival_time")
    )
    lifetimes = {
        "card_marks": (
            watermarks,
            least("replaced_at", add_seconds("event_time", limits.card_ttl_seconds)),
        ),
        "event_ids": (
            processed,
            add_seconds("event_time", limits.dedup_horizon_seconds),
        ),
        "open_windows": (windows, window_close_time(limits)),
    }

    def build_deltas(name: str) -> DataFrame:
        """Emit +1 when a state entry is added and -1 when it expires or is replaced."""
        entries, end_time = lifetimes[name]
        stack_args = (
            lit(1),
            col("arrival_time"),
            lit(-1),
            greatest("arrival_time", end_time),
        )
        return entries.select(
            lit(name).alias("kind"), stack(lit(2), *stack_args).alias("change", "at")
        )

    by_hour = reduce(DataFrame.union, map(build_deltas, lifetimes)).groupBy(
        floor_time("at", HOUR).alias("hour_start")
    )
    net_deltas = (
        F.sum(when(col("kind") == name, col("change")).otherwise(0)).alias(name)
        for name in lifetimes
    )
    hourly_deltas = by_hour.agg(
        *net_deltas, (F.max("change") > 0).alias("has_arrivals")
    )
    # An unpartitioned window is safe here because there is only one row per hour.
    state_sizes = {
        name: F.sum(name).over(Window.orderBy("hour_start")) for name in lifetimes
    }
    return (
        hourly_deltas.withColumns(state_sizes)
        .where("has_arrivals")
        .drop("has_arrivals")
    )
