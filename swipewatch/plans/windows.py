"""Batch and streaming jobs for per-card statistics and alerts over tumbling, sliding and session windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, size, struct, unix_seconds

from swipewatch.functions.clock import HOUR, floor_time
from swipewatch.operators.alerts import generate_alerts
from swipewatch.operators.configured_rules import (
    build_rule_history,
    evaluate_on_payments,
    filter_valid_rules,
)
from swipewatch.operators.hot_keys import KeySplit, lag_value
from swipewatch.operators.windows import (
    STAT_COLUMNS,
    WINDOW_KEYS,
    to_partial_aggregates,
    assign_windows,
    finalize_stats,
    merge_partial_aggregates,
)
from swipewatch.plans.history import read_deliveries, read_history, read_window_stats
from swipewatch.settings import Limits, Thresholds
from swipewatch.sources.folders import materialize, output_path
from swipewatch.sources.loads import load_daily_increments, loaded_day
from swipewatch.sources.outputs import BatchTable
from swipewatch.sources.tables import read_table
from swipewatch.streaming.panes import AlertPublisher, PaneStream
from swipewatch.streaming.replay import run_replay
from swipewatch.streaming.stages import PAYMENT_COLUMNS
from swipewatch.streaming.windows import (
    EarlyAlertStream,
    SessionStream,
    SlidingAlertStream,
    WindowStatsStream,
)


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deliveries(spark, data_dir).select(*PAYMENT_COLUMNS)


def card_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment count, amount, countries and merchants per card and minute of the deduplicated history."""
    return read_window_stats(spark, data_dir).select(*WINDOW_KEYS, *STAT_COLUMNS)


def rule_alerts(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Generate alerts by applying the four threshold rules to the deduplicated history."""
    return generate_alerts(read_window_stats(spark, data_dir), thresholds)


def configured_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts by applying the analyst-defined rules in `rule_settings` to the deduplicated history."""
    rules = filter_valid_rules(read_table(spark, data_dir, "rule_settings"))
    return evaluate_on_payments(read_history(spark, data_dir), rules).drop("threshold")


def rule_edition_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts from the deduplicated history using point-in-time rules, to audit past decisions.

    Each window is evaluated against the rule version in effect at the window's last instant.
    """
    rules = build_rule_history(read_table(spark, data_dir, "rule_editions"))
    end = col("window_end")
    alerts = evaluate_on_payments(
        read_history(spark, data_dir), rules, "effective_at", "replaced_at"
    )
    return alerts.where(
        (col("effective_at") < end) & (end <= coalesce("replaced_at", end))
    ).drop("replaced_at")


def window_stats_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store each daily load as per-minute partial aggregates, and roll those up into hourly card statistics.

    Rows already loaded into `output` are skipped, and a late payment updates an earlier hour. Counted event
    ids are stored too, so a duplicate is detected even if its original is no longer in the source table.
    """
    deliveries = read_deliveries(spark, data_dir)
    payments = read_history(spark, data_dir)
    partials, seen_ids = (
        BatchTable(spark, output_path(spark, output, name))
        for name in ("minutes", "counted")
    )
    if seen_ids.batches():
        originals = seen_ids.read().select(
            col("event_id").alias("known_id"), col("record_id").alias("original")
        )
        is_duplicate = (col("event_id") == col("known_id")) & (
            col("record_id") != col("original")
        )
        payments = payments.join(originals, is_duplicate, "left_anti")
    payments = materialize(payments.select(*PAYMENT_COLUMNS), "payments")
    load_daily_increments(
        seen_ids,
        payments,
        deliveries,
        lambda df: df.select("day", "event_id", "record_id"),
    )
    load_daily_increments(
        partials,
        payments,
        deliveries,
        lambda df: merge_partial_aggregates(
            to_partial_aggregates(assign_windows(df)), ["day", *WINDOW_KEYS]
        ),
    )

    minute_aggs = partials.read().withColumn(
        "hour_start", floor_time("window_start", HOUR)
    )
    # An hour has at most sixty minutes and one load per day, so these sets stay small.
    distinct_columns = {"active_minutes": "window_start", "loads": loaded_day()}
    counts = {
        name: size(collect_set(column)).cast("long")
        for name, column in distinct_columns.items()
    }
    hour_keys = ["card_key", "hour_start"]
    return finalize_stats(minute_aggs, hour_keys, minute_aggs, **counts).select(
        *hour_keys, *STAT_COLUMNS, *counts
    )


def country_hops(
    spark: SparkSession, data_dir: str, within_seconds: int = HOUR
) -> DataFrame:
    """Detect impossible travel: consecutive card-present payments in different countries, too close in time.

    The multi-country rule only detects the pairs for which `same_window` is true.
    """
    event_columns = "event_id", "event_time", "country"
    card_present = read_history(spark, data_dir).where(col("channel") != "WEB")
    payments = materialize(
        card_present.select("card_key", "record_id", *event_columns), "payments"
    )
    split = KeySplit.plan(payments, ["card_key"], ["event_time", "record_id"])
    with_previous = split.running(payments, earlier=lag_value(struct(*event_columns)))
    gap = unix_seconds("event_time") - unix_seconds("earlier.event_time")
    return with_previous.where(
        (col("country") != col("earlier.country")) & (gap <= within_seconds)
    ).select(
        "card_key",
        *event_columns,
        col("earlier.event_id").alias("previous_event_id"),
        col("earlier.country").alias("previous_country"),
        gap.alias("gap_seconds"),
        (
            col("earlier.event_time") >= floor_time("event_time", Limits.window_seconds)
        ).alias("same_window"),
    )


def card_window_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain streaming statistics per card and minute, with two minutes of allowed lateness."""
    return run_replay(WindowStatsStream, _payments(spark, data_dir)).windows.read()


def window_panes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a pane when each window ends, and another with accumulated totals for every late payment."""
    job = run_replay(PaneStream, _payments(spark, data_dir))
    job.finish()
    return job.panes.read().drop("batch")


def publish_alerts_stream(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Publish every alert version as a JSON message keyed by alert id, so that consumers can upsert."""
    publisher = run_replay(
        AlertPublisher, _payments(spark, data_dir), thresholds=thresholds
    )
    publisher.finish()
    return (
        publisher.messages.read().withColumnRenamed("msg_key", "alert_id").drop("batch")
    )


def early_alerts_stream(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Emit each alert on the payment that crosses its threshold, with its lead time before the window ends."""
    return (
        run_replay(EarlyAlertStream, _payments(spark, data_dir), thresholds=thresholds)
        .alerts.read()
        .drop("batch")
    )


def sliding_window_alerts_stream(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Apply the four rules to sliding windows, to catch bursts that span a minute boundary."""
    return run_replay(
        SlidingAlertStream, _payments(spark, data_dir), thresholds=thresholds
    ).alerts.read()


def card_sessions_stream(
    spark: SparkSession, data_dir: str, gap_seconds: int = 300
) -> DataFrame:
    """Sessionize each card's payments and compute the same statistics as for tumbling windows."""
    return run_replay(
        SessionStream, _payments(spark, data_dir), gap_seconds=gap_seconds
    ).sessions()
