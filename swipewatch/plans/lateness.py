"""Lateness filtering for decoded payments, and reports for tuning its limits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    zeroifnull,
)

from swipewatch.functions.clock import millis_between, add_seconds, utc_date
from swipewatch.operators.gate import flag_late_payments, card_marks
from swipewatch.operators.hot_keys import salted_join
from swipewatch.operators.ranking import exact_percentiles, first_per_key
from swipewatch.operators.sweeps import aggregate_by_scenario
from swipewatch.operators.windows import assign_windows, window_close_time
from swipewatch.plans.history import read_deliveries, read_history
from swipewatch.settings import ARRIVAL_ORDER, Limits
from swipewatch.sources.folders import materialize, output_path
from swipewatch.sources.outputs import SnapshotTable
from swipewatch.streaming.replay import arrival_midpoint, run_replay
from swipewatch.streaming.screening import GateStream

_LATENESS_INPUT_COLUMNS = (*ARRIVAL_ORDER, "card_key", "event_time")


def late_gate(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Return each delivery's lag behind its card's watermark and whether it is rejected as late."""
    flagged = flag_late_payments(
        read_deliveries(spark, data_dir).select(*_LATENESS_INPUT_COLUMNS), limits
    )
    return flagged.select(
        "record_id", "card_key", "mark", "lag_seconds", "is_fresh", "too_late"
    )


def late_gate_rejects_stream(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Stream payments through the lateness filter and return each rejected payment with its reason."""
    stream = run_replay(GateStream, read_deliveries(spark, data_dir), limits=limits)
    return stream.too_late.read().select(
        "record_id", "event_id", "card_key", "lag_seconds", "reason"
    )


def late_gate_warm_start(
    spark: SparkSession,
    data_dir: str,
    limits: Limits = Limits(),
    output: str | None = None,
) -> DataFrame:
    """Compute and save the filter state for the first half in batch, then stream the second half from that state.

    `inherited` is true for a card's first streamed payment if the card's saved watermark has not expired.
    """
    payments = read_deliveries(spark, data_dir)
    cutoff = arrival_midpoint(payments)
    history = flag_late_payments(
        payments.where(col("arrival_time") < cutoff).select(*_LATENESS_INPUT_COLUMNS),
        limits,
    )
    watermarks = SnapshotTable(spark, output_path(spark, output, "marks")).replace(
        card_marks(history, limits)
    )
    stream = run_replay(
        GateStream,
        payments.where(col("arrival_time") >= cutoff),
        limits=limits,
        initial_marks=watermarks,
    )

    streamed = stream.on_time.read().unionByName(
        stream.too_late.read(), allowMissingColumns=True
    )
    warm_started = first_per_key(streamed, ["card_key"], ARRIVAL_ORDER).where(
        ~col("is_fresh")
    )
    flagged = streamed.join(
        warm_started.select("record_id", lit(True).alias("inherited")),
        "record_id",
        "left",
    )
    return flagged.select("record_id", "lag_seconds", "too_late", "inherited").fillna(
        False, "inherited"
    )


def late_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    limits_seconds: Sequence[int] = (30, 60, 120, 180, 300, 600, 3600),
) -> DataFrame:
    """Report the rejected payment count, rejected amount and affected cards for each candidate lag limit."""
    payments = read_deliveries(spark, data_dir).select(
        *_LATENESS_INPUT_COLUMNS, "amount"
    )
    lagging = flag_late_payments(payments).where(
        col("lag_seconds") > min(limits_seconds)
    )
    scenarios = {(limit,): col("lag_seconds") > limit for limit in limits_seconds}
    totals = {
        "dropped": count("*"),
        "dropped_amount": F.sum("amount"),
        "cards": count_distinct("card_key"),
    }
    share = zeroifnull(try_divide("dropped", payments.agg(count("*")).scalar()))
    return aggregate_by_scenario(
        lagging, "limit_seconds int", scenarios, **totals
    ).withColumn("dropped_share", share)


def future_clock_damage(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Report cards with future-dated events and the valid payments rejected as late only because of those events."""
    payments = read_deliveries(spark, data_dir).select(
        *_LATENESS_INPUT_COLUMNS, "amount"
    )
    is_future = col("event_time") > add_seconds("arrival_time", limits.max_lag_seconds)
    cards = materialize(
        payments.where(is_future)
        .groupBy("card_key")
        .agg(count("*").alias("future_rows")),
        "cards",
    )
    affected = materialize(
        salted_join(payments, cards, ["card_key"], ["record_id"], "left_semi"),
        "affected",
    )

    rejected = flag_late_payments(affected, limits).where(col("too_late") & ~is_future)
    baseline_rejected = (
        flag_late_payments(affected.where(~is_future), limits)
        .where("too_late")
        .select("record_id")
    )
    wrongly_rejected = rejected.join(baseline_rejected, "record_id", "left_anti")
    impact = wrongly_rejected.groupBy("card_key").agg(
        count("*").alias("lost_rows"), F.sum("amount").alias("lost_amount")
    )
    return cards.join(impact, "card_key", "left").fillna(0)


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact delay percentiles and the count of arrivals after window close, per day and channel."""
    group_keys = ["arrival_day", "channel"]
    delays = assign_windows(read_history(spark, data_dir)).select(
        utc_date("arrival_time").alias("arrival_day"),
        "channel",
        millis_between("event_time", "arrival_time").alias("delay"),
        (col("arrival_time") >= window_close_time()).alias("missed"),
    )
    delays = materialize(delays, "delays")
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
    counts = delays.groupBy(*group_keys).agg(
        count("*").alias("payments"), count_if("missed").alias("after_close")
    )
    profile = counts.join(
        exact_percentiles(delays, group_keys, "delay", percentiles), group_keys
    )
    return profile.select(*group_keys, "payments", *percentiles, "after_close")
