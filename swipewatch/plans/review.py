"""Reports for risk analysts: review queues, cases, evidence, dashboards and audit samples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    flatten,
    least,
    lit,
    sha2,
    size,
    sort_array,
    when,
    zeroifnull,
)

from swipewatch.functions.clock import (
    DAY,
    HOUR,
    floor_time,
    format_utc,
    millis_between,
    add_seconds,
    utc_date,
)
from swipewatch.functions.rules import is_alerting, rules_met
from swipewatch.operators.hot_keys import (
    KeySplit,
    lag_value,
    running_count,
    running_sum,
    salted_join,
)
from swipewatch.operators.messages import read_alerts
from swipewatch.operators.ranking import (
    deduplicate_with_aggregates,
    exact_percentiles,
    last_per_key,
    top_n_per_key,
)
from swipewatch.operators.windows import WINDOW_KEYS, assign_windows, window_stats
from swipewatch.plans.history import read_history, read_window_stats
from swipewatch.settings import ARRIVAL_ORDER, Thresholds
from swipewatch.sources.folders import materialize
from swipewatch.sources.tables import read_for_parsing


def _read_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    alerts = read_alerts(read_for_parsing(spark, data_dir, "output_messages"))
    return alerts.withColumns(
        {
            name: col(name).try_cast("timestamp")
            for name in ("window_start", "window_end")
        }
    )


def _read_alerted_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest version of each published alert into one row per card and window start."""
    latest = last_per_key(
        _read_alert_messages(spark, data_dir), ["alert_id"], ARRIVAL_ORDER
    )
    return latest.groupBy("card_key", "window_start").agg(
        F.max("window_end").alias("window_end"),
        count("*").alias("alerts"),
        collect_set("alert_type").alias("alert_types"),
        F.max("amount_sum").alias("flagged_amount"),
    )


def _case_aggregates() -> list[Column]:
    """Return the aggregate expressions that summarise rows from `_read_alerted_windows`."""
    return [
        F.sum("alerts").alias("alerts"),
        sort_array(array_distinct(flatten(collect_set("alert_types")))).alias(
            "alert_types"
        ),
        F.sum("flagged_amount").alias("flagged_amount"),
    ]


def _compute_alerting_windows(windowed: DataFrame, thresholds: Thresholds) -> DataFrame:
    alerting = window_stats(windowed, windowed).where(is_alerting(thresholds))
    return alerting.select(*WINDOW_KEYS, rules_met(thresholds).alias("alert_types"))


def _materialize_windowed_payments(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Return the deduplicated history with windows assigned, materialized because it is read several times."""
    payments = read_history(spark, data_dir).select(
        "card_key", "event_time", "merchant_id", "country", "amount", *extra_columns
    )
    return assign_windows(materialize(payments, "payments"))


def review_queue(spark: SparkSession, data_dir: str, queue_size: int = 20) -> DataFrame:
    """Return the top cards to review each day, ranked by number of distinct alert types, then flagged amount."""
    by_day_card = _read_alerted_windows(spark, data_dir).groupBy(
        utc_date("window_start").alias("review_day"), "card_key"
    )
    sort_order = size("alert_types").desc(), desc("flagged_amount"), "card_key"
    queue = top_n_per_key(
        by_day_card.agg(*_case_aggregates()),
        ["review_day"],
        sort_order,
        queue_size,
        "queue_rank",
    )
    return queue.select(
        "review_day",
        "queue_rank",
        "card_key",
        "alerts",
        "alert_types",
        "flagged_amount",
    )


def alert_episodes(
    spark: SparkSession, data_dir: str, gap_seconds: int = 300
) -> DataFrame:
    """Sessionize each card's alerts into episodes whose consecutive windows start at most `gap_seconds` apart."""
    windows = materialize(_read_alerted_windows(spark, data_dir), "windows")
    split = KeySplit.plan(windows, ["card_key"], ["window_start"])
    starts_episode = (
        (col("window_start") > add_seconds("earlier", gap_seconds))
        .eqNullSafe(True)
        .cast("long")
    )
    numbered = split.running(
        split.running(windows, earlier=lag_value("window_start")),
        episode=running_sum(starts_episode),
    )
    episodes = numbered.groupBy("card_key", "episode")
    return episodes.agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        count("*").alias("window_count"),
        *_case_aggregates(),
    ).drop("episode")


def alert_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly alert volume, affected cards, revisions and delivery delay for each rule."""
    group_keys = ["hour_start", "alert_type"]
    messages = _read_alert_messages(spark, data_dir).select(
        *ARRIVAL_ORDER, "alert_id", *WINDOW_KEYS, "alert_type", "transaction_count"
    )
    is_revised = F.min("transaction_count") < F.max("transaction_count")
    aggregates = {"first_arrival": F.min("arrival_time"), "revised": is_revised}
    alerts = deduplicate_with_aggregates(
        messages, ["alert_id"], ARRIVAL_ORDER, last=True, **aggregates
    ).select(
        floor_time("window_start", HOUR).alias("hour_start"),
        "alert_type",
        "card_key",
        "revised",
        millis_between("window_end", "first_arrival").alias("delay"),
    )
    alerts = materialize(alerts, "alerts")
    volumes = alerts.groupBy(*group_keys).agg(
        count("*").alias("alerts"),
        count_distinct("card_key").alias("cards"),
        count_if("revised").alias("revised"),
    )
    return volumes.join(
        exact_percentiles(
            alerts, group_keys, "delay", {"median_delay_ms": 50, "max_delay_ms": 100}
        ),
        group_keys,
    )


def alert_evidence(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the payments in each alerting window, numbered in event-time order with a running total."""
    payments = _materialize_windowed_payments(spark, data_dir, "event_id", "record_id")
    split = KeySplit.plan(payments, WINDOW_KEYS, ["event_time", "record_id"])
    flagged = split.join(payments, _compute_alerting_windows(payments, thresholds))
    numbered = split.running(
        flagged, payment_no=running_count(), running_amount=running_sum("amount")
    )
    detail_columns = "merchant_id", "country", "amount", "running_amount"
    return numbered.select(
        "event_id",
        "card_key",
        "window_start",
        "alert_types",
        "payment_no",
        *detail_columns,
    )


def spend_after_alert(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Report each card's spend in the 24 hours after its first alert, to measure the cost of a slow review."""
    approved_sum = F.sum(when(col("status") == "APPROVED", col("amount")))
    stats = read_window_stats(spark, data_dir, approved=approved_sum).withColumn(
        "alerts", is_alerting(thresholds)
    )
    windows = materialize(
        stats.select(*WINDOW_KEYS, "transaction_count", "approved", "alerts"), "windows"
    )
    first_alerts = (
        windows.where("alerts")
        .groupBy("card_key")
        .agg(F.min("window_end").alias("first_alert_end"))
    )
    with_first_alert = salted_join(
        windows, first_alerts, ["card_key"], ["window_start"]
    )
    start = col("window_start")
    in_next_24h = (start >= col("first_alert_end")) & (
        start < add_seconds("first_alert_end", DAY)
    )
    return with_first_alert.groupBy("card_key", "first_alert_end").agg(
        zeroifnull(F.sum(when(in_next_24h, col("transaction_count")))).alias(
            "later_payments"
        ),
        zeroifnull(F.sum(when(in_next_24h, col("approved")))).alias("approved_amount"),
        count_if(in_next_24h & col("alerts")).alias("later_alert_windows"),
    )


def merchant_alert_exposure(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Report how much of each merchant's traffic falls in alerting card windows."""
    payments = _materialize_windowed_payments(spark, data_dir, "record_id")
    joined = salted_join(
        payments,
        _compute_alerting_windows(payments, thresholds),
        WINDOW_KEYS,
        ["record_id"],
        "left",
    )
    is_flagged = col("alert_types").isNotNull()
    return joined.groupBy("merchant_id").agg(
        count("*").alias("payments"),
        count_if(is_flagged).alias("flagged_payments"),
        zeroifnull(F.sum(when(is_flagged, col("amount")))).alias("flagged_amount"),
        count_distinct(when(is_flagged, col("card_key"))).alias("flagged_cards"),
        (count_if(is_flagged) / count("*")).alias("flagged_share"),
    )


def review_sample(
    spark: SparkSession,
    data_dir: str,
    sample_size: int = 25,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return a deterministic sample of windows, stratified by day and alert status, with sampling weights."""
    strata_keys = ["sample_day", "is_alerting"]
    strata = utc_date("window_start").alias("sample_day"), is_alerting(
        thresholds
    ).alias("is_alerting")
    windows = materialize(
        read_window_stats(spark, data_dir).select(*strata, "card_key", "window_start"),
        "windows",
    )
    hashed = windows.withColumn(
        "lot", sha2(concat_ws("|", "card_key", format_utc("window_start")), 256)
    )
    sampled = top_n_per_key(hashed, strata_keys, ["lot"], sample_size, "draw_no").join(
        windows.groupBy(*strata_keys).count(), strata_keys
    )
    weight = (col("count") / least("count", lit(sample_size))).alias("weight")
    return sampled.select(*strata_keys, "draw_no", "card_key", "window_start", weight)
