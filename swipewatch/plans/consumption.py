"""Consumer jobs for the detector's three output topics, which have at-least-once delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, regexp_extract, struct

from swipewatch.functions.clock import utc_date
from swipewatch.functions.event_schema import TOO_LATE
from swipewatch.jobs.topics import EventTable, compact_log, summarise_topics
from swipewatch.operators.hot_keys import (
    KeySplit,
    preceding_max,
    lead_value,
    salted_join,
)
from swipewatch.operators.messages import read_alerts, read_processed, read_rejects
from swipewatch.operators.ranking import (
    deduplicate_with_aggregates,
    first_per_key,
    top_n_per_key,
)
from swipewatch.operators.validation import validate_events, valid_events
from swipewatch.settings import ARRIVAL_ORDER, Topics
from swipewatch.sources.folders import materialize, output_path, scratch_path
from swipewatch.sources.outputs import SnapshotTable, replace_tables
from swipewatch.sources.tables import read_for_parsing, read_table
from swipewatch.streaming.consumer import (
    IDLE_SECONDS,
    Consumer,
    JournalingConsumer,
    SessionConsumer,
)
from swipewatch.streaming.replay import run_replay

# The lag in a reject reason: the digits after its first "atraso=", if an "s" follows them.
_LAG_PATTERN = r"(?s)\A(?>.*?atraso=)([0-9]{1,18})s"


def _read_output_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "output_messages")


def _read_alerts_and_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "output_messages").where(
        col("topic").isin(Topics.alerts, Topics.rejects)
    )


def consumer_alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumer's alert table: the latest version of each alert and the number of versions received."""
    return (
        run_replay(Consumer, _read_alerts_and_rejects(spark, data_dir))
        .alerts.read()
        .drop(*ARRIVAL_ORDER)
    )


def alert_new_or_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumer's journal, which records whether each alert message created or updated an alert."""
    return (
        run_replay(JournalingConsumer, _read_alerts_and_rejects(spark, data_dir))
        .journal.read()
        .drop("batch")
    )


def consumer_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count alerts, updates, rejects and malformed messages; also write the list of alerts to `output`."""
    return summarise_topics(
        _read_output_messages(spark, data_dir), output or scratch_path(spark, "summary")
    )["summary"]


def consume_until_idle(
    spark: SparkSession,
    data_dir: str,
    idle_seconds: int = IDLE_SECONDS,
    output: str | None = None,
) -> DataFrame:
    """Return the consumer's final summary of each session; a gap longer than `idle_seconds` ends a session.

    Also writes the latest count and amount of every alert in each session to `output`.
    """
    consumer = run_replay(
        SessionConsumer,
        _read_alerts_and_rejects(spark, data_dir),
        idle_seconds=idle_seconds,
    )
    return replace_tables(output or consumer.output, **consumer.reports())["sessions"]


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily count and share of rejects by reason code."""
    rejects = read_rejects(_read_output_messages(spark, data_dir))
    grouped = rejects.groupBy(
        utc_date("arrival_time").alias("arrival_day"), "reason_code"
    )
    # A reason without a colon is its own code, so the number of codes per day is unbounded.
    counts = materialize(grouped.agg(F.count("*").alias("rejects")), "codes")
    daily_totals = counts.groupBy("arrival_day").agg(F.sum("rejects").alias("total"))
    with_totals = salted_join(counts, daily_totals, ["arrival_day"], ["reason_code"])
    return with_totals.withColumn("day_share", col("rejects") / col("total")).drop(
        "total"
    )


def compact_alert_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the alert log to the latest message per partition and key, and write the result."""
    alerts = read_table(spark, data_dir, "output_messages").where(
        col("topic") == Topics.alerts
    )
    compacted = SnapshotTable(spark, output_path(spark, output, "log")).replace(
        compact_log(alerts.drop("topic"))
    )
    return compacted.select(
        "partition_id", "msg_key", "msg_offset", "msg_value", "superseded"
    )


def processed_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the processed topic, one day at a time, into a table with one row per event."""
    table = EventTable(spark, output_path(spark, output, "events"))
    table.load(_read_output_messages(spark, data_dir))
    table.compact()
    event_columns = (
        "event_id",
        "card_key",
        "event_time",
        "amount",
        "status",
        "record_id",
    )
    return table.read().select(*event_columns, "first_arrival", "deliveries")


def reject_retry_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the reject topic by content to remove duplicates caused by retried writes."""
    rejects = read_rejects(_read_output_messages(spark, data_dir)).drop("reason_code")
    deduplicated = deduplicate_with_aggregates(
        rejects,
        ["raw", "reason"],
        ARRIVAL_ORDER,
        copies=F.count("*"),
        last_arrival=F.max("arrival_time"),
    )
    return deduplicated.select("record_id", "raw", "reason", "copies", "last_arrival")


def late_reject_recovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export for reprocessing the events that were rejected only for lateness and never processed."""
    messages = _read_output_messages(spark, data_dir)
    late_rejects = read_rejects(messages).where(
        col("reason").startswith(f"{TOO_LATE}:")
    )
    lag = (
        regexp_extract("reason", _LAG_PATTERN, 1).try_cast("long").alias("lag_seconds")
    )
    events = first_per_key(
        valid_events(
            validate_events(late_rejects.select(*ARRIVAL_ORDER, lag, "raw"), "raw")
        ),
        ["event_id"],
        ARRIVAL_ORDER,
    )
    unprocessed = events.join(
        read_processed(messages).select("event_id").distinct(), "event_id", "left_anti"
    )
    recovered = SnapshotTable(spark, output_path(spark, output, "recovered")).replace(
        unprocessed
    )
    return recovered.select(
        "event_id", "record_id", "card_key", "event_time", "amount", "lag_seconds"
    )


def stale_alert_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that roll an alert back because a retried older version arrived after a newer one."""
    alerts = read_alerts(_read_output_messages(spark, data_dir))
    versions = materialize(
        alerts.select(*ARRIVAL_ORDER, "alert_id", "transaction_count"), "versions"
    )
    split = KeySplit.plan(versions, ["alert_id"], ARRIVAL_ORDER)
    previous_max = preceding_max("transaction_count")
    with_previous_max = split.running(
        versions, best_earlier_count=previous_max, later=lead_value("record_id")
    )
    stale = with_previous_max.where(
        col("transaction_count") < col("best_earlier_count")
    )
    is_last = col("later").isNull().alias("is_last")
    return stale.select(
        "record_id", "alert_id", "transaction_count", "best_earlier_count", is_last
    )


def alert_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts that are stale in a last-write-wins table, and return the version to restore.

    A window's count only increases, so the correct version is the latest one with the highest count.
    """
    version_columns = (
        "record_id",
        "transaction_count",
        "amount_sum",
        "countries",
        "merchant_count",
    )
    alerts = read_alerts(_read_output_messages(spark, data_dir)).select(
        "alert_id", "arrival_time", *version_columns
    )
    stored_count = max_by("transaction_count", struct(*ARRIVAL_ORDER))
    correct_versions = deduplicate_with_aggregates(
        alerts,
        ["alert_id"],
        ["transaction_count", *ARRIVAL_ORDER],
        last=True,
        stored_count=stored_count,
    )
    stale = correct_versions.where(col("stored_count") < col("transaction_count"))
    return stale.select("alert_id", "stored_count", *version_columns)


def topic_first_messages(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the first `count` messages of each output topic, unparsed, for manual inspection."""
    first_messages = top_n_per_key(
        read_table(spark, data_dir, "output_messages"),
        ["topic"],
        ARRIVAL_ORDER,
        count,
        "message_no",
    )
    return first_messages.select(
        "topic", "message_no", "record_id", "msg_key", "msg_value"
    )
