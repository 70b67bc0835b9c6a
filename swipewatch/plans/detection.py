"""Jobs that run the detector over an archive of raw messages or files in each of its operating modes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from swipewatch.functions.clock import HOUR, epoch_day, add_seconds, utc_date
from swipewatch.jobs.backfill import backfill, detect_from_lines
from swipewatch.operators.alerts import ALERT_COLUMNS
from swipewatch.operators.partitions import summarize_partition_offsets
from swipewatch.settings import Topics
from swipewatch.sources.folders import Folder, materialize, scratch_path
from swipewatch.sources.json_lines import read_lines
from swipewatch.sources.outputs import SnapshotTable
from swipewatch.sources.tables import read_for_parsing, read_table
from swipewatch.streaming.detector import Detector, Mode, Timing
from swipewatch.streaming.health import MonitoredDetector
from swipewatch.streaming.live_rules import ConfiguredDetector
from swipewatch.streaming.replay import MIN_SLICES, Replay, arrival_midpoint, run_replay


def _read_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_messages")


def detect_stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive through the continuous detector and return the latest version of each alert."""
    return (
        run_replay(Detector, _read_raw_messages(spark, data_dir))
        .outputs.alerts.read()
        .select(*ALERT_COLUMNS)
    )


def detect_alert_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every alert version produced when the detector emits at window end and after each late payment."""
    detector = run_replay(
        Detector, _read_raw_messages(spark, data_dir), timing=Timing.WINDOW_END
    )
    detector.finish()
    version_columns = "alert_id", "transaction_count", "timing", "due_at", "record_id"
    return detector.versions.read().select(
        *version_columns, "amount_sum", "countries", "merchant_count"
    )


def detect_stream_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event accepted by the continuous detector, with its full payload.

    This is the change log, so an event id repeats if a duplicate arrived after its deduplication state expired.
    """
    change_log = run_replay(
        Detector, _read_raw_messages(spark, data_dir)
    ).outputs.processed.changes.read()
    return change_log.select(
        "record_id", "event_id", "card_key", "event_time", "amount", "payload"
    )


def detect_stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid and too-late messages quarantined by the continuous detector, with payload and reason."""
    rejects = run_replay(
        Detector, _read_raw_messages(spark, data_dir)
    ).outputs.rejects.read()
    return rejects.select("record_id", "reason_code", "lag_seconds", "reason", "raw")


def detect_stream_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous detector's five outcome counters after replaying the archive."""
    return run_replay(Detector, _read_raw_messages(spark, data_dir)).counters()


def detect_checkpoint_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate restarts: stop the detector twice, resume it from its checkpoint, and list all three outputs."""
    output = scratch_path(spark, "detector")
    replay = Replay(_read_raw_messages(spark, data_dir))
    for num_slices in (1, 1, None):
        detector = Detector(spark, output)
        replay.feed(detector, num_slices)

    def normalize_output(
        df: DataFrame,
        output_name: str,
        key_col: str,
        detail_col: str,
        amount_col: str | None,
    ) -> DataFrame:
        columns = (
            lit(output_name),
            col(key_col).cast("string"),
            col(detail_col).cast("string"),
            amount_col or lit(None),
        )
        return df.select(*columns).toDF("output_name", "output_key", "detail", "amount")

    outputs = detector.outputs
    return (
        normalize_output(
            outputs.processed.changes.read(),
            "processed",
            "record_id",
            "event_id",
            "amount",
        )
        .union(
            normalize_output(
                outputs.rejects.read(), "rejected", "record_id", "reason_code", None
            )
        )
        .union(
            normalize_output(
                outputs.alerts.read(),
                "alert",
                "alert_id",
                "transaction_count",
                "amount_sum",
            )
        )
    )


def detect_cold_restart(
    spark: SparkSession, data_dir: str, rewind_seconds: int = HOUR
) -> DataFrame:
    """Simulate checkpoint loss halfway through: rewind the source and rely on upserts to deduplicate replayed events."""
    messages = _read_raw_messages(spark, data_dir)
    output = scratch_path(spark, "detector")
    arrival_time = col("arrival_time")
    failure_time = arrival_midpoint(messages)
    for run_filter in (
        arrival_time < failure_time,
        arrival_time >= add_seconds(failure_time, -rewind_seconds),
    ):
        detector = Detector(spark, output, checkpoint=scratch_path(spark, "checkpoint"))
        Replay(messages.where(run_filter)).feed(detector)
    events = detector.outputs.processed.read()
    return events.select(
        "event_id", "record_id", "card_key", "amount", col("run").alias("last_run")
    )


def detect_bounded_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts from bounded mode, which reads all available data, never expires state, and exits."""
    detector = Detector(spark, scratch_path(spark, "detector"), mode=Mode.BOUNDED)
    Replay(_read_raw_messages(spark, data_dir)).catch_up(detector)
    return detector.outputs.alerts.read().select(*ALERT_COLUMNS)


def detect_scheduled_runs(
    spark: SparkSession, data_dir: str, min_slices: int = 1
) -> DataFrame:
    """Run the detector once per arrival day, preserving state between runs, and return one row per run."""
    detector = Detector(spark, scratch_path(spark, "detector"), mode=Mode.SCHEDULED)
    replay = Replay(
        _read_raw_messages(spark, data_dir), epoch_day("arrival_time"), min_slices
    )
    while replay.pending:
        replay.catch_up(detector)
    metric_columns = (
        "messages",
        "invalid",
        "too_late",
        "duplicates",
        "kept",
        "kept_amount",
    )
    runs = (
        detector.tallies.read()
        .where(col("messages") > 0)
        .groupBy(utc_date("last_arrival").alias("run_day"))
    )
    return runs.agg(*(F.sum(name).alias(name) for name in metric_columns))


def detect_batch_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the detector's three outputs in one batch; the alerts match those of the streaming run."""
    tables = backfill(
        read_for_parsing(spark, data_dir, "raw_messages"),
        output or scratch_path(spark, "backfill"),
    )
    return tables["alerts"].select(*ALERT_COLUMNS)


def detect_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the detector over exported JSON Lines files, and account for every line.

    Reads from the `event_lines` subdirectory if it exists, and otherwise from the table of the same name.
    """
    input_dir = Folder(spark, data_dir) / "event_lines"
    lines = (
        read_lines(spark, input_dir.path)
        if input_dir.exists()
        else read_table(spark, data_dir, "event_lines")
    )
    return detect_from_lines(lines, output or scratch_path(spark, "files"))


def live_rule_reload(
    spark: SparkSession,
    data_dir: str,
    edit_at: datetime | None = None,
    min_slices: int = MIN_SLICES,
) -> DataFrame:
    """Start the detector with its built-in rules, and publish the analysts' settings while it runs.

    Returns one row per rule and window in which it fired. The settings take effect with the first message that
    arrives at or after `edit_at` (by default the archive's midpoint), regardless of how the archive is sliced.
    """
    messages = _read_raw_messages(spark, data_dir)
    settings_table = SnapshotTable(spark, scratch_path(spark, "settings"))
    replay = Replay(
        messages,
        col("arrival_time")
        >= (arrival_midpoint(messages) if edit_at is None else edit_at),
        min_slices,
    )

    def read_settings() -> DataFrame | None:
        return settings_table.read() if settings_table.exists() else None

    def publish_when_due(_: object = None) -> None:
        if replay.next_period == 1 and not settings_table.exists():
            settings_table.replace(read_table(spark, data_dir, "rule_settings"))

    detector = ConfiguredDetector(
        spark, scratch_path(spark, "detector"), read_settings=read_settings
    )
    publish_when_due()
    replay.feed(detector, watch=publish_when_due)
    return detector.alerts.read().drop("generated_at")


def stream_health_metrics(
    spark: SparkSession, data_dir: str, topic: str = Topics.raw
) -> DataFrame:
    """Report throughput, backlog, state size and checkpoint age while the detector catches up with the archive.

    Returns one row per micro-batch and partition. Timings vary between runs.
    """
    partitions = read_table(spark, data_dir, "topic_partitions").where(
        col("topic") == topic
    )
    messages = read_table(spark, data_dir, "raw_messages").withColumn(
        "topic", lit(topic)
    )
    offsets = materialize(summarize_partition_offsets(messages, partitions), "offsets")
    detector = MonitoredDetector(spark, scratch_path(spark, "detector"))
    Replay(_read_raw_messages(spark, data_dir)).feed(
        detector, watch=lambda query: detector.sample_health(query, offsets)
    )
    return detector.health.read().drop("batch")
