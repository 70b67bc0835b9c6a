"""Streaming jobs that group decoded payments by card and event time."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    size,
    sort_array,
)

from swipewatch.functions.clock import millis_between, add_seconds
from swipewatch.functions.rules import rules_met
from swipewatch.operators.alerts import first_crossings, filter_candidate_cells
from swipewatch.operators.sessions import SESSION_KEYS, merge_sessions
from swipewatch.operators.windows import (
    STAT_COLUMNS,
    WINDOW_KEYS,
    to_partial_aggregates,
    assign_sliding_windows,
    assign_windows,
    finalize_stats,
    window_close_time,
    is_late,
    merge_partial_aggregates,
    running_stats,
    filter_open_windows,
)
from swipewatch.settings import Limits
from swipewatch.sources.outputs import TransientTable, make_latest_merge
from swipewatch.sources.tables import stream_folder
from swipewatch.streaming import stages
from swipewatch.streaming.job import MicroBatch, StreamJob, union_with_previous

_ALERT_KEYS = ("card_key", "window_start", "alert_type")
_SESSION_STATE = "sessions"


class PaymentStream(StreamJob):
    """Base class for jobs that need only the columns used for deduplication and windowing."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*stages.PAYMENT_COLUMNS)


def assign_open_windows(
    payments_df: DataFrame, window_seconds: int, limits: Limits
) -> DataFrame:
    """Assign windows for aggregation in Spark's state store, keeping payments that arrive before `closes_at`."""
    return _apply_window_watermark(assign_windows(payments_df, window_seconds), limits)


def _apply_window_watermark(windowed_df: DataFrame, limits: Limits) -> DataFrame:
    """Like `assign_open_windows`, but for payments that already have windows assigned.

    The watermark tracks arrival time, so a bad event timestamp cannot advance it. Copying the watermark metadata
    to `closes_at` makes Spark evict a window grouped by that column once the watermark passes its close time.
    """
    watermarked_df = windowed_df.withWatermark(
        "arrival_time", f"{limits.state_grace_seconds} seconds"
    )
    watermark_metadata = (
        watermarked_df.schema["arrival_time"].metadata if limits.expiring else {}
    )
    closes_at = window_close_time(limits).alias(
        "closes_at", metadata=watermark_metadata
    )
    return filter_open_windows(watermarked_df, limits).select("*", closes_at)


class WindowStatsStream(StreamJob):
    """Upserts the statistics of every card and window updated by a batch into `windows`.

    The statistics are order-independent, so they use partial aggregation and Spark's state store.
    """

    output_mode = "update"

    def __post_init__(self) -> None:
        self.windows = self.upsert_table(
            "windows", make_latest_merge("card_key", "window_start")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        grouped = assign_open_windows(
            stream, self.limits.window_seconds, self.limits
        ).groupBy(*WINDOW_KEYS, "closes_at")
        return grouped.agg(
            count("*").alias("transaction_count"),
            F.sum("amount").alias("amount_sum"),
            sort_array(collect_set("country")).alias("countries"),
            size(collect_set("merchant_id")).cast("long").alias("merchant_count"),
            count_if(is_late()).alias("late_count"),
        )

    def process(self, batch: MicroBatch) -> None:
        batch.emit(self.windows, batch.rows.drop("closes_at"))


class EarlyAlertStream(PaymentStream):
    """Appends each alert to `alerts` once, in the batch containing the payment that crosses its threshold."""

    def __post_init__(self) -> None:
        self.alerts = self.append_table("alerts")

    def process(self, batch: MicroBatch) -> None:
        partials_df = stages.update_window_state(
            batch,
            assign_windows(stages.deduplicate_batch(batch), self.limits.window_seconds),
        )
        crossings_df = first_crossings(
            running_stats(partials_df).where(col("record_id").isNotNull()),
            self.thresholds,
        )
        lead_ms = millis_between("arrival_time", "window_end").alias("lead_ms")
        batch.emit(
            self.alerts,
            crossings_df.select(
                *_ALERT_KEYS, "record_id", "transaction_count", "amount_sum", lead_ms
            ),
        )


class _SlidingAggregationSink(StreamJob):
    """A sink that aggregates windowed, deduplicated payments in Spark's state store and upserts into `alerts`."""

    output_mode = "update"

    def __post_init__(self) -> None:
        self.alerts = self.upsert_table("alerts", make_latest_merge(*_ALERT_KEYS))
        self._payments = TransientTable(
            self.spark, (self.checkpoint_folder / "payments").path
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Idempotently stage a batch of payments, then run the aggregation until its alerts are written."""
        self._payments.write(df, batch_id)
        query = self.start(
            stream_folder(self.spark, self._payments.folder.path, df.schema),
            trigger_seconds=None,
        )
        query.awaitTermination()
        self.check_progress(query)
        self._payments.release(keep=[batch_id])

    def held_windows(self) -> DataFrame | None:
        """Return the keys of the windows in the state store, or None before the first batch commits."""
        if not any(
            name.isdigit() for name in (self.checkpoint_folder / "commits").names()
        ):
            return None
        return (
            self.spark.read.format("statestore")
            .load(self.checkpoint_folder.path)
            .select("key.*")
            .select(*WINDOW_KEYS)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        windowed_df = _apply_window_watermark(stream, self.limits)
        return windowed_df.groupBy(*WINDOW_KEYS, "closes_at").agg(
            count("*").alias("transaction_count"),
            F.sum("amount").alias("amount_sum"),
            size(collect_set("country")).alias("country_count"),
            size(collect_set("merchant_id")).alias("merchant_count"),
        )

    def process(self, batch: MicroBatch) -> None:
        alerts_df = batch.rows.withColumn(
            "alert_type", explode(rules_met(self.thresholds))
        )
        batch.emit(
            self.alerts,
            alerts_df.select(*_ALERT_KEYS, "transaction_count", "amount_sum"),
        )


@dataclass(eq=False)
class SlidingAlertStream(PaymentStream):
    """Maintains `alerts` for sliding windows that start every `slide_seconds`.

    Only deduplication is order-dependent. Its output feeds a streaming aggregation within the same batch.
    Windows that open and close within one batch and cannot trigger a rule (nearly all, in a backlog) are pruned first.
    """

    slide_seconds: int = 10

    def __post_init__(self) -> None:
        if (self.checkpoint_folder / "stages" / stages.WINDOW_STATE).exists():
            raise ValueError(
                "this job cannot resume from windows in a state log; rerun it from a new checkpoint"
            )
        self.alerts = self._sums(self.spark).alerts

    def process(self, batch: MicroBatch) -> None:
        sink = self._sums(batch.rows.sparkSession)
        payments_df = stages.deduplicate_batch(batch).drop("record_id", "event_id")
        windowed_df = assign_sliding_windows(
            payments_df, self.limits.window_seconds, self.slide_seconds
        )
        windowed_df = filter_open_windows(windowed_df, self.limits)
        batch.emit(
            sink,
            (
                self._worth_summing(batch, windowed_df, sink)
                if batch.outlasts_windows
                else windowed_df
            ),
        )

    def _worth_summing(
        self, batch: MicroBatch, windowed_df: DataFrame, sink: _SlidingAggregationSink
    ) -> DataFrame:
        open_windows_df = windowed_df.where(
            ~batch.releases(window_close_time(self.limits))
        ).select(*WINDOW_KEYS)
        incomplete_df = union_with_previous(open_windows_df, sink.held_windows())
        estimated_rows = batch.size * self.limits.window_seconds // self.slide_seconds
        return filter_candidate_cells(
            to_partial_aggregates(windowed_df),
            self.thresholds,
            estimated_rows,
            incomplete_df,
        ).drop("payments")

    def _sums(self, spark: SparkSession) -> _SlidingAggregationSink:
        checkpoint = (self.checkpoint_folder / "sums").path
        return _SlidingAggregationSink(
            spark, self.output, checkpoint, self.limits, self.thresholds
        )


@dataclass(eq=False)
class SessionStream(PaymentStream):
    """Sessionizes each card's payments, starting a new session after a gap of more than `gap_seconds`.

    Payments that arrive more than `limits.max_lag_seconds` after their event time are ignored. A session
    moves from the state to `closed` once no on-time payment can extend it or merge it with another.
    """

    gap_seconds: int = 300

    def __post_init__(self) -> None:
        self.closed = self.append_table("closed")

    def process(self, batch: MicroBatch) -> None:
        max_delay = self.limits.max_lag_seconds
        on_time_df = stages.deduplicate_batch(batch).where(
            col("arrival_time") <= add_seconds("event_time", max_delay)
        )
        point_sessions_df = on_time_df.withColumns(
            {"session_start": col("event_time"), "session_end": col("event_time")}
        )
        new_partials_df = to_partial_aggregates(
            point_sessions_df.select(
                *SESSION_KEYS, "record_id", "merchant_id", "country", "amount"
            )
        )
        closes_at = add_seconds("session_end", self.gap_seconds + max_delay + 1)
        is_closed = batch.releases(closes_at)
        intervals_df = union_with_previous(
            new_partials_df, batch.recall(_SESSION_STATE, ["card_key"], is_closed)
        )
        partials_df = batch.cache(
            merge_sessions(intervals_df, self.gap_seconds, ["record_id", "merchant_id"])
        )
        batch.revise(
            _SESSION_STATE,
            merge_partial_aggregates(partials_df.where(~is_closed), SESSION_KEYS),
            closes_at,
        )
        batch.emit(self.closed, _session_stats(partials_df.where(is_closed)))

    def sessions(self) -> DataFrame:
        """Return the closed sessions and those still open when the job stopped."""
        return (
            self.closed.read()
            .drop("batch")
            .unionByName(_session_stats(self.state(_SESSION_STATE).read()))
        )


def _session_stats(partials_df: DataFrame) -> DataFrame:
    return finalize_stats(partials_df, SESSION_KEYS).select(
        *SESSION_KEYS, *STAT_COLUMNS
    )
