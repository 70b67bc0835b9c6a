"""Window panes: each window is emitted when it ends, and again with updated totals for every late payment."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from swipewatch.operators.alerts import (
    generate_alerts,
    with_generated_at,
    filter_candidate_cells,
)
from swipewatch.operators.hot_keys import lead_value, running_sum
from swipewatch.operators.messages import encode_alerts
from swipewatch.operators.windows import (
    STAT_COLUMNS,
    WINDOW_KEYS,
    to_partial_aggregates,
    assign_windows,
    finalize_stats,
    is_late,
    running_stats,
    filter_open_windows,
)
from swipewatch.settings import ARRIVAL_ORDER, Thresholds, Topics
from swipewatch.sources.kafka import Broker, TopicSink
from swipewatch.sources.outputs import Sink
from swipewatch.streaming import stages
from swipewatch.streaming.job import MicroBatch, StreamJob, union_with_previous
from swipewatch.streaming.windows import PaymentStream

ON_TIME = "ON_TIME"
LATE = "LATE"

# Per-cell counters: late payments, and a count that is positive while the window's on-time pane may be pending.
_COUNTER_COLUMNS = ("late_count", "unreported")
_METRIC_COLUMNS = (*STAT_COLUMNS, "country_count")


def compute_due_panes(
    batch: MicroBatch, payments: DataFrame, thresholds: Thresholds | None = None
) -> DataFrame:
    """Add payments to their windows and return the statistics of the panes due in this batch.

    A late pane carries its payment's arrival order columns, which are null for an on-time pane. The on-time
    pane fires when the clock, or the window's first late payment, shows that the window has ended. If
    `thresholds` is given, windows that cannot meet any threshold may be pruned.
    """
    windowed_df = filter_open_windows(
        assign_windows(payments, batch.limits.window_seconds), batch.limits
    )
    counters = is_late().cast("long").alias("late_count"), (~is_late()).cast(
        "long"
    ).alias("unreported")
    new_cells = to_partial_aggregates(
        windowed_df.select(
            *WINDOW_KEYS, *ARRIVAL_ORDER, "merchant_id", "country", "amount", *counters
        )
    )
    has_ended = batch.reached(col("window_end"))
    is_pending = col("unreported") > 0
    cells = union_with_previous(
        new_cells, stages.load_window_state(batch, new_cells, has_ended & is_pending)
    )

    is_late_in_batch = is_late().eqNullSafe(True)
    running_totals = {f"all_{name}": running_sum(name) for name in _COUNTER_COLUMNS}
    candidate_cells = (
        cells
        if thresholds is None
        else batch.store(filter_candidate_cells(cells, thresholds, batch.size))
    )
    stats_df = running_stats(
        candidate_cells, next_is_late=lead_value(is_late_in_batch), **running_totals
    )
    is_unreported = (col("all_unreported") > 0) & (
        (col("all_late_count") == 0) | col("record_id").isNotNull()
    )
    due_panes = stats_df.where(
        is_late_in_batch | is_unreported & coalesce("next_is_late", has_ended)
    )
    # Keep all of a window's cells flagged until the clock passes its end, so they are loaded from state together.
    stages.save_window_state(
        batch,
        cells.withColumn("unreported", (~has_ended).cast("long")),
        _COUNTER_COLUMNS,
    )
    arrival_cols = {name: when(is_late_in_batch, col(name)) for name in ARRIVAL_ORDER}
    return due_panes.withColumns(arrival_cols).select(
        *WINDOW_KEYS,
        *ARRIVAL_ORDER,
        *_METRIC_COLUMNS,
        col("all_late_count").alias("late_count"),
    )


def compute_final_panes(job: StreamJob) -> DataFrame:
    """Return pane statistics, like `compute_due_panes`, for windows whose end the job's clock never reached."""
    pending_cells = job.state(stages.WINDOW_STATE).read().where(col("unreported") > 0)
    pending_panes = finalize_stats(pending_cells, late_count=F.sum("late_count")).where(
        col("late_count") == 0
    )
    arrival_cols = {
        "arrival_time": lit(None).cast("timestamp"),
        "record_id": lit(None).cast("long"),
    }
    return pending_panes.withColumns(arrival_cols)


def pane_timing() -> Column:
    """Return a `timing` column that labels each pane `ON_TIME` or `LATE`."""
    return when(col("record_id").isNull(), ON_TIME).otherwise(LATE).alias("timing")


def build_alert_versions(panes: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Generate timestamped alerts from panes, with `timing`, `due_at` and, for late panes, `record_id`."""
    timed_panes = panes.select(
        "*", pane_timing(), coalesce("arrival_time", "window_end").alias("due_at")
    )
    return with_generated_at(
        generate_alerts(timed_panes, thresholds, "timing", "due_at", "record_id")
    )


def to_ordered_messages(versions: DataFrame) -> DataFrame:
    """Encode alert versions as keyed messages, sorted so that a batch's files list each alert's versions in order."""
    return encode_alerts(versions.orderBy("alert_id", "transaction_count"))


class PaneStream(PaymentStream):
    """Appends every pane of every window to `panes`. Call `finish` once the input has ended permanently."""

    def __post_init__(self) -> None:
        self.panes = self.append_table("panes")

    def process(self, batch: MicroBatch) -> None:
        batch.emit(*self.delivery(compute_due_panes(batch, self.payments(batch))))

    def finish(self) -> None:
        """Flush the panes of windows whose end the clock never reached."""
        self.emit_last(*self.delivery(compute_final_panes(self)))

    def payments(self, batch: MicroBatch) -> DataFrame:
        """Return the batch's rows to aggregate as payments."""
        return batch.rows

    def delivery(self, panes: DataFrame) -> tuple[Sink, DataFrame]:
        """Return the output sink and the panes formatted for it."""
        late_count = col("late_count")
        has_on_time_pane = col("transaction_count") > late_count
        pane_index = (
            when(has_on_time_pane, late_count)
            .otherwise(late_count - 1)
            .alias("pane_index")
        )
        return self.panes, panes.select(
            "card_key",
            "window_start",
            pane_index,
            pane_timing(),
            "record_id",
            *STAT_COLUMNS,
        )


@dataclass(eq=False)
class AlertPublisher(PaneStream):
    """Deduplicates payments, evaluates the rules on every pane, and publishes each alert version as a keyed message.

    An alert's versions are written in order: to the alert topic if `broker` is set, otherwise
    to the `messages` table, whose batches and files preserve that order.
    """

    broker: Broker | None = None
    topics: Topics = Topics()

    def __post_init__(self) -> None:
        self.messages = self.append_table("messages")

    def payments(self, batch: MicroBatch) -> DataFrame:
        return stages.deduplicate_batch(batch)

    def delivery(self, panes: DataFrame) -> tuple[Sink, DataFrame]:
        alerts = build_alert_versions(panes, self.thresholds)
        if self.broker is not None:
            return (
                TopicSink(
                    self.broker,
                    self.topics.alerts,
                    encode_alerts,
                    order=["transaction_count"],
                ),
                alerts,
            )
        return self.messages, to_ordered_messages(alerts).select(
            "msg_key", "transaction_count", "amount_sum", "msg_value"
        )
