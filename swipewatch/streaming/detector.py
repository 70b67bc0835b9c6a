"""Streaming detector that turns raw messages into processed events, rejects, alerts and counters."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from swipewatch.operators.alerts import (
    ALERT_COLUMNS,
    generate_alerts,
    with_generated_at,
)
from swipewatch.operators.messages import encode_alerts, encode_events, encode_rejects
from swipewatch.operators.screening import validate_for_screening, screen_messages
from swipewatch.operators.windows import assign_windows
from swipewatch.settings import ARRIVAL_ORDER, Topics
from swipewatch.sources.folders import materialize
from swipewatch.sources.kafka import Broker, TopicSink
from swipewatch.sources.outputs import BatchTable, Sink, UpsertTable, make_latest_merge
from swipewatch.sources.tables import literal_table
from swipewatch.streaming import panes, stages
from swipewatch.streaming.job import (
    TRIGGER_SECONDS,
    MicroBatch,
    StreamJob,
    union_with_previous,
)

_COUNTER_COLUMNS = (
    "messages",
    "invalid",
    "too_late",
    "duplicates",
    "kept",
    "kept_amount",
    "alerts",
)


class Mode(Enum):
    """The detector's execution mode."""

    CONTINUOUS = "continuous"
    """Consume the source until stopped."""
    SCHEDULED = "scheduled"
    """Process new data since the last run and exit; state persists and expires as usual."""
    BOUNDED = "bounded"
    """Process all available data and exit; state never expires and no window closes early."""


class Timing(Enum):
    """When the detector publishes an alert."""

    EAGER = "eager"
    """After every micro-batch that updates its window, even before the window ends."""
    WINDOW_END = "window-end"
    """When its window ends, and again after every late payment."""


@dataclass(frozen=True)
class Outputs:
    """Sinks for the detector's three outputs."""

    processed: Sink
    rejects: Sink
    alerts: Sink

    @classmethod
    def tables(cls, spark: SparkSession, path: str) -> "Outputs":
        """Create Parquet table sinks under `path`, upserting events by event id and alerts by alert id."""
        return cls(
            processed=UpsertTable(
                spark,
                f"{path}/processed",
                make_latest_merge("event_id", then=ARRIVAL_ORDER),
            ),
            rejects=BatchTable(spark, f"{path}/rejects"),
            alerts=UpsertTable(
                spark,
                f"{path}/alerts",
                make_latest_merge("alert_id", then=["transaction_count"]),
            ),
        )

    @classmethod
    def topics(cls, broker: Broker, topics: Topics = Topics()) -> "Outputs":
        """Create Kafka sinks for the three output topics."""
        return cls(
            processed=TopicSink(broker, topics.processed, encode_events),
            rejects=TopicSink(broker, topics.rejects, encode_rejects),
            alerts=TopicSink(
                broker, topics.alerts, encode_alerts, order=["transaction_count"]
            ),
        )


@dataclass(eq=False)
class Detector(StreamJob):
    """Validates messages, drops too-late events and duplicates, and maintains an alert per window and matched rule.

    Start it on a stream of messages from `Broker.stream` or `stream_folder`.

    Attributes:
        outputs: The output sinks, such as `Outputs.topics`. Defaults to tables under `output`.
        mode: Whether the job runs continuously or exits, and whether state expires.
        timing: When alerts are published. With `WINDOW_END`, every version is also logged as a keyed
            message in `versions`, and `finish` must be called if the input ends permanently.
    """

    outputs: Outputs | None = None
    mode: Mode = Mode.CONTINUOUS
    timing: Timing = Timing.EAGER

    def __post_init__(self) -> None:
        self.outputs = self.outputs or Outputs.tables(self.spark, self.output)
        self.tallies = self.append_table("tallies")
        self.versions = self.append_table("versions")
        if self.mode is Mode.BOUNDED:
            self.limits = replace(self.limits, expiring=False)

    def start(
        self, stream: DataFrame, trigger_seconds: int | None = TRIGGER_SECONDS
    ) -> StreamingQuery:
        return super().start(
            stream, trigger_seconds if self.mode is Mode.CONTINUOUS else None
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return validate_for_screening(
            stream.select(*ARRIVAL_ORDER, "partition_id", "msg_offset", "msg_value")
        )

    def process(self, batch: MicroBatch) -> None:
        watermarks = stages.load_watermarks(batch)
        dedup_state = stages.load_dedup_state(batch)
        screening = screen_messages(
            batch.rows, batch.store, self.limits, watermarks, dedup_state
        )
        stages.save_watermarks(batch, screening.sifted, watermarks)
        stages.save_dedup_state(batch, screening.kept(), dedup_state)

        batch.emit(
            self.outputs.processed,
            screening.processed().withColumn("run", lit(batch.run)),
        )
        batch.emit(self.outputs.rejects, screening.rejects())
        alerts = self.alert(batch, screening.kept())
        counters_df = self._tally(
            screening.tally(), alerts, batch.earlier_batches(self.tallies)
        )
        batch.emit(
            self.tallies, counters_df.withColumn("last_arrival", batch.last_arrival)
        )

    def alert(self, batch: MicroBatch, accepted_df: DataFrame) -> DataFrame:
        """Add the batch's accepted events to their windows, then emit and return the alerts that are due."""
        if self.timing is Timing.WINDOW_END:
            alerts = panes.build_alert_versions(
                panes.compute_due_panes(batch, accepted_df, self.thresholds),
                self.thresholds,
            )
        else:
            cells = stages.update_window_state(
                batch, assign_windows(accepted_df, self.limits.window_seconds)
            )
            alerts = with_generated_at(
                generate_alerts(
                    stages.current_window_stats(cells).where("changed"), self.thresholds
                )
            )
        self._publish(batch.cache(alerts), batch.emit)
        return alerts

    def finish(self) -> None:
        """Flush alerts for windows that have not ended yet. Call once the input has ended permanently."""
        if self.timing is Timing.WINDOW_END and (
            previous_batch_ids := self.tallies.batches()
        ):
            alerts = materialize(
                panes.build_alert_versions(
                    panes.compute_final_panes(self), self.thresholds
                ),
                "alerts",
            )
            self._publish(alerts, self.emit_last)
            counters_df = self._tally(
                self._totals([]).drop("alerts"), alerts, previous_batch_ids
            )
            self.emit_last(
                self.tallies,
                counters_df.withColumn("last_arrival", lit(None).cast("timestamp")),
            )

    def counters(self, with_alerts: bool = False) -> DataFrame:
        """Return the five cumulative outcome counters as (`counter`, `total`) rows, optionally with alerts emitted.

        Counters start at zero and are safe to read while the job runs. Only the latest batch's totals are read.
        """
        totals = {
            "invalid_events": col("invalid"),
            "valid_events": col("messages") - col("invalid"),
            "dropped_too_late": col("too_late"),
            "duplicates_dropped": col("duplicates"),
            "unique_events": col("kept"),
        }
        if with_alerts:
            totals["alerts_emitted"] = col("alerts")
        return (
            self._totals(self.tallies.batches())
            .withColumns(totals)
            .unpivot([], list(totals), "counter", "total")
        )

    def _publish(
        self, alerts: DataFrame, emit: Callable[[Sink, DataFrame], None]
    ) -> None:
        emit(self.outputs.alerts, alerts.select(*ALERT_COLUMNS, "generated_at"))
        if self.timing is Timing.WINDOW_END:
            emit(self.versions, panes.to_ordered_messages(alerts))

    def _totals(self, batch_ids: Sequence[int]) -> DataFrame:
        """Return one row with the running totals of `_COUNTER_COLUMNS` as of the last of `batch_ids`."""
        if batch_ids:
            return self.tallies.read(batch_ids[-1:]).select("totals.*")
        return literal_table(
            self.spark,
            [(0,) * len(_COUNTER_COLUMNS)],
            ", ".join(f"{name} long" for name in _COUNTER_COLUMNS),
        )

    def _tally(
        self, outcomes: DataFrame, alerts: DataFrame, previous_batch_ids: Sequence[int]
    ) -> DataFrame:
        """Return one row with the current batch's counters and their running `totals`."""
        current_df = union_with_previous(
            outcomes, alerts.select(lit(1).alias("alerts"))
        ).withColumn("is_own", lit(True))
        batch_sums = (
            zeroifnull(F.sum(when(col("is_own"), col(name)))).alias(name)
            for name in _COUNTER_COLUMNS
        )
        totals = struct(*(F.sum(name).alias(name) for name in _COUNTER_COLUMNS)).alias(
            "totals"
        )
        return union_with_previous(current_df, self._totals(previous_batch_ids)).agg(
            *batch_sums, totals
        )
