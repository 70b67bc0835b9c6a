"""Streaming consumers that persist the alert and reject topics to tables."""

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, struct, when

from swipewatch.operators.hot_keys import KeySplit, running_sum
from swipewatch.operators.messages import (
    extract_alerts,
    extract_rejects,
    route_by_topic,
)
from swipewatch.operators.ranking import deduplicate_with_aggregates
from swipewatch.operators.sessions import merge_sessions
from swipewatch.operators.tallies import (
    to_partial_counts,
    get_latest_alert_metrics,
    merge_partial_counts,
    summarize_counts,
)
from swipewatch.settings import ARRIVAL_ORDER, Topics
from swipewatch.sources.outputs import UpsertTable
from swipewatch.sources.tables import SCHEMAS
from swipewatch.streaming.job import (
    TRIGGER_SECONDS,
    MicroBatch,
    StreamJob,
    union_with_previous,
)

# Journal change types for an alert's first message and its subsequent updates.
STATUS_NEW = "NUEVA"
STATUS_UPDATE = "ACTUALIZA"
IDLE_SECONDS = 20

_OPEN_SESSION_STATE = "session"
_POLL_SECONDS = 0.2


def _merge_versions(alerts: DataFrame) -> DataFrame:
    return deduplicate_with_aggregates(
        alerts, ["alert_id"], ARRIVAL_ORDER, last=True, versions=F.sum("versions")
    )


def _merge_sessions(tallies: DataFrame) -> DataFrame:
    return merge_partial_counts(tallies, "session")


@dataclass(eq=False)
class Consumer(StreamJob):
    """Upserts the latest version of every alert into `alerts`, and logs each reject's reason in `reasons`.

    Attributes:
        topics: The names of the alert and reject topics.
        compact_every: Number of micro-batches between compactions of `alerts`. Bounds the number of
            changelog directories that a read or lookup has to merge.
    """

    topics: Topics = Topics()
    compact_every: int = 30

    def __post_init__(self) -> None:
        self.alerts = UpsertTable(
            self.spark, f"{self.output}/alerts", _merge_versions, "versions"
        )
        self.reasons = self.append_table("reasons")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return route_by_topic(stream, self.topics).select(
            *ARRIVAL_ORDER, "alert", "reject"
        )

    def process(self, batch: MicroBatch) -> None:
        self.alerts.compact(self.compact_every)
        batch.emit(
            self.alerts,
            _merge_versions(extract_alerts(batch.rows).withColumn("versions", lit(1))),
        )
        batch.emit(self.reasons, extract_rejects(batch.rows).drop("raw"))


class JournalingConsumer(Consumer):
    """A consumer that also records in `journal` whether each alert message is new or an update.

    Alert ids never expire, so it looks up each batch's ids in the alert table instead of
    maintaining separate state.
    """

    def __post_init__(self) -> None:
        super().__post_init__()
        self.journal = self.append_table("journal")

    def process(self, batch: MicroBatch) -> None:
        super().process(batch)
        metric_cols = "transaction_count", "amount_sum"
        messages = extract_alerts(batch.rows).select(
            *ARRIVAL_ORDER, "alert_id", *metric_cols, lit(1).alias("versions")
        )
        split = KeySplit.plan(messages, ["alert_id"], ARRIVAL_ORDER)
        if previous_batch_ids := batch.earlier_batches(self.alerts.changes):
            existing_df = self.alerts.read(
                previous_batch_ids,
                lambda df: batch.touched(df, "alert_id", "alert.alert_id"),
            )
            messages = union_with_previous(
                messages, existing_df.select("alert_id", "versions")
            )
        versioned_df = split.running(
            messages, version_no=running_sum("versions")
        ).where(col("record_id").isNotNull())
        change_kind = (
            when(col("version_no") == 1, STATUS_NEW)
            .otherwise(STATUS_UPDATE)
            .alias("change_kind")
        )
        batch.emit(
            self.journal,
            versioned_df.select(
                "record_id", "alert_id", change_kind, "version_no", *metric_cols
            ),
        )


@dataclass(eq=False)
class SessionConsumer(Consumer):
    """A consumer that also aggregates messages into sessions, split by gaps longer than `idle_seconds`.

    Every message extends its session, even a malformed one, and alerts are counted per session. A
    session survives a crash, but ends when `run` returns.
    """

    idle_seconds: int = IDLE_SECONDS

    def __post_init__(self) -> None:
        if self.idle_seconds < 1:
            raise ValueError("idle_seconds must be positive")
        super().__post_init__()
        self._tallies = UpsertTable(
            self.spark, f"{self.output}/session_tallies", _merge_sessions, "tallies"
        )

    def process(self, batch: MicroBatch) -> None:
        super().process(batch)
        exit_count = len(self.checkpoint_folder.numbers("exit"))
        previous_df = batch.summary(_OPEN_SESSION_STATE)
        open_session_df = (
            None
            if previous_df is None
            else previous_df.where(col("exits") == exit_count).drop("exits")
        )
        # A message from a lagging partition belongs to the session that is open when it is read.
        read_at = col("arrival_time")
        if open_session_df is not None:
            read_at = greatest(
                read_at, open_session_df.agg(F.max("session_end")).scalar()
            )
        counts_df = to_partial_counts(batch.rows).withColumns(
            {"session_start": read_at, "session_end": read_at}
        )
        intervals_df = union_with_previous(counts_df, open_session_df).withColumn(
            "exits", lit(exit_count)
        )
        sessionized_df = batch.cache(
            merge_sessions(intervals_df, self.idle_seconds, ["record_id"], "exits")
        )

        session_cols = "exits", "session_start", "session_end"
        batch.save_summary(
            _OPEN_SESSION_STATE,
            sessionized_df.select(*session_cols).orderBy(desc("session_end")).limit(1),
        )
        keyed_df = sessionized_df.where(col("record_id").isNotNull()).withColumn(
            "session", struct(*session_cols[:2])
        )
        batch.emit(self._tallies, _merge_sessions(keyed_df.drop(*session_cols)))

    def run(
        self, stream: DataFrame, trigger_seconds: int | None = TRIGGER_SECONDS
    ) -> dict[str, DataFrame]:
        """Consume until idle for `idle_seconds`, or consume all available data if there is no trigger interval.

        Returns the `reports` for the messages this call read, or a single all-zero session if it read none.
        """
        initial_batch_ids = set(self._tallies.changes.batches())
        query = self.start(
            stream, trigger_seconds and min(trigger_seconds, self.idle_seconds // 2)
        )
        last_batch_id, idle_since = None, time.monotonic()
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                has_data, progress = query.status["isDataAvailable"], query.lastProgress
                if (
                    has_data
                    or not progress
                    or progress.numInputRows
                    and progress.batchId != last_batch_id
                ):
                    last_batch_id, idle_since = (
                        progress and progress.batchId,
                        time.monotonic(),
                    )
                elif (
                    trigger_seconds is not None
                    and time.monotonic() - idle_since > self.idle_seconds
                ):
                    break
        finally:
            query.stop()
        (
            self.checkpoint_folder
            / f"exit={len(self.checkpoint_folder.numbers('exit'))}"
        ).create()

        if new_batch_ids := sorted(
            set(self._tallies.changes.batches()) - initial_batch_ids
        ):
            reports = _build_session_reports(
                _merge_sessions(self._tallies.changes.read(new_batch_ids)), "session"
            )
            if not reports["sessions"].isEmpty():
                return reports
        empty_df = self.prepare(
            self.spark.createDataFrame([], SCHEMAS["output_messages"])
        )
        return _build_session_reports(to_partial_counts(empty_df))

    def reports(self) -> dict[str, DataFrame]:
        """Return a summary of all `sessions` so far, and their latest alert metrics in `session_alerts`."""
        return _build_session_reports(self._tallies.read(), "session")


def _build_session_reports(
    tallies: DataFrame, *group_cols: str
) -> dict[str, DataFrame]:
    first_record = F.min("first")
    first_record_aggs = {
        "first_record_id": first_record["record_id"],
        "first_arrival": first_record["arrival_time"],
    }
    sessions = summarize_counts(
        tallies, *group_cols, **first_record_aggs, last_arrival=F.max("arrival_time")
    ).drop(*group_cols)
    start_cols = (f"{name}.session_start" for name in group_cols)
    return {
        "sessions": sessions,
        "session_alerts": get_latest_alert_metrics(tallies, *start_cols),
    }


class LiveConsumer(SessionConsumer, JournalingConsumer):
    """The consumer used by the CLI, combining journaling and session aggregation."""
