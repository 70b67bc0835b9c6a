"""Health metrics of a running detector, for monitoring dashboards."""

import json
import logging
import time
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    lit,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from swipewatch.streaming import stages
from swipewatch.streaming.detector import Detector
from swipewatch.streaming.job import MicroBatch, union_with_previous

_POSITIONS_STATE = "positions"
_STATE_SIZE_METRICS = {
    "card_marks": stages.CARD_STATE,
    "seen_events": stages.EVENT_STATE,
    "window_cells": stages.WINDOW_STATE,
}


class MonitoredDetector(Detector):
    """A detector that tracks its offset in each partition and can record metrics in the `health` table."""

    def __post_init__(self) -> None:
        super().__post_init__()
        self.health = self.append_table("health")

    def process(self, batch: MicroBatch) -> None:
        super().process(batch)
        next_offset = (col("msg_offset") + 1).alias("position")
        current_df = batch.rows.select(
            "partition_id", next_offset, lit(1).alias("read")
        )
        positions = union_with_previous(current_df, batch.summary(_POSITIONS_STATE))
        aggs = F.max("position").alias("position"), F.sum("read").alias("read")
        batch.save_summary(
            _POSITIONS_STATE, positions.groupBy("partition_id").agg(*aggs)
        )

    def watch(self, query: StreamingQuery, interval_seconds: int) -> None:
        """Block until the query terminates, sampling health every `interval_seconds` and once at the end."""
        while not query.awaitTermination(interval_seconds):
            try:
                self.sample_health(query)
            except (Py4JJavaError, PySparkException):
                # The job may evict a batch's state while a slow sample is still reading it.
                logging.getLogger(__name__).warning(
                    "a health sample failed", exc_info=True
                )
        self.sample_health(query)

    def sample_health(
        self, query: StreamingQuery, offsets_df: DataFrame | None = None
    ) -> None:
        """Append one row per partition to `health`, as of the last completed micro-batch.

        Call it on a timer from outside the query, so that a stalled job shows up as a growing checkpoint age.

        Args:
            query: The running query of this detector.
            offsets_df: The input topic's current broker offsets, from `summarize_partition_offsets`. If omitted,
                the backlog is the lag behind the end offsets reported by a Kafka source, or null for other sources.
        """
        completed_batches = [
            progress
            for progress in query.recentProgress
            if "addBatch" in progress.durationMs
        ]
        if not completed_batches:
            return
        last_progress = completed_batches[-1]
        state_logs = {
            name: self.state(stage) for name, stage in _STATE_SIZE_METRICS.items()
        }
        labeled_dfs = [
            log.read(last_progress.batchId).select(lit(name).alias("kind"))
            for name, log in state_logs.items()
        ]
        state_counts_df = reduce(DataFrame.union, labeled_dfs).agg(
            *(count_if(col("kind") == name) for name in state_logs)
        )
        metrics = {
            "batch_id": last_progress.batchId,
            "batch_messages": last_progress.numInputRows,
            **dict(zip(state_logs, state_counts_df.first(), strict=True)),
            "state_bytes": sum(
                log.size(last_progress.batchId) for log in state_logs.values()
            ),
        }
        committed_at = (
            self.checkpoint_folder / "commits" / str(last_progress.batchId)
        ).modified()
        if offsets_df is None:
            offsets_df = self._reported_offsets(
                json.loads(last_progress.json)["sources"][0].get("latestOffset")
            )
        positions = offsets_df.join(
            self.summary(_POSITIONS_STATE).read(last_progress.batchId),
            "partition_id",
            "full",
        )
        lag = col("end_offset") - coalesce("position", "first_offset", "end_offset")
        sample = positions.select(
            current_timestamp().alias("sampled_at"),
            "partition_id",
            zeroifnull("read").alias("messages_read"),
            coalesce(col("messages") - zeroifnull("read"), lag).alias(
                "backlog_messages"
            ),
            lag.alias("offset_lag"),
            *(lit(value).cast("long").alias(name) for name, value in metrics.items()),
            lit(
                1000 * last_progress.numInputRows / max(last_progress.batchDuration, 1)
            ).alias("messages_per_second"),
            lit(max(time.time() - committed_at, 0.0)).alias("checkpoint_age_seconds"),
        )
        self.health.write(sample, max(self.health.batches(), default=0) + 1)

    def _reported_offsets(self, offsets_by_topic: dict | None) -> DataFrame:
        end_offsets = (
            offsets
            for offsets in (offsets_by_topic or {}).values()
            if isinstance(offsets, dict)
        )
        rows = [
            (int(partition), None, None, offset)
            for offsets in end_offsets
            for partition, offset in offsets.items()
        ]
        return self.spark.createDataFrame(
            rows, "partition_id long, messages long, first_offset long, end_offset long"
        )
