"""Shared streaming job infrastructure: query startup, micro-batch outputs and state management.

Every job's clock is based on `arrival_time`, and micro-batches must be in arrival order. Each row is
evaluated against its own arrival time, so results do not depend on batch boundaries.

State is stored in one of two places. Bounded, order-independent aggregates use Spark's state store,
where partial aggregation mitigates key skew. For the other stages, the state store would route all rows
of a hot key through one task, so they run in `foreachBatch` using the batch operators, which split hot
keys. They look up each batch's keys in a `StateLog` in the checkpoint and append their changes.
State that is much smaller than the batch is cheaper to read and rewrite in full.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import ClassVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from swipewatch.functions.clock import MICROS_PER_SECOND
from swipewatch.operators.folds import MIN_TIMESTAMP
from swipewatch.operators.prefilter import apply_bloom_filter
from swipewatch.settings import Limits, Thresholds
from swipewatch.sources.folders import Folder
from swipewatch.sources.outputs import BatchTable, Sink, UpsertTable, write_concurrently
from swipewatch.streaming.state import (
    EXPIRY_COLUMN,
    SIGN_COLUMN,
    StateLog,
    SummaryTable,
)

TRIGGER_SECONDS = 10
# Output batch ids are run * BATCHES_PER_RUN + micro-batch id, so that they keep increasing when a
# job restarts from a new checkpoint and Spark's batch id resets to zero.
BATCHES_PER_RUN = 10**9
MAX_BROADCAST_KEYS = 1_000_000

_FINISHED_MARKER = "finished"
_KEYS_PER_WORD = 4
_MAX_PARTITIONS = 1 << 15
_QUERY_ID_PROPERTY = "sql.streaming.queryId"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# Micro-batch caches last only seconds, so skip compression and let adaptive query
# execution size their partitions.
_BATCH_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


class ArrivalOrderError(RuntimeError):
    """Raised when rows arrive so far behind the job's clock that their state may have been evicted."""

    def __init__(self, reason: str) -> None:
        super().__init__(
            f"{reason}. Deliver the input in arrival order, or rerun with a larger state_grace_seconds:"
            " from a new checkpoint for exact results, or from this one without the state that was released."
        )


@dataclass(eq=False)
class StreamJob:
    """A streaming query that writes under `output` and resumes from its checkpoint.

    Subclasses define streaming transformations in `prepare` and per-batch logic in `process`.
    Starting with a new checkpoint and an existing output begins a new *run*: state starts empty, and
    results are added to the existing outputs.

    Attributes:
        spark: The Spark session.
        output: The directory for the job's output tables.
        checkpoint: The directory for the job's offsets and state; under `output` by default.
        limits: The time limits of all stages.
        thresholds: The thresholds of the four rules, for jobs that raise alerts.
    """

    spark: SparkSession
    output: str
    checkpoint: str | None = None
    limits: Limits = Limits()
    thresholds: Thresholds = Thresholds()

    output_mode: ClassVar[str] = "append"

    def __post_init__(self) -> None:
        """Initialize the job's outputs."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    def process(self, batch: "MicroBatch") -> None:
        """Queue the output writes and state updates for one micro-batch."""
        raise NotImplementedError

    @property
    def checkpoint_folder(self) -> Folder:
        """The directory holding the job's offsets and state."""
        return Folder(self.spark, self.checkpoint or f"{self.output}/checkpoint")

    def append_table(self, name: str) -> BatchTable:
        """Return an output table that each micro-batch appends to."""
        return BatchTable(self.spark, f"{self.output}/{name}")

    def upsert_table(
        self, name: str, merge: Callable[[DataFrame], DataFrame]
    ) -> UpsertTable:
        """Return an output table that each micro-batch upserts into."""
        return UpsertTable(self.spark, f"{self.output}/{name}", merge)

    def state(self, name: str) -> StateLog:
        """Return the keyed state log of a stage."""
        return StateLog(self.spark, (self.checkpoint_folder / "stages" / name).path)

    def summary(self, name: str) -> SummaryTable:
        """Return a small summary table that every micro-batch replaces."""
        return SummaryTable(
            self.spark, (self.checkpoint_folder / "summaries" / name).path
        )

    def leftovers(self) -> list[str]:
        """List expired state directories orphaned by earlier processes. They are never read and can be deleted."""
        return [
            path
            for name in (self.checkpoint_folder / "stages").names()
            for path in self.state(name).leftovers()
        ]

    def start(
        self, stream: DataFrame, trigger_seconds: int | None = TRIGGER_SECONDS
    ) -> StreamingQuery:
        """Start the query. Without a trigger interval, it processes all available data and stops."""
        writer = self.prepare(stream).writeStream.outputMode(self.output_mode)
        if trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
        writer = writer.option("checkpointLocation", self.checkpoint_folder.path)
        with unless_set(stream.sparkSession, _STREAM_SETTINGS):
            return writer.foreachBatch(
                partial(self._run_batch, self._claim_run())
            ).start()

    @staticmethod
    def check_progress(query: StreamingQuery) -> None:
        """Raise if Spark's watermark dropped rows in the last micro-batch. Each batch checks the previous one."""
        operators = query.lastProgress.stateOperators if query.lastProgress else []
        if any(operator.numRowsDroppedByWatermark for operator in operators):
            raise ArrivalOrderError(
                f"micro-batch {query.lastProgress.batchId} had rows behind the watermark"
            )

    def emit_last(self, sink: Sink, df: DataFrame) -> None:
        """Write `df` as the final batch of this run, once the input has ended permanently."""
        (self.checkpoint_folder / _FINISHED_MARKER).create()
        sink.write(df, (self._claim_run() + 1) * BATCHES_PER_RUN - 1)

    def _claim_run(self) -> int:
        """Get or allocate this checkpoint's 1-based run number among those that have written to the output."""
        if existing_runs := self.checkpoint_folder.numbers("run"):
            return existing_runs[0]
        runs_folder = Folder(self.spark, self.output) / "runs"
        run = max(runs_folder.numbers("run"), default=0) + 1
        (runs_folder / f"run={run}").create()
        (self.checkpoint_folder / f"run={run}").create()
        return run

    def _run_batch(self, run: int, batch_df: DataFrame, number: int) -> None:
        if (self.checkpoint_folder / _FINISHED_MARKER).exists():
            raise RuntimeError(
                "this run has reported its last windows; further input needs a new checkpoint"
            )
        # These settings affect only the query's cloned session, which runs ordinary batch operations below.
        for name, value in _BATCH_SETTINGS.items():
            batch_df.sparkSession.conf.set(name, value)
        if self.output_mode == "update" and number:
            self.check_progress(
                self.spark.streams.get(
                    self.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
                )
            )
        batch = MicroBatch(self, batch_df, run, number)
        try:
            self.process(batch)
            batch.flush()
        finally:
            batch.release()


class MicroBatch:
    """One micro-batch of a job. Reprocessing it is idempotent for both tables and state.

    Its clock is the latest arrival time of its slowest source partition. A partition with a backlog
    contributes rows to every batch, so its state is retained however far it lags behind the others.
    """

    def __init__(
        self, job: StreamJob, batch_df: DataFrame, run: int, number: int
    ) -> None:
        self.run = run
        self.number = number
        self.limits = job.limits
        self._job = job
        self._output_number = run * BATCHES_PER_RUN + number
        self._cached: list[DataFrame] = []
        self._stored: list[Folder] = []
        self._recalled: dict[str, DataFrame] = {}
        self._recalled_whole: set[str] = set()
        self._writes: list[Callable[[], object]] = []
        self.rows = self.cache(batch_df)
        # Scanning every row also commits the state store, even when all outputs already exist.
        arrival_micros = (
            unix_micros("arrival_time")
            if "arrival_time" in batch_df.columns
            else lit(0)
        )
        partition_key = (
            col("partition_id") % _MAX_PARTITIONS
            if "partition_id" in batch_df.columns
            else lit(None)
        )
        aggs = (
            count("*").alias("size"),
            F.min(arrival_micros).alias("first"),
            F.max(arrival_micros).alias("last"),
        )
        partition_stats = self.rows.groupBy(partition_key).agg(*aggs).collect()
        self.size = sum(row.size for row in partition_stats)
        self._first = min((row.first for row in partition_stats), default=None)
        arrival_range = self._first, max(
            (row.last for row in partition_stats), default=None
        )
        self.first_arrival, self.last_arrival = (
            timestamp_micros(lit(micros).cast("long")) for micros in arrival_range
        )
        self._clock = min((row.last for row in partition_stats), default=MIN_TIMESTAMP)
        self._grace = self.limits.state_grace_seconds * MICROS_PER_SECOND
        self._released = (
            self._clock - self._grace if self.limits.expiring else MIN_TIMESTAMP
        )

    @property
    def outlasts_windows(self) -> bool:
        """Whether a window starting at this batch's first arrival is evicted by the end of the batch."""
        ttl_seconds = self.limits.window_seconds + self.limits.allowed_lateness_seconds
        return (
            self._first is not None
            and self._first + ttl_seconds * MICROS_PER_SECOND <= self._released
        )

    def reached(self, timestamp: Column) -> Column:
        """Return whether the clock has reached `timestamp` by the end of this batch."""
        return unix_micros(timestamp) <= self._clock

    def releases(self, expires_at: Column) -> Column:
        """Return whether state expiring at `expires_at` is evicted by the end of this batch."""
        return unix_micros(expires_at) <= self._released

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache `df` until the batch ends. Lineage is preserved, so lost blocks are recomputed."""
        self._cached.append(df.persist())
        return df

    def store(self, df: DataFrame) -> DataFrame:
        """Eagerly materialize `df` in the checkpoint directory until the batch ends.

        Unlike `cache`, this truncates the lineage. Spark replans a cached step in every downstream step, and
        does not reuse a shuffle of cached rows across the branches of a query.
        """
        folder = self._job.checkpoint_folder / "scratch" / uuid4().hex
        self._stored.append(folder)
        df.write.parquet(folder.path)
        return self.rows.sparkSession.read.schema(df.schema).parquet(folder.path)

    def touched(
        self, stored_df: DataFrame, stored_key: str, batch_key: str
    ) -> DataFrame:
        """Semi-join `stored_df` to this batch on the hashes of `stored_key` and `batch_key`."""
        return _filter_by_key_hash(
            stored_df,
            xxhash64(stored_key),
            self.rows.select(xxhash64(batch_key)),
            self.size,
        )

    def recall(
        self,
        name: str,
        keys: Sequence[str],
        is_due: Column | None = None,
        keys_df: DataFrame | None = None,
    ) -> DataFrame | None:
        """Load a stage's state for the `keys` in `keys_df` (default: this batch), plus rows matching `is_due`.

        State is filtered by key, so the rest is neither shuffled nor rewritten. Without `is_due`, the full state
        is loaded if it has at most half as many rows as the batch. Returns None in a run's first batch.
        """
        if not self.number:
            return None
        log = self._job.state(name)
        metadata = log.contents(self.number - 1)
        if self.size and (lag_micros := metadata.clock - self._first) > self._grace:
            raise ArrivalOrderError(
                f"micro-batch {self.number} has rows {lag_micros / MICROS_PER_SECOND:g} s behind the clock"
            )
        if is_due is None and 2 * metadata.rows <= self.size:
            self._recalled_whole.add(name)
            return log.read(self.number - 1)

        def filter_state(state_df: DataFrame) -> DataFrame:
            lookup_df, row_count = (
                (self.rows, self.size)
                if keys_df is None
                else (keys_df, keys_df.count())
            )
            matched_df = _filter_by_key_hash(
                state_df, xxhash64(*keys), lookup_df.select(xxhash64(*keys)), row_count
            )
            return (
                matched_df
                if is_due is None
                else matched_df.where(~is_due).union(state_df.where(is_due))
            )

        self._recalled[name] = self.store(log.entries(self.number - 1, filter_state))
        return self._recalled[name].drop(EXPIRY_COLUMN, SIGN_COLUMN)

    def revise(self, name: str, df: DataFrame, expires_at: Column) -> None:
        """Queue a state update that replaces the rows loaded by `recall` with `df`, whose rows must be distinct."""
        changes = df.withColumns(
            {EXPIRY_COLUMN: unix_micros(expires_at), SIGN_COLUMN: lit(1).cast("long")}
        )
        if name in self._recalled:
            changes = changes.unionByName(
                self._recalled[name].withColumn(SIGN_COLUMN, -col(SIGN_COLUMN))
            )
        log = self._job.state(name)
        is_snapshot = not self.number or name in self._recalled_whole
        self._writes.append(
            partial(
                log.append,
                changes,
                self.number,
                self._clock,
                self._released,
                is_snapshot,
            )
        )

    def summary(self, name: str) -> DataFrame | None:
        """Read a summary table as of the previous batch, or return None in a run's first batch."""
        return self._job.summary(name).read(self.number - 1) if self.number else None

    def save_summary(self, name: str, df: DataFrame) -> None:
        """Queue a write that replaces a summary table's contents with `df`."""
        self._writes.append(partial(self._job.summary(name).write, df, self.number))

    def pin(self, name: str, df: DataFrame) -> DataFrame:
        """Snapshot externally mutable data to a summary table immediately, so that a retry reads the same rows."""
        table = self._job.summary(name)
        table.write(df, self.number)
        return table.read(self.number)

    def earlier_batches(
        self, table: BatchTable, this_run_only: bool = False
    ) -> list[int]:
        """Return the ids of the batches written to `table` before this one."""
        min_batch_id = self.run * BATCHES_PER_RUN if this_run_only else 0
        return [
            batch_id
            for batch_id in table.batches()
            if min_batch_id <= batch_id < self._output_number
        ]

    def emit(self, sink: Sink, df: DataFrame) -> None:
        """Queue a write of `df` to `sink` for this batch."""
        self._writes.append(partial(sink.write, df, self._output_number))

    def flush(self) -> None:
        """Run the queued writes concurrently, as jobs of the streaming query."""
        write_concurrently(self.rows.sparkSession, *self._writes)

    def release(self) -> None:
        """Unpersist cached DataFrames and delete materialized scratch data."""
        for df in reversed(self._cached):
            df.unpersist()
        for folder in self._stored:
            folder.remove()


def _filter_by_key_hash(
    df: DataFrame, key_hash: Column, hashes: DataFrame, num_hashes: int
) -> DataFrame:
    """Return the rows of `df` whose `key_hash` is in `hashes`, shuffling few or no unmatched rows."""
    keys = hashes.toDF("_key")
    if num_hashes <= MAX_BROADCAST_KEYS:
        keys = broadcast(keys)
    else:
        df = apply_bloom_filter(df, key_hash, keys, num_hashes // _KEYS_PER_WORD)
        keys = keys.distinct()
    return df.join(keys, key_hash == col("_key"), "left_semi")


def union_with_previous(df: DataFrame, previous_df: DataFrame | None) -> DataFrame:
    """Union `df` by name with `previous_df`, if any, filling missing columns with nulls."""
    return (
        df
        if previous_df is None
        else df.unionByName(previous_df, allowMissingColumns=True)
    )


@contextmanager
def unless_set(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `defaults` to unset config keys while a query copies the session's configuration."""
    unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
