"""Checkpoint tables that persist the state of `foreachBatch` stages across micro-batches."""

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx
from pyspark.sql.types import StructType

from swipewatch.operators.folds import MIN_TIMESTAMP
from swipewatch.sources.folders import Folder
from swipewatch.sources.outputs import TransientTable

EXPIRY_COLUMN = "_expires"
SIGN_COLUMN = "_sign"
MAX_LIVE_BATCHES = 64

_MANIFEST_FILE = "_contents.json"
_STALE_RATIO_THRESHOLD = 0.9


class SummaryTable:
    """A small table of bounded size that every micro-batch replaces."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = TransientTable(spark, path)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the snapshot for `batch_id` and delete snapshots no longer needed for recovery."""
        self._table.write(df, batch_id)
        self._table.release(keep=[batch_id - 1, batch_id])

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the snapshot for `batch_id`, defaulting to the latest batch."""
        return self._table.read(
            self._table.batches()[-1:] if batch_id is None else [batch_id]
        ).drop("batch")


class StateManifest(NamedTuple):
    """Metadata describing a `StateLog` after a micro-batch. Times are microseconds since the epoch.

    Attributes:
        clock: The high-water mark of the job's clock.
        released: The eviction cutoff. State expiring at or before this time has been evicted.
        batches: (row count, batch id, time by which most rows have expired) for each batch with live rows.
        schema: The schema of the stored rows, as JSON.
        is_whole: Whether the last batch wrote a full snapshot, in which case there are no retractions.
    """

    clock: int = MIN_TIMESTAMP
    released: int = MIN_TIMESTAMP
    batches: tuple = ()
    schema: dict | None = None
    is_whole: bool = False

    @property
    def rows(self) -> int:
        """The number of stored rows, including those that are no longer live."""
        return sum(row_count for row_count, _, _ in self.batches)


class StateLog:
    """The keyed state of one stage, stored as a changelog of the rows each micro-batch added and retracted.

    A row is live if its signs do not sum to zero and it has not expired. A batch writes only the keys that
    it touches, regardless of the state size. Once most of an earlier batch has expired, its remaining
    rows are compacted into the current batch and its folder is deleted. The smallest batches are
    compacted in the same way when there are more than `MAX_LIVE_BATCHES`.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._table = TransientTable(spark, path)

    def contents(self, batch_id: int) -> StateManifest:
        """Return the manifest for `batch_id`, or an empty manifest before the first batch."""
        if batch_id < 0:
            return StateManifest()
        return StateManifest(
            **json.loads(
                (self._table.batch_folder(batch_id) / _MANIFEST_FILE).read_text()
            )
        )

    def append(
        self,
        changes_df: DataFrame,
        batch_id: int,
        clock: int,
        eviction_cutoff: int,
        is_snapshot: bool = False,
    ) -> None:
        """Idempotently commit a batch's changes or full snapshot, which must have `EXPIRY_COLUMN` and `SIGN_COLUMN`."""
        previous = self.contents(batch_id - 1)
        if is_snapshot:
            previous = previous._replace(batches=())
        clock, eviction_cutoff = max(clock, previous.clock), max(
            eviction_cutoff, previous.released
        )
        retained = sorted(
            entry for entry in previous.batches if entry[2] > eviction_cutoff
        )
        if len(retained) >= MAX_LIVE_BATCHES:
            del retained[: max(MAX_LIVE_BATCHES // 4, 1)]
        if to_compact := [entry for entry in previous.batches if entry not in retained]:
            changes_df = changes_df.unionByName(
                _consolidate_changes(
                    self._stored(previous._replace(batches=to_compact))
                )
            )

        def write_batch(path: str) -> None:
            changes_df.where(col(EXPIRY_COLUMN) > eviction_cutoff).write.parquet(path)
            written_df = self._spark.read.schema(changes_df.schema).parquet(path)
            row_count, stale_at = written_df.agg(
                count("*"),
                percentile_approx(EXPIRY_COLUMN, _STALE_RATIO_THRESHOLD, 100),
            ).first()
            batches = (
                [*retained, [row_count, batch_id, stale_at]] if row_count else retained
            )
            manifest = StateManifest(
                clock,
                eviction_cutoff,
                batches,
                changes_df.schema.jsonValue(),
                is_snapshot,
            )
            (Folder(self._spark, path) / _MANIFEST_FILE).write_text(
                json.dumps(manifest._asdict())
            )

        self._table.commit(write_batch, batch_id)
        self._table.release(keep=self._needed(batch_id))

    def entries(
        self, batch_id: int, filter_rows: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return live rows as of `batch_id` with `EXPIRY_COLUMN` and `SIGN_COLUMN`, applying `filter_rows` before any shuffle."""
        return _consolidate_changes(filter_rows(self._stored(self.contents(batch_id))))

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the full state as of `batch_id`, defaulting to the latest batch."""
        manifest = self.contents(
            self._table.batches()[-1] if batch_id is None else batch_id
        )
        stored_df = self._stored(manifest)
        return (
            stored_df if manifest.is_whole else _consolidate_changes(stored_df)
        ).drop(EXPIRY_COLUMN, SIGN_COLUMN)

    def size(self, batch_id: int) -> int:
        """Return the size in bytes of the state as of `batch_id`."""
        return sum(
            self._table.batch_folder(live_id).size()
            for _, live_id, _ in self.contents(batch_id).batches
        )

    def leftovers(self) -> list[str]:
        """List the folders no longer needed for recovery. A process deletes only the folders that it wrote itself."""
        batch_ids = self._table.batches()
        required_ids = self._needed(max(batch_ids, default=-1))
        return [
            self._table.batch_folder(batch_id).path
            for batch_id in batch_ids
            if batch_id not in required_ids
        ]

    def _needed(self, batch_id: int) -> set[int]:
        recent_ids = batch_id - 1, batch_id
        return {
            *recent_ids,
            *(
                live_id
                for recent_id in recent_ids
                for _, live_id, _ in self.contents(recent_id).batches
            ),
        }

    def _stored(self, manifest: StateManifest) -> DataFrame:
        paths = [
            self._table.batch_folder(batch_id).path
            for _, batch_id, _ in manifest.batches
        ]
        df = self._spark.read.schema(StructType.fromJson(manifest.schema)).parquet(
            *paths
        )
        return df.where(col(EXPIRY_COLUMN) > manifest.released)


def _consolidate_changes(changes_df: DataFrame) -> DataFrame:
    return (
        changes_df.groupBy(*changes_df.drop(SIGN_COLUMN).columns)
        .agg(F.sum(SIGN_COLUMN).alias(SIGN_COLUMN))
        .where(col(SIGN_COLUMN) != 0)
    )
