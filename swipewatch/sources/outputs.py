"""Parquet output tables with atomic, idempotent writes.

A batch is written to a staging folder and then renamed into place, so readers see all of it or none,
and a batch that is already committed is skipped. Like Spark's streaming checkpoints, this requires a
file system with atomic renames.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import ClassVar, Protocol, TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from swipewatch.operators.ranking import last_per_key
from swipewatch.sources.folders import Folder

LATEST = "latest"

# A running job deletes its older compacted snapshots; readers have two more compactions in which to finish.
_RETAINED_SNAPSHOTS = 3

Result = TypeVar("Result")


class Sink(Protocol):
    """A destination for batches of rows, each identified by a batch id."""

    def write(self, df: DataFrame, batch_id: int) -> object:
        """Write one batch. The same batch may be retried after a failure."""


class BatchTable:
    """A table of appended batches, each in its own partition folder `batch=<id>`.

    If `split_by` is set, `write` also partitions each batch by that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        split_by: str | None = None,
    ) -> None:
        self.folder = Folder(spark, path)
        self._format = file_format
        self._split_by = split_by
        self.schema: StructType | None = None

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        return self.folder.numbers("batch")

    def batch_folder(self, batch_id: int) -> Folder:
        """Return the partition folder for a batch."""
        return self.folder / f"batch={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Append a batch unless it already exists, and return whether it was written."""
        self.schema = df.schema
        return self.commit(
            partial(df.write.save, format=self._format, partitionBy=self._split_by),
            batch_id,
        )

    def commit(self, save: Callable[[str], object], batch_id: int) -> bool:
        """Like `write`, but call `save` with a staging path to write the batch's contents."""
        target = self.batch_folder(batch_id)
        staging = self.new_draft()
        if target.exists():
            return False
        save(staging.path)
        staging.move_to(target)
        return True

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), with the batch id in the `batch` column."""
        reader = self.folder.spark.read.format(self._format).option(
            "basePath", self.folder.path
        )
        if self.schema is not None:
            reader = reader.schema(
                StructType([*self.schema, StructField("batch", LongType())])
            )
        paths = (
            [self.folder.path]
            if batch_ids is None
            else [self.batch_folder(batch).path for batch in batch_ids]
        )
        return reader.load(paths).withColumn("batch", col("batch").cast("long"))

    def new_draft(self) -> Folder:
        """Return a unique staging folder for an uncommitted batch. Readers ignore it."""
        return self.folder / f"_draft-{uuid4().hex}"


class TransientTable(BatchTable):
    """A table of temporary batches. A process only deletes batches that it wrote itself."""

    _written: ClassVar[dict[str, set[int]]] = defaultdict(set)

    def commit(self, save: Callable[[str], object], batch_id: int) -> bool:
        if committed := super().commit(save, batch_id):
            self._written[self.folder.path].add(batch_id)
        return committed

    def release(self, keep: Iterable[int]) -> None:
        """Delete the batches written by this process, except those in `keep`."""
        written_ids = self._written[self.folder.path]
        for batch_id in written_ids - set(keep):
            written_ids.remove(batch_id)
            self.batch_folder(batch_id).remove()


class SnapshotTable:
    """A table or saved model that is fully replaced by each run of a batch job.

    Readers see the latest committed snapshot, so a failed rerun leaves the last successful one in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        split_by: str | None = None,
    ) -> None:
        self._editions = BatchTable(spark, path, file_format, split_by)

    def exists(self) -> bool:
        """Return whether any snapshot has been committed."""
        return self._current() > 0

    def current_path(self) -> str:
        """Return the path of the current snapshot."""
        return self._editions.batch_folder(self._current()).path

    def publish(self, save: Callable[[str], object]) -> None:
        """Call `save` with a staging path and commit its output as the current snapshot."""
        self._editions.commit(save, self._current() + 1)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write `df` as the current snapshot and read it back."""
        self._editions.write(df, self._current() + 1)
        return self.read()

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._editions.read([self._current()]).drop("batch")

    def _current(self) -> int:
        return max(self._editions.batches(), default=0)


class UpsertTable:
    """A merge-on-read table with one current row per key, similar to a compacted Kafka topic.

    A write stores only the rows that it inserts or updates, so its cost does not grow with the
    table. Readers merge those changes with the latest compacted snapshot.

    Args:
        spark: The session used for reads.
        path: The table's root folder.
        merge: Reduces stored rows, which include the `batch` column, to one row per key. Its output must be
            valid input to a later merge. See `make_latest_merge`.
        kind: Name of the merge strategy. The table records it and rejects writes or compactions of another kind.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        kind: str = LATEST,
    ) -> None:
        self.changes = BatchTable(spark, f"{path}/changes")
        self._editions = TransientTable(spark, f"{path}/compacted")
        self._kinds = Folder(spark, f"{path}/kind")
        self._merge, self._kind = merge, kind

    def exists(self) -> bool:
        """Return whether a table of this `kind` exists at the path."""
        return self._kinds.names() == [self._kind]

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Upsert a batch unless it already exists, and return whether it was written."""
        self._claim_kind()
        return self.changes.write(df, batch_id)

    def read(
        self,
        batch_ids: Sequence[int] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current row for each key, or the rows as of `batch_ids`, a prefix of the table's batches.

        `key_filter` is applied before the merge, so that a lookup shuffles only the rows it needs.
        """
        parts = self._parts(self.changes.batches() if batch_ids is None else batch_ids)
        stored = reduce(DataFrame.unionByName, parts.values())
        filtered = stored if key_filter is None else key_filter(stored)
        return (self._merge(filtered) if "changes" in parts else filtered).drop("batch")

    def compact(self, min_batches: int = 1) -> None:
        """Write a snapshot if at least `min_batches` batches are uncompacted, so that readers can skip the merge."""
        batch_ids = self.changes.batches()
        if len(batch_ids) - self._compacted(batch_ids) < min_batches:
            return
        self._claim_kind()
        df = self.read(batch_ids)
        self._editions.commit(
            lambda path: df.write.parquet(f"{path}/batch={batch_ids[-1]}"),
            len(batch_ids),
        )
        self._editions.release(keep=self._editions.batches()[-_RETAINED_SNAPSHOTS:])

    def _claim_kind(self) -> None:
        if other := set(self._kinds.names()) - {self._kind}:
            raise ValueError(
                f"{self.changes.folder.path} belongs to a table of kind {other.pop()}, not {self._kind}"
            )
        (self._kinds / self._kind).create()

    def _edition(self, batch_count: int) -> BatchTable:
        return BatchTable(
            self._kinds.spark, self._editions.batch_folder(batch_count).path
        )

    def _compacted(self, batch_ids: Sequence[int]) -> int:
        """Return how many of `batch_ids` the latest usable snapshot covers.

        A snapshot is identified by its batch count and last batch id. If an older batch has since been
        backfilled, the two no longer match and the snapshot is skipped.
        """
        counts = (
            count
            for count in reversed(self._editions.batches())
            if count <= len(batch_ids)
        )
        return next(
            (
                count
                for count in counts
                if batch_ids[count - 1] in self._edition(count).batches()
            ),
            0,
        )

    def _parts(self, batch_ids: Sequence[int]) -> dict[str, DataFrame]:
        compacted_count = self._compacted(batch_ids)
        parts = {}
        if compacted_count:
            parts["edition"] = self._edition(compacted_count).read(
                [batch_ids[compacted_count - 1]]
            )
        if not compacted_count or compacted_count < len(batch_ids):
            parts["changes"] = self.changes.read(batch_ids[compacted_count:])
        return parts


def make_latest_merge(
    *keys: str, then: Sequence[str] = ()
) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that keeps each key's row from the latest batch; `then` breaks ties within a batch."""
    return lambda df: last_per_key(df, keys, ["batch", *then])


def write_concurrently(
    spark: SparkSession, *writes: Callable[[], Result]
) -> list[Result]:
    """Run independent writes concurrently in the caller's session and job group, and return their results."""

    def run_in_session(write: Callable[[], Result]) -> Result:
        spark._jsparkSession.setActiveSession(spark._jsparkSession)
        return write()

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), write)
            for write in writes
        ]
        return [future.result() for future in futures]


def replace_tables(
    path: str, file_format: str = "parquet", **dataframes: DataFrame
) -> dict[str, DataFrame]:
    """Replace the named `SnapshotTable`s under `path` concurrently, and return their stored contents."""
    spark = next(iter(dataframes.values())).sparkSession
    tables = (
        SnapshotTable(spark, f"{path}/{name}", file_format) for name in dataframes
    )
    writes = (
        partial(table.replace, df)
        for table, df in zip(tables, dataframes.values(), strict=True)
    )
    return dict(zip(dataframes, write_concurrently(spark, *writes), strict=True))
