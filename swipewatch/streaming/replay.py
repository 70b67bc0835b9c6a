"""Replay an archived table through a streaming job in its original arrival order."""

import time
from collections import deque
from collections.abc import Callable
from itertools import count
from math import ceil
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    floor,
    lit,
    spark_partition_id,
    timestamp_seconds,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from swipewatch.functions.clock import MICROS_PER_SECOND
from swipewatch.settings import ARRIVAL_ORDER
from swipewatch.sources.folders import Folder, scratch_path
from swipewatch.sources.tables import stream_folder
from swipewatch.streaming.job import StreamJob, unless_set

MIN_SLICES = 3
MAX_FILE_ROWS = 1_000_000

_MIN_FILE_ROWS = 4000
_SLICES_PER_PERIOD = 10**6

Job = TypeVar("Job", bound=StreamJob)


class Replay:
    """Splits an archive into equal-sized slices by arrival order and feeds them to a file stream one at a time.

    The archive is range-partitioned into files of bounded size. A slice holds at most one such file per core,
    and no micro-batch is larger than a slice. When period boundaries split slices, the files are made
    proportionally smaller so that each split still uses all cores.

    Args:
        df: The archived table, with an `arrival_time` column.
        period: A period index, such as the day, that never decreases with arrival time. No slice spans two periods.
        min_slices: The minimum number of slices; a large archive gets more.
    """

    def __init__(
        self, df: DataFrame, period: Column | None = None, min_slices: int = MIN_SLICES
    ) -> None:
        spark = df.sparkSession
        num_rows, num_periods = df.agg(
            F.count("*"), lit(1) if period is None else count_distinct(period)
        ).first()
        max_files = num_rows // (min_slices * _MIN_FILE_ROWS) + 1
        self._tasks = min(spark.sparkContext.defaultParallelism, max_files)
        num_slices = max(min_slices, ceil(num_rows / (self._tasks * MAX_FILE_ROWS)))
        num_splits = num_slices + max(num_periods - 1, 0)
        files_per_slice = min(self._tasks * ceil(num_splits / num_slices), max_files)
        partitioned_df = df.repartitionByRange(
            num_slices * files_per_slice,
            *(name for name in ARRIVAL_ORDER if name in df.columns),
        )
        slice_id = floor(spark_partition_id() / files_per_slice)
        if period is not None:
            slice_id += period.cast("long") * _SLICES_PER_PERIOD

        root = Folder(spark, scratch_path(spark, "replay"))
        self._waiting = root / "waiting"
        self._inbox = root / "inbox"
        partitioned_df.withColumn("slice", slice_id).write.partitionBy("slice").parquet(
            self._waiting.path
        )
        if not self._waiting.numbers("slice"):
            df.write.parquet((self._waiting / "slice=0").path)
        self._inbox.create()
        self._millis = count(int(1000 * time.time()))
        self.pending = deque(self._waiting.numbers("slice"))
        self.stream = stream_folder(
            spark, self._inbox.path, df.schema, maxFilesPerTrigger=files_per_slice
        )

    @property
    def next_period(self) -> int | None:
        """The period of the next pending slice, or None if no slices remain."""
        return self.pending[0] // _SLICES_PER_PERIOD if self.pending else None

    def land(self) -> None:
        """Move the next pending slice into the stream's input folder."""
        slice_id = self.pending.popleft()
        folder = self._waiting / f"slice={slice_id}"
        # The file source reads files in order of modification time, oldest first.
        for name in folder.names():
            (folder / name).touch(next(self._millis))
        folder.move_to(self._inbox / f"slice{slice_id}")

    def feed(
        self,
        job: StreamJob,
        slices: int | None = None,
        watch: Callable[[StreamingQuery], None] | None = None,
    ) -> None:
        """Start `job`, process at most `slices` slices, then stop it. `watch` is called after each slice."""
        query = self._start(job, trigger_seconds=0)
        try:
            for _ in list(self.pending)[:slices]:
                self.land()
                query.processAllAvailable()
                job.check_progress(query)
                if watch is not None:
                    watch(query)
        finally:
            query.stop()

    def catch_up(self, job: StreamJob) -> None:
        """Deliver all slices of the next period, then run `job` until it has processed all available data."""
        period = self.next_period
        while self.pending and self.next_period == period:
            self.land()
        self._start(job, trigger_seconds=None).awaitTermination()

    def _start(self, job: StreamJob, trigger_seconds: int | None) -> StreamingQuery:
        with unless_set(job.spark, {"spark.sql.shuffle.partitions": str(self._tasks)}):
            return job.start(self.stream, trigger_seconds)


def run_replay(job_class: type[Job], df: DataFrame, **job_kwargs: object) -> Job:
    """Replay `df` through a new `job_class` instance and return the job. Outputs are written to scratch space."""
    job = job_class(
        df.sparkSession, scratch_path(df.sparkSession, job_class.__name__), **job_kwargs
    )
    Replay(df).feed(job)
    return job


def arrival_midpoint(df: DataFrame) -> Column:
    """Return the midpoint of the earliest and latest arrival times, rounded down to the second."""
    arrival_micros = unix_micros("arrival_time")
    (min_plus_max,) = df.agg(
        zeroifnull(F.min(arrival_micros) + F.max(arrival_micros))
    ).first()
    return timestamp_seconds(lit(min_plus_max // (2 * MICROS_PER_SECOND)))
