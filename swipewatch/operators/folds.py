"""Two stateful folds that built-in aggregates cannot express, plus their segment summaries for hot keys.

Spark partitions and sorts the rows. The `mapInArrow` functions here process one Arrow batch at a time
and keep state only for the current group, so a whole key is never held in memory. A group (or run) is a
sequence of consecutive rows with equal `lane` columns. Timestamps are microseconds since the epoch.

The module is pickled by value, so executors do not need the package installed.
"""

import sys
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOW = "_now"
TIME = "_time"
EXPIRY = "_expiry"
MIN_TIMESTAMP = -(2**62)

Batches = Iterable[pa.RecordBatch]


def _to_int_lists(batch: pa.RecordBatch, *names: str) -> list[list[int]]:
    return [batch[name].to_numpy().tolist() for name in names]


def _with_run_starts(
    batches: Batches, lane: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[bool]]]:
    """Yield each non-empty batch with flags marking the rows that start a new group."""
    current_key = None
    for batch in filter(len, batches):
        start_flags = np.zeros(len(batch), dtype=bool)
        for name in lane:
            start_flags[1:] |= pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(
                zero_copy_only=False
            )
        start_flags[0] = [batch[name][0].as_py() for name in lane] != current_key
        current_key = [batch[name][-1].as_py() for name in lane]
        yield batch, start_flags.tolist()


def follow_horizons(batches: Batches, lane: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Append each row's deduplication horizon: the expiry of the previous retained row in its group."""
    horizon = MIN_TIMESTAMP
    for batch, start_flags in _with_run_starts(batches, lane):
        horizons = []
        for is_start, now, expiry in zip(
            start_flags, *_to_int_lists(batch, NOW, EXPIRY)
        ):
            if is_start:
                horizon = MIN_TIMESTAMP
            horizons.append(horizon)
            if now >= horizon:
                horizon = expiry
        yield batch.append_column("_horizon", pa.array(horizons, pa.int64()))


def summarise_horizons(segment: pa.Table) -> pa.Table:
    """Compact one segment of an event id, with at most one row per second, into a few equivalent rows.

    Retaining a row determines which later rows are retained, and therefore the segment's final horizon.
    Each row takes that final horizon as its expiry, and only the last of consecutive rows with the same
    expiry is needed. A zero-TTL sentinel row is prepended to capture the segment's initial horizon.
    """
    segment = segment.sort_by(NOW)
    now = segment[NOW].to_numpy()
    expiry = segment[EXPIRY].to_numpy()
    arrivals = now[expiry > now]
    final_horizons = expiry[expiry > now]
    successors = np.searchsorted(arrivals, final_horizons)
    for index in np.flatnonzero(successors < len(final_horizons))[::-1]:
        final_horizons[index] = final_horizons[successors[index]]
    keep_mask = final_horizons != np.append(final_horizons, MIN_TIMESTAMP)[1:]
    summary = segment.drop_columns([NOW, EXPIRY]).take([0] * (1 + keep_mask.sum()))
    summary = summary.append_column(
        NOW, pa.array(np.append(now[0], arrivals[keep_mask]))
    )
    return summary.append_column(
        EXPIRY, pa.array(np.append(now[0], final_horizons[keep_mask]))
    )


def follow_marks(
    batches: Batches, lane: Sequence[str], step: int
) -> Iterator[pa.RecordBatch]:
    """Append the group's watermark after each row, and whether that row initialised or reset it."""
    watermark = valid_until = MIN_TIMESTAMP
    for batch, start_flags in _with_run_starts(batches, lane):
        watermarks, reset_flags = [], []
        for is_start, now, time, expiry in zip(
            start_flags, *_to_int_lists(batch, NOW, TIME, EXPIRY)
        ):
            is_reset = is_start or now >= valid_until
            watermark = (
                time if is_reset else max(watermark, min(time, watermark + step))
            )
            valid_until = expiry
            watermarks.append(watermark)
            reset_flags.append(is_reset)
        watermarked = batch.append_column("_mark", pa.array(watermarks, pa.int64()))
        yield watermarked.append_column("is_fresh", pa.array(reset_flags, pa.bool_()))


class _Ceilings:
    """Ascending watermark upper bounds for `summarise_marks`, with their increments (`lifts`).

    Bounds are stored as offsets from a base. When most of them must increase, the base is raised and the
    rest are lowered, so a fast-running clock that adds a bound with every event costs O(1) per event.
    """

    def __init__(self, step: int) -> None:
        self.lifts: list[int] = []
        self._step = step
        self._base = 0
        self._heights = array("q")

    def add(self, time: int) -> None:
        """Update the bounds and increments with the next event time."""
        offsets, step = self._heights, self._step
        low = bisect_left(offsets, time - self._base - step)
        high = bisect_right(offsets, time - self._base)
        if low > len(offsets) - high:
            self._base += step
            np.asarray(offsets)[high:] -= step
        elif low:
            np.asarray(offsets)[:low] += step
        offsets[low:high] = array("q", [time - self._base])
        self.lifts[low:high] = [sum(self.lifts[low:high]) + step]

    def values(self) -> list[int]:
        """Return the upper bounds as absolute timestamps."""
        return [self._base + offset for offset in self._heights]


def summarise_marks(
    batches: Batches, lane: Sequence[str], step: int
) -> Iterator[pa.RecordBatch]:
    """Reduce each group to one row describing its effect on an unknown initial watermark.

    If the watermark has expired at any row after the first, the final watermark does not depend on
    the initial one and is stored in `settled`. Otherwise an initial watermark m advances to the
    largest min(ceiling, m + the `lifts` of that ceiling and all higher ones). Each event raises the
    ceilings below its time by one step and merges those that reach it, so the list length stays
    close to the number of far-future events.
    """

    def iter_rows_with_group_id() -> Iterator[tuple]:
        group_id = 0
        for batch, start_flags in _with_run_starts(batches, lane):
            for index, (is_start, *times) in enumerate(
                zip(start_flags, *_to_int_lists(batch, NOW, TIME, EXPIRY))
            ):
                group_id += is_start
                yield group_id, batch, index, times

    for _, rows in groupby(iter_rows_with_group_id(), key=itemgetter(0)):
        _, batch, index, first_times = next(rows)
        ceilings = _Ceilings(step)
        known_watermark = None
        valid_until = first_times[0] + 1
        for now, time, expiry in chain([first_times], map(itemgetter(3), rows)):
            if now >= valid_until:
                ceilings, known_watermark = _Ceilings(step), time
            elif known_watermark is not None:
                known_watermark = max(
                    known_watermark, min(time, known_watermark + step)
                )
            else:
                ceilings.add(time)
            valid_until = expiry
        yield (
            batch.slice(index, 1)
            .select([*lane, NOW, TIME])
            .append_column(EXPIRY, pa.array([valid_until], pa.int64()))
            .append_column("settled", pa.array([known_watermark], pa.int64()))
            .append_column(
                "ceilings", pa.array([ceilings.values()], pa.list_(pa.int64()))
            )
            .append_column("lifts", pa.array([ceilings.lifts], pa.list_(pa.int64())))
        )


def chain_marks(summaries: Batches, lane: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Yield the initial watermark and expiry of each segment after a card's first, from ordered summaries."""
    watermark = valid_until = MIN_TIMESTAMP
    for batch, start_flags in _with_run_starts(summaries, lane[:-1]):
        for index, is_start in enumerate(start_flags):
            row = batch.slice(index, 1)
            if not is_start:
                initial_state = row.select(lane).append_column(
                    TIME, pa.array([watermark], pa.int64())
                )
                yield initial_state.append_column(
                    EXPIRY, pa.array([valid_until], pa.int64())
                )
            (summary,) = row.to_pylist()
            if summary["settled"] is not None:
                watermark = summary["settled"]
            else:
                if is_start or summary[NOW] >= valid_until:
                    watermark = summary[TIME]
                uncapped_watermarks = (
                    watermark + np.cumsum(summary["lifts"][::-1])[::-1]
                )
                watermark = max(
                    watermark,
                    int(np.minimum(summary["ceilings"], uncapped_watermarks).max()),
                )
            valid_until = summary[EXPIRY]
