"""Ordered per-key operations that stay parallel under key skew.

A window function or a fold puts all rows of a key into one task. `KeySplit` first splits each hot
key into consecutive segments of roughly equal size. Segments are processed independently, and state
is carried between them as one summary row per segment. Other keys are not split, and without hot
keys the plan is an ordinary single shuffle.

As in Spark's range partitioning, the segment boundaries (cuts) come from a sample. They only affect
where a row is processed: every row is processed, and any choice of boundaries gives the same result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode_outer,
    first,
    flatten,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

SEGMENT = "_segment"
SEGMENT_ROWS_SETTING = "spark.swipewatch.segmentRows"
DEFAULT_SEGMENT_ROWS = 50_000
# Approximate cap on the number of boundaries; segment size grows with the input to respect it. This
# bounds the sample, the boundary list shipped with each task and the broadcast summaries.
MAX_CUTS = 32_768
_SAMPLES_PER_SEGMENT = 20
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate, defined by the four functions needed to compute it per segment.

    Attributes:
        local: Computes a row's aggregate over the ordered window of its own segment.
        summary: Aggregates a whole segment, given the sort key column.
        carry: Computes the value carried over from other segments, given their ordered summaries.
        merge: Combines the local result with the carry, which is null if there is nothing to carry over.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_sum(value: Column | str) -> RunningAggregate:
    """Compute the cumulative sum of a non-null column, including the current row."""
    return RunningAggregate(
        local=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda _: F.sum(value),
        carry=lambda sums, window: F.sum(sums).over(_preceding_frame(window)),
        merge=lambda local, carry: local + coalesce(carry, lit(0)),
    )


def running_count() -> RunningAggregate:
    """Compute the 1-based row number within each key."""
    return running_sum(lit(1))


def preceding_set(value: Column | str) -> RunningAggregate:
    """Collect the distinct values of the key's preceding rows. Use only for columns of low, fixed cardinality."""
    return RunningAggregate(
        local=lambda window: collect_set(value).over(_preceding_frame(window)),
        summary=lambda _: collect_set(value),
        carry=lambda sets, window: array_distinct(
            flatten(collect_set(sets).over(_preceding_frame(window)))
        ),
        merge=lambda local, carry: coalesce(array_union(local, carry), local),
    )


def preceding_max(value: Column | str) -> RunningAggregate:
    """Compute the maximum over the key's preceding rows, or null on its first row."""
    return RunningAggregate(
        local=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=lambda _: F.max(value),
        carry=lambda maxima, window: F.max(maxima).over(_preceding_frame(window)),
        merge=greatest,
    )


def lag_value(value: Column | str) -> RunningAggregate:
    """Get a non-null column's value from the previous row, or null on the key's first row."""
    return RunningAggregate(
        local=lambda window: lag(value).over(window),
        summary=lambda sort_key: max_by(value, sort_key),
        carry=lambda last_values, window: lag(last_values).over(window),
        merge=coalesce,
    )


def lead_value(value: Column | str) -> RunningAggregate:
    """Get a non-null column's value from the next row, or null on the key's last row."""
    return RunningAggregate(
        local=lambda window: lead(value).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        carry=lambda first_values, window: lead(first_values).over(window),
        merge=coalesce,
    )


def opening(value: Column | str) -> RunningAggregate:
    """Get a non-null column's value from the key's first row."""
    return RunningAggregate(
        local=lambda window: first(value).over(_cumulative_frame(window)),
        summary=lambda sort_key: min_by(value, sort_key),
        carry=lambda first_values, window: first(first_values).over(
            _preceding_frame(window)
        ),
        merge=lambda local, carry: coalesce(carry, local),
    )


@dataclass(frozen=True, eq=False)
class KeySplit:
    """Segment boundaries for the hot keys of a DataFrame. Build one with `KeySplit.plan`.

    Attributes:
        keys: The key columns. If empty, all rows share one key and the segments are ranges of them.
        order: The sort columns used to split a hot key.
        hot_hashes: The hashes of the hot keys.
        levels: The sorted boundaries as a balanced search tree: one constant array per level, root first.
        segments: The number of segment ids, which start at 0.
    """

    keys: Sequence[str]
    order: Sequence[str]
    hot_hashes: Sequence[int] = ()
    levels: Sequence[Column] = ()
    segments: int = 1

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        size: int | None = None,
    ) -> "KeySplit":
        """Find the hot keys of `df` and split them by `order` about every `size` rows (default: `get_segment_rows`).

        This eagerly scans the key and order columns, so `df` should be materialized or cached. It only
        needs a distribution similar to the data being split, so that data's source table is enough.
        """
        unsplit = cls(keys, order)
        row_count = df.count()
        size = max(size or get_segment_rows(df), ceil(row_count / MAX_CUTS))
        if row_count <= 2 * size:
            return unsplit
        stride = min(_SAMPLES_PER_SEGMENT, size)
        sample = df.select(unsplit._position.alias("cut")).sample(stride / size, seed=1)
        row_number = F.row_number().over(
            Window.partitionBy("cut.key_hash").orderBy("cut")
        )
        bound_rows = sample.withColumn("place", row_number).where(
            col("place") % stride == 0
        )
        json_col = transform(
            sort_array(collect_list("cut")),
            lambda bound: to_json(bound, _TIMESTAMP_OPTIONS),
        )
        bounds, hot_hashes = bound_rows.agg(
            json_col, collect_set("cut.key_hash")
        ).first()
        schema = ArrayType(sample.schema["cut"].dataType)
        steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
        json_levels = (f"[{','.join(bounds[step - 1 :: 2 * step])}]" for step in steps)
        levels = [
            from_json(lit(json_level), schema, _TIMESTAMP_OPTIONS)
            for json_level in json_levels
        ]
        return cls(keys, order, hot_hashes, levels, len(bounds) + 1)

    @property
    def has_cuts(self) -> bool:
        """Whether any key is hot."""
        return bool(self.levels)

    @property
    def lane(self) -> list[str]:
        """The partitioning columns: the key columns plus the segment id."""
        return [*self.keys, SEGMENT]

    @cached_property
    def is_hot(self) -> Column:
        """Whether a row belongs to a hot key."""
        return self._key_hash.isin(*self.hot_hashes)

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add the segment id, which is non-decreasing in each key's sort order. Nulls sort first."""
        if not self.has_cuts:
            return df.withColumn(SEGMENT, lit(0))
        with_search_key = df.withColumn("_sought", when(self.is_hot, self._position))
        return self._count_cuts(
            with_search_key, SEGMENT, lambda bound: col("_sought") >= bound
        ).drop("_sought")

    def in_order(self, segmented: DataFrame) -> DataFrame:
        """Repartition by key and segment, and sort within partitions in preparation for a fold."""
        return segmented.repartition(*self.lane).sortWithinPartitions(
            *self.lane, *self.order
        )

    def running(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregates per key. The sort key must be unique within each key."""
        if not self.has_cuts:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return df.withColumns(
                {name: agg.local(window) for name, agg in aggregates.items()}
            )

        segmented = self.numbered(df)
        carry_aggs = {f"_carry_{name}": agg for name, agg in aggregates.items()}
        summary_window = Window.partitionBy(*self.keys).orderBy(SEGMENT)
        carries = (
            segmented.where(self.is_hot)
            .groupBy(*self.lane)
            .agg(
                *(
                    agg.summary(struct(*self.order)).alias(name)
                    for name, agg in carry_aggs.items()
                )
            )
            .withColumns(
                {
                    name: agg.carry(col(name), summary_window)
                    for name, agg in carry_aggs.items()
                }
            )
        )
        window = Window.partitionBy(*self.lane).orderBy(*self.order)
        result_cols = {
            name: agg.merge(agg.local(window), col(f"_carry_{name}"))
            for name, agg in aggregates.items()
        }
        # Small enough to broadcast: one row per hot key segment, so at most two per boundary.
        joined = segmented.join(broadcast(carries), self.lane, "left")
        return joined.withColumns(result_cols).drop(SEGMENT, *carry_aggs)

    def flag_debuts(self, df: DataFrame, value_col: str, flag_col: str) -> DataFrame:
        """Add `flag_col`, which marks the first occurrence of each non-null `value_col` value within a key."""
        keys = list(self.keys)
        df = df.withColumn(flag_col, lit(True))
        if self.has_cuts:
            keys, segmented = self.lane, self.numbered(df)
            hot = segmented.where(self.is_hot)
            first_seen = hot.groupBy(*self.keys, value_col, flag_col).agg(
                F.min(SEGMENT).alias(SEGMENT)
            )
            df = segmented.where(~self.is_hot).unionByName(
                hot.drop(flag_col).join(first_seen, [*keys, value_col], "left")
            )
        is_first = (
            F.row_number().over(
                Window.partitionBy(*keys, value_col).orderBy(*self.order)
            )
            == 1
        )
        return (
            df.repartition(*keys)
            .withColumn(flag_col, is_first & col(flag_col).isNotNull())
            .drop(SEGMENT)
        )

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to a lookup table with one row per key, salting hot keys with the segment id."""
        if not self.has_cuts:
            return df.join(lookup, list(self.keys), how)
        hashed = lookup.withColumn("_sought", when(self.is_hot, self._key_hash))
        with_start = self._count_cuts(
            hashed, "_first", lambda bound: col("_sought") > bound["key_hash"]
        )
        with_range = self._count_cuts(
            with_start, "_last", lambda bound: col("_sought") >= bound["key_hash"]
        )
        salted = with_range.select(
            *lookup.columns, explode_outer(sequence("_first", "_last")).alias(SEGMENT)
        )
        return self.numbered(df).join(salted, self.lane, how).drop(SEGMENT)

    @property
    def _key_hash(self) -> Column:
        return xxhash64(*self.keys) if self.keys else lit(0)

    @property
    def _position(self) -> Column:
        return struct(self._key_hash.alias("key_hash"), *self.order)

    def _count_cuts(
        self, df: DataFrame, name: str, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Add the column `name` with the number of leading boundaries that satisfy `predicate`.

        This is a binary search with one projection per step, which Spark compiles with codegen. The
        same loop in `aggregate` would be interpreted and several times slower.
        """
        df = df.withColumn(name, lit(0))
        node = col(name)
        for level in self.levels:
            df = df.withColumn(
                name, 2 * node + when(predicate(get(level, node)), 1).otherwise(0)
            )
        return df


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a materialized or cached `df` to a lookup with one row per key, salting hot keys by `salt_cols`."""
    return KeySplit.plan(df, keys, salt_cols).join(df, lookup, how)


def has_hot_keys(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key in the materialized or cached `df` may exceed the segment size.

    The check uses a sample; a key three times that size is missed about once in a billion times.
    """
    size = get_segment_rows(df)
    stride = min(_SAMPLES_PER_SEGMENT, size)
    sample = df.select(*keys).sample(stride / size, seed=1)
    return not sample.groupBy(*keys).count().where(col("count") >= stride).isEmpty()


def get_segment_rows(df: DataFrame) -> int:
    """Return the segment size (rows of one key per task) configured in the Spark session of `df`."""
    return int(
        df.sparkSession.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS))
    )
