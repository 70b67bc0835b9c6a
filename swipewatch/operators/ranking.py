"""First, last, top-N and percentile queries per key, without shuffling all of a key's rows to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    max_by,
    min_by,
    struct,
    when,
)

from swipewatch.operators.hot_keys import KeySplit, running_sum


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each key, numbered from 1 in `rank_col`.

    Spark also applies the `row_number` filter before the shuffle (WindowGroupLimit), so each
    input task emits at most `n` rows per key, even for hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each key, pruning rows before the shuffle as in `top_n_per_key`."""
    return top_n_per_key(df, keys, order, 1, "_rank").drop("_rank")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row of each key, treating nulls in the `order` columns as earliest."""
    return first_per_key(df, keys, [desc_nulls_last(name) for name in order])


def deduplicate_with_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    last: bool = False,
    **totals: Column
) -> DataFrame:
    """Return the first (or last) row of each key, along with aggregates over all of the key's rows.

    An aggregate in `totals` replaces any column of the same name. Everything runs in one partial aggregation.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in totals
    ]
    agg_func = max_by if last else min_by
    selected_row = agg_func(struct(*value_cols), struct(*order)).alias("_chosen")
    grouped = df.groupBy(*keys).agg(
        selected_row, *(agg.alias(name) for name, agg in totals.items())
    )
    return grouped.select(*keys, "_chosen.*", *totals)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles of `value_col` per key, with one column per entry in `percentiles`.

    Each result is the value at ascending rank ceil(count * percent / 100). Spark's exact percentile
    holds all values of a group in one task's memory, so this counts each distinct value first and then
    takes a cumulative sum of the counts in segments. `df` should be materialized or cached.
    """
    split = KeySplit.plan(df, keys, [value_col])
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("_count"))
    with_group_size = split.join(
        value_counts, df.groupBy(*keys).agg(count("*").alias("_size"))
    )
    cumulative_counts = split.running(with_group_size, _position=running_sum("_count"))
    return cumulative_counts.groupBy(*keys).agg(
        *(
            F.min(
                when(col("_position") * 100 >= col("_size") * percent, col(value_col))
            ).alias(name)
            for name, percent in percentiles.items()
        )
    )
