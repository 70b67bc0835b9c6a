"""Per-card statistics over event-time windows.

A window is represented by mergeable *partial aggregates*: one row per merchant and country, with the
payment count and total amount. They merge across loads and micro-batches and keep distinct counts
exact. Because they are rows, a hot card's merchants are never collected into a single value.
Countries are collected, since two-letter codes have bounded cardinality.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    col,
    collect_set,
    count_distinct,
    lit,
    size,
    sort_array,
    unix_seconds,
    window,
)

from swipewatch.functions.clock import floor_time, add_seconds
from swipewatch.operators.hot_keys import (
    KeySplit,
    RunningAggregate,
    preceding_set,
    has_hot_keys,
    running_sum,
)
from swipewatch.settings import ARRIVAL_ORDER, Limits

WINDOW_KEYS = ("card_key", "window_start", "window_end")
STAT_COLUMNS = ("transaction_count", "amount_sum", "countries", "merchant_count")


def assign_windows(
    payments: DataFrame, window_seconds: Column | int = Limits.window_seconds
) -> DataFrame:
    """Add the bounds of each payment's epoch-aligned tumbling window; the end is exclusive."""
    with_start = payments.withColumn(
        "window_start", floor_time("event_time", window_seconds)
    )
    return with_start.withColumn(
        "window_end", add_seconds("window_start", window_seconds)
    )


def assign_sliding_windows(
    payments: DataFrame, window_seconds: int, slide_seconds: int
) -> DataFrame:
    """Expand each payment into one row per sliding window that contains it."""
    windowed = payments.withColumn(
        "_span",
        window("event_time", f"{window_seconds} seconds", f"{slide_seconds} seconds"),
    )
    return windowed.withColumns(
        {"window_start": col("_span.start"), "window_end": col("_span.end")}
    ).drop("_span")


def window_length() -> Column:
    """Return the length of a row's window in seconds."""
    return unix_seconds("window_end") - unix_seconds("window_start")


def window_close_time(limits: Limits = Limits()) -> Column:
    """Return the arrival time at which a row's window closes: its end plus the allowed lateness."""
    return add_seconds("window_end", limits.allowed_lateness_seconds)


def filter_open_windows(windowed: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Keep the payments that arrived before their window closed."""
    return (
        windowed.where(col("arrival_time") < window_close_time(limits))
        if limits.expiring
        else windowed
    )


def is_late() -> Column:
    """Return whether a payment arrived at or after the end of its window."""
    return col("arrival_time") >= col("window_end")


def to_partial_aggregates(payments: DataFrame) -> DataFrame:
    """Convert each payment to a partial aggregate with a count of one."""
    return payments.withColumn("payments", lit(1).cast("long"))


def merge_partial_aggregates(
    partials: DataFrame,
    keys: Sequence[str] = WINDOW_KEYS,
    counter_cols: Sequence[str] = (),
) -> DataFrame:
    """Sum partial aggregates by `keys`, merchant and country, including any additional `counter_cols`."""
    sums = [F.sum(name).alias(name) for name in ("payments", "amount", *counter_cols)]
    return partials.groupBy(*keys, "merchant_id", "country").agg(*sums)


def finalize_stats(
    partials: DataFrame,
    keys: Sequence[str] = WINDOW_KEYS,
    source: DataFrame | None = None,
    **extra: Column,
) -> DataFrame:
    """Compute `STAT_COLUMNS`, `country_count` and any `extra` aggregates for each group of partial aggregates.

    Distinct merchants are counted in a separate shuffle, which distributes even the most skewed group.
    That shuffle is skipped if `source`, materialized or cached rows that include all of `partials`,
    has no hot keys.
    """
    if source is None or has_hot_keys(source, keys):
        merchant_count = count_distinct("merchant_id")
    else:
        merchant_count = size(collect_set("merchant_id")).cast("long")
    stats = partials.groupBy(*keys).agg(
        F.sum("payments").alias("transaction_count"),
        F.sum("amount").alias("amount_sum"),
        sort_array(collect_set("country")).alias("countries"),
        merchant_count.alias("merchant_count"),
        *(aggregate.alias(name) for name, aggregate in extra.items()),
    )
    return stats.withColumn("country_count", size("countries").cast("long"))


def window_stats(
    windowed: DataFrame, source: DataFrame | None = None, **extra: Column
) -> DataFrame:
    """Compute the statistics of `finalize_stats` for every card and window that has payments."""
    return finalize_stats(to_partial_aggregates(windowed), WINDOW_KEYS, source, **extra)


def running_stats(partials: DataFrame, **extra: RunningAggregate) -> DataFrame:
    """Add running window statistics and any `extra` aggregates to materialized or cached partial aggregates.

    Rows are accumulated in arrival order, nulls first. `new_merchant` and `new_country` flag the
    first occurrence of a merchant or country in its window.
    """
    split = KeySplit.plan(
        partials, WINDOW_KEYS, [*ARRIVAL_ORDER, "merchant_id", "country"]
    )
    running_totals = split.running(
        split.flag_debuts(partials, "merchant_id", "new_merchant"),
        transaction_count=running_sum("payments"),
        amount_sum=running_sum("amount"),
        merchant_count=running_sum(col("new_merchant").cast("long")),
        _countries=preceding_set("country"),
        **extra,
    )
    country_columns = {
        "new_country": ~array_contains("_countries", col("country")),
        "countries": sort_array(array_union("_countries", array("country"))),
    }
    country_count = size("_countries") + col("new_country").cast("long")
    return (
        running_totals.withColumns(country_columns)
        .withColumn("country_count", country_count)
        .drop("_countries")
    )
