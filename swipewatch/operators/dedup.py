"""Deduplicate redelivered events by event id, regardless of their other columns."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, explode, lit, unix_micros, when

from swipewatch.functions.clock import MICROS_PER_SECOND, floor_div, add_seconds
from swipewatch.operators import folds
from swipewatch.operators.folds import EXPIRY, NOW
from swipewatch.operators.hot_keys import KeySplit
from swipewatch.operators.ranking import first_per_key
from swipewatch.operators.seeding import (
    clock_columns,
    extend_schema,
    add_seed_rows,
    drop_seed_rows,
)
from swipewatch.settings import ARRIVAL_ORDER, Limits


def deduplicate_events(payments: DataFrame) -> DataFrame:
    """Keep only the first arrival of each event, no matter how late its duplicates arrive."""
    return first_per_key(payments, ["event_id"], ARRIVAL_ORDER)


def flag_duplicates(
    payments: DataFrame,
    limits: Limits = Limits(),
    prior_expiries: DataFrame | None = None,
    split: KeySplit | None = None,
    is_rejected: Column | None = None,
) -> DataFrame:
    """Add `is_duplicate`, true if the row arrived within the dedup horizon of the last retained row with its id.

    The horizon starts at the retained row's event time. A row that arrives after it expires is retained
    and starts a new horizon; dropped duplicates never extend it.

    Args:
        payments: Rows with `event_id`, `event_time` and the arrival order columns.
        limits: Provides the dedup horizon.
        prior_expiries: The latest `get_horizon_expiries` row per id from earlier payments, if any.
        split: The key split on `event_id`, in the order in which payments arrive. By default it is
            planned in arrival order on `payments`, which should then be materialized or cached.
        is_rejected: Marks rows that pass through without starting a horizon.
    """
    df = payments.withColumns(clock_columns(limits, limits.dedup_horizon_seconds))
    if is_rejected is not None:
        df = df.withColumn(
            EXPIRY, when(is_rejected, folds.MIN_TIMESTAMP).otherwise(col(EXPIRY))
        )
    if prior_expiries is not None:
        df = add_seed_rows(
            df,
            prior_expiries.select("event_id", unix_micros("expires_at").alias(EXPIRY)),
        )
    flagged = _with_duplicate_flag(
        df, split or KeySplit.plan(payments, ["event_id"], ARRIVAL_ORDER)
    )
    return flagged.select(*payments.columns, "is_duplicate")


def flag_duplicates_by_horizon(
    payments: DataFrame, horizons_seconds: Sequence[int]
) -> DataFrame:
    """Return one row per payment and `horizon_seconds`, with `is_duplicate` and `is_first` (first arrival of its id)."""
    exploded = payments.withColumn(
        "horizon_seconds", explode(lit(list(horizons_seconds)))
    )
    df = exploded.withColumns(
        clock_columns(Limits(), col("horizon_seconds").cast("long"))
    )
    flagged = _with_duplicate_flag(
        df, KeySplit.plan(exploded, ["event_id", "horizon_seconds"], ARRIVAL_ORDER)
    )
    return flagged.select(
        *exploded.columns,
        "is_duplicate",
        (col("_horizon") == folds.MIN_TIMESTAMP).alias("is_first")
    )


def _with_duplicate_flag(df: DataFrame, split: KeySplit) -> DataFrame:
    df = split.numbered(df)
    if split.has_cuts:
        df = add_seed_rows(df, _segment_initial_horizons(df, split))
    # Most ids occur once and have no prior horizon. Only the rest go through Python; both branches share the shuffle.
    window_spec = Window.partitionBy(*split.lane).orderBy(*split.order)
    occurrences = count(EXPIRY).over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    flagged = df.withColumn("_is_alone", occurrences == 1)
    repeated = flagged.where(~col("_is_alone")).sortWithinPartitions(
        *split.lane, *split.order
    )
    singletons = flagged.where("_is_alone").withColumn(
        "_horizon", lit(folds.MIN_TIMESTAMP)
    )
    combined = drop_seed_rows(
        _with_horizons(repeated, split.lane).unionByName(singletons)
    )
    return combined.withColumn("is_duplicate", col(NOW) < col("_horizon"))


def _with_horizons(sorted_df: DataFrame, lane: Sequence[str]) -> DataFrame:
    return sorted_df.mapInArrow(
        partial(folds.follow_horizons, lane=lane),
        extend_schema(sorted_df, "_horizon long"),
    )


def _segment_initial_horizons(df: DataFrame, split: KeySplit) -> DataFrame:
    """Return the horizon in effect at the start of each segment of a hot event id.

    Event times are whole seconds, so horizons expire on whole seconds. Within each clock second, only
    the first row whose own horizon has not yet expired can start one that affects the result. Those
    rows are summarised per segment, and only the summaries are scanned sequentially.
    """
    hot_rows = df.where(split.is_hot)
    bucketed = hot_rows.withColumns(
        {
            "_second": floor_div(col(NOW), MICROS_PER_SECOND),
            "_spent": col(EXPIRY) <= col(NOW),
        }
    )
    first_per_second = first_per_key(
        bucketed, [*split.lane, "_second"], ["_spent", *split.order]
    )
    timestamps = first_per_second.select(*split.lane, NOW, EXPIRY)
    summaries = timestamps.groupBy(*split.lane).applyInArrow(
        folds.summarise_horizons, timestamps.schema
    )
    sorted_summaries = summaries.repartition(*split.keys).sortWithinPartitions(
        *timestamps.columns
    )
    segment_starts = _with_horizons(sorted_summaries, split.keys).where(
        col(EXPIRY) == col(NOW)
    )
    return segment_starts.select(*split.lane, col("_horizon").alias(EXPIRY)).where(
        col(EXPIRY) != folds.MIN_TIMESTAMP
    )


def get_horizon_expiries(
    deduplicated: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Return the `event_id` of each retained payment and the end of its dedup horizon as `expires_at`."""
    return deduplicated.select(
        "event_id",
        add_seconds("event_time", limits.dedup_horizon_seconds).alias("expires_at"),
    )
