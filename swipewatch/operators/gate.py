"""Late event detection: flag events that lag too far behind their card's event-time watermark.

Each card has a watermark (`mark`), initialised by its first event. Later events advance it towards
their event time by a bounded step, so one skewed clock cannot make all valid payments look late.
The state of an inactive card expires after a TTL, and its next event resets the watermark.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, timestamp_micros, unix_micros

from swipewatch.functions.clock import MICROS_PER_SECOND, floor_div, add_seconds
from swipewatch.functions.event_schema import TOO_LATE
from swipewatch.operators import folds
from swipewatch.operators.folds import EXPIRY, NOW, TIME
from swipewatch.operators.hot_keys import KeySplit
from swipewatch.operators.ranking import last_per_key
from swipewatch.operators.seeding import (
    clock_columns,
    extend_schema,
    add_seed_rows,
    drop_seed_rows,
)
from swipewatch.settings import ARRIVAL_ORDER, Limits

# Reject reason for late events. Consumers of the reject topic depend on this exact wording.
_LATE_REASON_TEMPLATE = (
    "{code}: atraso=%ds respecto del ultimo event_time visto de la tarjeta"
    " > limite={limit}s (ventana={window}s + allowed_lateness={lateness}s)"
)


def flag_late_payments(
    payments: DataFrame,
    limits: Limits = Limits(),
    previous_state: DataFrame | None = None,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Add `mark`, `is_fresh`, `lag_seconds` and `too_late` to every payment.

    Args:
        payments: Materialized or cached rows with `card_key`, `event_time` and the `order` columns.
        limits: The maximum lag, maximum watermark step and state TTL.
        previous_state: The output of `card_marks` for earlier payments, if any.
        order: The columns that define the processing order.
    """
    split = KeySplit.plan(payments, ["card_key"], order)
    step = limits.max_step_seconds * MICROS_PER_SECOND
    df = payments.withColumns(
        {
            TIME: unix_micros("event_time"),
            **clock_columns(limits, limits.card_ttl_seconds),
        }
    )
    if previous_state is not None:
        state_cols = unix_micros("mark").alias(TIME), unix_micros("expires_at").alias(
            EXPIRY
        )
        df = add_seed_rows(df, previous_state.select("card_key", *state_cols))
    df = split.numbered(df)
    if split.has_cuts:
        df = add_seed_rows(df, _segment_initial_states(df, split, step))

    fold = partial(folds.follow_marks, lane=split.lane, step=step)
    watermarked = split.in_order(df).mapInArrow(
        fold, extend_schema(df, "_mark long, is_fresh boolean")
    )
    lag = floor_div(col("_mark") - col(TIME), MICROS_PER_SECOND)
    lateness_cols = {
        "mark": timestamp_micros("_mark"),
        "lag_seconds": lag,
        "too_late": lag > limits.max_lag_seconds,
    }
    return (
        drop_seed_rows(watermarked)
        .withColumns(lateness_cols)
        .select(*payments.columns, "is_fresh", *lateness_cols)
    )


def _segment_initial_states(df: DataFrame, split: KeySplit, step: int) -> DataFrame:
    """Compute the initial watermark state of each hot card's segments from one summary per segment."""
    hot_rows = df.where(split.is_hot).select(
        *split.lane, *split.order, NOW, TIME, EXPIRY
    )
    schema = extend_schema(
        hot_rows.drop(*split.order),
        "settled long, ceilings array<long>, lifts array<long>",
    )
    summaries = split.in_order(hot_rows).mapInArrow(
        partial(folds.summarise_marks, lane=split.lane, step=step), schema
    )
    return (
        summaries.repartition("card_key")
        .sortWithinPartitions(*split.lane)
        .mapInArrow(
            partial(folds.chain_marks, lane=split.lane),
            hot_rows.select(*split.lane, TIME, EXPIRY).schema,
        )
    )


def card_marks(
    flagged: DataFrame,
    limits: Limits = Limits(),
    previous_state: DataFrame | None = None,
) -> DataFrame:
    """Return each card's watermark state (`mark` and `expires_at`) after the `flagged` payments.

    Cards with no row in `flagged` keep their state from `previous_state`.
    """
    expires_at = add_seconds("event_time", limits.card_ttl_seconds).alias("expires_at")
    states = flagged.select("card_key", "mark", expires_at, *ARRIVAL_ORDER)
    if previous_state is not None:
        states = states.unionByName(previous_state, allowMissingColumns=True)
    return last_per_key(states, ["card_key"], ARRIVAL_ORDER).drop(*ARRIVAL_ORDER)


def late_reason(limits: Limits = Limits()) -> Column:
    """Build the reject reason for a payment flagged as too late."""
    template = _LATE_REASON_TEMPLATE.format(
        code=TOO_LATE,
        limit=limits.max_lag_seconds,
        window=limits.window_seconds,
        lateness=limits.allowed_lateness_seconds,
    )
    return format_string(template, "lag_seconds")
