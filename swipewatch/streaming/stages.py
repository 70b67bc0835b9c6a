"""Stateful micro-batch stages. Each loads the state for its keys, runs a batch operator and updates the state."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from swipewatch.operators.dedup import flag_duplicates, get_horizon_expiries
from swipewatch.operators.gate import card_marks
from swipewatch.operators.windows import (
    WINDOW_KEYS,
    to_partial_aggregates,
    finalize_stats,
    window_close_time,
    merge_partial_aggregates,
    filter_open_windows,
)
from swipewatch.settings import ARRIVAL_ORDER
from swipewatch.streaming.job import MicroBatch, union_with_previous

CARD_STATE = "cards"
EVENT_STATE = "events"
WINDOW_STATE = "windows"

# Payment columns required for deduplication and windowing.
PAYMENT_COLUMNS = (
    *ARRIVAL_ORDER,
    "event_id",
    "card_key",
    "event_time",
    "merchant_id",
    "country",
    "amount",
)


def load_watermarks(batch: MicroBatch) -> DataFrame | None:
    """Load the lateness filter's watermarks for the cards in the batch."""
    return batch.recall(CARD_STATE, ["card_key"])


def save_watermarks(
    batch: MicroBatch, flagged_df: DataFrame, previous_df: DataFrame | None
) -> None:
    """Save the updated watermarks for the cards in the batch."""
    batch.revise(
        CARD_STATE, card_marks(flagged_df, batch.limits, previous_df), col("expires_at")
    )


def load_dedup_state(batch: MicroBatch) -> DataFrame | None:
    """Load the deduplication state for the event ids in the batch."""
    return batch.recall(EVENT_STATE, ["event_id"])


def save_dedup_state(
    batch: MicroBatch, unique_df: DataFrame, previous_df: DataFrame | None
) -> None:
    """Save the updated deduplication state for the event ids in the batch."""
    expires_at = col("expires_at")
    grouped = (
        union_with_previous(get_horizon_expiries(unique_df, batch.limits), previous_df)
        .where(~batch.releases(expires_at))
        .groupBy("event_id")
    )
    batch.revise(
        EVENT_STATE, grouped.agg(F.max(expires_at).alias("expires_at")), expires_at
    )


def flag_batch_duplicates(batch: MicroBatch) -> DataFrame:
    """Add `is_duplicate` to the batch's payments, checking against earlier batches too, and update the state."""
    seen_df = load_dedup_state(batch)
    flagged_df = batch.store(flag_duplicates(batch.rows, batch.limits, seen_df))
    save_dedup_state(batch, flagged_df.where(~col("is_duplicate")), seen_df)
    return flagged_df


def deduplicate_batch(batch: MicroBatch) -> DataFrame:
    """Return the batch's payments with duplicates removed."""
    return flag_batch_duplicates(batch).where(~col("is_duplicate")).drop("is_duplicate")


def load_window_state(
    batch: MicroBatch, new_partials_df: DataFrame, is_due: Column | None = None
) -> DataFrame | None:
    """Load stored partial aggregates for at least the windows in `new_partials_df` and those matching `is_due`.

    With state expiry, a card has few open windows, so the lookup is by card. Without it, that would load the card's full history.
    """
    if batch.limits.expiring:
        return batch.recall(WINDOW_STATE, ["card_key"], is_due)
    return batch.recall(WINDOW_STATE, WINDOW_KEYS, is_due, new_partials_df)


def update_window_state(
    batch: MicroBatch,
    windowed_df: DataFrame,
    is_due: Column | None = None,
    window_filter: Column | None = None,
) -> DataFrame:
    """Add payments to the open windows and save the windows that remain open.

    Returns one partial aggregate per accepted payment, plus the stored ones from `load_window_state`, which have
    no arrival position. Windows that fail `window_filter` are dropped from both the result and the state.
    """
    new_partials_df = to_partial_aggregates(
        filter_open_windows(windowed_df, batch.limits).select(
            *WINDOW_KEYS, *ARRIVAL_ORDER, "merchant_id", "country", "amount"
        )
    )
    partials_df = union_with_previous(
        new_partials_df, load_window_state(batch, new_partials_df, is_due)
    )
    if window_filter is not None:
        partials_df = partials_df.where(window_filter)
    save_window_state(batch, partials_df)
    return partials_df


def save_window_state(
    batch: MicroBatch, partials_df: DataFrame, counter_cols: Sequence[str] = ()
) -> None:
    """Merge and save the partial aggregates of windows that remain open, also summing any `counter_cols`."""
    closes_at = window_close_time(batch.limits)
    batch.revise(
        WINDOW_STATE,
        merge_partial_aggregates(
            partials_df.where(~batch.releases(closes_at)), WINDOW_KEYS, counter_cols
        ),
        closes_at,
    )


def current_window_stats(partials_df: DataFrame) -> DataFrame:
    """Compute per-window statistics from `update_window_state` output, flagging windows that the batch `changed`."""
    return finalize_stats(
        partials_df, WINDOW_KEYS, partials_df, changed=count("record_id") > 0
    )
