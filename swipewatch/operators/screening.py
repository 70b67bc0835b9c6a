"""The first stages of the detector: validation, late event detection, then deduplication.

Lateness is checked first, so a resend that is too late is quarantined rather than dropped as a duplicate.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, when, zeroifnull

from swipewatch.functions.event_schema import BAD_JSON, BAD_SCHEMA, BAD_TIME, TOO_LATE
from swipewatch.operators.dedup import flag_duplicates
from swipewatch.operators.gate import flag_late_payments, late_reason
from swipewatch.operators.hot_keys import KeySplit
from swipewatch.operators.validation import (
    EVENT_COLUMNS,
    validate_events,
    get_invalid_messages,
    valid_events,
)
from swipewatch.settings import ARRIVAL_ORDER, Limits

PROCESSED = "processed"
DUPLICATE = "duplicate"
LATE = "too_late"

MAX_BROADCAST_VERDICTS = 500_000

# Event columns needed downstream; the payload still contains every field.
_PASSTHROUGH_COLUMNS = (
    "event_id",
    "card_key",
    "event_time",
    "merchant_id",
    "amount",
    "country",
)


@dataclass(frozen=True)
class ScreeningResult:
    """Validated messages, classified events and the outputs derived from them. Created by `screen_messages`.

    Payloads stay in the validated rows. Only the outcomes of late and duplicate events are joined back to them.
    """

    checked: DataFrame
    sifted: DataFrame
    limits: Limits
    order: Sequence[str]

    def kept(self) -> DataFrame:
        """Return the valid, on-time, deduplicated events without their payloads."""
        return self.sifted.where(col("outcome") == PROCESSED).select(
            *self.order, *_PASSTHROUGH_COLUMNS
        )

    def processed(self) -> DataFrame:
        """Return the `kept` events with their payloads."""
        events = valid_events(self.checked).select(
            *self.order, *_PASSTHROUGH_COLUMNS, "payload"
        )
        return events.join(self._bounded(self._refusals), list(self.order), "left_anti")

    def rejects(self) -> DataFrame:
        """Return invalid and too-late messages with `reason_code`, `lag_seconds`, `reason` and `raw`."""
        late_outcomes = self._bounded(self._refusals.where(col("outcome") == LATE))
        late = self.checked.join(late_outcomes, list(self.order)).select(
            *self.order,
            lit(TOO_LATE).alias("reason_code"),
            "lag_seconds",
            late_reason(self.limits).alias("reason"),
            col("payload").alias("raw"),
        )
        invalid = get_invalid_messages(self.checked).select(
            *self.order, "reason_code", "reason", "raw"
        )
        return late.unionByName(invalid, allowMissingColumns=True)

    def outcomes(self) -> DataFrame:
        """Return one row per message with its `outcome`: a reason code, too_late, duplicate or processed."""
        reason_code = col("reason_code")
        invalid = self.checked.where(reason_code.isNotNull()).select(
            *self.order, reason_code.alias("outcome")
        )
        return self.sifted.select(*self.order, "outcome", "amount").unionByName(
            invalid, allowMissingColumns=True
        )

    def tally(self) -> DataFrame:
        """Return a single row with the message counts by outcome and the total amount of kept events."""
        outcome = col("outcome")
        return self.outcomes().agg(
            count("*").alias("messages"),
            count_if(outcome.isin(BAD_JSON, BAD_SCHEMA, BAD_TIME)).alias("invalid"),
            count_if(outcome == LATE).alias("too_late"),
            count_if(outcome == DUPLICATE).alias("duplicates"),
            count_if(outcome == PROCESSED).alias("kept"),
            zeroifnull(F.sum(when(outcome == PROCESSED, col("amount")))).alias(
                "kept_amount"
            ),
        )

    @property
    def _refusals(self) -> DataFrame:
        return self.sifted.where(col("outcome") != PROCESSED).select(
            *self.order, "outcome", "lag_seconds"
        )

    @cached_property
    def _has_few_refusals(self) -> bool:
        return self._refusals.count() <= MAX_BROADCAST_VERDICTS

    def _bounded(self, excluded_events: DataFrame) -> DataFrame:
        return broadcast(excluded_events) if self._has_few_refusals else excluded_events


def validate_for_screening(
    messages: DataFrame, value_col: str = "msg_value"
) -> DataFrame:
    """Run `validate_events` and drop the decoded columns that no downstream stage reads."""
    return validate_events(messages, value_col).drop(
        *(name for name in EVENT_COLUMNS if name not in _PASSTHROUGH_COLUMNS)
    )


def screen_messages(
    validated: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
    limits: Limits = Limits(),
    watermark_state: DataFrame | None = None,
    dedup_state: DataFrame | None = None,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> ScreeningResult:
    """Apply late event detection and deduplication to validated messages.

    Args:
        validated: The materialized or cached result of `validate_for_screening`.
        materialize: Stores or caches an intermediate result that several outputs read.
        limits: The limits for both stages.
        watermark_state: The late event detection state before these messages.
        dedup_state: The deduplication state before these messages.
        order: The columns that order the messages; together they must be unique per message.
    """
    events = valid_events(validated).select(*order, *_PASSTHROUGH_COLUMNS)
    return ScreeningResult(
        validated,
        materialize(
            classify_events(
                events, materialize, limits, watermark_state, dedup_state, order
            )
        ),
        limits,
        order,
    )


def classify_events(
    events: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
    limits: Limits = Limits(),
    watermark_state: DataFrame | None = None,
    dedup_state: DataFrame | None = None,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Add `mark`, `lag_seconds` and `outcome` to materialized or cached valid events; arguments as for `screen_messages`."""
    # Materialize because the branches for unique, repeated and hot event ids each read this result.
    with_lateness = materialize(
        flag_late_payments(events, limits, watermark_state, order).drop("is_fresh")
    )
    flagged = flag_duplicates(
        with_lateness,
        limits,
        dedup_state,
        KeySplit.plan(with_lateness, ["event_id"], order),
        col("too_late"),
    )
    outcome = (
        when(col("too_late"), LATE)
        .when(col("is_duplicate"), DUPLICATE)
        .otherwise(PROCESSED)
    )
    return flagged.select(
        *events.columns, "mark", "lag_seconds", outcome.alias("outcome")
    )
