"""A detector whose rules analysts can edit while it runs."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from swipewatch.functions.clock import add_seconds
from swipewatch.operators.alerts import with_generated_at
from swipewatch.operators.configured_rules import (
    assign_rule_windows,
    default_settings,
    evaluate_on_metrics,
    compute_window_metrics,
    filter_valid_rules,
    window_lengths,
)
from swipewatch.operators.windows import WINDOW_KEYS, window_close_time, window_length
from swipewatch.sources.outputs import make_latest_merge
from swipewatch.streaming import stages
from swipewatch.streaming.detector import Mode, Timing
from swipewatch.streaming.health import MonitoredDetector
from swipewatch.streaming.job import MicroBatch

_RULES_STATE = "rules"


def _get_latest_rule_alerts(alerts: DataFrame) -> DataFrame:
    keyed_df = alerts.withColumn(
        "_builtin", when(col("rule_id").isNull(), col("alert_type"))
    )
    return make_latest_merge("rule_id", "_builtin", *WINDOW_KEYS)(keyed_df).drop(
        "_builtin"
    )


@dataclass(eq=False)
class ConfiguredDetector(MonitoredDetector):
    """Generates `alerts` from the rules in a settings table, reloaded for every micro-batch.

    A rule change applies to all windows that are open when a batch first reads it, including their earlier
    payments: window lengths already in use keep their state, and new lengths are backfilled from the
    processed events table. Alerts raised before the change are retained.

    Attributes:
        read_settings: Returns the current settings, or None to use the four built-in rules, which have no id.
    """

    read_settings: Callable[[], DataFrame | None] = field(
        default=lambda: None, kw_only=True
    )

    def __post_init__(self) -> None:
        if (
            self.outputs is not None
            or self.mode is Mode.BOUNDED
            or self.timing is not Timing.EAGER
        ):
            raise ValueError(
                "editable rules need output tables below `output`, windows that close, and eager alerts"
            )
        super().__post_init__()
        self.alerts = self.upsert_table("rule_alerts", _get_latest_rule_alerts)

    def alert(self, batch: MicroBatch, accepted_df: DataFrame) -> DataFrame:
        rules = batch.pin(_RULES_STATE, self._current_rules(batch))
        previous_rules = batch.summary(_RULES_STATE) if batch.number else rules
        lengths = window_lengths(rules)
        previous_lengths = window_lengths(previous_rules)
        changed_rules = rules.exceptAll(previous_rules)
        windowed_df = assign_rule_windows(accepted_df, lengths)
        if new_lengths := lengths - previous_lengths:
            windowed_df = windowed_df.unionByName(
                self._earlier_payments(batch, new_lengths).select(*windowed_df.columns)
            )
        # Window state for cards absent from this batch is only needed when the rules change.
        has_rule_changes = lengths != previous_lengths or not changed_rules.isEmpty()
        cells = stages.update_window_state(
            batch,
            windowed_df,
            lit(True) if has_rule_changes else None,
            window_length().isin(*lengths),
        )
        metrics_df = compute_window_metrics(
            cells, rules, changed=count("record_id") > 0
        )

        # Evaluate all rules on updated windows, and only changed rules on the other open windows.
        rules_to_evaluate = rules.withColumn("changed", lit(True))
        if has_rule_changes:
            rules_to_evaluate = rules_to_evaluate.unionByName(
                changed_rules.withColumn("changed", lit(False))
            )
        candidate_windows = metrics_df.where(col("changed") | self._is_open(batch))
        alerts = batch.store(
            evaluate_on_metrics(candidate_windows, rules_to_evaluate, "changed")
        )
        batch.emit(self.alerts, with_generated_at(alerts))
        return alerts

    def _is_open(self, batch: MicroBatch) -> Column:
        return window_close_time(self.limits) > batch.first_arrival

    def _earlier_payments(self, batch: MicroBatch, lengths: set[int]) -> DataFrame:
        """Return events from previous batches that fall into open windows of the given lengths."""
        changelog = self.outputs.processed.changes
        cutoff = add_seconds(
            batch.first_arrival, -max(lengths) - self.limits.allowed_lateness_seconds
        )
        recent_df = changelog.read(
            batch.earlier_batches(changelog, this_run_only=True)
        ).where(col("event_time") > cutoff)
        return assign_rule_windows(recent_df, lengths).where(self._is_open(batch))

    def _current_rules(self, batch: MicroBatch) -> DataFrame:
        # An empty batch has no arrival time to determine which windows are open, so defer rule changes.
        if batch.number and not batch.size:
            return batch.summary(_RULES_STATE)
        if (settings := self.read_settings()) is None:
            settings = default_settings(
                self.spark, self.thresholds, self.limits.window_seconds
            )
        return filter_valid_rules(settings)
