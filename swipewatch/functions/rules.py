"""The four threshold rules, as expressions over a window's statistics."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array_repeat, col, concat, greatest, lit

from swipewatch.settings import Thresholds

# Alert types as they appear in the alert topic.
HIGH_FREQUENCY = "HIGH_FREQUENCY"
HIGH_AMOUNT = "HIGH_AMOUNT"
MULTI_COUNTRY = "MULTI_COUNTRY"
MULTI_MERCHANT = "MULTI_MERCHANT"

# The window statistics that a rule can test.
METRICS = ("transaction_count", "amount_sum", "country_count", "merchant_count")


class Rule(NamedTuple):
    """An alert rule defined by a lower threshold on one window statistic."""

    alert_type: str
    metric: str
    threshold: int
    is_inclusive: bool = True

    def is_met(self, value: Column | None = None) -> Column:
        """Check whether `value`, which defaults to the rule's metric column, meets the threshold."""
        value = col(self.metric) if value is None else value
        return value >= self.threshold if self.is_inclusive else value > self.threshold


def builtin_rules(thresholds: Thresholds = Thresholds()) -> list[Rule]:
    """Return the detector's four built-in rules."""
    return [
        Rule(HIGH_FREQUENCY, "transaction_count", thresholds.min_payments),
        Rule(HIGH_AMOUNT, "amount_sum", thresholds.amount_above, is_inclusive=False),
        Rule(MULTI_COUNTRY, "country_count", thresholds.min_countries),
        Rule(MULTI_MERCHANT, "merchant_count", thresholds.min_merchants),
    ]


def rules_met(thresholds: Thresholds = Thresholds()) -> Column:
    """Return the alert types triggered by a row of window statistics, in ascending order."""
    rules = sorted(builtin_rules(thresholds))
    return concat(
        *(
            array_repeat(lit(rule.alert_type), rule.is_met().cast("int"))
            for rule in rules
        )
    )


def is_alerting(thresholds: Thresholds = Thresholds()) -> Column:
    """Check whether a row of window statistics triggers at least one rule."""
    return greatest(*(rule.is_met() for rule in builtin_rules(thresholds)))
