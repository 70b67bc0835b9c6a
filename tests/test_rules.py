import pytest

from swipewatch.operators.alerts import generate_alerts
from swipewatch.operators.windows import assign_windows, window_stats
from swipewatch.settings import Thresholds
from tests.support import made_up
from tests.support.data import make_df, collect_rows


def alerts(spark, overrides, thresholds=Thresholds()):
    payments_df = make_df(
        spark,
        "card_payments",
        [made_up.payment(n, **fields) for n, fields in enumerate(overrides)],
    )
    return generate_alerts(
        window_stats(assign_windows(payments_df)), thresholds
    ).orderBy("alert_id")


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ([{}] * 5, []),
        ([{"status": "DECLINED"}] * 6, ["HIGH_FREQUENCY"]),
        ([{}] * 5 + [{"time": made_up.at(59)}], ["HIGH_FREQUENCY"]),
        ([{}] * 5 + [{"time": made_up.at(60)}], []),
        ([{"amount": 5_000_000}], []),
        ([{"amount": 5_000_000}, {"amount": 1}], ["HIGH_AMOUNT"]),
        ([{}, {"country": "AR"}], ["MULTI_COUNTRY"]),
        ([{"merchant_id": name} for name in "abcc"], []),
        ([{"merchant_id": name} for name in "abcC"], ["MULTI_MERCHANT"]),
    ],
)
def test_rule_threshold_boundaries(spark, changes, expected):
    assert [row.alert_type for row in alerts(spark, changes).collect()] == expected


def test_thresholds_are_configurable_and_alert_ids_include_card_window_and_rule(spark):
    min_thresholds = Thresholds(
        min_payments=1, amount_above=0, min_countries=1, min_merchants=1
    )
    rules = "HIGH_AMOUNT", "HIGH_FREQUENCY", "MULTI_COUNTRY", "MULTI_MERCHANT"
    expected = [
        (f"c1|2025-03-08T22:30:00Z|2025-03-08T22:31:00Z|{rule}",) for rule in rules
    ]
    assert (
        collect_rows(alerts(spark, [{}], min_thresholds).select("alert_id")) == expected
    )
