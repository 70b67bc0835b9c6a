from swipewatch.plans import tuning
from tests.support import model
from tests.support.data import assert_same_rows


def test_cleaning_impact(spark, tables):
    cleaned = model.windows(
        model.dedup(model.timely(model.flag_too_late(tables.card_payments))),
        lateness=120,
    )
    expected = [
        (
            *window,
            rule,
            len(payments),
            len(cleaned[window]),
            rule in model.rules_met(cleaned[window]),
        )
        for window, payments in model.windows(tables.card_payments).items()
        for rule in model.rules_met(payments)
        if len(payments) != len(cleaned[window])
    ]
    assert_same_rows(tuning.cleaning_alert_impact(spark, tables.path), expected)


def test_state_sizing(spark, tables):
    payments, expected = tables.card_payments, []
    accepted = model.dedup(model.timely(model.flag_too_late(payments)))
    for hour in {model.floor_time(payment.arrival_time, 3600) for payment in payments}:
        end = hour + model.seconds(3600)
        last_event_times = {
            p.card_key: p.event_time for p in payments if p.arrival_time < end
        }
        retained = [
            p
            for p in accepted
            if p.arrival_time < end <= p.event_time + model.seconds(600)
        ]
        card_state_count = sum(
            end <= event_time + model.seconds(3600)
            for event_time in last_event_times.values()
        )
        open_window_count = sum(
            end <= start + model.seconds(180) for _, start in model.windows(retained)
        )
        expected.append((hour, card_state_count, len(retained), open_window_count))
    assert_same_rows(tuning.detector_state_sizing(spark, tables.path), expected)
