import json
import re

from swipewatch.plans import sql, windows
from tests.support import model
from tests.support.data import assert_same_rows, collect_rows


def test_panes_accumulate(spark, tables):
    expected = [
        (
            card,
            start,
            index,
            "LATE" if late else "ON_TIME",
            late and late.record_id,
            *model.stats(payments),
        )
        for card, start, index, late, payments in model.panes(tables.card_payments)
    ]
    assert_same_rows(windows.window_panes_stream(spark, tables.path), expected)


def test_every_alert_version_is_published(spark, tables):
    panes = model.panes(model.dedup(tables.card_payments))
    expected = [
        alert
        for card, start, _, _, payments in panes
        for alert in model.alerts({(card, start): payments})
    ]
    fields = "alert_id key window_start window_end alert_type transaction_count amount_sum countries merchant_count"
    published = []
    for alert_id, count, amount, value in collect_rows(
        windows.publish_alerts_stream(spark, tables.path)
    ):
        body = json.loads(value)
        assert re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}Z", body.pop("generated_at")
        )
        assert list(body) == fields.split()
        assert (body["alert_id"], body["transaction_count"], body["amount_sum"]) == (
            alert_id,
            count,
            amount,
        )
        published.append(list(body.values()))
    assert_same_rows(published, expected)


def test_early_alerts_identify_triggering_payment(spark, tables):
    expected = []
    for (card, start), payments in model.windows(
        model.dedup(tables.card_payments), lateness=120
    ).items():
        for alert_type in model.rules_met(payments):
            size = next(
                size
                for size in range(len(payments) + 1)
                if alert_type in model.rules_met(payments[:size])
            )
            triggering_payment = payments[size - 1]
            lead_ms = model.to_millis(
                start + model.seconds(60) - triggering_payment.arrival_time
            )
            expected.append(
                (
                    card,
                    start,
                    alert_type,
                    triggering_payment.record_id,
                    *model.stats(payments[:size])[:2],
                    lead_ms,
                )
            )
    assert_same_rows(windows.early_alerts_stream(spark, tables.path), expected)


def test_sliding_window_alerts(spark, tables):
    expected = [
        (*window, alert_type, *model.stats(payments)[:2])
        for window, payments in model.windows(
            model.dedup(tables.card_payments), slide=10, lateness=120
        ).items()
        for alert_type in model.rules_met(payments)
    ]
    assert_same_rows(windows.sliding_window_alerts_stream(spark, tables.path), expected)


def test_card_sessions(spark, tables):
    on_time = [
        p
        for p in model.dedup(tables.card_payments)
        if p.arrival_time - p.event_time <= model.seconds(180)
    ]
    expected = [
        (card, session[0].event_time, session[-1].event_time, *model.stats(session))
        for card, payments in model.group_by(
            on_time, lambda payment: payment.card_key
        ).items()
        for session in model.sessionize(payments, lambda payment: payment.event_time)
    ]
    assert_same_rows(windows.card_sessions_stream(spark, tables.path), expected)


def test_window_stats_merge_is_idempotent(spark, odd, tmp_path):
    windows.window_stats_merge(spark, odd.path, str(tmp_path))
    _, expected = odd.query(sql.load_sql_queries()["window_stats_merge"])
    assert_same_rows(
        windows.window_stats_merge(spark, odd.path, str(tmp_path)), expected
    )
