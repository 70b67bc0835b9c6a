from swipewatch.plans import resends
from tests.support import model
from tests.support.data import assert_same_rows


def test_stream_expires_dedup_state_after_horizon(spark, tables):
    deduped = model.dedup(tables.card_payments)
    expected = [
        (p.record_id, p.event_id, p.card_key, p.event_time, p.amount) for p in deduped
    ]
    assert_same_rows(resends.dedup_horizon_stream(spark, tables.path), expected)


def test_dedup_horizon_sweep(spark, tables):
    payments, expected = tables.card_payments, []
    first_record_ids = {payment.record_id for payment in model.dedup(payments, None)}
    for horizon in (60, 300, 600, 3600, 86_400):
        deduped = model.dedup(payments, horizon)
        leaked_amounts = [
            payment.amount
            for payment in deduped
            if payment.record_id not in first_record_ids
        ]
        expected.append(
            (
                horizon,
                len(deduped),
                len(payments) - len(deduped),
                len(leaked_amounts),
                sum(leaked_amounts),
            )
        )
    assert_same_rows(resends.dedup_horizon_sweep(spark, tables.path), expected)
