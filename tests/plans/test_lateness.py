from swipewatch.plans import lateness
from tests.support import model
from tests.support.data import assert_same_rows


def test_flags_late_events(spark, tables):
    flagged = model.flag_too_late(tables.card_payments)
    expected = [
        (p.record_id, p.card_key, p.mark, p.lag, p.is_fresh, p.too_late)
        for p in flagged
    ]
    assert_same_rows(lateness.late_gate(spark, tables.path), expected)


def test_stream_reports_exact_reject_reason(spark, tables):
    reason_template = (
        "descartado_por_tardio: atraso={}s respecto del ultimo event_time visto de la tarjeta"
        " > limite=180s (ventana=60s + allowed_lateness=120s)"
    )
    late = [
        payment
        for payment in model.flag_too_late(tables.card_payments)
        if payment.too_late
    ]
    expected = [
        (p.record_id, p.event_id, p.card_key, p.lag, reason_template.format(p.lag))
        for p in late
    ]
    assert_same_rows(lateness.late_gate_rejects_stream(spark, tables.path), expected)


def test_warm_start_matches_uninterrupted_run(spark, tables):
    flagged = model.flag_too_late(tables.card_payments)
    streamed_cards = set()
    expected = []
    for p in flagged:
        if p.arrival_time >= model.arrival_midpoint(flagged):
            expected.append(
                (
                    p.record_id,
                    p.lag,
                    p.too_late,
                    p.card_key not in streamed_cards and not p.is_fresh,
                )
            )
            streamed_cards.add(p.card_key)
    assert_same_rows(lateness.late_gate_warm_start(spark, tables.path), expected)


def test_threshold_sweep(spark, tables):
    flagged = model.flag_too_late(tables.card_payments)
    expected = []
    for threshold in (30, 60, 120, 180, 300, 600, 3600):
        late = [payment for payment in flagged if payment.lag > threshold]
        totals = len(late), sum(p.amount for p in late), len({p.card_key for p in late})
        expected.append((threshold, *totals, len(late) / max(len(flagged), 1)))
    assert_same_rows(lateness.late_threshold_sweep(spark, tables.path), expected)


def test_counts_payments_dropped_due_to_clock_skew(spark, tables):
    expected = []
    for card, payments in model.group_by(
        model.flag_too_late(tables.card_payments), lambda payment: payment.card_key
    ).items():
        unskewed = [
            p for p in payments if p.event_time - p.arrival_time <= model.seconds(180)
        ]
        dropped = [
            p.amount
            for p, baseline in zip(unskewed, model.flag_too_late(unskewed), strict=True)
            if p.too_late > baseline.too_late
        ]
        if len(unskewed) < len(payments):
            expected.append(
                (card, len(payments) - len(unskewed), len(dropped), sum(dropped))
            )
    assert_same_rows(lateness.future_clock_damage(spark, tables.path), expected)
