import re
from collections import Counter

from swipewatch.plans import consumption
from swipewatch.sources.outputs import SnapshotTable
from tests.support import model
from tests.support.data import assert_same_rows


def versions(tables):
    return model.group_by(
        model.well_formed_alerts(tables.output_messages), lambda alert: alert.alert_id
    ).values()


def processed(tables):
    return model.valid(
        model.checked(
            m for m in tables.output_messages if m.topic == "transactions.processed"
        )
    )


def test_alert_table_keeps_latest_version(spark, tables):
    names = "alert_id key window_start window_end alert_type transaction_count amount_sum countries merchant_count"
    expected = [
        (
            *(getattr(alerts[-1], name) for name in names.split()),
            alerts[-1].generated_at,
            len(alerts),
        )
        for alerts in versions(tables)
    ]
    assert_same_rows(consumption.consumer_alert_table(spark, tables.path), expected)


def test_alerts_are_classified_as_new_or_update(spark, tables):
    expected = [
        (
            a.record_id,
            a.alert_id,
            "NUEVA" if version == 1 else "ACTUALIZA",
            version,
            a.transaction_count,
            a.amount_sum,
        )
        for alerts in versions(tables)
        for version, a in enumerate(alerts, 1)
    ]
    assert_same_rows(consumption.alert_new_or_update(spark, tables.path), expected)


def test_summary_counts_messages_and_writes_latest_alerts(spark, tables, tmp_path):
    groups = versions(tables)
    alerts = sum(map(len, groups))
    rejects = len(model.reject_envelopes(tables.output_messages))
    consumed = sum(
        message.topic in ("fraud.alerts", "invalid.events")
        for message in tables.output_messages
    )
    summary_df = consumption.consumer_summary(spark, tables.path, str(tmp_path))
    assert_same_rows(
        summary_df,
        [
            (
                alerts,
                len(groups),
                alerts - len(groups),
                rejects,
                consumed - alerts - rejects,
            )
        ],
    )
    latest = [
        (last.alert_id, last.transaction_count, last.amount_sum) for *_, last in groups
    ]
    assert_same_rows(SnapshotTable(spark, f"{tmp_path}/alerts").read(), latest)


def test_rejects_by_reason(spark, tables):
    rejects = model.reject_envelopes(tables.output_messages)
    daily_totals = Counter(reject.arrival_time.date() for reject in rejects)
    code_counts = Counter(
        (
            reject.arrival_time.date(),
            "sin_motivo" if reject.reason is None else reject.reason.split(":")[0],
        )
        for reject in rejects
    )
    expected = [
        (day, code, count, count / daily_totals[day])
        for (day, code), count in code_counts.items()
    ]
    assert_same_rows(consumption.rejects_by_reason(spark, tables.path), expected)


def test_upsert_is_idempotent(spark, tables, tmp_path):
    expected = []
    for events in model.group_by(
        processed(tables), lambda event: event.event_id
    ).values():
        e = events[-1]
        history = events[0].arrival_time, len(events)
        expected.append(
            (
                e.event_id,
                e.card_key,
                e.event_time,
                e.amount,
                e.status,
                e.record_id,
                *history,
            )
        )
    for _ in range(2):
        assert_same_rows(
            consumption.processed_upsert(spark, tables.path, str(tmp_path)), expected
        )


def test_retried_rejects_are_deduplicated(spark, tables):
    groups = model.group_by(
        model.reject_envelopes(tables.output_messages),
        lambda reject: (reject.raw, reject.reason),
    )
    expected = [
        (rows[0].record_id, *key, len(rows), rows[-1].arrival_time)
        for key, rows in groups.items()
    ]
    assert_same_rows(consumption.reject_retry_cleanup(spark, tables.path), expected)


def test_late_rejects_are_recovered_with_full_payload(spark, tables, tmp_path):
    seen_ids = {event.event_id for event in processed(tables)}
    expected = []
    payloads = []
    for reject in model.reject_envelopes(tables.output_messages):
        e = model.check(reject, reject.raw)
        if (
            (reject.reason or "").startswith("descartado_por_tardio:")
            and not e.code
            and e.event_id not in seen_ids
        ):
            seen_ids.add(e.event_id)
            lag = re.match("([0-9]{1,18})s", reject.reason.partition("atraso=")[2])
            expected.append(
                (
                    e.event_id,
                    e.record_id,
                    e.card_key,
                    e.event_time,
                    e.amount,
                    lag and int(lag[1]),
                )
            )
            payloads.append((reject.raw,))
    assert_same_rows(
        consumption.late_reject_recovery(spark, tables.path, str(tmp_path)), expected
    )
    assert_same_rows(
        SnapshotTable(spark, f"{tmp_path}/recovered").read().select("payload"), payloads
    )


def test_stale_updates(spark, tables):
    expected = []
    for alerts in versions(tables):
        for index, alert in enumerate(alerts[1:], 1):
            peak = max(earlier.transaction_count for earlier in alerts[:index])
            if alert.transaction_count < peak:
                expected.append(
                    (
                        alert.record_id,
                        alert.alert_id,
                        alert.transaction_count,
                        peak,
                        alert is alerts[-1],
                    )
                )
    assert_same_rows(consumption.stale_alert_updates(spark, tables.path), expected)


def test_repair_restores_version_with_highest_transaction_count(spark, tables):
    expected = []
    for alerts in versions(tables):
        best = max(reversed(alerts), key=lambda alert: alert.transaction_count)
        stored = alerts[-1]
        if best is not stored:
            metrics = (
                best.transaction_count,
                best.amount_sum,
                best.countries,
                best.merchant_count,
            )
            expected.append(
                (best.alert_id, stored.transaction_count, best.record_id, *metrics)
            )
    assert_same_rows(consumption.alert_table_repair(spark, tables.path), expected)


def test_sessions_end_after_idle_timeout(spark, tables, tmp_path):
    consumed = [
        message
        for message in tables.output_messages
        if message.topic in ("fraud.alerts", "invalid.events")
    ]
    expected, metrics = [], []
    for session in model.sessionize(consumed, lambda message: message.arrival_time, 20):
        alerts, rejects = model.well_formed_alerts(session), len(
            model.reject_envelopes(session)
        )
        latest, start = {alert.alert_id: alert for alert in alerts}, session[
            0
        ].arrival_time
        counts = (
            len(alerts),
            len(latest),
            len(alerts) - len(latest),
            rejects,
            len(session) - len(alerts) - rejects,
        )
        expected.append(
            (session[0].record_id, start, session[-1].arrival_time, *counts)
        )
        metrics += [
            (start, alert.alert_id, alert.transaction_count, alert.amount_sum)
            for alert in latest.values()
        ]
    assert_same_rows(
        consumption.consume_until_idle(spark, tables.path, output=str(tmp_path)),
        expected,
    )
    assert_same_rows(SnapshotTable(spark, f"{tmp_path}/session_alerts").read(), metrics)
