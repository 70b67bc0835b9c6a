import json
from collections import Counter
from types import SimpleNamespace

import pytest

from swipewatch.plans import detection
from tests.support import model
from tests.support.data import assert_same_rows, collect_rows
from tests.support.model import screen_messages


def test_stream_alerts(spark, sample):
    assert_same_rows(
        detection.detect_stream_alerts(spark, sample.path),
        screen_messages(sample.raw_messages).alerts,
    )


def test_alert_versions(spark, tables):
    expected = []
    for card, start, _, late, payments in model.panes(
        screen_messages(tables.raw_messages).kept
    ):
        timing = (
            ("LATE", late.arrival_time, late.record_id)
            if late
            else ("ON_TIME", start + model.seconds(60), None)
        )
        expected += [
            (alert[0], alert[5], *timing, *alert[6:])
            for alert in model.alerts({(card, start): payments})
        ]
    assert_same_rows(detection.detect_alert_versions(spark, tables.path), expected)


def test_stream_preserves_full_payloads(spark, odd):
    rows = collect_rows(detection.detect_stream_processed(spark, odd.path))
    accepted = {
        event.record_id: event for event in screen_messages(odd.raw_messages).kept
    }
    expected = [
        (e.record_id, e.event_id, e.card_key, e.event_time, e.amount)
        for e in accepted.values()
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(json.loads(row[-1]) == accepted[row[0]].body for row in rows)


def test_stream_quarantines_invalid_and_late_events(spark, odd):
    rows = collect_rows(detection.detect_stream_rejects(spark, odd.path))
    reference = screen_messages(odd.raw_messages)
    expected = [
        (m.record_id, m.code, None, model.decode_lossy(m.msg_value))
        for m in reference.invalid
    ]
    expected += [
        (e.record_id, "descartado_por_tardio", e.lag, e.msg_value.decode())
        for e in reference.late
    ]
    assert_same_rows(
        [(record_id, code, lag, raw) for record_id, code, lag, _, raw in rows], expected
    )
    for _, code, lag, reason, _ in rows:
        assert reason.startswith(
            f"{code}: " if lag is None else f"{code}: atraso={lag}s"
        )


def test_stream_counters(spark, tables):
    reference = screen_messages(tables.raw_messages)
    expected = {
        "invalid_events": len(reference.invalid),
        "valid_events": len(reference.late) + len(reference.timely),
        "dropped_too_late": len(reference.late),
        "duplicates_dropped": len(reference.timely) - len(reference.kept),
        "unique_events": len(reference.kept),
    }
    assert_same_rows(
        detection.detect_stream_counters(spark, tables.path), expected.items()
    )


def test_checkpoint_restart_is_exactly_once(spark, skewed):
    reference = screen_messages(skewed.raw_messages)
    expected = [
        ("processed", str(e.record_id), e.event_id, e.amount) for e in reference.kept
    ]
    expected += [
        ("rejected", str(m.record_id), m.code, None) for m in reference.invalid
    ]
    expected += [
        ("rejected", str(e.record_id), "descartado_por_tardio", None)
        for e in reference.late
    ]
    expected += [
        ("alert", alert[0], str(alert[5]), alert[6]) for alert in reference.alerts
    ]
    assert_same_rows(detection.detect_checkpoint_restart(spark, skewed.path), expected)


def test_cold_restart_upserts_replayed_events(spark, odd):
    messages = odd.raw_messages
    cutoff = model.arrival_midpoint(messages)
    runs = {
        1: [message for message in messages if message.arrival_time < cutoff],
        2: [
            message
            for message in messages
            if message.arrival_time >= cutoff - model.seconds(3600)
        ],
    }
    expected = {
        event.event_id: (
            event.event_id,
            event.record_id,
            event.card_key,
            event.amount,
            run,
        )
        for run, run_messages in runs.items()
        for event in screen_messages(run_messages).kept
    }
    assert {row[-1] for row in expected.values()} == {1, 2}
    assert_same_rows(detection.detect_cold_restart(spark, odd.path), expected.values())


def test_bounded_run_does_not_expire_state(spark, tables):
    accepted = model.dedup(
        model.timely(
            model.flag_too_late(
                model.valid(model.checked(tables.raw_messages)), ttl=None
            )
        ),
        None,
    )
    assert_same_rows(
        detection.detect_bounded_run(spark, tables.path),
        model.alerts(model.windows(accepted)),
    )


def test_state_persists_across_scheduled_runs(spark, odd):
    reference = screen_messages(odd.raw_messages)
    expected = []
    for day, messages in model.group_by(
        odd.raw_messages, lambda message: message.arrival_time.date()
    ).items():
        invalid, late, on_time, accepted = (
            [row for row in rows if row.arrival_time.date() == day]
            for rows in (
                reference.invalid,
                reference.late,
                reference.timely,
                reference.kept,
            )
        )
        counts = (
            len(messages),
            len(invalid),
            len(late),
            len(on_time) - len(accepted),
            len(accepted),
        )
        expected.append((day, *counts, sum(event.amount for event in accepted)))
    assert_same_rows(detection.detect_scheduled_runs(spark, odd.path), expected)


def test_batch_backfill_matches_stream(spark, tables):
    assert_same_rows(
        detection.detect_batch_backfill(spark, tables.path),
        screen_messages(tables.raw_messages).alerts,
    )


def test_file_detection_reports_outcome_for_every_line(spark, tables):
    texts = {
        (line.file_name, line.line_no): line.line_text for line in tables.event_lines
    }
    lines = [
        model.check(SimpleNamespace(place=location), text)
        for location, text in sorted(texts.items())
    ]
    flagged = model.flag_too_late(model.valid(lines), ttl=None)
    outcomes = {line.place: (line.code, None) for line in lines}
    outcomes |= {
        line.place: ("too_late" if line.too_late else "duplicate", None)
        for line in flagged
    }
    for payments in model.windows(model.dedup(model.timely(flagged), None)).values():
        outcomes |= {
            line.place: ("processed", len(model.rules_met(payments)))
            for line in payments
        }
    expected = [(*location, *outcome) for location, outcome in outcomes.items()]
    assert_same_rows(detection.detect_from_files(spark, tables.path), expected)


@pytest.mark.parametrize("slices", [3, 4, 7])
def test_published_rules_replace_builtin_rules(spark, odd, slices):
    messages = odd.raw_messages
    edited_at = next(
        m.arrival_time
        for m in messages
        if m.arrival_time >= model.arrival_midpoint(messages)
    )
    accepted = screen_messages(messages).kept
    before = model.configured_alerts(
        [e for e in accepted if e.arrival_time < edited_at], model.BUILTIN_RULES
    )
    after = model.configured_alerts(accepted, odd.rule_settings)
    open_window_alerts = [
        alert for alert in after if alert[3] + model.seconds(120) > edited_at
    ]
    expected = before + open_window_alerts
    assert_same_rows(
        detection.live_rule_reload(spark, odd.path, min_slices=slices), expected
    )


def test_health_metrics_track_backlog_until_drained(spark, odd):
    batches = model.group_by(
        detection.stream_health_metrics(spark, odd.path).collect(),
        lambda row: row.batch_id,
    )
    partition_counts = Counter(message.partition_id for message in odd.raw_messages)
    total_read = 0
    for _, rows in sorted(batches.items()):
        total_read += rows[0].batch_messages
        assert sum(row.messages_read for row in rows) == total_read
        assert {
            row.partition_id: row.messages_read + row.backlog_messages for row in rows
        } == {**partition_counts, 40: 0}
        assert (
            min(
                rows[0].card_marks,
                rows[0].seen_events,
                rows[0].window_cells,
                rows[0].state_bytes,
            )
            > 0
        )
        assert (
            rows[0].messages_per_second > 0
            and 0 <= rows[0].checkpoint_age_seconds < 600
        )
    assert sorted(batches) == [0, 1, 2]
    assert {(row.backlog_messages, row.offset_lag) for row in batches[2]} == {(0, 0)}
