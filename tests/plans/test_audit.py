import json
from collections import defaultdict

import pytest

from swipewatch.cli import main
from swipewatch.plans import audit
from swipewatch.sources.outputs import SnapshotTable
from tests.support import made_up, model
from tests.support.data import Tables, assert_same_rows, collect_rows

PROCESSED, REJECTS, ALERTS = TOPICS = (
    "transactions.processed",
    "invalid.events",
    "fraud.alerts",
)


def expected_findings(inputs, outputs):
    def make_event_entry(event):
        return (PROCESSED, event.event_id), [
            *(getattr(event, name) for name in model.EVENT_FIELDS),
            set(event.body),
        ]

    def make_reject_entry(message, code, raw):
        event = model.check(message, raw)
        return (
            REJECTS,
            f"{code}:{(raw or '') if event.code else event.event_id}",
        ), None

    run = model.screen_messages(inputs)
    expected = defaultdict(list)
    actual = defaultdict(list)
    parsed_entries = {}
    entries = [
        *map(make_event_entry, run.kept),
        *(((ALERTS, alert[0]), list(alert[5:])) for alert in run.alerts),
    ]
    for message in run.invalid + run.late:
        entries.append(
            make_reject_entry(
                message,
                message.code or "descartado_por_tardio",
                model.decode_lossy(message.msg_value),
            )
        )
    for key, content in entries:
        expected[key].append(content)

    for event in model.valid(
        model.checked(message for message in outputs if message.topic == PROCESSED)
    ):
        parsed_entries[event.record_id] = make_event_entry(event)
    for reject in model.reject_envelopes(outputs):
        code = "sin_motivo" if reject.reason is None else reject.reason.split(":")[0]
        parsed_entries[reject.record_id] = make_reject_entry(reject, code, reject.raw)
    for a in model.well_formed_alerts(outputs):
        parsed_entries[a.record_id] = (ALERTS, a.alert_id), [
            a.transaction_count,
            a.amount_sum,
            a.countries,
            a.merchant_count,
        ]
    for message in outputs:
        if message.record_id in parsed_entries:
            actual[parsed_entries[message.record_id][0]].append(
                parsed_entries[message.record_id][1]
            )
        elif message.topic in TOPICS:
            yield message.topic, str(message.record_id), "damaged", 0, 1

    for key in expected.keys() | actual.keys():
        counts = len(expected[key]), len(actual[key])
        if not expected[key] or counts[1] < counts[0]:
            yield *key, "lost" if expected[key] else "invented", *counts
        elif expected[key][-1] != actual[key][-1]:
            yield *key, "changed", *counts


def test_reconciliation_findings_and_verdict_match_reference(spark, tables, tmp_path):
    expected = list(expected_findings(tables.run_inputs, tables.run_outputs))
    assert_same_rows(
        audit.output_reconciliation(spark, tables.path, str(tmp_path)), expected
    )
    counts = [
        sum(row[2] == finding for row in expected)
        for finding in ("lost", "invented", "changed", "damaged")
    ]
    assert all(counts) or not tables.run_inputs
    assert collect_rows(SnapshotTable(spark, f"{tmp_path}/verdict").read()) == [
        (*counts, not expected)
    ]


def test_reconcile_command_fails_only_on_mismatch(spark, tmp_path):
    # One synthetic payment, re-serialised with its JSON keys reordered and written twice.
    metadata = {"partition_id": 0, "msg_offset": 0, "arrival_time": made_up.START}
    output_record = metadata | {
        "topic": PROCESSED,
        "msg_value": json.dumps(made_up.make_event(), sort_keys=True),
    }
    input_record = metadata | {"record_id": 1, "msg_value": made_up.payload()}
    run = Tables.write(
        tmp_path,
        run_inputs=[input_record],
        run_outputs=[output_record | {"record_id": n} for n in (1, 2)],
    )
    command = [
        "reconcile",
        "--folder",
        f"{run.path}/run_inputs.parquet",
        "--output",
        f"{tmp_path}/audit",
    ]
    main([*command, "--outputs-folder", f"{run.path}/run_outputs.parquet"])
    with pytest.raises(SystemExit, match="does not reconcile"):
        main([*command, "--outputs-folder", f"{run.path}/output_messages.parquet"])


def test_reader_stalls_match_reference(spark, tables):
    lag_threshold, expected = model.seconds(120), []
    first_reads = [
        reads[0]
        for reads in model.group_by(
            tables.run_inputs, lambda m: (m.partition_id, m.msg_offset)
        ).values()
    ]
    for partition, messages in model.group_by(
        model.checked(first_reads), lambda m: m.partition_id
    ).items():
        stalls, sorted_messages = [], sorted(messages, key=lambda m: m.broker_time)
        for m in (
            m for m in sorted_messages if m.arrival_time - m.broker_time > lag_threshold
        ):
            if not stalls or m.broker_time + lag_threshold > max(
                other.arrival_time for other in stalls[-1]
            ):
                stalls.append([])
            stalls[-1].append(m)
        for delayed_messages in stalls:
            start, end = delayed_messages[0].broker_time + lag_threshold, max(
                m.arrival_time for m in delayed_messages
            )
            timestamps = {
                start,
                *(m.broker_time for m in messages if start <= m.broker_time < end),
            }
            peak_backlog = max(
                sum(m.broker_time <= ts < m.arrival_time for m in messages)
                for ts in timestamps
            )
            late_amounts = [
                event.amount
                for event in model.valid(delayed_messages)
                if event.broker_time
                < model.floor_time(event.event_time, 60) + model.seconds(180)
                <= event.arrival_time
            ]
            max_lag_ms = max(
                model.to_millis(m.arrival_time - m.broker_time)
                for m in delayed_messages
            )
            expected.append(
                (
                    partition,
                    start,
                    end,
                    len(delayed_messages),
                    max_lag_ms,
                    peak_backlog,
                    len(late_amounts),
                    sum(late_amounts),
                )
            )
    assert_same_rows(audit.reader_stalls(spark, tables.path), expected)
