import json
from collections import Counter

from swipewatch.plans import validation
from swipewatch.sources.outputs import SnapshotTable
from tests.support import model
from tests.support.data import assert_same_rows, collect_rows


def parsed_messages(tables):
    return [
        message
        for message in model.checked(tables.raw_messages)
        if message.body is not None
    ]


def test_validation_results(spark, tables):
    expected = [
        (m.record_id, m.code is None, m.code)
        for m in model.checked(tables.raw_messages)
    ]
    assert_same_rows(validation.validate_messages(spark, tables.path), expected)


def test_valid_and_invalid_messages_are_partitioned_and_counted(spark, odd, tmp_path):
    for _ in range(2):
        validation.validate_messages(spark, odd.path, str(tmp_path))
    snapshot_path = SnapshotTable(spark, f"{tmp_path}/messages").current_path()
    by_status = model.group_by(
        model.checked(odd.raw_messages),
        lambda message: "invalid" if message.code else "valid",
    )
    for status, messages in by_status.items():
        partition_df = spark.read.parquet(f"{snapshot_path}/verdict={status}").select(
            "record_id", "msg_value"
        )
        assert_same_rows(
            partition_df,
            [(message.record_id, message.msg_value) for message in messages],
        )
    counts = SnapshotTable(spark, f"{tmp_path}/counts").read().first().asDict()
    assert counts == {status: len(messages) for status, messages in by_status.items()}


def test_decoded_events(spark, tables):
    expected = [
        (
            e.record_id,
            *(getattr(e, name) for name in model.EVENT_FIELDS),
            sorted(e.body.keys() - set(model.EVENT_FIELDS)),
        )
        for e in model.valid(parsed_messages(tables))
    ]
    assert_same_rows(validation.parse_valid_events(spark, tables.path), expected)


def test_invalid_message_envelopes(spark, tables):
    rows = collect_rows(validation.invalid_envelopes(spark, tables.path))
    invalid = {
        message.record_id: message
        for message in model.checked(tables.raw_messages)
        if message.code
    }
    expected = [
        (m.record_id, m.code, model.decode_lossy(m.msg_value)) for m in invalid.values()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert len({row[-1] for row in rows if row[-1]}) == len(rows)
    for record_id, code, raw, reason, envelope, _ in rows:
        value = model.load_json(invalid[record_id].msg_value)
        is_non_object_json = value is not model.NOT_JSON and not isinstance(value, dict)
        assert reason.startswith(f"{code}: ")
        assert (reason == "json_invalido: se esperaba un objeto") == is_non_object_json
        assert json.loads(envelope) == {"raw": raw, "reason": reason}


def test_schema_violations(spark, tables):
    expected = [
        (m.record_id, *violation)
        for m in parsed_messages(tables)
        for violation in model.violations(m.body)
    ]
    assert_same_rows(validation.schema_violations(spark, tables.path), expected)


def test_reasons_list_first_three_violations(spark, tables):
    rows = collect_rows(validation.violation_reasons(spark, tables.path))
    violations = {
        m.record_id: errors
        for m in parsed_messages(tables)
        if (errors := model.violations(m.body))
    }
    expected = [
        (record, len(errors), "; ".join(map(":".join, errors[:3])))
        for record, errors in violations.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    for record_id, _, _, reason in rows:
        code, details = reason.split(": ", 1)
        paths = [
            "[]" if rule == "required" else f"['{name}']"
            for name, rule in violations[record_id][:3]
        ]
        assert code == "contrato_invalido"
        assert [detail.split(": ")[0] for detail in details.split("; ")] == paths


def test_hourly_rates(spark, tables):
    expected = []
    by_hour = model.group_by(
        model.checked(tables.raw_messages),
        lambda message: model.floor_time(message.arrival_time, 3600),
    )
    for hour, messages in by_hour.items():
        counts = Counter(message.code for message in messages)
        invalid_counts = (
            counts["json_invalido"],
            counts["contrato_invalido"],
            counts["event_time_invalido"],
        )
        expected.append(
            (
                hour,
                len(messages),
                counts[None],
                *invalid_counts,
                sum(invalid_counts) / len(messages),
            )
        )
    assert_same_rows(validation.validation_rates_stream(spark, tables.path), expected)


def test_schema_version_profile(spark, tables):
    def classify_version(message):
        if "schema_version" not in message.body:
            return "missing", ""
        version = message.body["schema_version"]
        return ("string", version) if isinstance(version, str) else ("other", "")

    expected = [
        (
            *key,
            len(rows),
            len(rows) - len(model.valid(rows)),
            rows[0].arrival_time,
            rows[-1].arrival_time,
        )
        for key, rows in model.group_by(
            parsed_messages(tables), classify_version
        ).items()
    ]
    assert_same_rows(validation.schema_version_census(spark, tables.path), expected)


def test_extra_field_profile(spark, tables):
    extra_fields = [
        model.extend(event, extra=(name, model.json_type(value)))
        for event in model.valid(parsed_messages(tables))
        for name, value in event.body.items()
        if name not in model.EVENT_FIELDS
    ]
    expected = [
        (
            *field,
            len(events),
            len({event.card_key for event in events}),
            events[0].arrival_time,
        )
        for field, events in model.group_by(
            extra_fields, lambda event: event.extra
        ).items()
    ]
    assert_same_rows(validation.extra_field_census(spark, tables.path), expected)
