"""Test decoding against Python's JSON parser, using synthetic and deliberately corrupted payloads."""

import json
import random
from types import SimpleNamespace

from swipewatch.operators.messages import payment_payload, read_alerts
from swipewatch.operators.validation import (
    EVENT_COLUMNS,
    validate_events,
    get_invalid_messages,
    valid_events,
)
from tests.support import made_up, model
from tests.support.data import assert_same_rows, make_df, collect_rows

FUZZ_FRAGMENTS = [bytes([byte]) for byte in b'"\\{}[],: \n\x0c\x7f\x8009.-_$aZ'] + [
    b"",
    b"null",
    b"\xe2\x82",
    b"\\u0041",
]


def damaged(originals, count):
    rng = random.Random(5)
    yield from originals
    for _ in range(count):
        mutated = bytearray(rng.choice(originals))
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(mutated) + 1)
            mutated[position : position + rng.choice([0, 1, 1, 2])] = rng.choice(
                FUZZ_FRAGMENTS
            )
        yield bytes(mutated)


def test_fuzzed_events_match_reference_parser(spark):
    extras = (
        '"d": {"k": [1, -0.5, true], "amount": null}, "l": [[], {}], "": ""',
        '"x": 1, "amount": 5',
    )
    compact = json.dumps(
        made_up.make_event(amount=999_999_999), separators=(",", ":")
    ).encode()
    reordered = json.dumps(made_up.make_event(), sort_keys=True).encode()
    originals = [
        made_up.payload(),
        compact,
        reordered,
        *map(made_up.with_members, extras),
    ]
    messages = [
        SimpleNamespace(record_id=n, msg_value=value)
        for n, value in enumerate(damaged(originals, 12_000))
    ]
    validated_df = validate_events(
        make_df(spark, "raw_messages", messages).repartition(4)
    )
    expected = model.checked(messages)

    assert_same_rows(
        valid_events(validated_df).select("record_id", *EVENT_COLUMNS),
        [
            (event.record_id, *(getattr(event, name) for name in EVENT_COLUMNS))
            for event in model.valid(expected)
        ],
    )
    assert_same_rows(
        get_invalid_messages(validated_df).select("record_id", "reason_code", "raw"),
        [
            (message.record_id, message.code, model.decode_lossy(message.msg_value))
            for message in expected
            if message.code
        ],
    )


def test_handles_long_field_names_and_deep_nesting(spark):
    long_name = '"' + 'n\\"' * 30_000 + '"'
    nested = '[{"a": ' * 1100 + '"]"' + "}]" * 1100
    valid = made_up.payload().decode()
    expected_codes = {
        f"{{{long_name} : 1, {valid[1:]}": None,
        f'{valid[:-1]}, "x": [{{{long_name}: {long_name}}}], "{"n" * 50_001}": 1}}': None,
        f'{{"amount": {nested}, {valid[1:]}': None,
        f'{valid[:-1]}, "key": "{"[" * 2000}"}}': None,
        f'{valid[:-1]}, {long_name}: 1, "amount": {nested}}}': "contrato_invalido",
        f'{{"amount": {nested.replace(": ", " ", 900).replace(" ", ": ", 899)}, {valid[1:]}': "json_invalido",
        f'{valid[:-1]}, "x": {long_name}: 1}}': "json_invalido",
        f'{valid[:-1]}, "x": [{long_name}: 1]}}': "json_invalido",
        f'{valid[:-1]}, "\\x{long_name[1:]}: 1}}': "json_invalido",
    }
    cases = [
        (text + padding, code)
        for text, code in expected_codes.items()
        for padding in ("", " ")
    ]
    messages = [
        {"record_id": record_id, "msg_value": text.encode()}
        for record_id, (text, _) in enumerate(cases)
    ]
    validated_df = validate_events(make_df(spark, "raw_messages", messages))
    assert_same_rows(
        validated_df.select("record_id", "reason_code"),
        [(n, code) for n, (_, code) in enumerate(cases)],
    )
    violations_df = (
        get_invalid_messages(validated_df)
        .where("violations is not null")
        .select("violations.member_name")
    )
    assert collect_rows(violations_df) == [(["amount"],)] * 2


def test_fuzzed_alerts_match_reference_parser(spark):
    body = {
        "alert_id": "a|b",
        "key": "c1",
        "window_start": "2025-02-28T23:59:00Z",
        "window_end": "2025-03-01T00:00:00Z",
        "alert_type": "HIGH_AMOUNT",
        "transaction_count": 0,
        "amount_sum": 10**18 - 1,
        "countries": ["AR", "PY"],
        "merchant_count": 12,
        "generated_at": "now",
    }
    messages = [
        SimpleNamespace(
            record_id=record_id,
            topic="fraud.alerts",
            msg_value=model.decode_lossy(value),
        )
        for record_id, value in enumerate(damaged([json.dumps(body).encode()], 8000))
    ]
    alerts_df = read_alerts(
        make_df(spark, "output_messages", messages).repartition(4)
    ).drop("arrival_time")
    expected = [
        (a.record_id, *(getattr(a, name) for name in body))
        for a in model.well_formed_alerts(messages)
    ]
    assert_same_rows(alerts_df, expected)


def test_decoded_payments_serialize_to_original_event(spark):
    extras = [None, "{}", ' { "note" : "a}", "n": {"amount": 1}}\n']
    payments = [
        made_up.payment(record_id, extras=text) for record_id, text in enumerate(extras)
    ]
    payloads = collect_rows(
        make_df(spark, "card_payments", payments)
        .orderBy("record_id")
        .select(payment_payload())
    )
    expected = [
        made_up.make_event(event_id=f"e{n}") | json.loads(text or "{}")
        for n, text in enumerate(extras)
    ]
    assert [json.loads(payload) for (payload,) in payloads] == expected
