"""Generators for small synthetic tables with many edge cases and data quality issues.

All cards, payments and deliberately malformed payloads are synthetic.
The tables are skewed toward one card, one event, one partition and one alert, and timestamps
are coarse-grained so that ties and exact boundary values are common.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

from tests.support import model
from tests.support.model import EPOCH, EVENT_FIELDS, format_iso, seconds

START = datetime(2025, 3, 8, 22, 30, tzinfo=UTC)
CARDS = ["hot"] * 5 + [
    "Hot",
    "hot ",
    "a|b",
    "ñandú",
    "\U0001f4b3",
    "Ａ",
    "c1",
    "c2",
    "c3",
    "u1",
]


def at(offset):
    return START + seconds(offset)


def make_event(offset=0, **changes):
    """Build a valid event `offset` seconds after `START`, with `changes` as field overrides."""
    values = (
        "1.0",
        f"e{offset}",
        "c1",
        format_iso(at(offset)),
        "u1",
        "m1",
        1000,
        "PYG",
        "PY",
        "POS",
        "APPROVED",
    )
    return dict(zip(EVENT_FIELDS, values, strict=True)) | changes


def payload(offset=0, **changes):
    return json.dumps(make_event(offset, **changes)).encode()


def with_members(text):
    """Append raw JSON members to a valid payload. A duplicate key overrides the earlier value."""
    return payload()[:-1] + b", " + text.encode() + b"}"


def payload_without(*fields):
    return json.dumps(
        {name: value for name, value in make_event().items() if name not in fields}
    ).encode()


def edge_case_payloads():
    amounts = "0 7.0 7e2 7E+2 -0 -0.0 1e9 1000000001 -1 -0.5 1.5 2.5e-1 true null [7] 07 +7 7. .5 0x7".split()
    times = "2025-3-4T5:6:7Z 2025-03-04t05:06:07z 2024-02-29T00:00:00Z 2025-02-29T00:00:00Z 0002-01-01T00:00:00Z"
    times += " 0000-01-01T00:00:00Z 1582-10-10T00:00:00Z 1969-12-31T23:59:59Z 2025-03-04T24:00:00Z 25-03-04T05:06:07Z"
    times += " 2025-03-04T05:06:60Z 2025-03-04T05:06:07.1Z 2025-03-04T05:06:07+00:00 2025-03-04T05:06:07"
    members = [
        *(f'"amount": {amount}' for amount in [*amounts, '"7"', "9" * 30]),
        *(
            f'"event_time": "{time}"'
            for time in [
                *times.split(),
                "",
                " 2025-03-04T05:06:07Z",
                format_iso(START) + "\\n",
            ]
        ),
        *(
            f'"country": {country}'
            for country in [
                '"PY\\n"',
                '"PY\\r"',
                '"PY\\n\\n"',
                '"py"',
                '"ÑA"',
                '""',
                "12",
            ]
        ),
        *(
            f'"schema_version": {version}'
            for version in ["1.0", '"2.0"', '"1.0 "', '""', "null", '["1.0"]']
        ),
        '"currency": null, "channel": "pos", "status": 1, "event_id": "", "key": {}',
        '"\\u006bey": "esc\\u00e1ped \\"\\\\ \\ud83d\\udcb3", "merchant_id": "_m", "customer_id": " "',
        '"a.b": 1, "": null, "Amount": "x", "n": {"amount": -1}, "t": true, "l": [1], "l": "again", "end": ""',
        '"note": "' + '\\"x' * 20_000 + '"',
        '"deep": ' + "[" * 1200 + "]" * 1200,
        '"long": ' + "9" * 2000,
        '"many": [' + ", ".join(['{"a": [1]}', "2"] * 5000) + "]",
        ", ".join(f'"m{index % 50}": [1, "a"]' for index in range(3000)),
        '"tab": "a\tb"',
        '"escape": "\\x"',
        "'single': 1",
        "",
    ]
    raw_payloads = [
        None,
        b"",
        b" ",
        b"null",
        b"7",
        b'"text"',
        b"[]",
        b"{}",
        b"{",
        b"\xff\xfe{",
        b"\xed\xa0\x80 \xf0\x9f\x92",
    ]
    templates = [
        b"[%s]",
        b"%s x",
        b"%s,",
        b"%s{}",
        b'%s,{"end":""}]}',
        b" \r\n\t%s\n",
        b"%s\x00",
        b"/* */%s",
    ]
    return [
        *map(with_members, members),
        *raw_payloads,
        *(template % payload() for template in templates),
        payload()[:-9],
        payload().replace(b"m1", b"m\xe9"),
        payload_without("event_id"),
        payload_without("status", "schema_version"),
    ]


def _generate_traffic(rng, size):
    """Generate (arrival time, event) pairs spanning about three hours and crossing midnight."""
    elapsed, deliveries = 0, []
    for index in range(size):
        elapsed += (
            3600 if index == size * 3 // 4 else rng.choice([0, 0, 0, 0, 10, 10, 20, 60])
        )
        if deliveries and rng.random() < 0.35:
            body = rng.choice([deliveries[0], rng.choice(deliveries[-40:])])[1]
            overrides = [
                {},
                {},
                {"amount": 5},
                {"key": "c2", "note": "x"},
                {"event_time": format_iso(at(elapsed - 30))},
            ]
            body = body | rng.choice(overrides)
        else:
            delay = rng.choice(
                [0] * 8
                + [
                    1,
                    10,
                    30,
                    60,
                    120,
                    170,
                    180,
                    181,
                    300,
                    600,
                    4000,
                    -200,
                    -400,
                    -(10**6),
                ]
            )
            body = make_event(
                elapsed - delay,
                event_id=f"{'eE'[index % 2]}{index // 2}",
                key=rng.choice(CARDS) if index % 5 else f"rare{index % 150}",
                customer_id=(
                    rng.choice(["u1", "u1", "u2"])
                    if index % 5
                    else f"v{rng.randrange(100)}"
                ),
                merchant_id=rng.choice(
                    ["m1", "m1", "M1", "m1 ", "m2", "m3", "mñ", "c1"]
                ),
                amount=rng.choice(
                    [0, 1, 1000, 77_000, 2_500_000, 2_500_000, 5_000_000]
                ),
                country=rng.choice(["PY"] * 7 + ["AR", "BR", "PY\n"]),
                channel=rng.choice(["POS", "WEB", "ATM"]),
                status=rng.choice(["APPROVED", "APPROVED", "PENDING", "DECLINED"]),
            )
            if index % 97 == 50:
                body["event_time"] = format_iso(EPOCH - seconds(rng.choice([0, 1])))
        deliveries.append(
            (
                at(elapsed) + timedelta(microseconds=rng.choice([0, 0, 0, 1, 999_999])),
                body,
            )
        )
    return deliveries


def _assign_offsets(rng, deliveries):
    """Assign a partition and offset to each (arrival time, key, value) tuple. Some offsets repeat or decrease."""
    offsets, rows = {}, []
    for arrival, key, value in deliveries:
        partition = rng.choice([len(key or "") % 3] * 9 + [7])
        offsets[partition] = max(
            0, offsets.get(partition, 0) + rng.choice([1, 1, 1, 1, 5, 0, -2])
        )
        position = {
            "partition_id": partition,
            "msg_offset": rng.choice([offsets[partition]] * 3 + [3]),
        }
        rows.append(
            {**position, "arrival_time": arrival, "msg_key": key, "msg_value": value}
        )
    return rows


def _assign_record_ids(rng, rows):
    ids = rng.sample(range(-5, 10 * len(rows)), len(rows))
    return rng.sample(
        [
            row | {"record_id": record_id}
            for row, record_id in zip(rows, ids, strict=True)
        ],
        len(rows),
    )


def _as_payment(arrival, body):
    extras = {name: value for name, value in body.items() if name not in EVENT_FIELDS}
    event_time = datetime.fromisoformat(body["event_time"])
    decoded = {
        "card_key": body["key"],
        "event_time": event_time,
        "extras": json.dumps(extras) if extras else None,
    }
    return body | decoded | {"arrival_time": arrival}


def payment(number, arrival=START, time=START, **changes):
    """Build a single `card_payments` row."""
    return (
        _as_payment(
            arrival, make_event(event_id=f"e{number}", event_time=format_iso(time))
        )
        | {"record_id": number}
        | changes
    )


def payments(seed, size):
    """Generate `card_payments` rows in arrival order."""
    rng = random.Random(seed)
    rows = _assign_record_ids(
        rng, [_as_payment(*delivery) for delivery in _generate_traffic(rng, size)]
    )
    return sorted(
        (SimpleNamespace(**row) for row in rows),
        key=lambda row: (row.arrival_time, row.record_id),
    )


def _alert_messages(rng):
    for index in range(300):
        card = rng.choice(CARDS + [f"q{n}" for n in range(25)])
        alert_type = rng.choice(["HIGH_AMOUNT", "MULTI_COUNTRY", "x"])
        offset = 5400 + rng.choice([-660, -360, -60, 0, 60, 360, 661, 4000])
        if index % 3 == 0:
            card, alert_type, offset = "hot", "x", 5400
        body = {
            "alert_id": f"{card}|{offset}|{alert_type}",
            "key": card,
            "window_start": format_iso(at(offset)),
            "window_end": format_iso(at(offset + rng.choice([60, 60, 900]))),
            "alert_type": alert_type,
            "transaction_count": index // 30 + rng.randrange(3),
            "amount_sum": rng.choice([0, 7, 9_000_000]),
            "countries": rng.choice([[], ["PY"], ["PY", "AR", "PY"]]),
            "merchant_count": 1,
            "generated_at": f"day {index}",
        }
        faults = [
            {"amount_sum": 7.0},
            {"amount_sum": 2**63},
            {"merchant_count": "1"},
            {"countries": [None]},
        ]
        faults += [
            {"countries": "[]"},
            {"key": 5},
            {"window_end": "2025-3-9T0:0:0Z"},
            {"transaction_count": True},
        ]
        text = json.dumps(body | rng.choice([{}] * 50 + faults))
        key = rng.choice([body["alert_id"]] * 12 + [None, ""])
        yield at(5000 + index // 2 * 9.0007), key, rng.choice(
            [text] * 20 + [None, text[:-1], text + "x"]
        )


def _output_messages(rng):
    traffic = _generate_traffic(rng, 500)
    late_reasons = [
        f"descartado_por_tardio:{suffix}"
        for suffix in (" atraso=200s", "", " atraso=x atraso=5s", " atraso=007s")
    ]
    reasons = [
        *late_reasons,
        f"descartado_por_tardio: atraso={'9' * 19}s",
        "json_invalido: a: b",
        "plain",
        ":",
        "",
        None,
        5,
    ]
    rejects = []
    for arrival, body in traffic[::2]:
        envelope = {
            "raw": rng.choice([json.dumps(body)] * 5 + ["", "{", None, 1]),
            "reason": rng.choice(reasons),
        }
        text = json.dumps(envelope, indent=rng.choice([None, 1]))
        rejects.append(
            (arrival, f"r{len(rejects)}", rng.choice([text] * 15 + ["{}", "[]", None]))
        )
    processed = [
        (arrival, None, rng.choice([json.dumps(body)] * 9 + [None, "{}"]))
        for arrival, body in traffic[::3]
    ]
    topics = {
        "fraud.alerts": _alert_messages(rng),
        "invalid.events": rejects,
        "transactions.processed": processed,
    }
    topics["Fraud.Alerts"] = rejects[:2]
    return [
        row | {"topic": topic}
        for topic, deliveries in topics.items()
        for row in _assign_offsets(rng, deliveries)
    ]


def _event_lines(rng):
    texts = [json.dumps(body) for _, body in _generate_traffic(rng, 300)] + [
        "",
        "{",
        "{}",
        payload(event_time="x").decode(),
    ]
    file_names = (
        ["b.jsonl"] * 150
        + ["B.jsonl"] * 50
        + ["\U0001f4b3 +1.jsonl"] * 50
        + ["Ａ.jsonl"] * 54
    )
    lines = [
        {
            "file_name": file_name,
            "line_no": index - file_names.index(file_name) + 1,
            "line_text": text,
        }
        for index, (file_name, text) in enumerate(zip(file_names, texts, strict=True))
    ]
    return lines + lines[150:200] + lines[:1] * 100


def _rule_settings():
    rules = [
        ("HIGH_FREQUENCY", "transaction_count", 60, 3, True, True),
        ("HIGH_FREQUENCY", "transaction_count", 60, 3, True, True),
        ("HIGH_AMOUNT", "amount_sum", 7, 5_000_000, None, True),
        (None, "country_count", 604_800, 1, False, True),
        ("MULTI_MERCHANT", "merchant_count", 900, 0, True, True),
        ("OFF", "amount_sum", 60, 0, True, False),
        ("UNSET", "amount_sum", 60, 0, True, None),
        ("MISCASED", "Amount_Sum", 60, 0, True, True),
        ("NO_LENGTH", "amount_sum", 0, 0, True, True),
        ("TOO_LONG", "amount_sum", 604_801, 0, True, True),
        ("NO_THRESHOLD", "amount_sum", 60, None, True, True),
    ]
    columns = (
        "rule_id",
        "alert_type",
        "metric",
        "window_seconds",
        "threshold",
        "is_inclusive",
        "is_enabled",
    )
    return [
        dict(zip(columns, (rule_id, *rule), strict=True))
        for rule_id, rule in enumerate(rules, 1)
    ]


def _rule_editions(rng):
    rows = [
        rule | {"effective_at": at(offset), "rule_id": rng.randrange(8)}
        for offset in (300, 1800, 1845.5, 4000, 10**6)
        for rule in _rule_settings()
    ]
    return [
        row | {"setting_id": setting_id}
        for setting_id, row in enumerate(rng.sample(rows, len(rows)))
    ]


def _generate_faulty_run(rng, deliveries):
    """Generate a run's inputs with consumer lag, and its outputs with some dropped, duplicated, altered or truncated."""
    lags = [0] * 25 + [-5, 60, 119, 120, 121, 130, 140, 180, 300]
    inputs = _assign_record_ids(rng, _assign_offsets(rng, deliveries))
    inputs = [
        row | {"broker_time": row["arrival_time"] - seconds(rng.choice(lags))}
        for row in inputs
    ]
    sorted_inputs = sorted(
        (SimpleNamespace(**row) for row in inputs),
        key=lambda row: (row.arrival_time, row.record_id),
    )
    run, fields = (
        model.screen_messages(sorted_inputs),
        "alert_id key window_start window_end alert_type transaction_count".split(),
    )
    fields += ["amount_sum", "countries", "merchant_count", "generated_at"]
    bodies_by_topic = {
        "transactions.processed": [event.body for event in run.kept],
        "invalid.events": [
            {
                "raw": model.decode_lossy(message.msg_value),
                "reason": f"{message.code or 'descartado_por_tardio'}: why",
            }
            for message in run.invalid + run.late
        ],
        "fraud.alerts": [
            dict(zip(fields, (*alert, "now"), strict=True)) for alert in run.alerts
        ],
        "other": [{}],
    }
    faults = [{}] * 40 + [
        {"amount": 3, "amount_sum": 3},
        {"event_id": "new", "alert_id": "new"},
    ]
    faults += [{"raw": 5}, {"reason": 5}]
    outputs = []
    for topic, bodies in bodies_by_topic.items():
        texts = [
            json.dumps(body | rng.choice(faults))
            for body in bodies
            for _ in range(rng.choice([0, 2] + [1] * 8))
        ]
        published = [
            (at(n // 2), None, rng.choice([text] * 20 + [text[:-1], None]))
            for n, text in enumerate(texts)
        ]
        outputs += [row | {"topic": topic} for row in _assign_offsets(rng, published)]
    return {"run_inputs": inputs, "run_outputs": _assign_record_ids(rng, outputs)}


def tables(seed=7):
    """Generate rows for all test tables, keyed by table name."""
    rng = random.Random(seed)
    deliveries = [
        (
            arrival,
            rng.choice([body["key"]] * 12 + [None, "", "HOT"]),
            json.dumps(body, ensure_ascii=False).encode(),
        )
        for arrival, body in _generate_traffic(rng, 600)
    ]
    deliveries += [
        (at(rng.randrange(9000)), "c1", value) for value in edge_case_payloads()
    ]
    payment_rows = [vars(payment) for payment in rng.sample(payments(seed, 600), 600)]
    verdicts = [
        {
            "verdict_id": verdict_id,
            "event_id": rng.choice(
                [rng.choice(payment_rows)["event_id"]] * 9 + ["unknown"]
            ),
            "decided_at": at(rng.randrange(3)),
            "is_fraud": rng.choice([True, None] + [False] * 8),
        }
        for verdict_id in range(250)
    ]
    partitions = [
        ("transactions.raw", 0),
        ("transactions.raw", 1),
        ("transactions.raw", 40),
        ("unused", 2),
    ]
    return {
        "raw_messages": _assign_record_ids(rng, _assign_offsets(rng, deliveries)),
        "card_payments": payment_rows,
        "output_messages": _assign_record_ids(rng, _output_messages(rng)),
        "event_lines": _event_lines(rng),
        "payment_verdicts": verdicts,
        "topic_partitions": [
            {"topic": topic, "partition_id": partition_id}
            for topic, partition_id in partitions
        ],
        "rule_settings": _rule_settings(),
        **_generate_faulty_run(rng, deliveries),
        "rule_editions": _rule_editions(rng),
    }
