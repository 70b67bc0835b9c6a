"""A row-by-row, pure Python reference implementation of the detector, used to verify Spark results."""

import json
import re
from collections import defaultdict, namedtuple
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

# The event schema is defined independently of the library's so that tests catch a mistake in either.
EVENT_FIELDS = [
    "schema_version",
    "event_id",
    "key",
    "event_time",
    "customer_id",
    "merchant_id",
    "amount",
    "currency",
    "country",
    "channel",
    "status",
]
ENUM_VALUES = {
    "schema_version": ["1.0"],
    "currency": ["PYG"],
    "channel": ["POS", "WEB", "ATM"],
    "status": ["APPROVED", "PENDING", "DECLINED"],
}
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
NOT_JSON = object()

Rule = namedtuple(
    "Rule", "rule_id alert_type metric window_seconds threshold is_inclusive is_enabled"
)
BUILTIN_RULES = [
    Rule(None, "HIGH_FREQUENCY", "transaction_count", 60, 6, True, True),
    Rule(None, "HIGH_AMOUNT", "amount_sum", 60, 5_000_000, False, True),
    Rule(None, "MULTI_COUNTRY", "country_count", 60, 2, True, True),
    Rule(None, "MULTI_MERCHANT", "merchant_count", 60, 4, True, True),
]


def seconds(count):
    return timedelta(seconds=count)


def floor_time(timestamp, interval_seconds):
    return timestamp - (timestamp - EPOCH) % seconds(interval_seconds)


def to_millis(duration):
    return duration // timedelta(milliseconds=1)


def format_iso(timestamp):
    return timestamp.isoformat(timespec="seconds").replace("+00:00", "Z")


def extend(row, **fields):
    return SimpleNamespace(**{**vars(row), **fields})


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def arrival_midpoint(rows):
    return floor_time(
        rows[0].arrival_time + (rows[-1].arrival_time - rows[0].arrival_time) // 2, 1
    )


def sessionize(rows, get_time, gap_seconds=300):
    """Sort rows by `get_time` and split them into sessions at gaps longer than `gap_seconds`."""
    sessions = []
    for row in sorted(rows, key=get_time):
        if not sessions or get_time(row) - get_time(sessions[-1][-1]) > seconds(
            gap_seconds
        ):
            sessions.append([])
        sessions[-1].append(row)
    return sessions


def decode_lossy(value):
    return None if value is None else value.decode(errors="replace")


def load_json(value):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            value.decode() if isinstance(value, bytes) else value,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return NOT_JSON


def load_object(value):
    parsed = load_json(value)
    return parsed if isinstance(parsed, dict) else None


def parse_timestamp(text):
    match = re.fullmatch(
        r"(\d{4})-(\d\d?)-(\d\d?)[Tt](\d\d?):(\d\d?):(\d\d?)[Zz]", text, re.ASCII
    )
    try:
        return match and datetime(*map(int, match.groups()), tzinfo=UTC)
    except ValueError:
        return None


def json_type(value):
    type_names = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    return type_names.get(type(value), "number")


def field_violations(name, value):
    if name == "amount":
        is_number = json_type(value) == "number"
        return {
            "type": not is_number or value % 1 != 0,
            "minimum": is_number and value < 0,
            "maximum": is_number and value > 10**9,
        }
    return {
        "type": not isinstance(value, str),
        "enum": name in ENUM_VALUES and value not in ENUM_VALUES[name],
        "minLength": value == "" and (name == "key" or name.endswith("_id")),
        "pattern": name == "country"
        and isinstance(value, str)
        and not re.fullmatch("[A-Z][A-Z]\n?", value),
    }


def violations(body):
    errors = [(name, "required") for name in EVENT_FIELDS if name not in body]
    for name in sorted(body.keys() & set(EVENT_FIELDS)):
        errors += [
            (name, rule)
            for rule, is_violated in field_violations(name, body[name]).items()
            if is_violated
        ]
    return errors


def check(row, payload):
    """Validate `payload` and return `row` with the parsed `body`, reason `code` and, if valid, the event fields."""
    body = load_object(payload)
    if body is None:
        return extend(row, body=None, code="json_invalido")
    if violations(body):
        return extend(row, body=body, code="contrato_invalido")
    if not (event_time := parse_timestamp(body["event_time"])):
        return extend(row, body=body, code="event_time_invalido")
    typed_fields = {
        "card_key": body["key"],
        "event_time": event_time,
        "amount": int(body["amount"]),
    }
    return extend(
        row,
        body=body,
        code=None,
        **({name: body[name] for name in EVENT_FIELDS} | typed_fields),
    )


def checked(messages):
    return [check(message, message.msg_value) for message in messages]


def valid(rows):
    return [row for row in rows if row.code is None]


def flag_too_late(payments, limit=180, step=300, ttl=3600):
    """Flag payments more than `limit` seconds behind their card's watermark. State never expires if `ttl` is None."""
    state, flagged = {}, []
    for payment in payments:
        previous = state.get(payment.card_key)
        event_time = payment.event_time
        is_fresh = previous is None or (
            ttl is not None
            and payment.arrival_time - previous.event_time >= seconds(ttl)
        )
        watermark = (
            event_time
            if is_fresh
            else previous.mark
            + min(max(event_time - previous.mark, seconds(0)), seconds(step))
        )
        lag = (watermark - event_time) // seconds(1)
        state[payment.card_key] = extend(
            payment, mark=watermark, lag=lag, is_fresh=is_fresh, too_late=lag > limit
        )
        flagged.append(state[payment.card_key])
    return flagged


def timely(flagged):
    return [payment for payment in flagged if not payment.too_late]


def dedup(payments, ttl=600):
    """Deduplicate payments by event ID. IDs expire `ttl` seconds after their event time, or never if `ttl` is None."""
    seen_times, deduplicated = {}, []
    for payment in payments:
        seen_time = seen_times.get(payment.event_id)
        if seen_time is None or (
            ttl is not None and payment.arrival_time - seen_time >= seconds(ttl)
        ):
            seen_times[payment.event_id] = payment.event_time
            deduplicated.append(payment)
    return deduplicated


def windows(payments, window_seconds=60, slide=None, lateness=None):
    """Group payments by (card, window start). If `lateness` is set, windows close that many seconds after they end."""
    by_window = defaultdict(list)
    slide = slide or window_seconds
    for payment in payments:
        for offset in range(0, window_seconds, slide):
            start = floor_time(payment.event_time, slide) - seconds(offset)
            if lateness is None or payment.arrival_time - start < seconds(
                window_seconds + lateness
            ):
                by_window[payment.card_key, start].append(payment)
    return by_window


def stats(payments):
    """Return the payment count, total amount, sorted distinct countries and distinct merchant count."""
    countries = {p.country for p in payments}
    merchants = {p.merchant_id for p in payments}
    return (
        len(payments),
        sum(p.amount for p in payments),
        sorted(countries),
        len(merchants),
    )


def metrics(payments):
    count, amount, countries, merchants = stats(payments)
    return dict(
        transaction_count=count,
        amount_sum=amount,
        country_count=len(countries),
        merchant_count=merchants,
    )


def configured_alerts(payments, rules):
    """Return (rule ID, card, window start, window end, alert type, value, threshold) for each streaming alert."""
    rows = []
    for rule in rules:
        if (
            rule.is_enabled
            and rule.threshold is not None
            and 1 <= (rule.window_seconds or 0) <= 604_800
        ):
            for (card, start), window_payments in windows(
                payments, rule.window_seconds, lateness=120
            ).items():
                value = metrics(window_payments).get(rule.metric)
                if (
                    value is not None
                    and value + bool(rule.is_inclusive) > rule.threshold
                ):
                    end = start + seconds(rule.window_seconds)
                    rows.append(
                        (
                            rule.rule_id,
                            card,
                            start,
                            end,
                            rule.alert_type,
                            value,
                            rule.threshold,
                        )
                    )
    return rows


def rules_met(payments):
    count, amount, countries, merchants = stats(payments)
    conditions = {
        "HIGH_AMOUNT": amount > 5_000_000,
        "HIGH_FREQUENCY": count >= 6,
        "MULTI_COUNTRY": len(countries) >= 2,
        "MULTI_MERCHANT": merchants >= 4,
    }
    return [alert_type for alert_type, is_met in conditions.items() if is_met]


def alerts(by_window):
    """Build alert rows from payments grouped into one-minute windows."""
    rows = []
    for (card, start), payments in by_window.items():
        for alert_type in rules_met(payments):
            alert_key = (
                card,
                format_iso(start),
                format_iso(start + seconds(60)),
                alert_type,
            )
            rows.append(("|".join(alert_key), *alert_key, *stats(payments)))
    return rows


def screen_messages(messages):
    """Run raw messages through the detector and return the output of each stage."""
    validated = checked(messages)
    flagged = flag_too_late(valid(validated))
    deduplicated = dedup(timely(flagged))
    return SimpleNamespace(
        invalid=[message for message in validated if message.code],
        late=[event for event in flagged if event.too_late],
        timely=timely(flagged),
        kept=deduplicated,
        alerts=alerts(windows(deduplicated, lateness=120)),
    )


def panes(payments):
    """Yield (card, window start, pane index, late payment or None, accumulated payments) for each pane."""
    for (card, start), rows in windows(payments, lateness=120).items():
        on_time_count = sum(row.arrival_time < start + seconds(60) for row in rows)
        for index, size in enumerate(range(max(on_time_count, 1), len(rows) + 1)):
            yield card, start, index, (
                rows[size - 1] if size > on_time_count else None
            ), rows[:size]


def well_formed_alerts(messages):
    def is_canonical_timestamp(value):
        return (
            isinstance(value, str)
            and parse_timestamp(value)
            and format_iso(parse_timestamp(value)) == value
        )

    valid_alerts = []
    for message in messages:
        body = (
            message.topic == "fraud.alerts" and load_object(message.msg_value)
        ) or {}
        numbers = [
            body.get(name)
            for name in ("transaction_count", "amount_sum", "merchant_count")
        ]
        if (
            all(
                isinstance(body.get(name), str)
                for name in ("alert_id", "key", "alert_type", "generated_at")
            )
            and all(
                is_canonical_timestamp(body.get(name))
                for name in ("window_start", "window_end")
            )
            and all(
                type(number) is int and -(2**63) <= number < 2**63 for number in numbers
            )
            and isinstance(body.get("countries"), list)
            and all(isinstance(country, str) for country in body["countries"])
        ):
            valid_alerts.append(SimpleNamespace(**(body | vars(message))))
    return valid_alerts


def reject_envelopes(messages):
    envelopes = []
    for message in messages:
        if (
            message.topic == "invalid.events"
            and (body := load_object(message.msg_value)) is not None
        ):
            fields = {
                name: body.get(name) if isinstance(body.get(name), str) else None
                for name in ("raw", "reason")
            }
            envelopes.append(extend(message, **fields))
    return envelopes


def label_payments(payments, verdicts):
    """Return the first delivery of each event with its latest fraud `label`, or a None label if it has none."""
    sorted_verdicts = sorted(
        (v for v in verdicts if v.is_fraud is not None),
        key=lambda v: (v.decided_at, v.verdict_id),
    )
    labels = {verdict.event_id: verdict.is_fraud for verdict in sorted_verdicts}
    return [
        extend(payment, label=labels.get(payment.event_id))
        for payment in dedup(payments, None)
    ]
