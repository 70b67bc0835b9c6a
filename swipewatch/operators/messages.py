"""Encoding and decoding of the keyed JSON messages on the three output topics."""

from collections.abc import Callable
from functools import cache, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    overlay,
    regexp_extract,
    sha2,
    split,
    struct,
    substring_index,
    to_json,
    when,
)

from swipewatch.functions import strict_json
from swipewatch.functions.arrays import bind
from swipewatch.functions.clock import UTC_PATTERN, format_utc, parse_utc
from swipewatch.functions.event_schema import EVENT_FIELDS, column_name
from swipewatch.functions.strict_json import (
    PLAIN_STRING,
    as_integer,
    as_string,
    as_string_list,
    get_member,
    make_struct,
)
from swipewatch.operators.validation import validate_events, valid_events
from swipewatch.settings import Topics

# The reason code that consumers report when a reject has no reason.
NO_REASON = "sin_motivo"


class _FieldParser(NamedTuple):
    """A JSON field's fast-path regex, with fast-path and fallback converters. Invalid values become null."""

    pattern: str
    from_usual: Callable[[Column], Column]
    from_parsed: Callable[[Column], Column]


_TEXT = _FieldParser(PLAIN_STRING, lambda text: text, as_string)
_INTEGER = _FieldParser(
    "(0|[1-9][0-9]{0,17})", lambda digits: digits.cast("long"), as_integer
)
_CODES = _FieldParser(
    r'\["([A-Z]++(?:", ?"[A-Z]++)*+)"\]',
    lambda codes: split(codes, '", ?"'),
    as_string_list,
)
_TIME = _FieldParser(
    f'"({UTC_PATTERN})"',
    lambda text: when(text.try_cast("timestamp").isNotNull(), text),
    lambda value: when(parse_utc(as_string(value)).isNotNull(), as_string(value)),
)

# The fields of an alert message, in output order.
_ALERT_FIELDS = {
    "alert_id": _TEXT,
    "key": _TEXT,
    "window_start": _TIME,
    "window_end": _TIME,
    "alert_type": _TEXT,
    "transaction_count": _INTEGER,
    "amount_sum": _INTEGER,
    "countries": _CODES,
    "merchant_count": _INTEGER,
    "generated_at": _TEXT,
}
_ENVELOPE_FIELDS = ("raw", "reason")


def payment_payload() -> Column:
    """Encode a decoded payment as a JSON event, restoring its `extras` as top-level fields."""
    fields = {name: col(column_name(name)) for name in EVENT_FIELDS} | {
        "event_time": format_utc("event_time")
    }
    payload = to_json(struct(*(value.alias(name) for name, value in fields.items())))
    extras = regexp_extract("extras", r'(?s)\A\s*\{\s*(".*)\}\s*\z', 1)
    return when(
        extras != "", concat(lit("{"), extras, overlay(payload, lit(","), 1))
    ).otherwise(payload)


def encode_events(events: DataFrame) -> DataFrame:
    """Add `msg_key` (the event id) and `msg_value` (the full payload) for the processed topic."""
    return events.withColumns({"msg_key": col("event_id"), "msg_value": col("payload")})


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Add `msg_key` and `msg_value` for the alert topic. Alerts must already have `alert_id` and `generated_at`."""
    body = struct(*(col(column_name(name)).alias(name) for name in _ALERT_FIELDS))
    return alerts.withColumns({"msg_key": col("alert_id"), "msg_value": to_json(body)})


def encode_rejects(
    rejects: DataFrame, identity: tuple[str, ...] = ("record_id",)
) -> DataFrame:
    """Add `msg_key` and `msg_value` (an envelope of `raw` and `reason`) for the reject topic.

    The key is a hash of the rejected message's `identity` columns, so a retried write produces the
    same key and consumers can distinguish a retry from a separate reject.
    """
    key = sha2(to_json(struct(*identity)), 256)
    envelope = to_json(struct(*_ENVELOPE_FIELDS), {"ignoreNullFields": "false"})
    return rejects.withColumns({"msg_key": key, "msg_value": envelope})


def route_by_topic(messages: DataFrame, topics: Topics = Topics()) -> DataFrame:
    """Filter to the alert and reject topics and decode each message according to its topic.

    Adds the structs `alert` and `reject`. Both are null for a malformed message.
    """
    topic = col("topic")
    value = col("msg_value").cast("string")
    json_cols = {
        "_alert": when(topic == topics.alerts, value),
        "_reject": when(topic == topics.rejects, value),
    }
    routed = messages.where(topic.isin(topics.alerts, topics.rejects)).withColumns(
        json_cols
    )
    return strict_json.with_struct_fields(
        _alert_decoder().add_fields(routed), _reject_field()
    ).drop(*json_cols)


def extract_alerts(routed: DataFrame) -> DataFrame:
    """Extract well-formed alerts from routed messages, with their `record_id` and `arrival_time`."""
    return routed.where(col("alert").isNotNull()).select(
        "record_id", "arrival_time", "alert.*"
    )


def extract_rejects(routed: DataFrame) -> DataFrame:
    """Extract reject envelopes from routed messages. Non-string `raw` and `reason` values are null."""
    rejects = routed.where(col("reject").isNotNull()).select(
        "record_id", "arrival_time", "reject.*"
    )
    return rejects.withColumn("reason_code", reject_code(col("reason")))


def reject_code(reason: Column) -> Column:
    """Return the code prefix of a reject reason, or `NO_REASON` if the reason is null."""
    return coalesce(substring_index(reason, ":", 1), lit(NO_REASON))


def read_alerts(messages: DataFrame, topics: Topics = Topics()) -> DataFrame:
    """Read the well-formed alerts from a log of output messages."""
    return extract_alerts(
        route_by_topic(messages.where(col("topic") == topics.alerts), topics)
    )


def read_rejects(messages: DataFrame, topics: Topics = Topics()) -> DataFrame:
    """Read the reject envelopes from a log of output messages."""
    return extract_rejects(
        route_by_topic(messages.where(col("topic") == topics.rejects), topics)
    )


def read_processed(messages: DataFrame, topics: Topics = Topics()) -> DataFrame:
    """Read the processed topic's valid events from a log of output messages."""
    processed = messages.where(col("topic") == topics.processed).select(
        "record_id", "arrival_time", "msg_value"
    )
    return valid_events(validate_events(processed))


@cache
def _alert_decoder() -> strict_json.JsonDecoder:
    def build_alert(fields: dict[str, Column]) -> Column:
        alert = make_struct(
            {column_name(name): value for name, value in fields.items()}
        )
        return make_struct(
            {"alert": when(reduce(and_, map(isnotnull, fields.values())), alert)}
        )

    def decode_fast_path(captures: dict[str, Column]) -> Column:
        return build_alert(
            {
                name: field.from_usual(captures[name])
                for name, field in _ALERT_FIELDS.items()
            }
        )

    def decode_fallback(parsed: Column) -> Column:
        return build_alert(
            {
                name: field.from_parsed(get_member(parsed, name))
                for name, field in _ALERT_FIELDS.items()
            }
        )

    field_patterns = {name: field.pattern for name, field in _ALERT_FIELDS.items()}
    return strict_json.JsonDecoder(
        col("_alert"), field_patterns, decode_fast_path, decode_fallback
    )


@cache
def _reject_field() -> Column:
    def to_envelope(parsed: Column) -> Column:
        return when(
            parsed.isNotNull(),
            make_struct(
                {name: as_string(get_member(parsed, name)) for name in _ENVELOPE_FIELDS}
            ),
        )

    text = col("_reject")
    return make_struct(
        {
            "reject": when(
                text.isNotNull(),
                bind(strict_json.parse_object(text, _ENVELOPE_FIELDS), to_envelope),
            )
        }
    )
