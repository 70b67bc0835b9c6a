"""Version 1.0 of the payment event schema, as column predicates over a parsed payload."""

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    lit,
    octet_length,
    replace,
    rint,
    sort_array,
    when,
)

from swipewatch.functions.clock import UTC_PATTERN, parse_utc
from swipewatch.functions.strict_json import (
    PLAIN_STRING,
    JsonDecoder,
    as_number,
    as_string,
    get_member,
    member_names,
    make_struct,
)

# Reason codes as they appear in the reject topic: the three validation stages and the late-event filter.
BAD_JSON = "json_invalido"
BAD_SCHEMA = "contrato_invalido"
BAD_TIME = "event_time_invalido"
TOO_LATE = "descartado_por_tardio"

# Required fields in schema order, and their value constraints.
EVENT_FIELDS = (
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
)
ALLOWED_VALUES = {
    "schema_version": ("1.0",),
    "currency": ("PYG",),
    "channel": ("POS", "WEB", "ATM"),
    "status": ("APPROVED", "PENDING", "DECLINED"),
}
NON_EMPTY_FIELDS = ("event_id", "key", "customer_id", "merchant_id")
MIN_AMOUNT, MAX_AMOUNT = 0, 1_000_000_000
COUNTRY_PATTERN = r"\A[A-Z]{2}\n?\z"


@dataclass(frozen=True)
class _FieldCheck:
    """A validation rule for a field that is present. `broken` may be null where the rule does not apply."""

    rule: str
    broken: Column
    message: str


def _build_field_checks(name: str, value: Column) -> list[_FieldCheck]:
    if name == "amount":
        number = as_number(value)
        return [
            _FieldCheck(
                "type",
                number.isNull() | (number != rint(number)),
                "must be a whole number",
            ),
            _FieldCheck(
                "minimum", number < MIN_AMOUNT, f"must be at least {MIN_AMOUNT}"
            ),
            _FieldCheck(
                "maximum", number > MAX_AMOUNT, f"must be at most {MAX_AMOUNT}"
            ),
        ]
    text = as_string(value)
    checks = [_FieldCheck("type", text.isNull(), "must be a string")]
    if allowed := ALLOWED_VALUES.get(name):
        violates_enum = text.isNull() | ~text.isin(*allowed)
        checks.append(
            _FieldCheck("enum", violates_enum, f"must be one of {', '.join(allowed)}")
        )
    if name in NON_EMPTY_FIELDS:
        checks.append(_FieldCheck("minLength", text == "", "must not be empty"))
    if name == "country":
        checks.append(
            _FieldCheck(
                "pattern", ~text.rlike(COUNTRY_PATTERN), "must be two letters A-Z"
            )
        )
    return checks


def column_name(member_name: str) -> str:
    """Return the column name for a JSON member of an event or alert; `key` maps to `card_key`."""
    return "card_key" if member_name == "key" else member_name


def event_decoder(payload: Column) -> JsonDecoder:
    """Build a decoder for the typed fields, parsed `members`, and `structure_fault` (JSON or schema error code)."""
    layout = dict.fromkeys(EVENT_FIELDS, PLAIN_STRING)
    layout |= {
        name: f'"({"|".join(map(re.escape, values))})"'
        for name, values in ALLOWED_VALUES.items()
    }
    amount_pattern = f"(0|[1-9][0-9]{{0,{len(str(MAX_AMOUNT)) - 2}}})"
    layout |= {
        "event_time": f'"({UTC_PATTERN})"',
        "amount": amount_pattern,
        "country": '"([A-Z]{2})"',
    }

    def build_event(
        values: dict[str, Column], parsed: Column, reason_code: Column
    ) -> Column:
        typed_fields = {column_name(name): value for name, value in values.items()}
        return make_struct(
            typed_fields | {"members": parsed, "structure_fault": reason_code}
        )

    def from_groups(groups: dict[str, Column]) -> Column:
        typed_fields = {
            "event_time": groups["event_time"].try_cast("timestamp"),
            "amount": groups["amount"].cast("long"),
        }
        return build_event(groups | typed_fields, lit(None), lit(None))

    def from_parsed(parsed: Column) -> Column:
        values = {name: as_string(get_member(parsed, name)) for name in EVENT_FIELDS}
        values["event_time"] = parse_utc(values["event_time"], lenient=True)
        values["amount"] = as_number(get_member(parsed, "amount")).try_cast("long")
        violation_flags = (
            check.broken
            for name in EVENT_FIELDS
            for check in _build_field_checks(name, get_member(parsed, name))
        )
        return build_event(
            values,
            parsed,
            when(parsed.isNull(), BAD_JSON).when(
                reduce(or_, violation_flags), BAD_SCHEMA
            ),
        )

    return JsonDecoder(payload, layout, from_groups, from_parsed)


def violations(parsed: Column, field_names: Column) -> Column:
    """Return the schema violations of a JSON object with `field_names`, as (member_name, broken_rule, message).

    Missing fields come first, in schema order. Other violations follow by field name, type errors first.
    """

    def build_violation(
        is_violated: Column, name: str, rule: str, message: str
    ) -> Column:
        fields = {"member_name": name, "broken_rule": rule, "message": message}
        return when(
            is_violated, make_struct({key: lit(text) for key, text in fields.items()})
        )

    is_present = {name: array_contains(field_names, name) for name in EVENT_FIELDS}
    entries = [
        build_violation(~is_present[name], name, "required", f"[]: {name} is required")
        for name in EVENT_FIELDS
    ]
    entries += [
        build_violation(
            check.broken & is_present[name],
            name,
            check.rule,
            f"['{name}']: {check.message}",
        )
        for name in sorted(EVENT_FIELDS)
        for check in _build_field_checks(name, get_member(parsed, name))
    ]
    return array_compact(array(*entries))


def may_have_extra_fields(payload: Column) -> Column:
    """Cheaply check whether a valid event has more quotes than the schema's names and string values need."""
    quote_count = octet_length(payload) - octet_length(replace(payload, lit('"')))
    return quote_count > 2 * (2 * len(EVENT_FIELDS) - 1)


def extra_names(payload: Column) -> Column:
    """Return the sorted, distinct top-level field names of a valid event that are not in the schema."""
    unknown_fields = sort_array(
        array_except(member_names(payload), lit(list(EVENT_FIELDS)))
    )
    return when(may_have_extra_fields(payload), unknown_fields).otherwise(array())
