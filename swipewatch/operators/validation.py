"""Validation and decoding of raw payloads. Malformed payloads never raise an error."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    when,
)

from swipewatch.functions import event_schema, strict_json
from swipewatch.functions.arrays import bind
from swipewatch.functions.event_schema import (
    BAD_JSON,
    BAD_SCHEMA,
    BAD_TIME,
    EVENT_FIELDS,
)

EVENT_COLUMNS = tuple(map(event_schema.column_name, EVENT_FIELDS))
MAX_REPORTED_ERRORS = 3

# The reject detail for JSON that is not an object; consumers of the reject topic depend on this wording.
_NOT_AN_OBJECT = "se esperaba un objeto"


def validate_events(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Validate the string or binary column `value_col`; supports batch and streaming DataFrames.

    That column is replaced by:

    * `payload`: the same content as a string, preserving unknown members;
    * `members`: the schema's members for `strict_json.get_member`, set for any object that violates the schema;
    * `reason_code`: the first validation stage that fails, null for a valid event;
    * the typed `EVENT_COLUMNS`, which are complete only for a valid event.
    """
    payloads = messages.withColumn(
        value_col, col(value_col).cast("string")
    ).withColumnRenamed(value_col, "payload")
    reason_code = coalesce(
        "structure_fault", when(col("event_time").isNull(), BAD_TIME)
    )
    return (
        _event_decoder()
        .add_fields(payloads)
        .withColumn("reason_code", reason_code)
        .drop("structure_fault")
    )


def valid_events(validated: DataFrame) -> DataFrame:
    """Return the rows that passed `validate_events`."""
    return validated.where(col("reason_code").isNull()).drop("members", "reason_code")


def get_invalid_messages(validated: DataFrame) -> DataFrame:
    """Return the rows that failed `validate_events`, with error details for the producer.

    Adds the list of schema `violations`, the `reason` text and `raw`, the payload as valid UTF-8.
    """
    violations, reason, raw = _rejection_columns()
    invalid = validated.where(col("reason_code").isNotNull()).drop(*EVENT_COLUMNS)
    with_errors = invalid.withColumn("violations", violations).withColumns(
        {"reason": reason, "raw": raw}
    )
    return with_errors.drop("members", "payload")


# Building these expressions takes hundreds of JVM calls, so cache them for reuse across micro-batches.
@cache
def _event_decoder() -> strict_json.JsonDecoder:
    return event_schema.event_decoder(col("payload"))


@cache
def _rejection_columns() -> tuple[Column, Column, Column]:
    reason_code = col("reason_code")
    payload = col("payload")
    detail = (
        when(
            reason_code == BAD_SCHEMA,
            array_join(F.slice("violations.message", 1, MAX_REPORTED_ERRORS), "; "),
        )
        .when(
            reason_code == BAD_TIME,
            "event_time must be a real UTC time like 2025-03-04T05:06:07Z",
        )
        .when((reason_code == BAD_JSON) & strict_json.is_json(payload), _NOT_AN_OBJECT)
        .otherwise("the payload is not exactly one JSON value in UTF-8")
    )
    member_names = strict_json.member_names(payload)
    members = col("members")
    violations = bind(
        member_names, lambda names: event_schema.violations(members, names)
    )
    return (
        when(reason_code == BAD_SCHEMA, violations),
        concat(reason_code, lit(": "), detail),
        make_valid_utf8(payload),
    )
