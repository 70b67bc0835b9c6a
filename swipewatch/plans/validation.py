"""Validation of raw messages against the event schema: results, parsed events and data quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    size,
    transform,
    when,
)

from swipewatch.functions import event_schema, strict_json
from swipewatch.functions.event_schema import BAD_JSON, BAD_SCHEMA, EVENT_FIELDS
from swipewatch.operators.messages import encode_rejects
from swipewatch.operators.validation import (
    EVENT_COLUMNS,
    MAX_REPORTED_ERRORS,
    validate_events,
    get_invalid_messages,
    valid_events,
)
from swipewatch.sources.folders import output_path
from swipewatch.sources.outputs import SnapshotTable
from swipewatch.sources.tables import read_for_parsing
from swipewatch.streaming.replay import run_replay
from swipewatch.streaming.screening import ValidationRates


def _read_validated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_events(read_for_parsing(spark, data_dir, "raw_messages"))


def _read_schema_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_invalid_messages(
        _read_validated_messages(spark, data_dir).where(
            col("reason_code") == BAD_SCHEMA
        )
    )


def validate_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return whether each message is valid and, if not, the first validation stage it failed.

    Writes two tables under `output`: `messages`, partitioned into valid and invalid, and their `counts`.
    """
    messages = read_for_parsing(spark, data_dir, "raw_messages")
    code = col("reason_code")
    validated = validate_events(messages).withColumn(
        "msg_value", col("payload").cast("binary")
    )
    verdict = when(code.isNull(), "valid").otherwise("invalid").alias("verdict")
    table = SnapshotTable(
        spark, output_path(spark, output, "messages"), split_by="verdict"
    )
    stored = table.replace(validated.select(*messages.columns, code, verdict))
    counts = stored.agg(
        count_if(code.isNull()).alias("valid"), count(code).alias("invalid")
    )
    SnapshotTable(spark, output_path(spark, output, "counts")).replace(counts)
    return stored.select("record_id", code.isNull().alias("is_valid"), code)


def parse_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid messages into typed events, with the payload's event time and the names of any extra fields."""
    extra_names = event_schema.extra_names(col("payload")).alias("extra_names")
    return valid_events(_read_validated_messages(spark, data_dir)).select(
        "record_id", *EVENT_COLUMNS, extra_names
    )


def invalid_envelopes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each invalid message's readable payload and reason as a keyed envelope for the dead-letter topic."""
    rejects = get_invalid_messages(_read_validated_messages(spark, data_dir)).select(
        "record_id", "reason_code", "raw", "reason"
    )
    stored = SnapshotTable(spark, output_path(spark, output, "envelopes")).replace(
        encode_rejects(rejects)
    )
    return stored.select(
        *rejects.columns,
        col("msg_value").alias("envelope"),
        col("msg_key").alias("envelope_key")
    )


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every schema violation in each message, so that producers can fix them all at once."""
    return (
        _read_schema_failures(spark, data_dir)
        .select("record_id", inline("violations"))
        .drop("message")
    )


def violation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each schema failure's violation count and the reject reason built from its first three violations."""
    reported = F.slice("violations", 1, MAX_REPORTED_ERRORS)
    labels = transform(
        reported,
        lambda error: concat_ws(":", error["member_name"], error["broken_rule"]),
    )
    error_columns = size("violations").alias("error_count"), array_join(
        labels, "; "
    ).alias("first_errors")
    return _read_schema_failures(spark, data_dir).select(
        "record_id", *error_columns, "reason"
    )


def validation_rates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain streaming hourly counts of valid and invalid messages, to detect a faulty producer."""
    return run_replay(
        ValidationRates, read_for_parsing(spark, data_dir, "raw_messages")
    ).hours.read()


def schema_version_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts, reject counts and first and last arrival times per declared schema version."""
    field = "schema_version"
    has_version = array_contains(strict_json.member_names(col("payload")), field)
    kind = (
        when(col(field).isNotNull(), "string")
        .when(has_version, "other")
        .otherwise("missing")
    )
    parsed = _read_validated_messages(spark, data_dir).where(
        ~col("reason_code").eqNullSafe(BAD_JSON)
    )
    return parsed.groupBy(
        kind.alias("version_kind"), coalesce(field, lit("")).alias("version_text")
    ).agg(
        count("*").alias("messages"),
        count("reason_code").alias("refused"),
        F.min("arrival_time").alias("first_arrival"),
        F.max("arrival_time").alias("last_arrival"),
    )


def extra_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the extra fields in valid events by name and JSON type, to help plan the next schema version."""
    events = valid_events(_read_validated_messages(spark, data_dir))
    candidates = events.where(event_schema.may_have_extra_fields(col("payload")))
    fields = candidates.select(
        "card_key", "arrival_time", inline(strict_json.member_types(col("payload")))
    )
    extra_fields = fields.where(~col("name").isin(*EVENT_FIELDS))
    return extra_fields.groupBy(col("name").alias("member_name"), "json_type").agg(
        count("*").alias("messages"),
        count_distinct("card_key").alias("cards"),
        F.min("arrival_time").alias("first_arrival"),
    )
