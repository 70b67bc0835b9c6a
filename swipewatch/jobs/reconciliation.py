"""Reconcile the three outputs of a detector run against the outputs expected from its input."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    md5,
    struct,
    to_json,
    unix_seconds,
    when,
)

from swipewatch.functions.event_schema import extra_names
from swipewatch.jobs.backfill import detect
from swipewatch.operators.messages import reject_code, route_by_topic
from swipewatch.operators.partitions import summarize_partition_offsets
from swipewatch.operators.validation import EVENT_COLUMNS, validate_events
from swipewatch.operators.windows import STAT_COLUMNS
from swipewatch.settings import ARRIVAL_ORDER, Limits, Thresholds, Topics
from swipewatch.sources.outputs import replace_tables

LOST, INVENTED, CHANGED, DAMAGED = FINDINGS = ("lost", "invented", "changed", "damaged")


def reconcile(
    inputs: DataFrame,
    outputs: DataFrame,
    output_dir: str,
    partitions: DataFrame | None = None,
    limits: Limits = Limits(),
    thresholds: Thresholds = Thresholds(),
    topics: Topics = Topics(),
) -> dict[str, DataFrame]:
    """Recompute the outputs of a run that started with empty state and compare them with its actual outputs.

    Events are matched by id and alerts by alert id. Rejects have random keys, so they are matched by reason
    code and rejected payload, or its event id if it has one. An item is `invented` if it is unexpected,
    `lost` if it occurs fewer times than expected, and `changed` if its latest copy differs from the expected one.
    Extra duplicates are allowed, since delivery is at least once. A malformed message is `damaged`.

    Args:
        inputs: Messages from the input topic.
        outputs: Messages from the output topics, with a `topic` column.
        output_dir: The directory to write the reports to.
        partitions: The broker's list of `topic` and `partition_id`, so that empty partitions are reported too.
        limits: The run's limits.
        thresholds: The run's thresholds.
        topics: The run's topic names.

    Returns:
        The overwritten tables `findings`, `partitions` (message counts per partition) and the one-row `verdict`.
    """
    recomputed = detect(inputs, limits, thresholds)
    expected = [
        _event_items(
            recomputed["processed"].select(
                *ARRIVAL_ORDER, col("payload").alias("msg_value")
            )
        ),
        _reject_items(
            recomputed["rejects"].withColumn("reject", struct("raw", "reason"))
        ),
        _alert_items(
            recomputed["alerts"].select(
                struct("*").alias("alert"), *(lit(None).alias(n) for n in ARRIVAL_ORDER)
            )
        ),
    ]
    actual = [
        _event_items(outputs.where(col("topic") == topics.processed)),
        _reject_items(
            route_by_topic(outputs.where(col("topic") == topics.rejects), topics)
        ),
        _alert_items(
            route_by_topic(outputs.where(col("topic") == topics.alerts), topics)
        ),
    ]
    topic_names = topics.processed, topics.rejects, topics.alerts
    tagged_dfs = (
        items.withColumns({"topic": lit(name), "is_found": lit(side is actual)})
        for side in (expected, actual)
        for name, items in zip(topic_names, side, strict=True)
    )

    offset_cols = "topic", "partition_id", "msg_offset"
    message_offsets = (
        inputs.withColumn("topic", lit(topics.raw))
        .select(*offset_cols)
        .union(outputs.select(*offset_cols))
    )
    offset_summary = summarize_partition_offsets(
        message_offsets, message_offsets.limit(0) if partitions is None else partitions
    )
    reports = replace_tables(
        output_dir,
        findings=_find_discrepancies(reduce(DataFrame.union, tagged_dfs)),
        partitions=offset_summary.where(col("topic").isin(topics.raw, *topic_names)),
    )
    counts = (
        count_if(col("finding") == finding).alias(finding) for finding in FINDINGS
    )
    verdict = reports["findings"].agg(*counts, (count("*") == 0).alias("reconciles"))
    return reports | replace_tables(output_dir, verdict=verdict)


def _to_comparison_items(
    df: DataFrame, key: Column, *content_cols: Column | str
) -> DataFrame:
    """Select the arrival-order columns, the `item_key` (null for malformed rows) and a hash of `content_cols`."""
    return df.select(
        *ARRIVAL_ORDER,
        key.alias("item_key"),
        md5(to_json(struct(*content_cols))).alias("content"),
    )


def _event_items(messages: DataFrame) -> DataFrame:
    is_valid = col("reason_code").isNull()
    events = validate_events(messages.select(*ARRIVAL_ORDER, "msg_value")).withColumn(
        "event_time", unix_seconds("event_time")
    )
    extra_fields = when(is_valid, extra_names(col("payload"))).alias("extra_names")
    return _to_comparison_items(
        events, when(is_valid, col("event_id")), *EVENT_COLUMNS, extra_fields
    )


def _reject_items(routed: DataFrame) -> DataFrame:
    code = when(col("reject").isNotNull(), reject_code(col("reject.reason"))).alias(
        "code"
    )
    rejects = validate_events(routed.select(*ARRIVAL_ORDER, code, "reject.raw"), "raw")
    payload_key = coalesce(
        when(col("reason_code").isNull(), col("event_id")), "payload", lit("")
    )
    return _to_comparison_items(rejects, concat("code", lit(":"), payload_key), "code")


def _alert_items(routed: DataFrame) -> DataFrame:
    return _to_comparison_items(
        routed, col("alert.alert_id"), *(f"alert.{name}" for name in STAT_COLUMNS)
    )


def _find_discrepancies(items: DataFrame) -> DataFrame:
    def get_latest_content(condition: Column) -> Column:
        return F.max(when(condition, struct(*ARRIVAL_ORDER, "content")))["content"]

    is_found = col("is_found")
    key = coalesce("item_key", col("record_id").cast("string"))
    item_counts = items.groupBy(
        "topic", key.alias("item_key"), col("item_key").isNull().alias("is_damaged")
    ).agg(
        count_if(~is_found).alias("expected_count"),
        count_if(is_found).alias("found_count"),
        (get_latest_content(is_found) != get_latest_content(~is_found)).alias(
            "differs"
        ),
    )
    finding = (
        when(col("is_damaged"), DAMAGED)
        .when(col("expected_count") == 0, INVENTED)
        .when(col("found_count") < col("expected_count"), LOST)
        .when(col("differs"), CHANGED)
    )
    classified = item_counts.select(
        "topic", "item_key", finding.alias("finding"), "expected_count", "found_count"
    )
    return classified.where(col("finding").isNotNull())
