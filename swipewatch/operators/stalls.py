"""Detection of stalls: periods in which a topic's consumer lag exceeded the allowed lateness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from swipewatch.functions.clock import millis_between, add_seconds
from swipewatch.operators.hot_keys import KeySplit, preceding_max, running_sum
from swipewatch.operators.ranking import first_per_key
from swipewatch.operators.validation import validate_events
from swipewatch.operators.windows import assign_windows, window_close_time
from swipewatch.settings import ARRIVAL_ORDER, Limits
from swipewatch.sources.folders import materialize


def find_stalls(messages: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Return one row per partition and contiguous period in which a message had waited beyond the allowed lateness.

    A message waits from its `broker_time` until it is first read. Each wait becomes +1 and -1 deltas on its
    partition's timeline. Their running sum is computed in segments, which avoids processing a whole partition
    in a single task or self-joining overlapping waits.

    Returns:
        `partition_id`, `stall_start`, `stall_end`; the `overdue_messages` and their `max_wait_ms`; the
        `peak_backlog` of all waiting messages; and the `missed_payments` and `missed_amount` of the overdue
        valid events whose window closed while they waited.
    """
    deltas = materialize(
        _compute_backlog_deltas(_get_delayed_reads(messages, limits)), "instants"
    )
    split = KeySplit.plan(deltas, ["partition_id"], ["instant"])
    running_totals = split.running(
        deltas, backlog=running_sum("backlog_step"), overdue=running_sum("overdue_step")
    )
    is_stalled = col("overdue") > 0
    was_stalled = col("overdue") > col("overdue_step")
    new_stall_start = when(~was_stalled, col("instant"))
    stalled = split.running(
        materialize(running_totals.where(is_stalled | was_stalled), "stalled"),
        opened=preceding_max(new_stall_start),
    )
    return stalled.groupBy(
        "partition_id", coalesce(new_stall_start, "opened").alias("stall_start")
    ).agg(
        F.max("instant").alias("stall_end"),
        F.sum("overdue_messages").alias("overdue_messages"),
        F.max("max_wait_ms").alias("max_wait_ms"),
        F.max(when(is_stalled, col("backlog"))).alias("peak_backlog"),
        F.sum("missed_payments").alias("missed_payments"),
        zeroifnull(F.sum("missed_amount")).alias("missed_amount"),
    )


def _get_delayed_reads(messages: DataFrame, limits: Limits) -> DataFrame:
    """Return the first read of each delayed message. Only overdue payloads are parsed, and no payload is shuffled."""
    deadline = add_seconds("broker_time", limits.allowed_lateness_seconds)
    is_overdue = deadline < col("arrival_time")
    close_time = window_close_time(limits)
    events = validate_events(
        messages.withColumn("msg_value", when(is_overdue, col("msg_value")))
    )
    is_missed = (
        col("reason_code").isNull()
        & (col("broker_time") < close_time)
        & (close_time <= col("arrival_time"))
    )
    reads = assign_windows(events, limits.window_seconds).select(
        "partition_id",
        "msg_offset",
        *ARRIVAL_ORDER,
        "broker_time",
        when(is_overdue, deadline).alias("overdue_from"),
        when(is_missed, col("amount")).alias("missed_amount"),
    )
    first_reads = first_per_key(reads, ["partition_id", "msg_offset"], ARRIVAL_ORDER)
    return first_reads.where(col("broker_time") < col("arrival_time"))


def _compute_backlog_deltas(delayed_reads: DataFrame) -> DataFrame:
    """Compute backlog and overdue deltas per partition and timestamp, with metrics for newly overdue messages."""

    def build_delta(
        time_col: str, backlog_delta: int, overdue_delta: Column | int
    ) -> Column:
        delta_fields = lit(backlog_delta).alias("backlog"), lit(overdue_delta).alias(
            "overdue"
        )
        return struct(col(time_col).alias("instant"), *delta_fields)

    was_overdue = col("overdue_from").isNotNull().cast("int")
    deltas = array(
        build_delta("broker_time", 1, 0),
        build_delta("overdue_from", 0, 1),
        build_delta("arrival_time", -1, -was_overdue),
    )
    becomes_overdue = col("overdue") == 1
    missed_amount = when(becomes_overdue, col("missed_amount"))
    return (
        delayed_reads.select("*", inline(deltas))
        .where(col("instant").isNotNull())
        .groupBy("partition_id", "instant")
        .agg(
            F.sum("backlog").alias("backlog_step"),
            F.sum("overdue").alias("overdue_step"),
            count_if(becomes_overdue).alias("overdue_messages"),
            F.max(
                when(becomes_overdue, millis_between("broker_time", "arrival_time"))
            ).alias("max_wait_ms"),
            count(missed_amount).alias("missed_payments"),
            F.sum(missed_amount).alias("missed_amount"),
        )
    )
