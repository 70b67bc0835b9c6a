"""Distribution of messages and keys across a topic's partitions. Payloads are never read."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    max_by,
    nullif,
    sort_array,
    struct,
    zeroifnull,
)

from swipewatch.operators.hot_keys import KeySplit, lag_value
from swipewatch.settings import ARRIVAL_ORDER


def message_key() -> Column:
    """Return the message key, or null if it is missing or empty."""
    return nullif("msg_key", lit(""))


def count_by_key_and_partition(messages: DataFrame) -> DataFrame:
    """Count `messages` per `msg_key` and `partition_id`, grouping keyless messages under a null key."""
    return messages.groupBy(message_key().alias("msg_key"), "partition_id").agg(
        count("*").alias("messages")
    )


def count_by_key(messages: DataFrame) -> DataFrame:
    """Count `messages` per non-empty `msg_key`."""
    return (
        messages.where(col("msg_key") != "")
        .groupBy("msg_key")
        .agg(count("*").alias("messages"))
    )


def summarise_key_partitions(counts: DataFrame) -> DataFrame:
    """Return each key's `partition_ids`, total `messages`, `main_partition` and its count there (`main_messages`).

    The main partition has the most messages for the key. Ties go to the lowest partition id.
    """
    sort_key = struct("messages", -col("partition_id"))
    return (
        counts.where(col("msg_key").isNotNull())
        .groupBy("msg_key")
        .agg(
            sort_array(collect_list("partition_id")).alias("partition_ids"),
            F.sum("messages").alias("messages"),
            max_by("partition_id", sort_key).alias("main_partition"),
            F.max("messages").alias("main_messages"),
        )
    )


def find_multi_partition_keys(counts: DataFrame) -> DataFrame:
    """Return keys that span multiple partitions, with the number of messages outside their main partition."""
    key_stats = summarise_key_partitions(counts).withColumn(
        "stray_messages", col("messages") - col("main_messages")
    )
    return key_stats.where(col("stray_messages") > 0).drop("main_messages")


def find_out_of_order_messages(messages: DataFrame) -> DataFrame:
    """Return messages whose offset does not exceed the `previous_offset` read from the same partition."""
    offsets = messages.select(*ARRIVAL_ORDER, "partition_id", "msg_offset")
    split = KeySplit.plan(offsets, ["partition_id"], ARRIVAL_ORDER)
    with_previous = split.running(offsets, previous_offset=lag_value("msg_offset"))
    return with_previous.where(col("msg_offset") <= col("previous_offset"))


def summarize_partition_offsets(
    messages: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Return counts and the offset range for each `topic` and `partition_id` in `messages` or `partitions`."""
    keys = ["topic", "partition_id"]
    offsets = messages.select(*keys, "msg_offset").unionByName(
        partitions.select(*keys), allowMissingColumns=True
    )
    return offsets.groupBy(*keys).agg(
        count("msg_offset").alias("messages"),
        count_distinct("msg_offset").alias("distinct_offsets"),
        F.min("msg_offset").alias("first_offset"),
        zeroifnull(F.max("msg_offset") + 1).alias("end_offset"),
    )
