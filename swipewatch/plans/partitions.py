"""Reports on a topic's partition skew, key skew and per-card ordering guarantees."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    explode,
    length,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from swipewatch.functions.clock import MINUTE, floor_time, utc_date
from swipewatch.functions.partitioner import kafka_key_hash
from swipewatch.jobs.skew import TopicSkew, report_skew
from swipewatch.operators.hot_keys import KeySplit
from swipewatch.operators.partitions import (
    count_by_key,
    summarise_key_partitions,
    count_by_key_and_partition,
    message_key,
    find_out_of_order_messages,
    summarize_partition_offsets,
    find_multi_partition_keys,
)
from swipewatch.operators.ranking import first_per_key
from swipewatch.operators.validation import validate_events, valid_events
from swipewatch.settings import ARRIVAL_ORDER, Topics
from swipewatch.sources.folders import scratch_path
from swipewatch.sources.tables import literal_table, read_for_parsing, read_table


def _read_topic_tables(
    spark: SparkSession, data_dir: str, topic: str
) -> tuple[DataFrame, DataFrame]:
    """Read the table containing the messages of `topic` and the broker's partition list."""
    table_name = "raw_messages" if topic == Topics.raw else "output_messages"
    return read_table(spark, data_dir, table_name), read_table(
        spark, data_dir, "topic_partitions"
    )


def partition_skew_report(
    spark: SparkSession,
    data_dir: str,
    topic: str = Topics.raw,
    output: str | None = None,
) -> DataFrame:
    """Return message count, share, distinct keys and order violations per partition; other reports go to `output`."""
    reports = report_skew(
        *_read_topic_tables(spark, data_dir, topic),
        output or scratch_path(spark, "skew"),
        topic
    )
    return reports["partitions"].orderBy("partition_id")


def skew_totals(
    spark: SparkSession, data_dir: str, topic: str = Topics.raw
) -> DataFrame:
    """Return topic-wide totals, whether each key stays in one partition, and whether ordering is preserved.

    An input topic with no partitions returns zeros; any other topic with no partitions is treated as an invalid name.
    """
    skew = TopicSkew.measure(*_read_topic_tables(spark, data_dir, topic), topic)
    if topic != Topics.raw:
        skew.require_partitions()
    return skew.totals()


def unstable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose messages span multiple partitions, which breaks per-key ordering."""
    return find_multi_partition_keys(
        count_by_key_and_partition(read_table(spark, data_dir, "raw_messages"))
    )


def order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages with non-increasing offsets within a partition, flagging offsets that were already read."""
    offset_keys = ["partition_id", "msg_offset"]
    messages = read_table(spark, data_dir, "raw_messages").select(
        *offset_keys, *ARRIVAL_ORDER
    )
    first_reads = first_per_key(messages, offset_keys, ARRIVAL_ORDER).select(
        *offset_keys, col("record_id").alias("first_read")
    )
    violations = KeySplit.plan(messages, offset_keys, ["record_id"]).join(
        find_out_of_order_messages(messages), first_reads
    )
    is_reread = (col("record_id") != col("first_read")).alias("is_reread")
    return violations.select("record_id", *offset_keys, "previous_offset", is_reread)


def topic_end_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offsets and message counts for every partition of every topic, to verify that data was delivered."""
    raw = read_table(spark, data_dir, "raw_messages").withColumn(
        "topic", lit(Topics.raw)
    )
    offset_keys = "topic", "partition_id", "msg_offset"
    messages = raw.select(*offset_keys).union(
        read_table(spark, data_dir, "output_messages").select(*offset_keys)
    )
    return summarize_partition_offsets(
        messages, read_table(spark, data_dir, "topic_partitions")
    )


def hot_cards(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Return the top keys by message count, with their share of the topic and of their main partition."""
    messages = read_table(spark, data_dir, "raw_messages")
    sort_order = desc("messages"), "msg_key"
    top_keys = (
        summarise_key_partitions(count_by_key_and_partition(messages))
        .orderBy(*sort_order)
        .limit(top_n)
    )
    # An unpartitioned window is safe here because the limit leaves at most `top_n` rows.
    ranked = top_keys.withColumn(
        "hot_rank", row_number().over(Window.orderBy(*sort_order))
    )
    partition_loads = messages.groupBy(col("partition_id").alias("main_partition")).agg(
        F.count("*").alias("load")
    )
    return ranked.join(partition_loads, "main_partition").select(
        "hot_rank",
        "msg_key",
        "messages",
        (col("messages") / messages.agg(F.count("*")).scalar()).alias("topic_share"),
        "main_partition",
        (col("main_messages") / col("load")).alias("partition_share"),
    )


def card_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards and messages per activity bucket; each bucket spans counts from one power of two to the next."""
    key_counts = count_by_key(read_table(spark, data_dir, "raw_messages"))
    lower_bound = call_function(
        "shiftleft", lit(1).cast("long"), length(F.bin("messages")) - 1
    )
    buckets = key_counts.groupBy(lower_bound.alias("class_floor"))
    totals = buckets.agg(
        F.count("*").alias("cards"), F.sum("messages").alias("messages")
    )
    # There is one row per power of two, so this unpartitioned window has at most 63 rows.
    desc_window = Window.orderBy(desc("class_floor"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return totals.withColumn(
        "share_at_or_above",
        F.sum("messages").over(desc_window) / F.sum("messages").over(full_window),
    )


def partition_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's peak minute per day and the top key in that minute, for sizing consumers."""
    messages = read_table(spark, data_dir, "raw_messages")
    count = col("count")
    minute = floor_time("arrival_time", MINUTE).alias("peak_minute")
    key_counts = messages.groupBy(
        "partition_id", minute, message_key().alias("key")
    ).count()
    top_key = F.min(when(col("key").isNotNull(), struct(-count, "key", count)))
    minute_loads = key_counts.groupBy("partition_id", "peak_minute").agg(
        F.sum(count).alias("peak_messages"),
        top_key["key"].alias("top_key"),
        zeroifnull(top_key["count"]).alias("top_key_messages"),
    )
    peak = min_by(
        struct(*minute_loads.columns[1:]), struct(-col("peak_messages"), "peak_minute")
    )
    by_partition_day = minute_loads.groupBy(
        "partition_id", utc_date("peak_minute").alias("arrival_day")
    )
    daily_peaks = by_partition_day.agg(
        F.sum("peak_messages").alias("messages"), peak.alias("peak")
    )
    return daily_peaks.select("partition_id", "arrival_day", "messages", "peak.*")


def repartition_forecast(
    spark: SparkSession,
    data_dir: str,
    partition_counts: Sequence[int] = (3, 12, 48, 192),
) -> DataFrame:
    """Forecast the load on each partition for each candidate partition count."""
    messages = read_table(spark, data_dir, "raw_messages")
    num_partitions = col("partition_count")
    hashed = count_by_key(messages).select(
        "messages", kafka_key_hash(col("msg_key")).alias("hash")
    )
    exploded = hashed.withColumn(
        "partition_count", explode(lit(list(partition_counts)))
    )
    assigned = exploded.select(
        num_partitions,
        (col("hash") % num_partitions).cast("int").alias("new_partition"),
        "messages",
    )
    candidates = literal_table(
        spark, [(count,) for count in partition_counts], "partition_count int"
    )
    all_partitions = candidates.withColumn(
        "new_partition", explode(sequence(lit(0), num_partitions - 1))
    )
    loads = (
        assigned.unionByName(all_partitions, allowMissingColumns=True)
        .groupBy(num_partitions, "new_partition")
        .agg(
            zeroifnull(F.sum("messages")).alias("messages"),
            F.count("messages").alias("distinct_keys"),
        )
    )
    total = F.sum("messages").over(Window.partitionBy(num_partitions))
    return loads.withColumn(
        "load_ratio", zeroifnull(try_divide(col("messages") * num_partitions, total))
    )


def message_key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid events whose message key does not match their card key, which breaks per-card ordering."""
    events = valid_events(
        validate_events(read_for_parsing(spark, data_dir, "raw_messages"))
    )
    mismatched = events.where(~col("msg_key").eqNullSafe(col("card_key")))
    mismatch_type = (
        when(message_key().isNull(), "missing").otherwise("different").alias("problem")
    )
    return mismatched.select(
        "record_id", "partition_id", "msg_key", "card_key", mismatch_type
    )
