"""Check a topic for partition skew, keys that span multiple partitions, and out-of-order offsets."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when, zeroifnull

from swipewatch.operators.partitions import (
    count_by_key_and_partition,
    find_out_of_order_messages,
    find_multi_partition_keys,
)
from swipewatch.settings import Topics
from swipewatch.sources.folders import materialize
from swipewatch.sources.outputs import replace_tables, write_concurrently


class UnknownTopicError(LookupError):
    """Raised when a topic has no partitions listed by the broker and no messages."""


@dataclass(frozen=True)
class TopicSkew:
    """Aggregated counts shared by all skew reports. Create an instance with `TopicSkew.measure`."""

    topic: str
    listed: DataFrame
    placements: DataFrame
    violations: DataFrame

    @classmethod
    def measure(
        cls, messages: DataFrame, partitions: DataFrame, topic: str = Topics.raw
    ) -> "TopicSkew":
        """Count the `messages` in `topic`; `partitions` is the broker's list, including empty partitions.

        If there is no `topic` column, all messages are assumed to belong to the given topic.
        """
        if "topic" in messages.columns:
            messages = messages.where(col("topic") == topic)
        violations = (
            find_out_of_order_messages(messages)
            .groupBy("partition_id")
            .agg(count("*").alias("order_violations"))
        )
        materialized = write_concurrently(
            messages.sparkSession,
            partial(materialize, count_by_key_and_partition(messages), "placements"),
            partial(materialize, violations, "violations"),
        )
        return cls(
            topic,
            partitions.where(col("topic") == topic).select("partition_id"),
            *materialized,
        )

    def require_partitions(self) -> None:
        """Raise `UnknownTopicError` unless the topic has a listed partition or a message."""
        if self.listed.isEmpty() and self.placements.isEmpty():
            raise UnknownTopicError(
                f"topic {self.topic!r} does not exist or has no partitions"
            )

    def partitions(self) -> DataFrame:
        """Return each partition's message count and share, distinct keys and order violations, sorted by id."""
        total = self.placements.agg(F.sum("messages")).scalar()
        share = zeroifnull(try_divide(100 * col("messages"), total)).alias("share_pct")
        report = self._per_partition().select(
            "partition_id", "messages", share, "distinct_keys", "order_violations"
        )
        return report.orderBy("partition_id")

    def totals(self) -> DataFrame:
        """Return a one-row topic summary; `is_healthy` means no multi-partition keys and no order violations."""
        key_counts = self.placements.groupBy("msg_key").agg(
            count("*").alias("homes"), F.sum("messages").alias("sent")
        )
        has_key = col("msg_key").isNotNull()
        totals = _union_by_name(self._per_partition(), key_counts).agg(
            count("partition_id").alias("partition_count"),
            zeroifnull(F.sum("messages")).alias("messages"),
            zeroifnull(F.sum(when(~has_key, col("sent")))).alias("keyless_messages"),
            count_if(has_key).alias("distinct_keys"),
            count_if(has_key & (col("homes") > 1)).alias("unstable_keys"),
            zeroifnull(F.sum("order_violations")).alias("order_violations"),
        )
        return totals.withColumn(
            "is_healthy", col("unstable_keys") + col("order_violations") == 0
        )

    def _per_partition(self) -> DataFrame:
        return (
            _union_by_name(self.listed, self.placements, self.violations)
            .groupBy("partition_id")
            .agg(
                zeroifnull(F.sum("messages")).alias("messages"),
                count("msg_key").alias("distinct_keys"),
                zeroifnull(F.sum("order_violations")).alias("order_violations"),
            )
        )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def report_skew(
    messages: DataFrame, partitions: DataFrame, output_dir: str, topic: str = Topics.raw
) -> dict[str, DataFrame]:
    """Overwrite and return the `partitions`, `totals` and `unstable_keys` reports under `output_dir`."""
    skew = TopicSkew.measure(messages, partitions, topic)
    skew.require_partitions()
    unstable_keys = find_multi_partition_keys(skew.placements)
    return replace_tables(
        output_dir,
        partitions=skew.partitions(),
        totals=skew.totals(),
        unstable_keys=unstable_keys,
    )
