"""Approximate streaming aggregations whose state stays bounded regardless of input cardinality."""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    when,
)

from swipewatch.functions.clock import HOUR
from swipewatch.operators.partitions import count_by_key
from swipewatch.sources.outputs import make_latest_merge
from swipewatch.sources.tables import literal_table
from swipewatch.streaming.job import MicroBatch, StreamJob, union_with_previous
from swipewatch.streaming.windows import assign_open_windows

# A HyperLogLog sketch of 2**14 registers: at most 16 KB, with a standard error of 0.8%.
SKETCH_BITS = 14

_COUNTERS_STATE = "counters"
_TOTALS_STATE = "totals"


class MerchantSketchStream(StreamJob):
    """Upserts each card's hourly payment count and approximate distinct merchant count into `hours`."""

    output_mode = "update"

    def __post_init__(self) -> None:
        self.hours = self.upsert_table(
            "hours", make_latest_merge("card_key", "hour_start")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        hourly_df = assign_open_windows(stream, HOUR, self.limits).withColumnRenamed(
            "window_start", "hour_start"
        )
        return hourly_df.groupBy("card_key", "hour_start", "closes_at").agg(
            count("*").alias("transaction_count"),
            hll_sketch_estimate(hll_sketch_agg("merchant_id", SKETCH_BITS)).alias(
                "approx_merchants"
            ),
        )

    def process(self, batch: MicroBatch) -> None:
        batch.emit(self.hours, batch.rows.drop("closes_at"))


@dataclass(eq=False)
class HotCardStream(StreamJob):
    """Emits the heavy hitters after each batch: keys with at least `min_share` of all keyed messages so far.

    The state is a mergeable Misra-Gries summary of 1 / `tolerance` counters. A key is undercounted by at most
    `tolerance` times the message count, so keys up to `tolerance` below `min_share` may also be reported.
    """

    min_share: float = 0.005
    tolerance: float = 0.0005

    def __post_init__(self) -> None:
        self.lists = self.append_table("lists")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("msg_key").where(col("msg_key") != "")

    def process(self, batch: MicroBatch) -> None:
        capacity = ceil(1 / self.tolerance)
        message_count = col("messages")
        grouped = union_with_previous(
            count_by_key(batch.rows), batch.summary(_COUNTERS_STATE)
        ).groupBy("msg_key")
        key_counts_df = grouped.agg(F.sum(message_count).alias("messages"))
        top_keys_df = batch.cache(
            key_counts_df.orderBy(message_count.desc(), "msg_key").limit(capacity + 1)
        )
        decrement = top_keys_df.agg(
            when(count("*") > capacity, F.min(message_count)).otherwise(0)
        ).first()[0]
        counters_df = top_keys_df.withColumn(
            "messages", message_count - decrement
        ).where(message_count > 0)

        total, max_error = (
            batch.summary(_TOTALS_STATE).first() if batch.number else (0, 0)
        )
        total = total + batch.size
        max_error = max_error + decrement
        batch.save_summary(_COUNTERS_STATE, counters_df)
        batch.save_summary(
            _TOTALS_STATE,
            literal_table(self.spark, [(total, max_error)], "total long, slack long"),
        )
        hot_keys_df = counters_df.where(
            message_count + max_error >= self.min_share * total
        )
        count_cols = message_count.alias("approx_messages"), lit(total).cast(
            "long"
        ).alias("keyed_messages")
        batch.emit(self.lists, hot_keys_df.select("msg_key", *count_cols))

    def hot_cards(self) -> DataFrame:
        """Return the heavy hitters as of the latest batch."""
        return self.lists.read(self.lists.batches()[-1:]).drop("batch")
