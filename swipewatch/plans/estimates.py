"""Fixed-memory approximations for topics and histories where exact aggregation is too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    when,
    zeroifnull,
)

from swipewatch.functions.rules import METRICS
from swipewatch.operators.partitions import message_key
from swipewatch.plans.history import read_deliveries, read_window_stats
from swipewatch.sources.folders import output_path
from swipewatch.sources.loads import load_daily_increments, loaded_day
from swipewatch.sources.outputs import BatchTable
from swipewatch.sources.tables import read_table
from swipewatch.streaming.replay import run_replay
from swipewatch.streaming.sketches import (
    SKETCH_BITS,
    HotCardStream,
    MerchantSketchStream,
)

WHOLE_TOPIC = -1
# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 5000


def approx_partition_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct keys per partition, with a `WHOLE_TOPIC` row from the union of the HLL sketches."""
    aggregates = count("*").alias("messages"), hll_sketch_agg(
        message_key(), SKETCH_BITS
    ).alias("sketch")
    partition_sketches = (
        read_table(spark, data_dir, "raw_messages")
        .groupBy("partition_id")
        .agg(*aggregates)
    )
    topic = partition_sketches.agg(
        lit(WHOLE_TOPIC), zeroifnull(F.sum("messages")), hll_union_agg("sketch")
    )
    return (
        partition_sketches.union(topic)
        .withColumn("approx_keys", hll_sketch_estimate("sketch"))
        .drop("sketch")
    )


def approx_window_quantiles(
    spark: SparkSession, data_dir: str, per_milles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Compute approximate quantiles of the four window statistics to compare thresholds with real traffic."""
    values = read_window_stats(spark, data_dir).unpivot(
        [], list(METRICS), "metric", "value"
    )
    quantiles = percentile_approx(
        "value", [per_mille / 1000 for per_mille in per_milles], _QUANTILE_ACCURACY
    )
    metrics = values.groupBy("metric").agg(
        count("*").alias("window_count"), quantiles.alias("quantiles")
    )
    pairs = explode(map_from_arrays(lit(list(per_milles)), "quantiles")).alias(
        "per_mille", "approx_value"
    )
    return metrics.select("*", pairs).select(
        "metric", "per_mille", "window_count", "approx_value"
    )


def approx_active_cards_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate daily and trailing 7-day active cards per country from HLL sketches stored by country and day.

    Rows already loaded into `output` are not aggregated again. A day that spans several loads has one sketch per load.
    """
    sketches = BatchTable(spark, output_path(spark, output, "days"))
    deliveries = read_deliveries(spark, data_dir)
    aggregates = count("*").alias("deliveries"), hll_sketch_agg(
        "card_key", SKETCH_BITS
    ).alias("sketch")
    load_daily_increments(
        sketches,
        deliveries,
        deliveries,
        lambda df: df.groupBy("day", "country").agg(*aggregates),
    )

    # Explode each daily sketch into the seven days whose trailing window includes it.
    exploded = sketches.read().withColumn(
        "day", explode(sequence(loaded_day(), loaded_day() + 6))
    )
    is_same_day = col("day") == loaded_day()
    rollup = exploded.groupBy(
        "country", date_from_unix_date(col("day").cast("int")).alias("arrival_day")
    ).agg(
        F.sum(when(is_same_day, col("deliveries"))).alias("deliveries"),
        hll_sketch_estimate(hll_union_agg(when(is_same_day, col("sketch")))).alias(
            "approx_cards"
        ),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_cards_7d"),
    )
    return rollup.where(col("deliveries").isNotNull())


def approx_window_merchants_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct merchants per card and hour using a stream with bounded per-card state."""
    payments = read_deliveries(spark, data_dir).select(
        "arrival_time", "card_key", "event_time", "merchant_id"
    )
    return run_replay(MerchantSketchStream, payments).hours.read()


def approx_hot_cards_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter keys in the input stream without keeping a counter for every key."""
    keys = read_table(spark, data_dir, "raw_messages").select("arrival_time", "msg_key")
    return run_replay(HotCardStream, keys).hot_cards()
