"""Event deduplication, deduplication horizon tuning and detection of conflicting duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    greatest,
    sha2,
    struct,
    when,
)

from swipewatch.operators.dedup import flag_duplicates_by_horizon
from swipewatch.operators.hot_keys import KeySplit, opening, salted_join
from swipewatch.operators.ranking import deduplicate_with_aggregates
from swipewatch.operators.sweeps import aggregate_by_scenario
from swipewatch.plans.history import read_deliveries
from swipewatch.settings import ARRIVAL_ORDER, Limits
from swipewatch.sources.folders import materialize
from swipewatch.streaming.replay import run_replay
from swipewatch.streaming.screening import DedupStream


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first delivery of each event with the number of duplicates dropped."""
    payload_columns = "card_key", "event_time", "amount", "status", "extras"
    payments = read_deliveries(spark, data_dir).select(
        "event_id", *ARRIVAL_ORDER, *payload_columns
    )
    return deduplicate_with_aggregates(
        payments, ["event_id"], ARRIVAL_ORDER, dropped_copies=count("*") - 1
    ).drop("arrival_time")


def dedup_horizon_stream(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Deduplicate the payment stream, keeping each event id in state only for the deduplication horizon."""
    deduplicated = run_replay(
        DedupStream, read_deliveries(spark, data_dir), limits=limits
    ).kept.read()
    return deduplicated.select(
        "record_id", "event_id", "card_key", "event_time", "amount"
    )


def dedup_horizon_sweep(
    spark: SparkSession,
    data_dir: str,
    horizons_seconds: Sequence[int] = (60, 300, 600, 3600, 86_400),
) -> DataFrame:
    """Report the count and total amount of duplicates that each candidate horizon would miss."""
    payments = read_deliveries(spark, data_dir).select(
        *ARRIVAL_ORDER, "event_id", "event_time", "amount"
    )
    # An event delivered once is kept under every horizon, so only repeated events need evaluating.
    repeated_ids = payments.groupBy("event_id").count().where(col("count") > 1)
    copies = materialize(
        salted_join(payments, repeated_ids, ["event_id"], ["record_id"], "left_semi"),
        "copies",
    )
    redeliveries = flag_duplicates_by_horizon(copies, horizons_seconds).where(
        ~col("is_first")
    )
    is_missed = ~col("is_duplicate")
    outcomes = aggregate_by_scenario(
        redeliveries,
        "horizon_seconds int",
        {(horizon,): col("horizon_seconds") == horizon for horizon in horizons_seconds},
        dropped=count_if(~is_missed),
        leaked=count_if(is_missed),
        leaked_amount=F.sum(when(is_missed, col("amount"))),
    )
    retained_count = (payments.agg(count("*")).scalar() - col("dropped")).alias("kept")
    return outcomes.select(
        "horizon_seconds", retained_count, "dropped", "leaked", "leaked_amount"
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates whose payload differs from the first delivery, a conflict that deduplication would hide."""
    # The unknown fields in `extras` can be large, so shuffle and compare their hash instead.
    payments = read_deliveries(spark, data_dir).withColumn(
        "extras", sha2("extras", 256)
    )
    payload_columns = sorted(set(payments.columns) - {"event_id", *ARRIVAL_ORDER})
    split = KeySplit.plan(payments, ["event_id"], ARRIVAL_ORDER)
    with_first = split.running(
        payments, first=opening(struct("record_id", *payload_columns))
    )
    change_flags = {
        name: ~col(name).eqNullSafe(col("first")[name]) for name in payload_columns
    }
    return with_first.where(greatest(*change_flags.values())).select(
        "record_id",
        "event_id",
        col("first.record_id").alias("first_record_id"),
        array_compact(
            array(*(when(changed, name) for name, changed in change_flags.items()))
        ).alias("changed"),
        (col("amount") - col("first.amount")).alias("amount_change"),
    )
