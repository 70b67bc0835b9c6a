"""Graph reports on linked cards and risk propagation from confirmed fraud to other cards and merchants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from swipewatch.operators.graph import (
    find_card_groups,
    find_nearest_seeds,
    propagate_risk,
)
from swipewatch.plans.history import read_history, read_labelled_history
from swipewatch.sources.folders import materialize


def _read_labelled_edges(
    spark: SparkSession, data_dir: str, entity_column: str
) -> DataFrame:
    """Return distinct edges between cards and `entity_column`, flagged if any payment on the edge was fraud."""
    by_edge = read_labelled_history(spark, data_dir).groupBy("card_key", entity_column)
    return materialize(
        by_edge.agg((count_if("is_fraud") > 0).alias("is_fraud")), "links"
    )


def linked_card_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of cards linked by shared customers, so one alert can expose a whole fraud ring."""
    return find_card_groups(
        materialize(
            read_history(spark, data_dir).select("card_key", "customer_id").distinct(),
            "links",
        )
    )


def hops_to_fraud_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's hop count through shared customers to the nearest card with confirmed fraud."""
    edges = _read_labelled_edges(spark, data_dir, "customer_id")
    nearest_seeds = find_nearest_seeds(
        edges.drop("is_fraud"), edges.where("is_fraud").select("card_key").distinct()
    )
    cards = edges.select("card_key").distinct().join(nearest_seeds, "card_key", "left")
    return cards.withColumnRenamed("nearest", "nearest_fraud_card")


def merchant_risk_spread(
    spark: SparkSession, data_dir: str, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Rank merchants by the risk propagated from cards with confirmed fraud."""
    return propagate_risk(
        _read_labelled_edges(spark, data_dir, "merchant_id"), steps, damping
    )
