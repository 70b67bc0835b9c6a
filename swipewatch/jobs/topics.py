"""Batch jobs over stored logs of the output topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from swipewatch.operators.messages import read_processed, route_by_topic
from swipewatch.operators.ranking import deduplicate_with_aggregates
from swipewatch.operators.tallies import (
    to_partial_counts,
    get_latest_alert_metrics,
    merge_partial_counts,
    summarize_counts,
)
from swipewatch.settings import ARRIVAL_ORDER, Topics
from swipewatch.sources.folders import materialize
from swipewatch.sources.loads import load_daily_increments
from swipewatch.sources.outputs import UpsertTable, replace_tables


def summarise_topics(
    messages: DataFrame, output_dir: str, topics: Topics = Topics()
) -> dict[str, DataFrame]:
    """Write and return a one-row `summary` of the alert and reject topics, and the latest metrics for all `alerts`."""
    counts = materialize(
        merge_partial_counts(to_partial_counts(route_by_topic(messages, topics))),
        "alerts",
    )
    return replace_tables(
        output_dir,
        summary=summarize_counts(counts),
        alerts=get_latest_alert_metrics(counts),
    )


def compact_log(messages: DataFrame) -> DataFrame:
    """Apply broker-style log compaction to one topic, adding the number of messages each row `superseded`.

    Keeps the highest offset per partition and key, unless it is a tombstone (null value), which deletes the key.
    """
    keyed_messages = messages.where(col("msg_key").isNotNull())
    order_cols = ["msg_offset", "record_id"]
    latest = deduplicate_with_aggregates(
        keyed_messages,
        ["partition_id", "msg_key"],
        order_cols,
        last=True,
        superseded=count("*") - 1,
    )
    return latest.where(col("msg_value").isNotNull())


def _merge_deliveries(events: DataFrame, *within: str) -> DataFrame:
    aggregates = {
        "first_arrival": F.min("first_arrival"),
        "deliveries": F.sum("deliveries"),
    }
    return deduplicate_with_aggregates(
        events, [*within, "event_id"], ARRIVAL_ORDER, last=True, **aggregates
    )


class EventTable(UpsertTable):
    """The latest delivery of each event, with its full payload, `first_arrival` time and `deliveries` count."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, _merge_deliveries, "deliveries")

    def load(self, messages: DataFrame, topics: Topics = Topics()) -> None:
        """Upsert valid events from output messages that have not been loaded yet, one UTC day per commit."""
        self._claim_kind()
        delivery_cols = {"first_arrival": col("arrival_time"), "deliveries": lit(1)}
        events = read_processed(messages, topics)
        processed_log = messages.where(col("topic") == topics.processed)
        load_daily_increments(
            self.changes,
            events.withColumns(delivery_cols),
            processed_log,
            lambda df: _merge_deliveries(df, "day"),
        )
