"""Kafka sources and sinks. Requires Spark's `spark-sql-kafka-0-10` package on the cluster."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipewatch.sources.tables import SCHEMAS

CONNECTOR = "kafka"
_PARTITION_BITS = 15
_BYTE_ARRAY_DESERIALIZER = "org.apache.kafka.common.serialization.ByteArrayDeserializer"
_LISTING_SETTINGS = {
    "key.deserializer": _BYTE_ARRAY_DESERIALIZER,
    "value.deserializer": _BYTE_ARRAY_DESERIALIZER,
    "allow.auto.create.topics": "false",
}


def open_client(spark: SparkSession, settings: dict[str, str]):
    """Create a `KafkaConsumer` using the Java client bundled with Spark's connector."""
    return getattr(spark._jvm, "org.apache.kafka.clients.consumer.KafkaConsumer")(
        settings
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message table schema.

    The record timestamp becomes the arrival time, so the topic should use `LogAppendTime`. The
    `record_id` is unique within a topic and increases with the offset.
    """
    partition = col("partition").cast("long")
    return records.select(
        (col("offset") * (1 << _PARTITION_BITS) + partition).alias("record_id"),
        "topic",
        partition.alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("arrival_time"),
        col("key").cast("string").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert `msg_key` and `msg_value` to the UTF-8 encoded `key` and `value` of Kafka records."""
    return messages.select(
        *(col(f"msg_{name}").cast("binary").alias(name) for name in ("key", "value"))
    )


@dataclass(frozen=True)
class Broker:
    """A Kafka cluster. `options`, such as security settings, are passed through to Spark's connector."""

    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def connection(self) -> dict[str, str]:
        """Return the connector options for connecting to this cluster."""
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    def subscription(self, topics: Sequence[str]) -> dict[str, str]:
        """Return the connector options for reading `topics` from the earliest offset."""
        return {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            **self.connection(),
        }

    def partitions(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Fetch the `topic` and `partition_id` of every partition of `topics`, including empty partitions."""
        options = self.connection().items()
        settings = {
            name.removeprefix("kafka."): value
            for name, value in options
            if name.startswith("kafka.")
        }
        with closing(open_client(spark, settings | _LISTING_SETTINGS)) as client:
            rows = [
                (topic, info.partition())
                for topic in topics
                for info in client.partitionsFor(topic) or []
            ]
        return spark.createDataFrame(rows, SCHEMAS["topic_partitions"])

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Read the messages currently in `topics` as a batch."""
        return from_kafka_records(
            spark.read.format(CONNECTOR).options(**self.subscription(topics)).load()
        )

    def stream(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        max_batch_messages: int | None = None,
    ) -> DataFrame:
        """Read `topics` as a stream. Offsets are tracked in the job's checkpoint."""
        reader = spark.readStream.format(CONNECTOR).options(**self.subscription(topics))
        if max_batch_messages is not None:
            reader = reader.option("maxOffsetsPerTrigger", max_batch_messages)
        return from_kafka_records(reader.load())


@dataclass(frozen=True)
class TopicSink:
    """A Kafka sink with at-least-once delivery; stable message keys let consumers deduplicate.

    If `order` is set, each key's messages are sent in that order, which requires a single producer per key.
    """

    broker: Broker
    topic: str
    encode: Callable[[DataFrame], DataFrame]
    order: Sequence[str] = ()

    def records(self, df: DataFrame) -> DataFrame:
        """Encode `df` as Kafka records ready to send."""
        messages = self.encode(df)
        if self.order:
            messages = messages.repartition("msg_key").sortWithinPartitions(
                "msg_key", *self.order
            )
        return to_kafka_records(messages)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch to the topic."""
        self.records(df).write.save(
            format=CONNECTOR,
            mode="append",
            topic=self.topic,
            **self.broker.connection(),
        )
