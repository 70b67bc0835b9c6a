"""Input table schemas, and batch and streaming readers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

SCHEMAS = {
    "raw_messages": (
        "record_id long, partition_id long, msg_offset long, arrival_time timestamp, msg_key string, msg_value binary"
    ),
    "card_payments": (
        "record_id long, arrival_time timestamp, schema_version string, event_id string, card_key string,"
        " event_time timestamp, customer_id string, merchant_id string, amount long, currency string,"
        " country string, channel string, status string, extras string"
    ),
    "output_messages": (
        "record_id long, topic string, partition_id long, msg_offset long, arrival_time timestamp,"
        " msg_key string, msg_value string"
    ),
    "event_lines": "file_name string, line_no long, line_text string",
    "payment_verdicts": "verdict_id long, event_id string, decided_at timestamp, is_fraud boolean",
    "topic_partitions": "topic string, partition_id long",
    "rule_settings": (
        "rule_id long, alert_type string, metric string, window_seconds long, threshold long,"
        " is_inclusive boolean, is_enabled boolean"
    ),
}
SCHEMAS |= {
    "run_inputs": f"{SCHEMAS['raw_messages']}, broker_time timestamp",
    "run_outputs": SCHEMAS["output_messages"],
    "rule_editions": f"setting_id long, effective_at timestamp, {SCHEMAS['rule_settings']}",
}

PARSING_TASKS_SETTING = "spark.swipewatch.parsingTasks"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name` under `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` using its schema in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like `read_table`, with optional repartitioning for jobs that parse every payload.

    By default, payloads are parsed without a shuffle. If a table has too few row groups to use all cores,
    set `PARSING_TASKS_SETTING` to repartition it first.
    """
    df = read_table(spark, data_dir, name)
    num_partitions = spark.conf.get(PARSING_TASKS_SETTING, None)
    return df if num_partitions is None else df.repartition(int(num_partitions))


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, so that reading it starts no Python worker."""
    structs = array(
        *(struct(*map(lit, row)).cast(StructType.fromDDL(schema)) for row in rows)
    )
    return spark.range(1, numPartitions=1).select(inline(structs))


def stream_folder(
    spark: SparkSession, path: str, schema: StructType | str, **options: int
) -> DataFrame:
    """Read the Parquet files under `path` as a stream. Files must be added in arrival order.

    `options`, such as `maxBytesPerTrigger`, are passed through to Spark's file source.
    """
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **options)
        .parquet(path)
    )
