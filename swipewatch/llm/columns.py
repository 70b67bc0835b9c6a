"""Shared Spark helpers for the operators: document keys and UDFs over Arrow batches."""

import gc
import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from swipewatch.llm.batches import SLICE_BYTES, slices

MAX_BROADCAST_KEYS = 500_000
ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Made = TypeVar("Made")


def sanitised_text(text: Column | str = "text") -> Column:
    """Return the text column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(text, lit("")))


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Return each document's join `key`, its full sanitised `text`, and its original columns in the struct `row`.

    The key combines the id with a hash of the text. It is never null and sorts by id, so joins on it also
    work for rows with null or duplicate ids.
    """
    key = struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(sanitised_text()).alias("text_hash"),
    )
    return docs.select(
        key.alias("key"), sanitised_text().alias("text"), struct("*").alias("row")
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if `keys` has at most `MAX_BROADCAST_KEYS` rows, to avoid shuffling document text.

    `keys` should be materialized and hold only a few numeric values per row.
    """
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def cache_per_worker(
    spark: SparkSession, make: Callable[[], Made]
) -> Callable[[], Made]:
    """Return a getter that calls `make` once per Python worker and caches the result.

    Everything `make` references is broadcast, so it must be of bounded size. If the session has no Arrow
    batch byte limit, this sets one that fits in a slice, since larger batches are needlessly held in memory twice.
    """
    if spark.conf.get(ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(ARROW_BYTES_SETTING, SLICE_BYTES * 15 // 16)
    broadcast_cache = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(make)})

    def get_or_create() -> Made:
        cache = broadcast_cache.value
        if "made" not in cache:
            # A reused worker may still hold the previous operator's model and cache in a reference cycle.
            gc.collect()
            cache["made"] = pickle.loads(cache["recipe"])()
        return cache["made"]

    return get_or_create


def make_text_udf(
    spark: SparkSession,
    make: Callable[[], Callable[[pa.Array], pa.Array]],
    layout: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF over a text column, with return schema `layout`.

    The function built by `make` is cached per worker and receives Arrow arrays of about `max_bytes`.
    """
    get_processor = cache_per_worker(spark, make)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(get_processor(), slices(batch, max_bytes))

    return arrow_udf(process_batches, layout)
