"""Helpers that pass rows and prior state to the folds used for late event detection and deduplication.

Prior state, from either the last micro-batch or the previous segment of a hot key, is passed as a
*seed*: an extra row with null ordering columns, which sorts first in its group and so initializes
the fold. This avoids a join, which a hot key would skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.types import StructField, StructType

from swipewatch.functions.clock import MICROS_PER_SECOND
from swipewatch.operators.folds import EXPIRY, MIN_TIMESTAMP, NOW
from swipewatch.settings import Limits

# A timestamp earlier than any real one, so that no state expires.
_FROZEN_CLOCK = MIN_TIMESTAMP // 2


def clock_columns(limits: Limits, ttl_seconds: Column | int) -> dict[str, Column]:
    """Build the columns for the clock time at a row's arrival and the expiry time of its state."""
    return {
        NOW: unix_micros("arrival_time") if limits.expiring else lit(_FROZEN_CLOCK),
        EXPIRY: unix_micros("event_time") + ttl_seconds * MICROS_PER_SECOND,
    }


def add_seed_rows(df: DataFrame, seeds: DataFrame) -> DataFrame:
    """Append seed rows, filling missing columns with nulls."""
    return df.unionByName(
        seeds.withColumn(NOW, lit(MIN_TIMESTAMP)), allowMissingColumns=True
    )


def drop_seed_rows(df: DataFrame) -> DataFrame:
    """Remove the seed rows from a fold's output."""
    return df.where(col(NOW) != MIN_TIMESTAMP)


def extend_schema(df: DataFrame, ddl: str) -> StructType:
    """Build a fold's output schema: the columns of `df` followed by those in `ddl`."""
    fields = [*df.schema, *StructType.fromDDL(ddl)]
    return StructType([StructField(field.name, field.dataType) for field in fields])
