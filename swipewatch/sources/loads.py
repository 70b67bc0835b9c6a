"""Incremental loads from a growing log into a table, counting each row exactly once."""

import json
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    from_json,
    lit,
    struct,
    to_json,
    try_element_at,
    unix_micros,
)

from swipewatch.functions.clock import epoch_day, floor_div
from swipewatch.sources.outputs import BatchTable

# A batch id is day * LOADS_PER_DAY + the number of previous loads for that day.
LOADS_PER_DAY = 10**6

_LOAD_RANGE_FILE = "_span.json"
_POSITION_SCHEMA = "struct<micros long, record_id long>"
_RANGES_BY_DAY_SCHEMA = (
    f"map<string, array<struct<first {_POSITION_SCHEMA}, last {_POSITION_SCHEMA}>>>"
)


def load_daily_increments(
    table: BatchTable,
    df: DataFrame,
    source_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Append the rows of `df` that are not yet loaded, as one batch per UTC arrival day, oldest first.

    Each batch records the range of arrival positions it covers. A partially loaded day is therefore completed
    by the next load, whether that contains the whole day or only the remainder, and reruns are idempotent.
    All days are computed in one pass.

    Args:
        table: The target table.
        df: The rows to load, including their arrival position.
        source_df: The stored table that `df` derives from, without gaps within a day. Only positions are read.
        transform: Applied to the new rows before they are written. It must preserve the `day` column.
    """
    loaded_ranges = defaultdict(list)
    for batch_id in table.batches():
        loaded_ranges[batch_id // LOADS_PER_DAY].append(
            json.loads((table.batch_folder(batch_id) / _LOAD_RANGE_FILE).read_text())
        )
    day = epoch_day("arrival_time")
    position = struct(unix_micros("arrival_time").alias("micros"), "record_id")
    range_json = to_json(
        struct(F.min(position).alias("first"), F.max(position).alias("last"))
    )
    source_ranges = dict(source_df.groupBy(day).agg(range_json).collect())

    day_ranges = try_element_at(
        from_json(lit(json.dumps(loaded_ranges)), _RANGES_BY_DAY_SCHEMA),
        day.cast("string"),
    )
    is_loaded = exists(
        day_ranges, lambda bounds: position.between(bounds["first"], bounds["last"])
    ).eqNullSafe(True)
    increment = transform(df.where(~is_loaded).withColumn("day", day))
    staging = table.new_draft()
    table.schema = increment.drop("day").schema
    increment.write.partitionBy("day").parquet(staging.path)
    for day_id in staging.numbers("day"):
        (staging / f"day={day_id}" / _LOAD_RANGE_FILE).write_text(source_ranges[day_id])
        (staging / f"day={day_id}").move_to(
            table.batch_folder(day_id * LOADS_PER_DAY + len(loaded_ranges[day_id]))
        )
    staging.remove()


def loaded_day() -> Column:
    """Return the arrival day, in days since the epoch, of a row written by `load_daily_increments`."""
    return floor_div(col("batch"), LOADS_PER_DAY)
