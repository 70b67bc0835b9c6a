from datetime import datetime

from pyspark.sql.functions import col, lit, timestamp_seconds

from swipewatch.functions import clock
from swipewatch.sources.tables import literal_table
from tests.support import model
from tests.support.data import assert_same_rows

# Covers pre-epoch timestamps, the Gregorian calendar cutover, and both sides of the test time zone's DST transitions.
TIMES = [
    "0002-01-01T00:00:00.000000Z",
    "1582-10-10T12:00:00.000000Z",
    "1969-12-31T23:59:59.999999Z",
    "1970-01-01T00:00:00.000000Z",
    "2025-03-09T05:29:59.000001Z",
    "2025-11-02T04:10:07.500000Z",
    "2025-11-02T05:10:07.500000Z",
]


def test_time_arithmetic_uses_utc_and_floors_pre_epoch_timestamps(spark):
    timestamp_col = col("text").cast("timestamp")
    actual_df = literal_table(spark, [(text,) for text in TIMES], "text string").select(
        clock.format_utc(timestamp_col, with_micros=True),
        clock.format_utc(timestamp_col),
        clock.floor_time(timestamp_col, 7),
        clock.add_seconds(timestamp_col, 3600),
        clock.utc_date(timestamp_col),
        clock.millis_between(timestamp_seconds(lit(0)), timestamp_col),
    )
    expected = [
        (
            text,
            model.format_iso(ts),
            model.floor_time(ts, 7),
            ts + model.seconds(3600),
            ts.date(),
            model.to_millis(ts - model.EPOCH),
        )
        for text, ts in zip(TIMES, map(datetime.fromisoformat, TIMES), strict=True)
    ]
    assert_same_rows(actual_df, expected)
