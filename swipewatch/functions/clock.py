"""UTC time arithmetic. All calculations are epoch-based and independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    upper,
    when,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3600
DAY = 86_400

# UTC timestamps like 2025-03-04T05:06:07Z. The lenient pattern allows one-digit fields and ignores case.
UTC_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ"
_LENIENT_PATTERN = r"(?i)(?!0000)\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?Z"


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding down for negative values too."""
    return call_function("div", value - pmod(value, divisor), lit(divisor))


def floor_time(timestamp: Column | str, seconds: Column | int) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned interval of length `seconds`."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, seconds))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to `timestamp`, unaffected by daylight saving transitions."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in milliseconds, rounded down."""
    return floor_div(unix_micros(end) - unix_micros(start), 1000)


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of whole UTC days since 1970-01-01."""
    return floor_div(unix_seconds(timestamp), DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of `timestamp`."""
    return date_from_unix_date(epoch_day(timestamp))


def format_utc(timestamp: Column | str, with_micros: bool = False) -> Column:
    """`time` written like 2025-03-04T05:06:07Z, optionally with six decimals."""

    def zero_pad(value: Column, width: int = 2) -> Column:
        return lpad(value.cast("int").cast("string"), width, "0")

    second_of_day = pmod(unix_seconds(timestamp), DAY)
    fields = (
        zero_pad(second_of_day / HOUR),
        zero_pad(second_of_day % HOUR / MINUTE),
        zero_pad(second_of_day % MINUTE),
    )
    parts = [utc_date(timestamp).cast("string"), lit("T"), concat_ws(":", *fields)]
    if with_micros:
        parts += [
            lit("."),
            zero_pad(pmod(unix_micros(timestamp), MICROS_PER_SECOND), 6),
        ]
    return concat(*parts, lit("Z"))


def parse_utc(text: Column, lenient: bool = False) -> Column:
    """The instant written like 2025-03-04T05:06:07Z, or null if the text is no such real time.

    With `lenient`, fields after the year may have one digit and T and Z may be lower case.
    """
    pattern = _LENIENT_PATTERN if lenient else UTC_PATTERN
    return when(text.rlike(rf"\A{pattern}\z"), upper(text).try_cast("timestamp"))
