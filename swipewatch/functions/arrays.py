"""Two building blocks for expressions over arrays that SQL lacks: a local variable and a scan."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `body` uses it."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running results of an associative `combine` over an array without nulls.

    Appending inside `aggregate` would be quadratic. This doubles the reach of every element in each of
    logarithmically many passes (Hillis and Steele, 1986).
    """

    def double(partial: Column, reach: Column) -> Column:
        return transform(
            partial,
            lambda own, at: when(
                at >= reach, combine(get(partial, at - reach), own)
            ).otherwise(own),
        )

    def passes(given: Column) -> Column:
        powers = sequence(lit(0), ceil(log2(size(given) + 1)))
        return aggregate(
            transform(powers, lambda power: F.pow(2, power).cast("int")), given, double
        )

    return bind(values, passes)
