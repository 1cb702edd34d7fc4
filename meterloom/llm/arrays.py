"""Search and scan operations on array columns, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in the body uses it."""
    return F.transform(F.array(value), body)[0]


def lower_bound(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""

    def step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    bits = F.sequence(F.log2(F.size(sorted_array) + 1).cast("int"), F.lit(0))
    return F.aggregate(bits, F.lit(0), step)


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array without nulls.

    The identity element of ``merge`` must be 0. Appending to an accumulator would copy it for every
    element, so the scan uses O(log n) passes, each doubling the range that an element covers.
    """

    def scan_step(acc: Column, bit: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), bit)
        return F.transform(
            acc, lambda x, i: merge(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    bits = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
    return F.aggregate(bits, values, scan_step)
