"""Column expressions for parsing cell text and formatting numbers."""

import sys
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")

# Strings that spreadsheets and data loggers write for missing values. Matching is exact.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Exports format values like C's %.10g: ten significant digits without separators or trailing
# zeros, using scientific notation only outside this range.
_PLAIN_FROM, _PLAIN_BELOW = 1e-4, 1e10
_SCIENTIFIC_FORMAT = "0.#########E00"
_DECIMAL_FORMAT = "0.#############"
_DIGITS_AND_POINT = 11
# A subnormal double is an integer multiple of 2**-1074, which equals this mantissa times 10**-324.
_LEAST_DOUBLE = Decimal("4.94065645841246544177")
_LEAST_EXPONENT = -324

# Spark's cast alone would also accept Java literals such as 68F and 0x1p3.
_NUMBER_PATTERN = (
    r"\A *[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf|infinity)) *\z"
)


def null_if_missing(text: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Return null if ``text`` is one of the null tokens, otherwise ``text`` unchanged."""
    return F.when(~text.isin(*tokens), text)


def is_number(text: Column) -> Column:
    """Check whether ``text`` is a decimal number or infinity after removing all commas."""
    return F.replace(text, F.lit(",")).rlike(_NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a double, ignoring commas (``1,5`` is 15); return null if not numeric."""
    return F.when(is_number(text), F.replace(text, F.lit(",")).try_cast("double"))


def is_finite(value: Column) -> Column:
    """Check whether a double is neither infinite nor NaN, which Spark sorts above infinity."""
    return (value > -INFINITY) & (value < INFINITY)


def format_number(value: Column) -> Column:
    """Format a double exactly like C's ``%.10g``; return null for NaN.

    ``format_string`` would round the shortest decimal representation again, using half-up rounding.
    A decimal pattern rounds the binary value itself, provided whole numbers are passed as integers.
    """

    def apply_format(number: Column, pattern: str) -> Column:
        return F.call_function("format_number", number, F.lit(pattern))

    shortest_repr = value.cast("string")
    long_value = value.try_cast("long")
    scientific = F.when(
        long_value == value, apply_format(long_value, _SCIENTIFIC_FORMAT)
    ).otherwise(apply_format(value, _SCIENTIFIC_FORMAT))
    rounded = scientific.cast("double")
    exponent_prefix = F.when(F.abs(value) < 1, "e").otherwise("e+")
    # Java only produces enough digits of a subnormal to distinguish it from adjacent doubles.
    multiple = (value * 2.0**537 * 2.0**537).try_cast("decimal(16, 0)")
    mantissa, exponent = (
        F.substring_index(
            apply_format(multiple * F.lit(_LEAST_DOUBLE), _SCIENTIFIC_FORMAT), "E", side
        )
        for side in (1, -1)
    )
    subnormal = F.concat(
        mantissa, F.lit("e"), exponent.try_cast("int") + _LEAST_EXPONENT
    )
    return (
        F.when(
            ~is_finite(value), F.when(value == INFINITY, "inf").when(value < 0, "-inf")
        )
        .when((value != 0) & (F.abs(value) < sys.float_info.min), subnormal)
        .when(
            (F.length(shortest_repr) <= _DIGITS_AND_POINT)
            & ~shortest_repr.contains("E"),
            F.rtrim(F.rtrim(shortest_repr, F.lit("0")), F.lit(".")),
        )
        .when(
            (F.abs(rounded) >= _PLAIN_FROM) & (F.abs(rounded) < _PLAIN_BELOW),
            apply_format(rounded, _DECIMAL_FORMAT),
        )
        .otherwise(F.replace(scientific, F.lit("E"), exponent_prefix))
    )
