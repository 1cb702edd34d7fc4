"""Tests for null tokens, numeric parsing and export number formatting."""

import math
import random
import struct

from meterloom.functions.cells import (
    NULL_TOKENS,
    format_number,
    null_if_missing,
    parse_number,
)
from meterloom.operators.cleaning import coerce_numeric_columns
from tests.comparison import assert_rows, evaluate_column_function


def test_null_tokens_match_exactly(spark):
    non_null_values = ["none", " ", "NA ", "Na", "0", "007"]
    actual = evaluate_column_function(
        spark, null_if_missing, [*NULL_TOKENS, None, *non_null_values]
    )
    assert actual == [None] * 20 + non_null_values


def test_parse_number_strips_commas_and_surrounding_spaces(spark):
    cases = {
        "1,234.5": 1234.5,
        "1,5": 15,
        " 5 ": 5,
        ", 5,": 5,
        "5.": 5,
        "+.5": 0.5,
        "1e3": 1000,
        "2E-2": 0.02,
        "inf": math.inf,
        "-InFinity": -math.inf,
        "1e999": math.inf,
    }
    assert evaluate_column_function(spark, parse_number, list(cases)) == list(
        cases.values()
    )


def test_parse_number_returns_null_for_java_literals_and_invalid_text(spark):
    texts = [
        "72F",
        "1d",
        "0x1p3",
        "NaN",
        "5\n",
        "\t5",
        "1 000",
        "１２",
        ".",
        "1e",
        "-",
        ",",
        "",
        None,
    ]
    assert evaluate_column_function(spark, parse_number, texts) == [None] * len(texts)


def test_format_number_matches_c_printf(spark):
    rng = random.Random(0)
    values = [
        *(
            0.0,
            100.0,
            1e-4,
            0.00009999999999996,
            9999999999.5,
            1e10,
            1e22,
            1e23,
            2.0**63,
            math.inf,
        ),
        *(struct.unpack("d", rng.randbytes(8))[0] for _ in range(20_000)),
        *(round(rng.uniform(0, 10 ** rng.randint(0, 9)), 3) for _ in range(20_000)),
        *(
            float(f"{rng.randrange(10**9, 10**10)}5e{rng.randint(-20, 12)}")
            for _ in range(20_000)
        ),
        *(5e-324 * rng.randrange(2 ** rng.randint(1, 53)) for _ in range(5_000)),
        *(rng.randrange(2**20) / 2 ** rng.randint(1, 16) for _ in range(20_000)),
    ]
    values = [
        sign * value for value in values if not math.isnan(value) for sign in (1, -1)
    ]
    formatted = evaluate_column_function(spark, format_number, values, "double")
    assert [
        (value, text)
        for value, text in zip(values, formatted)
        if text != f"{value:.10g}"
    ] == []


def test_format_number_returns_null_for_nan_and_null(spark):
    assert evaluate_column_function(
        spark, format_number, [math.nan, None], "double"
    ) == [None, None]


def test_number_formatting_is_idempotent(spark):
    texts = ["1234.5", "1.234e-05", "0.3333333333", "1.23456789e+10", "-0", "-inf"]
    assert (
        evaluate_column_function(
            spark, lambda text: format_number(parse_number(text)), texts
        )
        == texts
    )


def test_coerces_column_only_if_all_non_missing_values_are_numeric(spark):
    df = spark.createDataFrame(
        [("1,000", "1,000", "007"), ("N/A", "72F", "008")],
        "clean string, dirty string, id string",
    )
    coerced_df = coerce_numeric_columns(df, ["clean", "dirty"])
    assert coerced_df.dtypes == [
        ("clean", "double"),
        ("dirty", "string"),
        ("id", "string"),
    ]
    assert_rows(coerced_df, [(1000.0, "1,000", "007"), (None, "72F", "008")])
