"""Clean raw text rows: normalize null tokens, parse numbers and count dropped rows by reason."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.cells import (
    NULL_TOKENS,
    is_number,
    null_if_missing,
    parse_number,
)
from meterloom.model import RAW_COLUMNS, DEVICE_KEY
from meterloom.operators.columns import with_computed
from meterloom.operators.skew import prepare_for_skew_join
from meterloom.operators.timestamps import with_corrected_time, with_wall_time
from meterloom.options import DEFAULTS, Options


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all of the columns are non-null."""
    return reduce(and_, (F.isnotnull(name) for name in columns))


def normalize_nulls(
    df: DataFrame,
    columns: Sequence[str] = RAW_COLUMNS,
    tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Replace null tokens with nulls, even in identifiers: a building named ``NA`` becomes null."""
    return df.withColumns(
        {name: null_if_missing(F.col(name), tokens) for name in columns}
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str] = DEVICE_KEY) -> DataFrame:
    """Drop rows with a null key, which ``groupBy`` would otherwise collect into a null group."""
    return df.filter(all_not_null(keys))


def complete_rows(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Keep rows with no nulls or null tokens in any of the five raw columns."""
    has_no_null_tokens = reduce(
        and_, (~F.col(name).isin(*tokens) for name in RAW_COLUMNS)
    )
    return df.filter(all_not_null(RAW_COLUMNS) & has_no_null_tokens)


def with_reading(df: DataFrame) -> DataFrame:
    """Parse ``value_text`` into a numeric ``reading`` column, which is null if parsing fails."""
    return with_computed(df, "reading", parse_number(F.col("value_text")))


def parse_rows(df: DataFrame, options: Options = DEFAULTS) -> DataFrame:
    """Parse raw text rows without dropping any.

    Missing values become null, and ``reading``, ``wall_time``, ``utc_time`` and ``clock_status``
    are added.
    """
    cleaned_df = normalize_nulls(df, tokens=options.null_tokens)
    return with_corrected_time(with_wall_time(with_reading(cleaned_df)), options.clock)


def clean_rows(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Keep rows with a device key and replace ``value_text`` with ``reading`` and ``value_state``."""
    value_state = (
        F.when(F.isnull("value_text"), "missing")
        .when(F.isnull("reading"), "invalid")
        .otherwise("number")
    )
    keyed_df = drop_null_keys(normalize_nulls(df, tokens=tokens))
    return (
        with_reading(keyed_df).withColumn("value_state", value_state).drop("value_text")
    )


def profile_numeric_columns(
    df: DataFrame,
    columns: Sequence[str] = RAW_COLUMNS,
    tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Report whether all non-null values are numeric for each file and column.

    A single invalid value makes the whole column non-numeric; the first such value is reported.
    """

    def build_column_stats(name: str) -> Column:
        text = F.col(name)
        invalid_row_no = F.col(f"_offending_{name}")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(text).alias("present"),
            (F.count(text) - F.count(invalid_row_no)).alias("numbers"),
            (F.count(invalid_row_no) == 0).alias("is_numeric"),
            F.min(invalid_row_no).alias("first_bad_row"),
            F.min_by(text, invalid_row_no).alias("first_bad_text"),
        )

    invalid_row_columns = {
        f"_offending_{name}": F.when(~is_number(F.col(name)), F.col("row_no"))
        for name in columns
    }
    return (
        normalize_nulls(df, columns, tokens)
        .withColumns(invalid_row_columns)
        .groupBy("file_id")
        .agg(F.array(*map(build_column_stats, columns)).alias("tallies"))
        .select("file_id", F.inline("tallies"))
    )


def coerce_numeric_columns(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Cast each of the string ``columns`` to double if all of its non-null values are numeric.

    The output schema depends on the data, so this eagerly runs one aggregation.
    """
    cleaned_df = normalize_nulls(df, columns, tokens)
    parsed_columns = {name: parse_number(F.col(name)) for name in columns}
    is_numeric = cleaned_df.agg(
        *[
            (F.count(name) == F.count(parsed)).alias(name)
            for name, parsed in parsed_columns.items()
        ]
    ).first()
    return cleaned_df.withColumns(
        {name: parsed_columns[name] for name in columns if is_numeric[name]}
    )


def coerce_within_files(
    df: DataFrame,
    column_mapping: Mapping[str, str],
    tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Like ``coerce_numeric_columns``, but applied per file and with a fixed output schema.

    ``column_mapping`` maps each string column to a new double column. A file's values move to the
    new column if they are all numeric, and otherwise all stay in the string column. Missing values
    are null in both.
    """
    cleaned_df = normalize_nulls(df, list(column_mapping), tokens)
    numeric_checks = [
        F.bool_and(is_number(F.col(name))).alias(name) for name in column_mapping
    ]
    numeric_flags_df = cleaned_df.groupBy("file_id").agg(
        F.struct(*numeric_checks).alias("_all")
    )
    output_columns = {}
    for source, target in column_mapping.items():
        output_columns[target] = F.when(
            F.col("_all")[source], parse_number(F.col(source))
        )
        output_columns[source] = F.when(~F.col("_all")[source], F.col(source))
    return (
        cleaned_df.join(prepare_for_skew_join(numeric_flags_df), "file_id")
        .withColumns(output_columns)
        .drop("_all")
    )


def count_row_outcomes(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Count each file's rows as dropped (by first matching reason), merged duplicates or kept."""
    drop_rules = {
        "no_device": DEVICE_KEY,
        "no_time": ["time_text"],
        "no_point": ["point_name"],
        "no_value": ["value_text"],
    }
    drop_reason = F.coalesce(
        *[F.when(~all_not_null(columns), name) for name, columns in drop_rules.items()]
    )
    counts_df = (
        normalize_nulls(df, tokens=tokens)
        .groupBy(
            "file_id", drop_reason.alias("loss"), *DEVICE_KEY, "time_text", "point_name"
        )
        .count()
    )

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    return counts_df.groupBy("file_id").agg(
        F.sum("count").alias("source_rows"),
        *[
            sum_if(F.col("loss") == name, F.col("count")).alias(name)
            for name in drop_rules
        ],
        sum_if(F.isnull("loss"), F.col("count") - 1).alias("merged"),
        F.count_if(F.isnull("loss")).alias("cells"),
    )
