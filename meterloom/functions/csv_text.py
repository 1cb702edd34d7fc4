"""CSV formatting for rows with a variable number of fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(text: Column) -> Column:
    """Quote and escape a string as a CSV field; null becomes an empty field."""
    escaped = F.replace(text, F.lit('"'), F.lit('""'))
    return F.concat_ws("", F.lit('"'), escaped, F.lit('"'))


def csv_line(fields: Column) -> Column:
    """Format an array of strings as a newline-terminated CSV line with every field quoted."""
    return F.concat(F.array_join(F.transform(fields, quote), ","), F.lit("\n"))
