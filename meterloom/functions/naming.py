"""Naming of export folders and files, and name normalization for comparisons."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three files of an export folder: <stem>.csv, <stem>_units.csv and the log.
DATA_SUFFIX = ".csv"
UNITS_SUFFIX = "_units.csv"
LOG_NAME = "backfill_log.log"

# Supported input file extensions, matched case-insensitively.
INPUT_FORMATS = ("csv", "xlsx", "xls")

_EXPORT_FOLDER_PATTERN = r"\A(.+)_\d{4}-\d\d-\d\d_\d{4}-\d\d-\d\d\z"
_MAX_NAME_LENGTH = 255
_MAX_STEM_LENGTH = _MAX_NAME_LENGTH - len("_YYYY-MM-DD_YYYY-MM-DD")
_DIGEST_LENGTH = 64


def percent_encode(text: Column) -> Column:
    """Encode every UTF-8 byte outside ``A-Za-z0-9._-`` as ``%XX``, which escapes path separators."""
    form_encoded = F.url_encode(text)
    return F.replace(
        F.replace(form_encoded, F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A")
    )


def export_stem(building: Column, device: Column) -> Column:
    """Build a ``building_device`` stem that is safe to use in a file name.

    A stem too long for the file system is truncated and ends in ``~`` and a hash of the full stem.
    """
    stem = percent_encode(F.concat(building, F.lit("_"), device))
    prefix = F.substring(stem, 1, _MAX_STEM_LENGTH - _DIGEST_LENGTH - 1)
    return F.when(F.length(stem) <= _MAX_STEM_LENGTH, stem).otherwise(
        F.concat(prefix, F.lit("~"), F.sha2(stem, 256))
    )


def is_truncated(stem: Column) -> Column:
    """Check whether ``export_stem`` truncated a name; a ``~`` in the original would be encoded."""
    return stem.contains("~")


def export_folder(stem: Column, start_date: Column, end_date: Column) -> Column:
    """Build the folder name ``stem_start_end``, with dates formatted as ``YYYY-MM-DD``."""
    return F.concat_ws("_", stem, start_date.cast("string"), end_date.cast("string"))


def extract_folder_stem(folder: Column) -> Column:
    """Extract the stem from an export folder name; null for any other name."""
    return F.nullif(F.regexp_extract(folder, _EXPORT_FOLDER_PATTERN, 1), F.lit(""))


def input_format(path: Column) -> Column:
    """Return the lowercase extension of a supported input file; null for any other path."""
    extension = F.regexp_extract(path, rf"(?i)\.({'|'.join(INPUT_FORMATS)})\z", 1)
    return F.nullif(F.lower(extension), F.lit(""))


def normalize_name(name: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving other characters unchanged."""
    return F.translate(F.trim(name), string.ascii_uppercase, string.ascii_lowercase)
