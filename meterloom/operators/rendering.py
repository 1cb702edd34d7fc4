"""Render an export's data lines, units file and log as text.

Every device has its own header, so there is no table-wide pivot. Each reading is assigned a
position in its export's header, and lines are assembled from the populated positions.
Functions that return a column apply to the rows of an export plan.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.cells import format_number
from meterloom.functions.clock import Clock, time_label
from meterloom.functions.csv_text import csv_line, quote
from meterloom.functions.naming import DATA_SUFFIX, UNITS_SUFFIX
from meterloom.model import FILE_DEVICE_KEY
from meterloom.operators.columns import with_computed
from meterloom.operators.timestamps import with_corrected_time, with_wall_time

# Header names and log messages that downstream consumers depend on.
TIME_HEADER = "timestamp"
UNITS_HEADER = ["Device Id", "Field Name", "Units"]
_INPUT_MESSAGE = "Input File Path: %s"
_ACTION_MESSAGE = "Action Performed: Pivoting and Timestamp Formatting"
_OUTPUT_MESSAGE = "Output File Path: %s, Date Range: %s to %s"
_UNITS_MESSAGE = "Output Unit File Path: %s"
_UNKNOWN_MESSAGE = (
    "The following field(s) is not recognized: %s. "
    "Please review and add units if the field(s) is valid."
)

_EMPTY_FIELD = ',""'
_MAX_LABEL_AND_VALUE_BYTES = 56


def exported_points() -> Column:
    """Return the point names in the data file header, sorted by Unicode code point."""
    return F.sort_array(F.filter("points", lambda point: point.exported).point_name)


def data_bytes_bound() -> Column:
    """Aggregate a device's series profiles into an upper bound on its data size in bytes.

    Assumes the worst case of one line per reading.
    """
    max_line_bytes = _MAX_LABEL_AND_VALUE_BYTES + len(_EMPTY_FIELD) * F.count("*")
    return F.sum("complete_rows") * max_line_bytes


def header_line() -> Column:
    """Render the CSV header of the data file."""
    return csv_line(F.array_prepend(exported_points(), TIME_HEADER))


def units_text() -> Column:
    """Render the units file, including points that have no values."""
    lines = F.transform(
        "points",
        lambda point: csv_line(F.array("device", point.point_name, point.units)),
    )
    return F.concat(csv_line(F.lit(UNITS_HEADER)), F.array_join(lines, ""))


def log_messages() -> Column:
    """Build an array of log entries with ``seq``, ``severity`` and ``message`` fields.

    Includes a warning if the export has unknown points.
    """
    stem_path = F.concat_ws("/", "folder", "stem")
    dates = F.col("start_date").cast("string"), F.col("end_date").cast("string")
    unknown_names = F.filter("points", lambda point: point.units.isNull()).point_name
    warning = F.format_string(_UNKNOWN_MESSAGE, F.array_join(unknown_names, ", "))
    messages = [
        ("INFO", F.format_string(_INPUT_MESSAGE, "file_name")),
        ("INFO", F.lit(_ACTION_MESSAGE)),
        (
            "INFO",
            F.format_string(
                _OUTPUT_MESSAGE, F.concat(stem_path, F.lit(DATA_SUFFIX)), *dates
            ),
        ),
        (
            "INFO",
            F.format_string(_UNITS_MESSAGE, F.concat(stem_path, F.lit(UNITS_SUFFIX))),
        ),
        ("WARNING", F.when(F.size(unknown_names) > 0, warning)),
    ]
    entries = [
        F.struct(
            F.lit(seq).alias("seq"),
            F.lit(severity).alias("severity"),
            text.alias("message"),
        )
        for seq, (severity, text) in enumerate(messages, start=1)
    ]
    return F.filter(F.array(*entries), lambda entry: entry.message.isNotNull())


def log_text() -> Column:
    """Render the log file."""
    lines = F.transform(
        log_messages(),
        lambda entry: F.format_string("%s: %s\n", entry.severity, entry.message),
    )
    return F.array_join(lines, "")


def warned_fields(log: Column) -> Column:
    """Extract the list of unknown points from log text, or null if there is no warning."""
    pattern = "(?s)\nWARNING: " + re.escape(_UNKNOWN_MESSAGE) % "(.*)" + r"\n\z"
    return F.nullif(F.regexp_extract(log, pattern, 1), F.lit(""))


def build_folder_metadata(
    plan: DataFrame, part_files: Column | None = None
) -> DataFrame:
    """Build each export's ``head`` metadata: its folder, stem, header, units file and log.

    ``part_files`` lists the files containing the data lines, if already written. The metadata is
    serialized as JSON because it shares a DataFrame with the field rows, and a mostly null struct
    is slow to convert to Arrow.
    """
    metadata = F.struct(
        "folder",
        "stem",
        header_line().alias("header"),
        units_text().alias("units"),
        log_text().alias("log"),
        (F.array().cast("array<string>") if part_files is None else part_files).alias(
            "parts"
        ),
    )
    return plan.select(*FILE_DEVICE_KEY, "export_id", F.to_json(metadata).alias("head"))


def average_fields(readings: DataFrame) -> DataFrame:
    """Average readings into one value per CSV field, grouping by all other columns."""
    group_keys = [name for name in readings.columns if name != "reading"]
    return readings.groupBy(*group_keys).agg(F.avg("reading").alias("reading"))


def select_headers(plan: DataFrame) -> DataFrame:
    """Select the export keys and headers required by ``with_field_positions``."""
    return plan.select(*FILE_DEVICE_KEY, "export_id", exported_points().alias("header"))


def with_field_positions(fields: DataFrame, headers: DataFrame) -> DataFrame:
    """Keep the fields in the given headers, adding their ``position`` and the header ``width``.

    Rows without a point name, such as metadata rows, are kept with a null position.
    """
    position = F.array_position("header", F.col("point_name")).cast("int") - 1
    positioned = fields.join(headers, FILE_DEVICE_KEY).withColumns(
        {"position": position, "width": F.size("header")}
    )
    return positioned.filter(~F.col("position").eqNullSafe(-1)).drop(
        "header", "point_name"
    )


def render_fields(fields: DataFrame, line_key: str, clock: Clock) -> DataFrame:
    """Render each field as ``text``, sorted within partitions to concatenate into CSV lines.

    Each fragment includes the empty fields before it. The first in a line also includes the
    timestamp label, and the last includes the trailing empty fields and newline.

    ``line_key`` is the source timestamp column, ``time_text`` or ``wall_time``. Two formats of the
    same instant therefore produce separate lines, as do different times in the ambiguous DST hour,
    even though their labels are empty.
    """
    position = F.col("position")
    previous = F.col("previous")
    empty_field = F.lit(_EMPTY_FIELD)
    # The device key is redundant with export_id, but tells Spark that a line is in one partition.
    partition_keys = ["export_id", "line_key", *FILE_DEVICE_KEY]
    line_window = Window.partitionBy(*partition_keys).orderBy(position)
    windowed = fields.withColumn("line_key", F.col(line_key)).withColumns(
        {
            "previous": F.lag(position, default=-1).over(line_window),
            "ends_line": F.isnull(F.lead(position).over(line_window)),
        }
    )
    sorted_fields = windowed.sortWithinPartitions(*partition_keys, position)
    # Keep the timestamp only on the first field so it is parsed and corrected once per line.
    masked = sorted_fields.withColumn(line_key, F.when(previous < 0, F.col(line_key)))
    corrected = with_corrected_time(with_wall_time(masked), clock)
    line_suffix = F.concat(
        F.repeat(empty_field, F.col("width") - position - 1), F.lit("\n")
    )
    text = F.concat(
        F.when(previous < 0, quote(F.col("label"))).otherwise(""),
        F.repeat(empty_field, position - previous - 1),
        F.lit(","),
        quote(format_number(F.col("reading"))),
        F.when(F.col("ends_line"), line_suffix).otherwise(""),
    )
    labelled = with_computed(
        corrected, "label", time_label(F.col("utc_time"), clock.zone)
    )
    return labelled.withColumn("text", text)
