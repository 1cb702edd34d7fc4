"""Column names and data structures shared by all packages.

A *device* is keyed by building and device name, since device names are not unique across buildings.
A *series* is keyed by device and point name. *Text rows* hold an upload's raw values before
cleaning: ``file_id``, ``row_no`` and the five ``RAW_COLUMNS``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

DEVICE_KEY = ["building", "device"]
SERIES_KEY = [*DEVICE_KEY, "point_name"]
FILE_DEVICE_KEY = ["file_id", *DEVICE_KEY]
FILE_SERIES_KEY = ["file_id", *SERIES_KEY]

# Maps each required upload header to its internal column name.
REQUIRED_COLUMNS = {
    "building": "building",
    "device": "device",
    "timestamp": "time_text",
    "pointName": "point_name",
    "value": "value_text",
}
RAW_COLUMNS = list(REQUIRED_COLUMNS.values())

# Default points for wide tables, mapped to their output column names.
MAIN_POINTS = {"kW": "kw", "kWh": "kwh", "PF": "pf", "Temperature": "temperature"}


@dataclass(frozen=True)
class UploadBatch:
    """A batch of uploaded files, split into raw text rows.

    ``files`` has one row per file: ``file_id`` (higher is more recent) and ``file_name``, and
    optionally ``header_names``, ``read_error`` and ``modified_at``. Rows from unlisted files are
    ignored. If ``files`` is omitted, the batch includes every file referenced in ``rows``.
    """

    rows: DataFrame
    files: DataFrame | None = None


class InputError(ValueError):
    """Raised when a job's input cannot be processed at all."""
