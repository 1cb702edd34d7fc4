"""Source tables for the reports, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.storage import literal_path

SCHEMAS = {
    # Typed live readings. A redelivery reuses its reading_id; a correction gets a higher one.
    "meter_feed": (
        "reading_id bigint, building string, device string, wall_time timestamp_ntz, "
        "point_name string, reading double, received_at timestamp_ntz"
    ),
    # Uploads parsed into text fields but not cleaned. file_id is the processing order.
    "staged_files": (
        "file_id bigint, file_name string, header_names array<string>, received_at timestamp_ntz"
    ),
    "staged_rows": (
        "file_id bigint, row_no bigint, building string, device string, time_text string, "
        "point_name string, value_text string"
    ),
    # An upload directory's contents and a manually entered list of paths to process.
    "inbox_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "file_requests": "request_id bigint, file_path string",
    # Manually maintained reference data and overrides.
    "unit_overrides": "override_id bigint, point_name string, units string",
    "buildings": "building string, campus string, zone_name string",
    "devices": (
        "device_id bigint, building string, device string, device_kind string, parent_id bigint"
    ),
    "day_reviews": "review_id bigint, building string, device string, wall_date date, faulty int",
    # A long-format table from another domain.
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        literal_path(f"{data_dir}/{name}.parquet")
    )
