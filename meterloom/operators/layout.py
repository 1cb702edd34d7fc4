"""Output folders and column layouts for exports. An *export* is one device in one valid file."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.clock import PACIFIC, Clock, local_date
from meterloom.functions.naming import export_folder, export_stem
from meterloom.model import (
    RAW_COLUMNS,
    DEVICE_KEY,
    FILE_DEVICE_KEY,
    FILE_SERIES_KEY,
    SERIES_KEY,
)
from meterloom.operators.cleaning import all_not_null, drop_null_keys, normalize_nulls
from meterloom.operators.skew import prepare_for_skew_join, with_group_aggregates
from meterloom.operators.validation import (
    merge_profiles,
    profile_rows,
    get_valid_file_ids,
)
from meterloom.options import DEFAULTS, Options
from meterloom.workspace import materialize

# When exports share a folder, keep the one that sorts highest by these columns. Nothing is merged.
_PRECEDENCE = ["file_id", "building"]


def distinct_points(df: DataFrame, options: Options = DEFAULTS) -> DataFrame:
    """Return the distinct points per file and device, with ``first_row`` and ``complete_rows``."""
    return (
        drop_null_keys(normalize_nulls(df, tokens=options.null_tokens), SERIES_KEY)
        .groupBy(*FILE_SERIES_KEY)
        .agg(
            F.min("row_no").alias("first_row"),
            F.count_if(all_not_null(RAW_COLUMNS)).alias("complete_rows"),
        )
    )


def with_positions(points: DataFrame) -> DataFrame:
    """Add each point's position in the units and data files to the output of ``distinct_points``.

    A point without a complete row gets no column in the data file.
    """
    device_window = Window.partitionBy(*FILE_DEVICE_KEY)
    is_exported = F.col("complete_rows") > 0
    column_position = (
        F.count_if(is_exported).over(device_window.orderBy("point_name")).cast("int")
    )
    return points.withColumns(
        {
            "units_position": F.row_number().over(device_window.orderBy("first_row")),
            "column_position": F.when(is_exported, column_position),
        }
    )


def collect_points() -> Column:
    """Aggregate a device's series profiles into an array of points, ordered by first appearance.

    Requires a ``units`` column. The array size depends on the number of points, not the row count.
    """
    is_exported = (F.col("complete_rows") > 0).alias("exported")
    point = F.struct("first_row", "point_name", "units", is_exported)
    return F.sort_array(F.collect_list(F.when(F.isnotnull("point_name"), point))).alias(
        "points"
    )


def with_folder(devices: DataFrame, clock: Clock = PACIFIC) -> DataFrame:
    """Add ``start_date``, ``end_date``, ``stem`` and ``folder`` to device profiles.

    Dates are local and computed after the clock shift, so a last reading at 23:45 puts
    ``end_date`` on the next day.
    """
    return devices.withColumns(
        {
            "start_date": local_date(F.col("first_time"), clock.zone),
            "end_date": local_date(F.col("last_time"), clock.zone),
            "stem": export_stem(F.col("building"), F.col("device")),
        }
    ).withColumn(
        "folder", export_folder(F.col("stem"), F.col("start_date"), F.col("end_date"))
    )


def list_exports(
    df: DataFrame, *extra_aggs: Column, options: Options = DEFAULTS
) -> DataFrame:
    """Return each export in the text rows with its profile, dates, folder and ``extra_aggs``."""
    devices = materialize(
        merge_profiles(profile_rows(df, options), FILE_DEVICE_KEY, *extra_aggs)
    )
    valid_ids = prepare_for_skew_join(get_valid_file_ids(devices))
    return with_folder(
        drop_null_keys(devices).join(valid_ids, "file_id", "left_semi"), options.clock
    )


def latest_exports(exports: DataFrame) -> DataFrame:
    """Deduplicate exports by folder, keeping the one with the highest precedence."""
    folder_window = Window.partitionBy("folder").orderBy(*map(F.desc, _PRECEDENCE))
    ranked = exports.withColumn("_rank", F.row_number().over(folder_window))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def with_survivor_flag(exports: DataFrame) -> DataFrame:
    """Add ``survives``, which is true for the highest-precedence export in each folder."""
    precedence = F.struct(*_PRECEDENCE)
    with_max = with_group_aggregates(
        exports, ["folder"], spread_by="file_id", _winner=(F.max, precedence)
    )
    return with_max.withColumn("survives", precedence == F.col("_winner")).drop(
        "_winner"
    )


def find_colliding_devices(df: DataFrame, options: Options = DEFAULTS) -> DataFrame:
    """Find devices whose concatenated names collide, such as (X_Y, Z) and (X, Y_Z)."""
    devices = (
        drop_null_keys(normalize_nulls(df, DEVICE_KEY, options.null_tokens))
        .groupBy(*DEVICE_KEY)
        .agg(F.count_distinct("file_id").alias("files"))
        .withColumn("stem", F.concat_ws("_", *DEVICE_KEY))
    )
    # Window partitions stay small: a stem maps to at most one device per underscore it contains.
    device_count = F.count("*").over(Window.partitionBy("stem")).alias("sharing")
    return devices.select(*DEVICE_KEY, "stem", device_count, "files").filter(
        F.col("sharing") > 1
    )
