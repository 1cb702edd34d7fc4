"""Cross-file audits: conflicts, duplicates, point set drift and linked files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.clock import local_date
from meterloom.model import RAW_COLUMNS, DEVICE_KEY, FILE_DEVICE_KEY, SERIES_KEY
from meterloom.operators.cleaning import complete_rows
from meterloom.operators.graphs import connected_components, link_to_min_node
from meterloom.operators.ordering import with_previous
from meterloom.operators.samples import filter_valid_times, filter_usable_text_rows
from meterloom.operators.skew import with_group_aggregates
from meterloom.options import DEFAULTS, Options
from meterloom.workspace import materialize

# Hashes are summed in chunks small enough that even trillions of rows cannot overflow a long.
_HASH_CHUNK_BITS = 21
_FILES_PER_BUCKET = 1 << 16


def _count_rows_per_file(rows: DataFrame) -> DataFrame:
    return rows.groupBy("file_id").agg(F.count("*").alias("file_rows"))


def find_conflicts(samples: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Find series and timestamps where ``file_samples`` from different files conflict."""
    return (
        samples.groupBy(*SERIES_KEY, "utc_time")
        .agg(
            F.count("*").alias("files"),
            F.min("reading").alias("min_reading"),
            F.max("reading").alias("max_reading"),
            F.max("file_id").alias("last_file_id"),
            F.max_by("reading", "file_id").alias("last_reading"),
        )
        .filter(F.col("max_reading") - F.col("min_reading") > tolerance)
    )


def find_duplicate_files(rows: DataFrame) -> DataFrame:
    """Find files that contain the same multiset of rows as another file, ignoring row order.

    A file's fingerprint is its row count plus sums over 126 hash bits per row. Sums are
    order-independent and aggregate map-side, so no file is ever sorted or collected.
    """
    # xxhash64 skips nulls, so each column's null flag has to be hashed as well.
    hash_inputs = [*map(F.isnull, RAW_COLUMNS), *RAW_COLUMNS]
    hash_chunks = [
        F.shiftright(F.xxhash64(F.lit(seed), *hash_inputs), shift).bitwiseAND(
            (1 << _HASH_CHUNK_BITS) - 1
        )
        for seed in range(2)
        for shift in range(0, 63, _HASH_CHUNK_BITS)
    ]
    fingerprints = rows.groupBy("file_id").agg(
        F.count("*").alias("source_rows"),
        F.array(*map(F.sum, hash_chunks)).alias("fingerprint"),
    )
    grouped = with_group_aggregates(
        fingerprints,
        ["source_rows", "fingerprint"],
        spread_by="file_id",
        original_id=(F.min, "file_id"),
        copies=(F.sum, F.lit(1)),
    )
    duplicates = grouped.filter(F.col("copies") > 1)
    return duplicates.select("file_id", "original_id", "copies", "source_rows")


def find_point_set_changes(rows: DataFrame, options: Options = DEFAULTS) -> DataFrame:
    """Find points that were added or removed between each device's consecutive files."""
    point_sets = (
        complete_rows(rows, options.null_tokens)
        .groupBy(*FILE_DEVICE_KEY)
        .agg(F.collect_set("point_name").alias("points"))
    )
    pairs = with_previous(
        point_sets, DEVICE_KEY, "file_id", F.floor(F.col("file_id") / _FILES_PER_BUCKET)
    )
    changes = F.create_map(
        F.lit("added"),
        F.array_except("points", "previous_points"),
        F.lit("removed"),
        F.array_except("previous_points", "points"),
    )
    return pairs.select("*", F.explode(changes).alias("drift", "names")).select(
        *DEVICE_KEY,
        "file_id",
        F.explode("names").alias("point_name"),
        "previous_file_id",
        "drift"
    )


def group_linked_files(rows: DataFrame, options: Options = DEFAULTS) -> DataFrame:
    """Group files that share a device and corrected date, directly or transitively.

    No device-day occurs in two groups, so each group can be reprocessed independently.
    """
    valid_rows = filter_valid_times(
        filter_usable_text_rows(rows, options), options.clock
    )
    date = local_date(F.col("utc_time"), options.clock.zone).alias("date")
    device_days = materialize(valid_rows.select(*FILE_DEVICE_KEY, date).distinct())
    components = connected_components(
        link_to_min_node(device_days, [*DEVICE_KEY, "date"], "file_id")
    )
    files = (
        _count_rows_per_file(rows)
        .join(components.withColumnRenamed("node", "file_id"), "file_id", "left")
        .withColumn("group_id", F.coalesce("component", "file_id"))
    )
    aggregates = {"group_files": (F.sum, F.lit(1)), "group_rows": (F.sum, "file_rows")}
    grouped = with_group_aggregates(
        files, ["group_id"], spread_by="file_id", **aggregates
    )
    return grouped.select("file_id", "group_id", *aggregates)


def sample_rows_per_file(
    rows: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample rows uniformly from each file, deterministically for a given ``seed``.

    Keeps the rows with the lowest hashes, so each task emits at most ``sample_size`` rows per file.
    """
    sample_window = Window.partitionBy("file_id").orderBy("ticket", "row_no")
    sampled = (
        rows.withColumn("ticket", F.xxhash64(F.lit(seed), "file_id", "row_no"))
        .withColumn("place", F.row_number().over(sample_window))
        .filter(F.col("place") <= sample_size)
    )
    return sampled.select(*rows.columns).join(_count_rows_per_file(rows), "file_id")
