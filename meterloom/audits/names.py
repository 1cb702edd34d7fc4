"""Fuzzy matching and clustering of point names that are missing from the catalog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.naming import normalize_name
from meterloom.functions.units import (
    STANDARD_UNITS,
    is_unknown_point,
    standard_units_map,
)
from meterloom.model import DEVICE_KEY
from meterloom.operators.graphs import connected_components, link_to_min_node
from meterloom.operators.skew import with_group_aggregates
from meterloom.workspace import materialize, scratch_folder


def suggest_names(readings: DataFrame, max_distance: int = 2) -> DataFrame:
    """Count uses of each unknown point name and suggest the nearest standard name, if close enough.

    Uses the edit distance between normalized names; ties go to the standard name that sorts first.
    """
    unknown_names = (
        readings.filter(is_unknown_point(F.col("point_name")))
        .groupBy("point_name")
        .agg(
            F.count("*").alias("source_rows"),
            F.count_distinct(*DEVICE_KEY).alias("device_count"),
        )
        .withColumn("folded", normalize_name(F.col("point_name")))
    )
    candidates = F.transform(
        F.map_keys(standard_units_map()),
        lambda name: F.struct(
            F.levenshtein("folded", normalize_name(name)).alias("distance"),
            name.alias("suggestion"),
        ),
    )
    matches = F.filter(candidates, lambda candidate: candidate.distance <= max_distance)
    within_max_length = (
        F.length("folded") <= max(map(len, STANDARD_UNITS)) + max_distance
    )
    return unknown_names.withColumn(
        "nearest", F.when(within_max_length, F.array_min(matches))
    ).select(
        "point_name",
        "source_rows",
        "device_count",
        "nearest.suggestion",
        "nearest.distance",
    )


def cluster_names(readings: DataFrame) -> DataFrame:
    """Cluster unknown point names whose normalized forms are connected by chains of single edits.

    A *pattern* is a string with a wildcard at one position that matches zero or one character. Two
    names are within edit distance 1 if and only if they match a common pattern. Patterns therefore
    serve as blocking keys, which avoids pairwise comparison.
    """
    names = materialize(
        readings.filter(is_unknown_point(F.col("point_name")))
        .groupBy("point_name")
        .agg(F.count("*").alias("source_rows"))
        .withColumn("name_id", F.monotonically_increasing_id())
    )
    with scratch_folder(readings.sparkSession) as scratch_dir:
        patterns = materialize(_build_wildcard_patterns(names), scratch_dir)
        edges = link_to_min_node(patterns, ["hole", "before", "after"], "name_id")
        components = connected_components(edges)
    members = names.join(
        components.withColumnRenamed("node", "name_id"), "name_id", "left"
    ).select(
        "point_name", "source_rows", F.coalesce("component", "name_id").alias("family")
    )
    clusters = with_group_aggregates(
        members,
        ["family"],
        spread_by="point_name",
        head=(F.min, F.struct(-F.col("source_rows"), "point_name")),
        family_size=(F.sum, F.lit(1)),
    )
    cluster_name = F.col("head.point_name").alias("family_name")
    return clusters.select("point_name", cluster_name, "family_size")


def _build_wildcard_patterns(names: DataFrame) -> DataFrame:
    """Return each name's wildcard positions (``hole``) with 128-bit prefix and suffix hashes.

    Each hash (``before``, ``after``) XORs character hashes salted with their offset from the start
    or end of the name, so two cumulative XORs compute them all in time linear in the name's length.
    """
    chars = F.regexp_extract_all(
        normalize_name(F.col("point_name")), F.lit("(?s).|$"), 0
    )
    char_positions = names.select("name_id", chars.alias("letters")).select(
        "name_id",
        F.size("letters").alias("size"),
        F.posexplode("letters").alias("hole", "letter"),
    )
    wildcard_pos = F.col("hole")

    def compute_cumulative_hash(offset: Column, frame_end: int) -> Column:
        window = Window.partitionBy("name_id").orderBy(offset)
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        hash_halves = [F.xxhash64(F.lit(seed), offset, "letter") for seed in (0, 1)]
        masked_halves = [F.when(F.col("letter") != "", half) for half in hash_halves]
        return F.array(
            *[F.zeroifnull(F.bit_xor(half).over(frame)) for half in masked_halves]
        )

    end_offset = F.col("size") - wildcard_pos
    hashed = char_positions.select(
        "name_id",
        wildcard_pos,
        compute_cumulative_hash(wildcard_pos, -1).alias("before"),
        F.array(
            compute_cumulative_hash(end_offset, 0),
            compute_cumulative_hash(end_offset, -1),
        ).alias("afters"),
    )
    return hashed.select(
        "name_id", wildcard_pos, "before", F.explode("afters").alias("after")
    )
