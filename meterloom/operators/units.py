"""Look up engineering units, apply user overrides and report unknown points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions.units import standard_units, standard_units_map
from meterloom.model import FILE_DEVICE_KEY
from meterloom.operators.skew import prepare_for_skew_join


def _latest_overrides(overrides: DataFrame) -> DataFrame:
    return (
        overrides.dropna(subset=["point_name", "units"])
        .groupBy("point_name")
        .agg(F.max_by("units", "override_id").alias("edited_units"))
    )


def merge_catalog(overrides: DataFrame) -> DataFrame:
    """Merge each point's latest override into the standard catalog and add an ``origin`` column."""
    catalog = overrides.sparkSession.range(1, numPartitions=1).select(
        F.explode(standard_units_map()).alias("point_name", "standard_units")
    )
    origin = (
        F.when(F.isnull("edited_units"), "standard")
        .when(F.isnull("standard_units"), "added")
        .otherwise("changed")
    )
    return catalog.join(_latest_overrides(overrides), "point_name", "full").select(
        "point_name",
        F.coalesce("edited_units", "standard_units").alias("units"),
        origin.alias("origin"),
    )


def with_units(points: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Look up ``units`` by ``point_name``. Unknown points are kept with null units."""
    default_units = standard_units(F.col("point_name"))
    if overrides is None:
        return points.withColumn("units", default_units)
    return points.join(
        prepare_for_skew_join(_latest_overrides(overrides)), "point_name", "left"
    ).select(*points.columns, F.coalesce("edited_units", default_units).alias("units"))


def unknown_points(points: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Keep the rows whose point has no units."""
    return with_units(points, overrides).filter(F.isnull("units")).drop("units")


def list_unknown_points(
    points: DataFrame, overrides: DataFrame | None = None
) -> DataFrame:
    """Count and list unknown ``distinct_points`` per file and device, in order of appearance."""
    field_list = F.expr("listagg(point_name, ', ') WITHIN GROUP (ORDER BY first_row)")
    return (
        unknown_points(points, overrides)
        .groupBy(*FILE_DEVICE_KEY)
        .agg(F.count("*").alias("unknown_points"), field_list.alias("field_list"))
    )
