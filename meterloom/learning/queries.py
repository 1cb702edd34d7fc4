"""Report queries that run the machine learning jobs on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.learning import (
    baselines,
    changes,
    faulty_days,
    identities,
    load_shapes,
    point_units,
)
from meterloom.operators.samples import (
    feed_samples,
    filter_valid_times,
    filter_usable_feed_rows,
    filter_usable_text_rows,
)
from meterloom.sources.tables import read_table


def learn_point_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each series' units from its readings and return them with the known catalog units."""
    return point_units.predict_units(
        feed_samples(read_table(spark, data_dir, "meter_feed"))
    )


def learn_faulty_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day of power data for faults, training on manual reviews of other days."""
    power_rows = filter_usable_feed_rows(
        read_table(spark, data_dir, "meter_feed"), ["kW"]
    )
    return faulty_days.score_days(
        power_rows, read_table(spark, data_dir, "day_reviews")
    )


def learn_load_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster electric meters by normalised daily load profile."""
    power = feed_samples(read_table(spark, data_dir, "meter_feed"), ["kW"])
    return load_shapes.cluster_profiles(load_shapes.build_daily_profiles(power))


def learn_temperature_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each electric meter's load against temperature, controlling for time of day."""
    feed = read_table(spark, data_dir, "meter_feed")
    return baselines.fit_temperature_response(
        feed_samples(feed, ["kW"]), feed_samples(feed, ["Temperature"])
    )


def learn_outage_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the power readings missed during outages, validating on a held-out day."""
    power = feed_samples(read_table(spark, data_dir, "meter_feed"), ["kW"])
    return baselines.estimate_outages(power)


def detect_meter_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect permanent changes in a series' scale or level, such as after a meter swap."""
    usable_rows = filter_usable_feed_rows(read_table(spark, data_dir, "meter_feed"))
    return changes.detect_change_points(filter_valid_times(usable_rows))


def match_renamed_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match renamed or misspelt devices to their previous identities, with supporting evidence."""
    return identities.match_identities(
        filter_usable_feed_rows(read_table(spark, data_dir, "meter_feed")),
        filter_usable_text_rows(read_table(spark, data_dir, "staged_rows")),
        read_table(spark, data_dir, "devices"),
    )
