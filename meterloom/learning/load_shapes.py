"""Cluster electric meters by normalised daily load profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions.clock import PACIFIC, Clock, local_time
from meterloom.model import DEVICE_KEY
from meterloom.operators.medians import exact_medians
from meterloom.workspace import materialize, scratch_folder

_HOURS = range(24)


def build_daily_profiles(power_samples: DataFrame, clock: Clock = PACIFIC) -> DataFrame:
    """Build each device's ``profile``: median load per local hour, scaled to a mean of 1."""
    hour = F.hour(local_time(F.col("utc_time"), clock.zone)).alias("hour")
    profile = F.transform("hours", lambda x: x.median / F.col("mean")).alias("profile")
    with scratch_folder(power_samples.sparkSession) as scratch:
        by_hour = materialize(
            power_samples.select(*DEVICE_KEY, hour, "reading"), scratch
        )
        return materialize(
            exact_medians(by_hour, [*DEVICE_KEY, "hour"], "reading")
            .groupBy(*DEVICE_KEY)
            .agg(
                F.sort_array(F.collect_list(F.struct("hour", "median"))).alias("hours"),
                F.avg("median").alias("mean"),
            )
            .filter((F.size("hours") == len(_HOURS)) & (F.col("mean") > 0))
            .select(*DEVICE_KEY, profile)
        )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster materialised profiles with k-means and compute each ``distance`` to the centroid."""
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    if features_df.isEmpty():
        clustered = features_df.withColumn("shape_id", F.lit(0))
    else:
        # The default block solver fails when there are fewer distinct profiles than clusters.
        k_means = KMeans(
            k=num_clusters, seed=seed, solver="row", predictionCol="shape_id"
        )
        clustered = k_means.fit(features_df).transform(features_df)
    profile = F.col("profile")
    centroid = F.col("centre")
    # Recompute the centroids, because the model's centres predate the final assignment.
    centroids = clustered.groupBy("shape_id").agg(
        F.array(*[F.avg(profile[hour]) for hour in _HOURS]).alias("centre")
    )
    squared_diffs = F.zip_with(profile, centroid, lambda x, mean: (x - mean) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return clustered.join(centroids, "shape_id").select(
        *DEVICE_KEY,
        F.array_max(profile).alias("peak_ratio"),
        "shape_id",
        distance.alias("distance")
    )
