"""Reconcile the meter register with the readings and roll up the meter hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.model import DEVICE_KEY
from meterloom.operators.graphs import aggregate_subtrees
from meterloom.workspace import materialize


def reconcile_register(
    register: DataFrame, feed_rows: DataFrame, file_rows: DataFrame
) -> DataFrame:
    """Find devices that are registered with no data (``silent``) or reporting but ``unregistered``.

    A device that is registered more than once is reported with its lowest ``device_id``.
    """
    registered = register.groupBy(*DEVICE_KEY).agg(
        F.min("device_id").alias("device_id")
    )
    feed_counts = feed_rows.groupBy(*DEVICE_KEY).agg(F.count("*").alias("feed_rows"))
    file_counts = file_rows.groupBy(*DEVICE_KEY).agg(F.count("*").alias("file_rows"))
    mismatch_type = F.when(F.isnull("device_id"), "unregistered").when(
        F.col("feed_rows") + F.col("file_rows") == 0, "silent"
    )
    return (
        registered.join(feed_counts, DEVICE_KEY, "full")
        .join(file_counts, DEVICE_KEY, "full")
        .fillna(0, ["feed_rows", "file_rows"])
        .select(
            *DEVICE_KEY,
            mismatch_type.alias("problem"),
            "device_id",
            "feed_rows",
            "file_rows"
        )
        .filter(F.isnotnull("problem"))
    )


def roll_up_tree(register: DataFrame, power_rows: DataFrame) -> DataFrame:
    """Find each meter's root feeder and sum the mean power of its leaf descendants.

    A meter whose parent is not registered is a root. Meters in or below a cycle get only ``own_kw``.
    """
    mean_power = power_rows.groupBy(*DEVICE_KEY).agg(F.avg("reading").alias("own_kw"))
    registered_ids = register.select(F.col("device_id").alias("parent"))
    feeders = register.select(F.col("parent_id").alias("feeder")).distinct()
    meters = materialize(
        register.join(mean_power, DEVICE_KEY, "left")
        .join(registered_ids, F.col("parent_id") == F.col("parent"), "left")
        .join(feeders, F.col("device_id") == F.col("feeder"), "left")
        .select(F.col("device_id").alias("node"), "parent", "own_kw", "feeder")
    )
    is_leaf = F.isnull("feeder")
    measures = {
        "meters": F.lit(1).cast("long"),
        "leaf_kw": F.when(is_leaf, F.col("own_kw")),
    }
    subtree_totals = aggregate_subtrees(meters.withColumns(measures), list(measures))
    return meters.join(subtree_totals, "node", "left").select(
        F.col("node").alias("device_id"),
        F.col("root").alias("root_id"),
        F.col("depth").cast("int"),
        (F.col("meters") - 1).alias("devices_below"),
        "own_kw",
        F.when(~is_leaf, F.col("leaf_kw")).alias("leaf_kw"),
    )
