"""Helpers for broadcasting models and tables of bounded size to executors."""

import gc
import pickle
from collections.abc import Sequence
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Value = TypeVar("Value")

# With a few numeric columns, this many rows produce a hash table of tens of megabytes.
BROADCAST_ROWS = 500_000


class SharedModel(Generic[Value]):
    """A size-bounded broadcast model, unpickled once per Python worker and cached across tasks."""

    def __init__(self, spark: SparkSession, value: Value):
        # A plain broadcast pickles the class by reference, and executors may not have it installed.
        self._box = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    @property
    def value(self) -> Value:
        cache = self._box.value
        if "unpacked" not in cache:
            cache["unpacked"] = pickle.loads(cache["packed"])
        return cache["unpacked"]


def freeze_worker_gc() -> None:
    """Exclude a Python worker's existing objects from the garbage collection after each task.

    Otherwise the collector traverses every imported module, which can cost more than a short task.
    """
    if not gc.get_freeze_count():
        gc.freeze()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table of at most ``BROADCAST_ROWS`` rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def prefilter(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Drop unmatched rows at scan time, ahead of a join with the materialized ``lookup_df``.

    Uses a broadcast semi-join, or returns ``df`` unchanged if there are too many distinct keys.
    """
    keys_df = lookup_df.select(*join_keys).distinct()
    if keys_df.count() > BROADCAST_ROWS:
        return df
    return df.join(F.broadcast(keys_df), list(join_keys), "left_semi")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
