"""Materialize intermediate results in the cluster's shared checkpoint folder.

Reused DataFrames and per-iteration results are written as Parquet under ``spark.checkpoint.dir``.
Unlike cached data, they survive executor loss, and the optimizer sees their actual size when
choosing between a broadcast join and a shuffle join.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession

from meterloom import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder; only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="meterloom-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
        sc.setCheckpointDir(root)
    return storage.qualify_path(spark, root)


def new_path(spark: SparkSession, prefix: str, within: str | None = None) -> str:
    """Return a unique path under ``within``, which defaults to the shared checkpoint folder."""
    return f"{within or get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(table: DataFrame, within: str | None = None) -> DataFrame:
    """Write ``table`` to Parquet and read it back, truncating its lineage.

    The files are written under ``within`` if given. Otherwise they go in the shared checkpoint
    folder, where they are retained as long as Spark's own checkpoints.
    """
    spark = table.sparkSession
    path = new_path(spark, "table", within)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(storage.literal_path(path))


@contextmanager
def scratch_folder(spark: SparkSession, within: str | None = None) -> Iterator[str]:
    """Create a temporary folder and delete it when the ``with`` block exits."""
    folder = new_path(spark, "scratch", within)
    filesystem, path = storage.resolve_filesystem(folder)
    filesystem.create_dir(path)
    try:
        yield folder
    finally:
        # A failed job's tasks may still be writing here; cleanup errors must not mask the failure.
        with suppress(OSError):
            filesystem.delete_dir(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each query's shuffle files as soon as the query finishes."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


@contextmanager
def unmixed_retries(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle checksums and full stage retries on a checksum mismatch.

    If a retried task writes different rows, Spark reruns the stages that read its shuffle output.
    """
    prefix = "spark.sql.shuffle.orderIndependentChecksum"
    conf_keys = f"{prefix}.enabled", f"{prefix}.enableFullRetryOnMismatch"
    original_values = {conf_key: spark.conf.get(conf_key) for conf_key in conf_keys}
    for conf_key in conf_keys:
        spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        for conf_key, value in original_values.items():
            spark.conf.set(conf_key, value)
