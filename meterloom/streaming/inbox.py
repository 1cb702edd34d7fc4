"""Export uploaded files as they arrive.

The stream carries file arrival notifications rather than file contents, so a large file can still
be read by many tasks in parallel. Notifications can come from storage service events or from
periodic calls to ``publish_upload_notifications``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterloom import storage
from meterloom.functions.naming import input_format
from meterloom.options import DEFAULTS, Options
from meterloom.plans.export import export_manifest
from meterloom.plans.run import RECORD_TABLES, RECORDS_FOLDER, ExportRun
from meterloom.sources.listing import filter_input_files, list_entries
from meterloom.streaming.runner import PROGRESS_FOLDER, for_each_batch
from meterloom.workspace import materialize, scratch_folder

NOTIFICATION_SCHEMA = "file_path string, modified_at timestamp_ntz, size_bytes bigint"
_NOTIFICATION_COLUMNS = ["file_path", "modified_at", "size_bytes"]


def publish_upload_notifications(
    spark: SparkSession,
    upload_dir: str | os.PathLike,
    notification_dir: str | os.PathLike,
) -> None:
    """Append a notification to ``notification_dir`` for each new or modified input file."""
    folder = storage.qualify_path(spark, notification_dir)
    storage.make_folder(folder)
    published_df = spark.read.schema(NOTIFICATION_SCHEMA).parquet(
        storage.literal_path(folder)
    )
    with scratch_folder(spark) as scratch:
        files_df = filter_input_files(list_entries(spark, upload_dir, scratch)).select(
            *_NOTIFICATION_COLUMNS
        )
        unpublished_df = files_df.join(published_df, _NOTIFICATION_COLUMNS, "left_anti")
        if not unpublished_df.isEmpty():
            unpublished_df.hint("rebalance").write.mode("append").parquet(folder)


def start_exports(
    notifications_df: DataFrame,
    upload_dir: str | os.PathLike,
    output_dir: str | os.PathLike,
    options: Options = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Export the top-level input files listed in a stream of ``NOTIFICATION_SCHEMA`` rows.

    Each micro-batch is one export run, which resumes after a restart. Files are ranked by
    ``modified_at`` and then by path, regardless of arrival order, so a late-arriving older file
    never overwrites a newer file's output.
    """
    spark = notifications_df.sparkSession
    root = storage.qualify_path(spark, upload_dir)
    target = storage.qualify_path(spark, output_dir)
    path = F.col("file_path")
    uploads_df = (
        notifications_df.filter(~path.contains("/"))
        .withColumns(
            {
                "file_format": input_format(path),
                "uri": F.concat(F.lit(f"{root}/"), path),
            }
        )
        .filter(F.isnotnull("file_format"))
    )

    def export_batch(batch_df: DataFrame, batch_id: int) -> None:
        run = ExportRun(spark, target, f"inbox-{batch_id}", options)
        # Keep the latest notification per file, since earlier versions have been overwritten.
        latest_df = batch_df.groupBy("file_path", "file_format", "uri").agg(
            F.max(F.struct("modified_at", "size_bytes")).alias("latest")
        )
        with scratch_folder(spark) as scratch:
            sorted_df = latest_df.select("*", "latest.*").orderBy(
                "modified_at", "file_path"
            )
            manifest_df = sorted_df.withColumn(
                "file_id", F.monotonically_increasing_id()
            )
            export_manifest(materialize(manifest_df, scratch), run, keep_newer=True)
        run.records.tidy(RECORD_TABLES)

    return for_each_batch(
        uploads_df, export_batch, f"{target}/{RECORDS_FOLDER}/{PROGRESS_FOLDER}", every
    )
