"""Read a folder as a stream and commit each micro-batch to a store exactly once."""

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterloom.sinks.store import Store, Table
from meterloom.storage import literal_path
from meterloom.workspace import materialize, scratch_folder

PROGRESS_FOLDER = "_progress"

Materializer = Callable[[DataFrame], DataFrame]


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files that land in ``folder`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(literal_path(folder))


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that checkpoints to and resumes from ``checkpoint_dir``.

    ``every`` is the trigger interval, such as ``"1 minute"``. If it is None, the query processes
    all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()


def commit_each_batch(
    stream_df: DataFrame,
    store: Store,
    compute_changes: Callable[[DataFrame, Materializer], Mapping[Table, DataFrame]],
    every: str | None,
    arranged: Collection[Table] = (),
) -> StreamingQuery:
    """Commit the result of ``compute_changes`` for each micro-batch.

    This stream must be the store's only writer. ``compute_changes`` receives the batch and a
    function that materializes a DataFrame for the duration of that batch. ``arranged`` is passed
    to ``Store.commit``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_label = f"batch-{batch_id}"
        if store.has(commit_label):
            # A replayed batch must still be evaluated so that Spark updates its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_folder(store.spark) as scratch:
            changes = compute_changes(batch_df, partial(materialize, within=scratch))
            store.commit(changes, commit_label, arranged=arranged)
        store.tidy(changes)

    return for_each_batch(
        stream_df, process_batch, f"{store.path}/{PROGRESS_FOLDER}", every
    )
