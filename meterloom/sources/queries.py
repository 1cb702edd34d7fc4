"""Reports on the input files that a run would read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.operators.ordering import number_rows
from meterloom.sources.listing import derive_entries_from_paths, validate_requests
from meterloom.sources.tables import read_table


def check_file_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate requested paths against the inbox and number accepted ones in processing order."""
    entries_df = derive_entries_from_paths(read_table(spark, data_dir, "inbox_files"))
    verdicts_df = validate_requests(
        read_table(spark, data_dir, "file_requests"), entries_df
    ).select("request_id", "verdict", (F.col("verdict") != "ACCEPTED").alias("refused"))
    return number_rows(verdicts_df, ["refused", "request_id"], "position").select(
        "request_id",
        "verdict",
        F.when(~F.col("refused"), F.col("position")).alias("file_order"),
    )
