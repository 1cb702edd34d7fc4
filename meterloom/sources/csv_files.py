"""Distributed CSV reader with per-file headers, exact row numbers and strict validation.

Spark's CSV source maps columns by position, silently repairs invalid UTF-8 and unclosed quotes, and
reads each file in one task in multiline mode. Here, tasks validate byte ranges and split them into
records, Arrow's CSV parser extracts the fields, and Spark maps them to columns by name.

Large files are split into *spans* aligned to record boundaries. Whether a line break ends a record
depends on all preceding quotes, so each block is first probed for both initial quote states. A
window over the results then resolves each block's actual state and detects unclosed quotes.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.sources.csv_spans import (
    UNCLOSED_QUOTE,
    Unreadable,
    probe_block,
    read_span,
    split_fields,
)
from meterloom.sources.listing import measure_files

_RECORDS_PER_CHUNK = 4096
_PROBE_RESULT_SCHEMA = "struct<start: bigint, records: bigint, ends_quoted: boolean>"
_PROBE_RESULT_TYPE = pa.struct(
    {"start": pa.int64(), "records": pa.int64(), "ends_quoted": pa.bool_()}
)


def read_records(
    files_df: DataFrame, key: str, block_bytes: int, raw: bool = False
) -> DataFrame:
    """Read CSV records from the files described by ``key``, ``uri`` and ``size_bytes``.

    Each row has ``key``, ``row_no`` (0 for the header), its unquoted ``fields`` and the file's
    ``header_names``. With ``raw``, the only field is the unparsed record. A file is unreadable
    if any of its rows has a ``read_error``.
    """
    files_df = files_df.select(key, "uri", "size_bytes")
    num_tasks, max_file_bytes = measure_files(files_df)
    size = F.col("size_bytes")
    zero = F.lit(0).cast("long")
    spans_df = files_df.filter(size <= block_bytes).withColumns(
        {"start": zero, "end": size, "first_row": zero, "left_open": F.lit(False)}
    )
    if max_file_bytes > block_bytes:
        spans_df = spans_df.union(
            _plan_splits(
                files_df.filter(size > block_bytes), key, block_bytes, num_tasks
            )
        )

    chunks_df = spans_df.repartition(num_tasks).mapInArrow(
        partial(_read_spans, key=key, raw=raw),
        f"{key} {dict(files_df.dtypes)[key]}, first_row bigint, header_names array<string>, "
        "records array<array<string>>, read_error string",
    )
    records_df = chunks_df.select(
        "*", F.posexplode_outer("records").alias("index", "fields")
    )
    row_no = F.col("first_row") + F.col("index")
    extra_fields_error = F.when(
        F.size("fields") > F.size("header_names"),
        F.format_string("Row %d has more fields than the header", row_no),
    )
    return records_df.select(
        key,
        row_no.alias("row_no"),
        "fields",
        "header_names",
        F.coalesce("read_error", extra_fields_error).alias("read_error"),
    )


def with_named_fields(records_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add columns to the output of ``read_records`` using a header-to-column mapping.

    Duplicate header names resolve to the first occurrence. Empty and missing fields are null.
    """
    field_exprs = {
        column: F.get("fields", F.array_position("header_names", name).cast("int") - 1)
        for name, column in columns.items()
    }
    empty_to_null = {column: F.nullif(column, F.lit("")) for column in field_exprs}
    return records_df.withColumns(field_exprs).withColumns(empty_to_null)


def _plan_splits(
    files_df: DataFrame, key: str, block_bytes: int, num_tasks: int
) -> DataFrame:
    block_offsets = F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(block_bytes))
    blocks_df = files_df.withColumn("block", F.explode(block_offsets)).repartition(
        num_tasks
    )
    probes_df = blocks_df.mapInArrow(
        partial(_probe_blocks, block_bytes=block_bytes),
        f"{blocks_df.schema.toDDL()}, if_plain {_PROBE_RESULT_SCHEMA}, if_quoted {_PROBE_RESULT_SCHEMA}",
    )
    block_window = Window.partitionBy(key).orderBy("block")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    file_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def aggregate_preceding(aggregate: Column) -> Column:
        return F.zeroifnull(aggregate.over(preceding_window))

    # Each block preserves the quote state, toggles it, or resets it to a fixed value.
    toggle = F.col("if_plain.ends_quoted")
    toggle_count = F.col("toggles")
    resets_state = toggle == F.col("if_quoted.ends_quoted")
    starts_quoted = (
        toggle_count - aggregate_preceding(F.max(F.when(resets_state, toggle_count)))
    ) % 2 == 1
    outcome = F.when(starts_quoted, F.col("if_quoted")).otherwise(F.col("if_plain"))
    return (
        probes_df.withColumn("toggles", aggregate_preceding(F.count_if(toggle)))
        .withColumn("outcome", outcome)
        .withColumn("first_row", aggregate_preceding(F.sum("outcome.records")))
        .withColumn("left_open", F.last("outcome.ends_quoted").over(file_window))
        .filter(F.col("outcome.records") > 0)
        .withColumn(
            "end", F.coalesce(F.lead("outcome.start").over(block_window), "size_bytes")
        )
        .select(*files_df.columns, "outcome.start", "end", "first_row", "left_open")
    )


def _probe_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = zip(
            *(batch[name].to_pylist() for name in ("uri", "block", "size_bytes"))
        )
        results = [
            probe_block(uri, start, min(start + block_bytes, size), size)
            for uri, start, size in blocks
        ]
        if_plain, if_quoted = (
            pa.array(column, _PROBE_RESULT_TYPE) for column in zip(*results)
        )
        yield batch.append_column("if_plain", if_plain).append_column(
            "if_quoted", if_quoted
        )


def _read_spans(
    batches: Iterator[pa.RecordBatch], key: str, raw: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each span's records in chunks, so the header is serialized only once per chunk."""
    for span in (span for batch in batches for span in batch.to_pylist()):
        header = None
        records = pa.array([], pa.string())
        error = None
        try:
            # Fail early: a span with an unclosed quote runs to EOF and could be arbitrarily large.
            if span["left_open"]:
                raise Unreadable(UNCLOSED_QUOTE)
            header, records = read_span(
                span["uri"], span["start"], span["end"], span["size_bytes"]
            )
        except Unreadable as exc:
            error = str(exc)
        if raw:
            fields = pa.ListArray.from_arrays(np.arange(len(records) + 1), records)
        else:
            fields = split_fields(records, len(header or ()))
        offsets = range(0, len(records) or 1, _RECORDS_PER_CHUNK)
        yield pa.record_batch(
            {
                key: [span[key]] * len(offsets),
                "first_row": [span["first_row"] + offset for offset in offsets],
                "header_names": pa.array(
                    [header] * len(offsets), pa.list_(pa.string())
                ),
                "records": pa.ListArray.from_arrays([*offsets, len(records)], fields),
                "read_error": pa.array([error] * len(offsets), pa.string()),
            }
        )
