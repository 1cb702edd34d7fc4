"""Write web pages to deduplicated WARC archives and read them back.

Each task attempt writes uniquely named files and emits a manifest row for each completed file.
Spark commits the rows of exactly one attempt per task, so orphaned files from a lost executor are
never listed in the manifest or read.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterloom import storage
from meterloom.llm.batches import BLOCK_BYTES, iter_text_blocks, sanitize_text
from meterloom.llm.sharing import broadcast_if_small
from meterloom.llm.warc_records import (
    Record,
    base32_sha1,
    format_head,
    format_record,
    read_records,
    split_head,
)
from meterloom.operators.skew import prepare_for_skew_join
from meterloom.workspace import materialize, scratch_folder

NO_URL = "about:blank"

# Characters that need no percent-encoding in a URI, in addition to letters and digits.
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class Settings:
    """WARC writer settings.

    Payloads smaller than ``least_revisit_bytes`` are never deduplicated. Files roll over once they
    reach ``archive_bytes``.
    """

    least_revisit_bytes: int = 0
    archive_bytes: int = 1 << 30
    compression_level: int = 3


def write_archives(
    pages: DataFrame, folder: str, captured_at: Column, settings: Settings = Settings()
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Among pages with identical payloads, the largest id is written as a response and the rest as
    revisits. Null html defaults to an empty payload, a null or empty URL to ``NO_URL``, and a null
    timestamp to the Unix epoch. Duplicate rows each get a record of the same type, and rows with a
    null id are always responses. Pages are never truncated, other columns are ignored, and empty
    input produces no archives.
    """
    spark = pages.sparkSession
    folder = storage.qualify_path(spark, folder)
    payload = sanitize_text("html").cast("binary")
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.nullif(sanitize_text("url"), F.lit("")), F.lit(NO_URL)).alias(
            "url"
        ),
        F.coalesce(F.unix_seconds(captured_at), F.lit(0)).alias("seconds"),
        payload.alias("payload"),
        # SHA-1 collisions can be crafted, so deduplicate on SHA-256 instead.
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = iter_text_blocks(batches, "payload")
        page_iter = chain.from_iterable(block.to_pylist() for block in blocks)
        records = (
            _format_page_record(page, settings.compression_level) for page in page_iter
        )
        for first_record in records:
            manifest_entry = _write_file(
                folder, chain([first_record], records), settings
            )
            yield pa.RecordBatch.from_pylist([manifest_entry])

    with scratch_folder(spark) as scratch_dir:
        revisits = _resolve_revisits(rows, settings.least_revisit_bytes, scratch_dir)
        resolved_pages = rows.join(
            broadcast_if_small(revisits), ["page_id", "content"], "left"
        )
        manifest = resolved_pages.mapInArrow(
            write_partition, "name string, records long, bytes long"
        )
        storage.make_folder(f"{folder}/archives")
        manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's path (``archive``), page count (``records``) and size (``bytes``)."""
    folder = storage.qualify_path(spark, folder)
    archive = F.concat(F.lit(f"{folder}/archives/"), "name").alias("archive")
    manifest = spark.read.parquet(storage.literal_path(f"{folder}/manifest"))
    return manifest.select(archive, "records", "bytes")


def _resolve_revisits(rows: DataFrame, min_bytes: int, scratch_dir: str) -> DataFrame:
    """Find the id and timestamp of each revisit's response record, without shuffling payloads."""
    eligible_df = rows.where(F.length("payload") >= min_bytes)
    digests = materialize(
        eligible_df.select("content", "page_id", "seconds"), scratch_dir
    )
    response = F.max(F.struct("page_id", "seconds")).alias("response")
    joined_df = digests.join(
        prepare_for_skew_join(digests.groupBy("content").agg(response)), "content"
    )
    revisits = joined_df.where("page_id < response.page_id").select(
        "page_id", "content", "response"
    )
    return materialize(revisits.distinct(), scratch_dir)


def _format_warc_date(seconds: float) -> str:
    return (
        datetime.fromtimestamp(seconds, UTC)
        .isoformat(timespec="seconds")
        .replace("+00:00", "Z")
    )


def _record_id(page: dict, digest: str) -> str:
    """Build a deterministic record id, so a revisit can reference its response without a lookup."""
    name = f"{page['page_id']}:{page['seconds']}:{digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, name).urn}>"


def _format_page_record(page: dict, level: int) -> bytes:
    payload = page["payload"]
    response = page["response"]
    digest = base32_sha1(page["payload"])
    fields = {
        "WARC-Type": "revisit" if response else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": _format_warc_date(page["seconds"]),
        "WARC-Target-URI": quote(page["url"], _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if response:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(response, digest),
            "WARC-Refers-To-Date": _format_warc_date(response["seconds"]),
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": response["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    header_bytes = format_head("HTTP/1.1 200 OK", http_headers)
    return format_record(
        fields, header_bytes if response else header_bytes + payload, level
    )


def _write_file(folder: str, records: Iterator[bytes], settings: Settings) -> dict:
    """Write records until the input ends or the size limit is hit; return the manifest entry."""
    file_uuid = uuid.uuid4()
    file_name = f"{file_uuid.hex}.warc.gz"
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{file_uuid.urn}>",
        "WARC-Date": _format_warc_date(datetime.now(UTC).timestamp()),
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    warcinfo = b"software: meterloom\r\nformat: WARC File Format 1.1\r\n"
    sink = storage.open_writer(f"{folder}/archives/{file_name}")
    with pa.BufferedOutputStream(sink, BLOCK_BYTES) as file:
        count, size = 0, file.write(
            format_record(fields, warcinfo, settings.compression_level)
        )
        for record in records:
            count, size = count + 1, size + file.write(record)
            if size >= settings.archive_bytes:
                break
    return {"name": file_name, "records": count, "bytes": size}


def read_captures(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """Read responses and revisits from the paths in the ``archive`` column, one task per file.

    Returns ``page_id``, ``url``, ``captured_at``, ``record_type``, the full payload's
    ``payload_bytes`` and ``payload_digest``, a revisit's target page (``refers_to``), and the
    record's ``archive``, ``offset`` and ``length``. If ``with_payload`` is set, responses also
    include their ``payload``. Response digests are recomputed and must match the stored digest.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (
            path for batch in batches for path in batch["archive"].to_pylist()
        ):
            captures, buffered_bytes = [], 0
            with pa.BufferedInputStream(
                storage.open_reader(archive), BLOCK_BYTES
            ) as file:
                for record in read_records(file):
                    if record.fields.get("warc-type") in ("response", "revisit"):
                        captures.append(_parse_capture(record, archive, with_payload))
                        buffered_bytes += len(record.block) + record.length
                    if buffered_bytes >= BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(captures, _CAPTURE_SCHEMA)
                        captures, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(captures, _CAPTURE_SCHEMA)

    paths = archives.select("archive").repartition(max(archives.count(), 1))
    captures = paths.mapInArrow(read_partition, from_arrow_schema(_CAPTURE_SCHEMA))
    captures = captures.withColumn(
        "captured_at", F.col("captured_at").try_cast("timestamp")
    )
    return captures if with_payload else captures.drop("payload")


def _parse_capture(record: Record, archive: str, with_payload: bool) -> dict:
    fields, (_, http_headers, payload) = record.fields, split_head(record.block)
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    is_response = fields["warc-type"] == "response"
    if is_response:
        expected_digest = digest
        digest = base32_sha1(payload)
        if algorithm == "sha1" and digest != expected_digest:
            raise ValueError(
                f"The payload at byte {record.offset} of {archive} has changed."
            )
    int_fields = {
        "page_id": fields.get("page-id"),
        "refers_to": fields.get("refers-to-page-id"),
        "payload_bytes": (
            len(payload) if is_response else http_headers.get("content-length")
        ),
    }
    return {
        name: int(value) for name, value in int_fields.items() if value is not None
    } | {
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "record_type": fields["warc-type"],
        "payload_digest": digest,
        "archive": archive,
        "offset": record.offset,
        "length": record.length,
        "payload": payload if with_payload and is_response else None,
    }
