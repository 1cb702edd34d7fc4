"""Tests for exact WARC round trips and for the capture index against an in-memory sort."""

import gzip
import io
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from meterloom.llm import warc
from meterloom.llm.capture_index import build_capture_index, loser_tree_merge, url_key
from meterloom.llm.warc_records import base32_sha1, format_record, read_records
from tests.comparison import assert_rows, evaluate_column_function, collect_rows
from tests.llm.corpus import build_edge_case_rows


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string, at long")
    return df.repartition(3).selectExpr(
        "*", "0 AS payload", "0 AS content", "0 AS response"
    )


def test_pages_round_trip_with_revisits_for_duplicate_payloads(
    spark, small_tasks, tmp_path
):
    # The last text and the last URL attempt to inject a WARC record boundary and header.
    texts = [
        *build_edge_case_rows(),
        *enumerate(["<p>copy</p>"] * 40, 50),
        (99, "\r\n\r\nWARC/1.1\r\n"),
    ]
    urls = [
        None,
        "",
        "https://example.org/é b",
        "http://example.org/\r\nWARC-Type: revisit",
    ]
    rows = [
        (i, urls[n % 4], html, [None, 86_400][n % 2])
        for n, (i, html) in enumerate(texts)
    ]
    pages_df = pages(spark, rows)
    settings = warc.Settings(archive_bytes=4000)
    manifest = warc.write_archives(
        pages_df, tmp_path, F.timestamp_seconds("at"), settings
    )

    payloads = [(i, (html or "").encode()) for i, html in texts]
    expected = []
    for i, payload in payloads:
        response_id = max((j for j, other in payloads if other == payload))
        record_fields = (
            ("response", None, payload)
            if response_id == i
            else ("revisit", response_id, None)
        )
        expected.append((i, len(payload), base32_sha1(payload), *record_fields))
    captures = warc.read_captures(manifest, with_payload=True)
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert_rows(captures.select(*columns), expected)

    records = []
    for archive, offset, length in collect_rows(
        captures.select("archive", "offset", "length")
    ):
        gzip_member = Path(archive).read_bytes()[offset : offset + length]
        assert gzip.decompress(gzip_member).startswith(b"WARC/1.1\r\nWARC-Type: re")
        records += [record.fields for record in read_records(io.BytesIO(gzip_member))]
    response_record_ids = {
        r["warc-record-id"] for r in records if r["warc-type"] == "response"
    }
    assert {
        r["warc-refers-to"] for r in records if r["warc-type"] == "revisit"
    } <= response_record_ids
    assert {r["warc-date"] for r in records} == {
        "1970-01-01T00:00:00Z",
        "1970-01-02T00:00:00Z",
    }
    assert manifest.count() > 3


def test_manifest_excludes_files_from_failed_task_attempts(
    spark, tmp_path, monkeypatch
):
    original_write_file = warc._write_file

    def write_then_crash_on_first_attempt(*args):
        result = original_write_file(*args)
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return result

    monkeypatch.setattr(warc, "_write_file", write_then_crash_on_first_attempt)
    pages_df = pages(spark, [(i, "http://example.org", "ab", 0) for i in range(30)])
    settings = warc.Settings(least_revisit_bytes=3)
    manifest = warc.write_archives(
        pages_df, tmp_path, F.timestamp_seconds("at"), settings
    )
    captures = warc.read_captures(manifest).select("page_id", "record_type")
    assert_rows(captures, [(i, "response") for i in range(30)])
    assert len(list(tmp_path.glob("archives/*.warc.gz"))) > manifest.count()


def test_read_records_raises_on_corrupt_archive():
    record = format_record({"WARC-Type": "resource"}, b"content", 1)
    # Deliberately corrupt the gzip trailer by truncating or zeroing it.
    for corrupt_record in (record[:-5], record[:-8] + bytes(8)):
        with pytest.raises((ValueError, zlib.error)):
            list(read_records(io.BytesIO(record + corrupt_record)))


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://me@www.Example.org:443/A?z=1&a=2#top": "org,example)/a?a=2&z=1",
        "http://blog.example.org:8080": "org,example,blog:8080)/",
        "http://[::1]/x?": "[::1])/x",
        "About:Blank": "about:blank",
        None: "",
    }
    assert evaluate_column_function(spark, url_key, list(expected_keys)) == list(
        expected_keys.values()
    )


@given(st.lists(st.lists(st.integers(0, 9), max_size=8), max_size=11))
@settings(deadline=None, database=None)
def test_loser_tree_merge_is_stable(key_lists):
    runs = [[(key, run) for key in sorted(keys)] for run, keys in enumerate(key_lists)]
    assert list(loser_tree_merge(list(map(iter, runs)))) == sorted(sum(runs, []))


def test_capture_index_is_globally_sorted_when_hot_url_spans_shards(spark, small_tasks):
    rng = random.Random(0)
    urls = [
        f"http://example.org/{path}"
        for path in ["hot"] * 8 + ["a", "a/b", "ab", "é", "z"]
    ]
    timestamps = [None, -1, 0, 7, 10**9]
    rows = [
        (*map(rng.choice, ([None, -5, i], urls, timestamps)), i) for i in range(700)
    ]
    df = spark.createDataFrame(
        rows + rows[:9], "page_id long, url string, at long, offset long"
    )
    captures = df.selectExpr(
        "*", "timestamp_seconds(at) AS captured_at", "'x' AS archive", "0 AS row"
    )
    index = build_capture_index(
        captures.repartition(5), shard_captures=60, block_captures=3
    )

    actual = sorted(index.collect(), key=lambda row: row.position)
    assert [row.position for row in actual] == list(range(709))
    assert Counter(row[:4] for row in actual) == Counter(rows + rows[:9])
    sort_keys = [
        (r.url_key, *[(v is not None, v) for v in (r.at, r.page_id)], r.offset)
        for r in actual
    ]
    assert sort_keys == sorted(sort_keys)
    capture_counts = Counter()
    for row in actual:
        capture_counts[row.url_key] += 1
        assert row.capture_number == capture_counts[row.url_key]
