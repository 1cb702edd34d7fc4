"""Filesystem utilities for operations that Spark's readers and writers do not support.

Spark ignores files whose names start with ``_`` or ``.``, treats brackets as glob patterns and
generates its own output file names. Uploads and exports need exact names, so they use Arrow
filesystems (local, HDFS, S3, GCS, Azure), which also work on executors.
"""

import errno
import os
import re
import shutil
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

# Non-retryable, file-specific errors. Any other I/O error fails the task so that Spark retries it.
UNAVAILABLE_ERRORS = (FileNotFoundError, PermissionError)

_URI_PATTERN = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(/.*)?", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_COPY_BUFFER = 8 << 20
_connections: dict[str, tuple[fs.FileSystem, str]] = {}


class Entry(NamedTuple):
    """A file or folder in a listing; ``modified_at`` is in microseconds since the Unix epoch."""

    name: str
    is_directory: bool
    size_bytes: int
    modified_at: int


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Make ``path`` absolute so that Spark and Arrow resolve it identically on every node."""
    path = os.fspath(path)
    if _URI_PATTERN.fullmatch(path):
        return path.rstrip("/")
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    if default_fs.startswith("file:"):
        return os.path.abspath(path)
    return f"{default_fs.rstrip('/')}/{path.strip('/')}"


def literal_path(uri: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", uri)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Split a qualified path into its filesystem and the path within it, without URL decoding."""
    match = _URI_PATTERN.fullmatch(uri)
    scheme, authority, path = match.groups("") if match else ("file", "", uri)
    if scheme == "file":
        return fs.LocalFileSystem(), path
    base_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if base_uri not in _connections:
        _connections[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, root = _connections[base_uri]
    return filesystem, root.rstrip("/") + path


def get_file_info(uri: str) -> fs.FileInfo:
    """Return file metadata for ``uri``, reporting invalid or overlong paths as not found."""
    try:
        filesystem, path = resolve_filesystem(uri)
        return filesystem.get_file_info(path)
    except pa.ArrowInvalid:
        return fs.FileInfo(uri, fs.FileType.NotFound)
    except OSError as error:
        if error.errno != errno.ENAMETOOLONG:
            raise
        return fs.FileInfo(uri, fs.FileType.NotFound)


def exists(uri: str) -> bool:
    """Return whether a file or folder exists at ``uri``."""
    return get_file_info(uri).type != fs.FileType.NotFound


def iterate_folder(spark: SparkSession, uri: str) -> Iterator[Entry]:
    """Lazily yield a folder's files and subfolders, so the listing need not fit in memory.

    Arrow only returns complete listings, so remote folders are paginated with the Hadoop client.
    """
    filesystem, path = resolve_filesystem(uri)
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from _iterate_with_hadoop(spark, uri)
        return
    with os.scandir(path) as entries:
        for entry in (entry for entry in entries if entry.is_file() or entry.is_dir()):
            with suppress(FileNotFoundError):
                stat = entry.stat()
                yield Entry(
                    entry.name, entry.is_dir(), stat.st_size, stat.st_mtime_ns // 1000
                )


def _iterate_with_hadoop(spark: SparkSession, uri: str) -> Iterator[Entry]:
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(uri)
    entries = folder.getFileSystem(sc._jsc.hadoopConfiguration()).listStatusIterator(
        folder
    )
    while entries.hasNext():
        entry = entries.next()
        mtime_micros = entry.getModificationTime() * 1000
        yield Entry(
            entry.getPath().getName(), entry.isDirectory(), entry.getLen(), mtime_micros
        )


def names(uri: str) -> list[str]:
    """Return the sorted entry names in a small folder, or an empty list if it does not exist.

    Names starting with ``_`` or ``.``, such as marker and checksum files, are excluded.
    """
    filesystem, path = resolve_filesystem(uri)
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted(
        entry.base_name for entry in entries if entry.base_name[0] not in "_."
    )


def open_reader(uri: str) -> pa.NativeFile:
    """Open a file for random access."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def open_writer(uri: str) -> pa.NativeFile:
    """Open a file for writing; its parent folder must exist."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_output_stream(path, compression=None)


def stage(
    folder: str, chunks: Iterable[bytes | pa.Buffer], part_uris: Iterable[str] = ()
) -> str:
    """Write chunks, then part files, to a new staging file in ``folder`` and return its path."""
    uri = f"{folder}/{uuid.uuid4().hex}"
    with open_writer(uri) as writer:
        writer.writelines(chunks)
        for part_uri in part_uris:
            with open_reader(part_uri) as reader:
                shutil.copyfileobj(reader, writer, _COPY_BUFFER)
    return uri


def make_folder(uri: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, path = resolve_filesystem(uri)
    filesystem.create_dir(path)


def move(source: str, target: str) -> None:
    """Move a completed file to its final path so that readers never see a partial write."""
    filesystem, path = resolve_filesystem(source)
    filesystem.move(path, resolve_filesystem(target)[1])


def write_text(uri: str, text: str) -> None:
    """Atomically create or replace a small text file."""
    move(stage(uri.rpartition("/")[0], [text.encode()]), uri)


def read_text(uri: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    try:
        with open_reader(uri) as file:
            return file.read().decode()
    except FileNotFoundError:
        return None
