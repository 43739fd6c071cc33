"""Extract zip archives on executors. Entry contents are streamed to files, never held in rows."""

from __future__ import annotations

import hashlib
import lzma
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from uuid import uuid4
from zipfile import BadZipFile, ZipFile, ZipInfo

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from docklane.functions.numbers import integer_divide
from docklane.session import shuffle_partition_count
from docklane.sources.landing import Folder, open_uri

BYTES_PER_TASK = 128 << 20

_CHUNK_BYTES = 8 << 20

# Exceptions the zip reader raises for corrupt, encrypted or unsupported content.
_CONTENT_ERRORS = (
    BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_ENTRY_SCHEMA = pa.schema(
    {
        "archive_key": pa.string(),
        "member_no": pa.int32(),
        "member": pa.string(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
        "staged_as": pa.string(),
        "error": pa.string(),
    }
)


class _UnreadableArchiveError(Exception):
    """Raised for unreadable archive content. The archive is reported and skipped."""


class _StorageError(Exception):
    """Raised for a storage I/O failure. Fails the task so that Spark retries it."""


class _ArchiveFile:
    """File wrapper that stops the zip reader from mistaking I/O errors for corrupt content."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self.seekable = file.seekable
        self.tell = file.tell

    def seek(self, offset: int, whence: int = 0) -> int:
        # The zip reader seeks before the start of a short file and expects the usual OSError.
        try:
            return self._file.seek(offset, whence)
        except pa.ArrowInvalid as error:
            raise OSError(str(error)) from error

    def read(self, size: int | None = None) -> bytes:
        try:
            return self._file.read(size) if self.tell() < self._file.size() else b""
        except OSError as error:
            raise _StorageError(str(error)) from error


@contextmanager
def _wrap_content_errors() -> Iterator[None]:
    try:
        yield
    except _CONTENT_ERRORS as error:
        raise _UnreadableArchiveError(f"{type(error).__name__}: {error}") from error


def _read_chunks(archive: ZipFile, entry: ZipInfo) -> Iterator[bytes]:
    """Yield an entry's decompressed bytes in chunks. Reading to the end verifies the checksum."""
    with _wrap_content_errors(), archive.open(entry) as member:
        while chunk := member.read(_CHUNK_BYTES):
            yield chunk


def _stage_member(member: str, chunks: Iterator[bytes], staging: Folder) -> dict:
    """Write a CSV member to a new staging file. Other entries are only read to check integrity."""
    if not member.lower().endswith(".csv") or member.startswith("__MACOSX"):
        return {"size_bytes": sum(map(len, chunks))}
    name, digest = uuid4().hex, hashlib.sha256()
    with staging.create(name) as sink:
        for chunk in chunks:
            sink.write(chunk)
            digest.update(chunk)
        return {
            "staged_as": name,
            "size_bytes": sink.tell(),
            "sha256": digest.hexdigest(),
        }


def _extract_entries(file: pa.NativeFile, share: slice, staging: Folder) -> list[dict]:
    try:
        with _wrap_content_errors():
            archive = ZipFile(_ArchiveFile(file))
        return [
            {"member_no": index, "member": entry.filename}
            | _stage_member(entry.filename, _read_chunks(archive, entry), staging)
            for index, entry in list(enumerate(archive.infolist()))[share]
        ]
    except _UnreadableArchiveError as error:
        return [{"error": str(error)}]


def _unpack(
    staging_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    staging = Folder(staging_uri)
    for batch in batches:
        entries = []
        for row in zip(*batch.columns):
            archive_key, source, shard_index, num_shards = (
                value.as_py() for value in row
            )
            with (
                open_uri(source) if isinstance(source, str) else pa.BufferReader(source)
            ) as file:
                shard_entries = _extract_entries(
                    file, slice(shard_index, None, num_shards), staging
                )
            entries += [{"archive_key": archive_key} | entry for entry in shard_entries]
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def _plan_unpack_tasks(archives: DataFrame) -> DataFrame:
    """Return one row per archive shard, splitting the entries of large files across tasks.

    Each row has the archive key, its URI or bytes, the shard index (``share``) and the shard
    count (``shares``).
    """
    if "zip_uri" not in archives.columns:
        return archives.selectExpr(
            "archive_key", "zip_bytes", "0 as share", "1 as shares"
        )
    return (
        archives.withColumn(
            "shares", integer_divide(F.col("zip_size"), BYTES_PER_TASK) + 1
        )
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .select("archive_key", "zip_uri", "share", "shares")
        .repartition(
            shuffle_partition_count(archives.sparkSession), "archive_key", "share"
        )
    )


def unpack_archives(archives: DataFrame, staging_uri: str) -> DataFrame:
    """Extract archives and return one row per entry, with the staged file name for CSV members.

    Archives are read in place from ``zip_uri`` if present, otherwise from ``zip_bytes``. An archive
    that cannot be fully extracted produces a row with an ``error``. Each task attempt uses unique
    file names, so attempts never conflict.
    """
    unpack = partial(_unpack, staging_uri)
    return _plan_unpack_tasks(archives).mapInArrow(
        unpack, from_arrow_schema(_ENTRY_SCHEMA)
    )
