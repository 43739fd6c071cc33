"""Read landed trip CSV files by column name, regardless of each file's header layout.

Spark takes the header of one file and maps all others by position, which silently swaps columns
when a publisher reorders them. This module reads the headers first. Files with the standard header
are read by position, and only lines from the other files are joined to per-file column positions.
Each line is parsed independently, so no file affects the cost or result of reading another.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator, Sequence
from functools import cache, partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from docklane.functions import csv_text
from docklane.operators.rows import with_columns_no_pushdown
from docklane.session import core_count
from docklane.sources.landing import Folder, open_uri, sanitize_path
from docklane.sources.raw import TRIP_COLUMNS
from docklane.storage import paths
from docklane.storage.scratch import materialize_with_metrics, new_folder

_DEFAULT_POSITIONS = list(range(1, len(TRIP_COLUMNS) + 1))
_TRIP_FILE_PATTERN = r"/trips/[^/]+/[^/]+\.csv"

# Paths that Spark's file listing skips or that Hadoop cannot open.
_HIDDEN_PATH_PATTERN = r"/[._]|:[^/]*$"


def is_trip_file(path: Column) -> Column:
    """Check whether a path matches ``.../trips/<folder>/<name>.csv`` (case-sensitive)."""
    return path.rlike(rf"{_TRIP_FILE_PATTERN}\z")


def _hidden_trip_files(spark: SparkSession, input_path: str) -> list[tuple[str, str]]:
    """Return ``(uri, path)`` for each trip file that Spark cannot read under its original name."""
    hidden_files = []
    for uri in paths.glob_paths(spark, input_path):
        name = uri[uri.rindex("/") :]
        if name.endswith(".csv") and not re.search(_HIDDEN_PATH_PATTERN, name):
            continue
        folder = Folder(uri)
        hidden_files += [
            (f"{uri}{quote(suffix)}", f"{folder.root}{suffix}")
            for suffix in folder.file_suffixes()
            if re.search(_HIDDEN_PATH_PATTERN, suffix or name)
            and re.search(rf"{_TRIP_FILE_PATTERN}\Z", f"{folder.root}{suffix}")
        ]
    return hidden_files


def _copy_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    target_folder = Folder(uri)
    folder_factory = cache(Folder)
    for batch in batches:
        for file in batch.to_pylist():
            with open_uri(file["uri"], folder_factory) as content:
                target_folder.put(sanitize_path(file["path"]), content)
        yield batch


def _readable_inputs(spark: SparkSession, input_path: str) -> list[str]:
    """Return ``input_path``, plus a scratch folder of readable copies if it has hidden files."""
    if not (hidden_files := _hidden_trip_files(spark, input_path)):
        return [input_path]
    copy_dir = new_folder(spark, "renamed")
    df = spark.createDataFrame(hidden_files, ["uri", "path"])
    paths.make_folder(spark, copy_dir)
    df.mapInArrow(
        partial(_copy_files, paths.qualify_path(spark, copy_dir)), df.schema
    ).count()
    return [input_path, copy_dir]


def _scan_trip_files(reader: DataFrameReader, inputs: Sequence[str]) -> DataFrame:
    """Load the trip files with ``reader`` and add ``source_path``. Other files are not opened."""
    df = reader.load(list(inputs), recursiveFileLookup=True, pathGlobFilter="*.csv")
    path = F.col("_metadata.file_path")
    hadoop_can_open = ~F.col("_metadata.file_name").contains(":")
    return df.filter(is_trip_file(path) & hadoop_can_open).withColumn(
        "source_path", path
    )


def has_trip_files(spark: SparkSession, input_path: str) -> bool:
    """Check whether any trip file exists under a folder or glob."""
    files = _scan_trip_files(spark.read.format("binaryFile"), [input_path])
    return not files.isEmpty() or bool(_hidden_trip_files(spark, input_path))


def _read_first_line(stream: pa.NativeFile) -> str:
    with io.TextIOWrapper(stream, encoding="utf-8-sig", errors="replace") as lines:
        return next((line.rstrip("\n") for line in lines if line.strip()), "")


def _with_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each file's path and header line without reading the rest of the file."""
    folder_factory = cache(Folder)
    for batch in batches:
        for uri in batch["source_path"].to_pylist():
            header = _read_first_line(open_uri(uri, folder_factory))
            yield pa.record_batch({"source_path": [uri], "header": [header]})


def _find_nonstandard_headers(spark: SparkSession, inputs: Sequence[str]) -> DataFrame:
    """Return the 1-based trip column ``positions`` for each file with a nonstandard header."""
    # Coalesce because Spark sizes tasks by file size, but only the headers are read here.
    files = _scan_trip_files(spark.read.format("binaryFile"), inputs).select(
        "source_path"
    )
    headers = files.coalesce(core_count(spark)).mapInArrow(
        _with_headers, "source_path string, header string"
    )
    parsed_df = with_columns_no_pushdown(
        headers, {"names": csv_text.fields(F.lower("header"))}
    )
    exprs = (
        f"int(nullif(array_position(names, '{name}'), 0))" for name in TRIP_COLUMNS
    )
    positions_df = parsed_df.selectExpr(
        "source_path", f"array({', '.join(exprs)}) as positions"
    )
    return positions_df.filter(F.col("positions") != F.lit(_DEFAULT_POSITIONS))


def read_trip_files(spark: SparkSession, input_path: str) -> DataFrame:
    """Read all trip files under a folder or glob as string trip columns plus ``source_path``.

    Missing columns and empty fields are null. Lines without trip data are dropped. Hidden files
    such as ``_part.csv`` are read from a copy in scratch space.
    """
    inputs = _readable_inputs(spark, input_path)
    path_hash = "xxhash64(source_path)"
    headers, metrics = materialize_with_metrics(
        _find_nonstandard_headers(spark, inputs),
        "trip-headers",
        files=F.collect_set(F.expr(path_hash)),
    )

    # Read as text: Spark's CSV source treats a lone CR as a line ending, which would split a record.
    lines = _scan_trip_files(spark.read.format("text").option("lineSep", "\n"), inputs)
    df = lines.withColumn("positions", F.lit(_DEFAULT_POSITIONS))
    if metrics["files"]:
        # A path-only filter prunes files instead of being evaluated for every line.
        is_nonstandard = F.expr(
            f"{path_hash} in ({', '.join(f'{h}L' for h in metrics['files'])})"
        )
        nonstandard_df = lines.filter(is_nonstandard).join(headers, "source_path")
        df = df.filter(~is_nonstandard).unionByName(nonstandard_df)

    fields = csv_text.split_raw_fields(F.rtrim("value", F.lit("\r")))
    exprs = (
        f"try_element_at(fields, positions[{index}]) as {name}"
        for index, name in enumerate(TRIP_COLUMNS)
    )
    raw_df = with_columns_no_pushdown(df, {"fields": fields}).selectExpr(
        *exprs, "source_path"
    )
    unquoted_columns = {
        name: F.when(~F.col(name).isin("", '""'), csv_text.unquoted(F.col(name)))
        for name in TRIP_COLUMNS
    }
    differs_from_header = " or ".join(
        f"lower({name}) != '{name}'" for name in TRIP_COLUMNS
    )
    return with_columns_no_pushdown(raw_df, unquoted_columns).filter(
        differs_from_header
    )


def _write_bodies(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = Folder(uri)
    for batch in batches:
        for file_path, body in zip(batch["file_path"], batch["body"]):
            folder.put(
                sanitize_path(file_path.as_py()), pa.BufferReader(body.as_buffer())
            )
        yield batch.select(["file_path"])


def restore_files(files: DataFrame, folder: str) -> int:
    """Write each (``file_path``, ``body``) row as a file under ``folder`` and return the count."""
    paths.make_folder(files.sparkSession, folder)
    write = partial(_write_bodies, paths.qualify_path(files.sparkSession, folder))
    return (
        files.select("file_path", "body").mapInArrow(write, "file_path string").count()
    )
