"""Path utilities backed by the same Hadoop file system that Spark writes with."""

from __future__ import annotations

import json
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves identically on every node."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def matches_any(spark: SparkSession, pattern: str) -> bool:
    """Check whether a glob pattern matches any file or folder."""
    file_system, hadoop_path = resolve(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the URIs of the files and folders matching a glob pattern."""
    file_system, glob = resolve(spark, pattern)
    return [
        status.getPath().toUri().toString()
        for status in file_system.globStatus(glob) or ()
    ]


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    file_system, hadoop_path = resolve(spark, folder)
    file_system.mkdirs(hadoop_path)


def read_json_metadata(spark: SparkSession, path: str) -> dict:
    """Read a small JSON metadata file, returning ``{}`` if it is missing or partially written."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return {}
    with closing(file_system.open(hadoop_path)) as stream:
        text = bytes(stream.readAllBytes()).decode()
    return json.loads(text) if text.endswith("\n") else {}


def write_note(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON metadata file, overwriting any existing one."""
    file_system, hadoop_path = resolve(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(f"{json.dumps(content)}\n".encode())
