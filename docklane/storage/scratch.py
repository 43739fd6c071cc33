"""Scratch space that survives executor loss.

All data goes under the shared folder configured in ``spark.checkpoint.dir``. Lineage is
truncated by writing Parquet there: unlike a cached DataFrame, it survives the loss of an
executor, and its actual size lets Spark decide whether to broadcast it in a later join.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from docklane.session import is_local, setting
from docklane.storage import paths

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_RUN_FOLDER_SETTING = "spark.docklane.runFolder"
_LOCAL_FOLDER_SETTING = "spark.docklane.localFolder"


def _get_local_temp_folder(spark: SparkSession) -> str:
    if not (folder := spark.conf.get(_LOCAL_FOLDER_SETTING, None)):
        folder = tempfile.mkdtemp(prefix="docklane-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
        spark.conf.set(_LOCAL_FOLDER_SETTING, folder)
    return folder


def shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder, falling back to a temporary folder in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if is_local(spark):
        return _get_local_temp_folder(spark)
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
    )


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    parent = spark.conf.get(_RUN_FOLDER_SETTING, None) or shared_folder(spark)
    return f"{parent}/{label}-{uuid4().hex}"


def _write_and_observe(
    spark: SparkSession, df: DataFrame, path: str, metrics: dict[str, Column]
) -> tuple[DataFrame, dict]:
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    (df.observe(observation, *metric_exprs) if metric_exprs else df).write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    return materialized_df, observation.get if metric_exprs else {}


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly materialize ``df`` to scratch space, where it remains until ``run_scratch`` exits."""
    return materialize_with_metrics(df, label)[0]


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also collect aggregate metrics in the same pass."""
    spark = df.sparkSession
    return _write_and_observe(spark, df, new_folder(spark, label), metrics)


class Scratch:
    """A new folder for intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, label: str, beside: str | None = None):
        self._spark = spark
        self.folder = (
            f"{beside}.{label}-{uuid4().hex}" if beside else new_folder(spark, label)
        )
        paths.make_folder(spark, self.folder)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete this scratch folder and its contents."""
        file_system, hadoop_path = paths.resolve(self._spark, self.folder)
        file_system.delete(hadoop_path, True)

    def keep(self, df: DataFrame) -> DataFrame:
        """Eagerly materialize ``df``. The result is valid until the folder is deleted."""
        return self.keep_measured(df)[0]

    def keep_measured(self, df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Like ``keep``, but also collect aggregate metrics in the same pass."""
        return _write_and_observe(
            self._spark, df, f"{self.folder}/{uuid4().hex}", metrics
        )


@contextmanager
def run_scratch(spark: SparkSession) -> Iterator[None]:
    """Put all scratch data created in the block under one new folder, and delete it on exit.

    Results may be backed by scratch files, so they must be consumed inside the block.
    """
    with Scratch(spark, "run") as scratch, setting(
        spark, _RUN_FOLDER_SETTING, scratch.folder
    ):
        yield
