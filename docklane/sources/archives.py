"""Select monthly trip zip archives and extract their CSV files to the landing directory by city."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docklane.functions.geo import city_of_archive
from docklane.functions.numbers import sum_where
from docklane.operators.rows import max_row_per_key
from docklane.session import core_count
from docklane.sources.landing import Folder
from docklane.sources.unzip import unpack_archives
from docklane.storage import paths
from docklane.storage.scratch import Scratch, materialize_with_metrics

log = logging.getLogger(__name__)

FIRST_MONTH = 202406
LAST_MONTH = 209912

# The publisher's archive names: optional city prefix, yyyyMM, the fleet's name and a suffix.
_ARCHIVE_KEY = r"^(?:JC-)?(\d{6})-[a-z0-9]+-tripdata(?:\.csv)?\.zip\z"

_MEMBER_KEY = ["archive_key", "member_no"]


def read_archive_folder(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read zip files using the archive table schema, plus ``zip_uri`` and ``zip_size``.

    Extraction opens the files by URI, so they may exceed Spark's row size limit.
    """
    return (
        spark.read.format("binaryFile")
        .load(archive_dir)
        .select(
            F.col("_metadata.file_name").alias("archive_key"),
            F.col("modificationTime").alias("modified_at"),
            F.col("content").alias("zip_bytes"),
            F.col("_metadata.file_path").alias("zip_uri"),
            F.col("length").alias("zip_size"),
        )
    )


def archive_month() -> Column:
    """Extract ``yyyyMM`` from ``archive_key``, or null if it is not a monthly archive name."""
    return F.regexp_extract("archive_key", _ARCHIVE_KEY, 1).try_cast("int")


def monthly_archives(
    archives: DataFrame, first_month: int, last_month: int
) -> DataFrame:
    """Filter archives to an inclusive ``yyyyMM`` range and add ``city`` and ``month`` columns."""
    return archives.filter(
        archive_month().between(first_month, last_month)
    ).withColumns(
        {"city": city_of_archive(F.col("archive_key")), "month": archive_month()}
    )


@dataclass(frozen=True)
class LandingResult:
    """Result of a landing run: all CSV members found and all unreadable archives."""

    first_month: int
    last_month: int
    members: DataFrame
    unreadable: DataFrame

    def by_archive(self, archives: DataFrame) -> DataFrame:
        """Return the outcome for each of ``archives``, including skipped ones.

        The outcome is ``overwritten`` if any member was superseded by another with the same
        landing path.
        """
        archive_stats = self.members.groupBy("archive_key").agg(
            F.count("*").alias("csv_members"),
            F.count_if("landed").alias("landed_members"),
            sum_where(F.col("landed"), F.col("size_bytes")).alias("landed_bytes"),
        )
        outcome = (
            F.when(F.isnull("month"), "other_name")
            .when(
                ~F.col("month").between(self.first_month, self.last_month),
                "out_of_range",
            )
            .when(F.isnotnull("error"), "unreadable")
            .when(F.isnull("csv_members"), "no_csv")
            .when(F.col("landed_members") < F.col("csv_members"), "overwritten")
            .otherwise("landed")
        )
        metric_cols = archive_stats.columns[1:]
        return (
            archives.select("archive_key", archive_month().alias("month"))
            .join(self.unreadable, "archive_key", "left")
            .join(archive_stats, "archive_key", "left")
            .select("archive_key", "month", outcome.alias("outcome"), *metric_cols)
            .fillna(0, metric_cols)
        )


def _csv_members(entries: DataFrame) -> DataFrame:
    name = F.col("member")
    city = city_of_archive(F.col("archive_key"))
    landing_path = F.concat_ws(
        "/", F.lit("trips"), city, F.substring_index(name, "/", -1)
    )
    return entries.filter(F.isnotnull("staged_as")).select(
        *_MEMBER_KEY,
        "member",
        city.alias("city"),
        landing_path.alias("landing_path"),
        "size_bytes",
        "sha256",
        "staged_as",
    )


def _move_to_landing(
    staging_uri: str, landing_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    staging = Folder(staging_uri)
    landing = Folder(landing_uri)
    for batch in batches:
        for member in batch.to_pylist():
            landing.take(staging, member["staged_as"], member["landing_path"])
        yield batch.select(["landing_path"])


def land_archives(
    archives: DataFrame,
    landing_dir: str,
    first_month: int = FIRST_MONTH,
    last_month: int = LAST_MONTH,
) -> LandingResult:
    """Extract the CSV members of archives in the month range to ``<landing_dir>/trips/<city>/``.

    Each archive is extracted once to a staging directory. Members are deduplicated by landing
    path, keeping the last, and then moved into place. This prevents write races and partial files,
    lands nothing from a corrupt archive, and makes reruns idempotent. Unreadable archives are
    listed in ``<landing_dir>.unreadable``.
    """
    spark = archives.sparkSession
    landing_dir = landing_dir.rstrip("/")
    paths.make_folder(spark, landing_dir)
    with Scratch(spark, "staging", beside=landing_dir) as staging:
        staging_uri = paths.qualify_path(spark, staging.folder)
        entries, metrics = materialize_with_metrics(
            unpack_archives(
                monthly_archives(archives, first_month, last_month), staging_uri
            ),
            "archive-entries",
            errors=F.count("error"),
        )
        errors = entries.filter(F.isnotnull("error"))
        members = _csv_members(entries.join(errors, "archive_key", "left_anti"))
        deduplicated = max_row_per_key(
            members, ["landing_path"], [*_MEMBER_KEY, "staged_as"]
        )
        move_fn = partial(
            _move_to_landing, staging_uri, paths.qualify_path(spark, landing_dir)
        )
        moved_count = (
            deduplicated.repartition(core_count(spark))
            .mapInArrow(move_fn, "landing_path string")
            .count()
        )
    log.info("Landed %d files in %s", moved_count, landing_dir)

    unreadable = errors.groupBy("archive_key").agg(F.min("error").alias("error"))
    unreadable.write.mode("overwrite").json(f"{landing_dir}.unreadable")
    if metrics["errors"]:
        log.warning("Some archives could not be read; see %s.unreadable", landing_dir)

    landed = deduplicated.select(*_MEMBER_KEY, F.lit(True).alias("landed"))
    flagged_members = (
        members.drop("staged_as")
        .join(landed, _MEMBER_KEY, "left")
        .fillna({"landed": False})
    )
    return LandingResult(first_month, last_month, flagged_members, unreadable)
