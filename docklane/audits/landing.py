"""Landing zone audits of the publisher's archives and the CSV files extracted from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklane.functions.csv_text import field_count, fields, non_blank_lines
from docklane.functions.geo import CITIES
from docklane.models.trips import DEFAULT_RULES, TripRules
from docklane.operators.rows import literal_rows, union_all, with_columns_no_pushdown
from docklane.sources.archives import monthly_archives
from docklane.sources.raw import TRIP_COLUMNS
from docklane.sources.trip_files import is_trip_file


def _month_range(start_date: date, end_date: date) -> list[int]:
    start_index, end_index = (
        day.year * 12 + day.month - 1 for day in (start_date, end_date)
    )
    return [
        index // 12 * 100 + index % 12 + 1
        for index in range(start_index, end_index + 1)
    ]


def archive_coverage(
    archives: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize archives for every expected city and month, reporting gaps as zero counts."""
    months = _month_range(rules.first_day, rules.last_day)
    cities = literal_rows(
        archives.sparkSession, "city string", [[city] for city in CITIES]
    )
    expected = cities.withColumn("month", F.explode(F.lit(months)))
    return (
        union_all([monthly_archives(archives, months[0], months[-1]), expected])
        .filter(F.col("month").isin(months))
        .groupBy("city", "month")
        .agg(
            F.count("archive_key").alias("archives"),
            F.sum(F.coalesce(F.length("zip_bytes"), F.lit(0))).alias("total_bytes"),
            F.min("archive_key").alias("first_key"),
            F.max("modified_at").alias("last_modified_at"),
        )
    )


def audit_headers(files: DataFrame) -> DataFrame:
    """Report header schema drift and the ragged row count per file (``file_path``, ``body``)."""
    lines = F.col("lines")
    header_cols = F.col("names")
    expected_cols = F.lit(list(TRIP_COLUMNS))
    parsed_header = F.coalesce(fields(F.lower(F.get(lines, 0))), F.array())
    extra_cols = F.filter(header_cols, lambda name: ~name.isin(*TRIP_COLUMNS))
    is_reordered = F.array_intersect(header_cols, expected_cols) != F.array_intersect(
        expected_cols, header_cols
    )
    records = F.slice(lines, 2, F.size(lines))

    def is_ragged(line: Column) -> Column:
        return field_count(line) != F.size(header_cols)

    file_lines = files.select(
        "file_path", non_blank_lines(F.col("body")).alias("lines")
    )
    return with_columns_no_pushdown(file_lines, {"names": parsed_header}).select(
        "file_path",
        is_trip_file(F.col("file_path")).alias("is_read"),
        F.array_join(F.array_except(expected_cols, header_cols), ",").alias(
            "missing_columns"
        ),
        F.array_join(extra_cols, ",").alias("extra_columns"),
        is_reordered.alias("reordered"),
        F.size(records).cast("bigint").alias("records"),
        F.size(F.filter(records, is_ragged)).cast("bigint").alias("ragged_records"),
    )
