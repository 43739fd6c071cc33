"""A Parquet table with a declared schema and layout, and its read and write operations."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import accumulate, chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docklane.functions.clock import is_in_dates
from docklane.operators.rows import literal_rows
from docklane.session import setting
from docklane.storage import paths
from docklane.storage.descriptions import Description
from docklane.storage.scratch import Scratch

TARGET_FILE_BYTES = 128 << 20
SORTED_RUN_ROWS = 250_000
# IDs and timestamps make up most of a table, and Snappy barely compresses them.
CODEC = "zstd"


@dataclass(frozen=True)
class Layout:
    """A table's schema, partition columns, in-file sort order and description metadata.

    In ``Table`` methods, ``days`` refers to values of the first partition column.
    """

    schema: str
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    description: Description | None = None


class PartitionFiles(NamedTuple):
    """File statistics for one date partition. ``stamp`` changes on every write to it."""

    count: int
    size_bytes: int
    stamp: int


class Table:
    """A directory of Parquet files. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        self._pending_note = f"{self.path}.pending"
        self._made_its_folder = False

    @cached_property
    def columns(self) -> list[str]:
        """The declared column names."""
        return StructType.fromDDL(self.layout.schema).names

    @property
    def day_column(self) -> str:
        """The first partition column."""
        return self.layout.partition_by[0]

    def is_built(self) -> bool:
        """Return whether a full write has ever completed; partial output does not count."""
        return paths.exists(self.spark, f"{self.path}/_SUCCESS") or bool(
            self._pending()
        )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist.

        If ``days`` is given, only those partitions are listed. While a ``rewrite`` is pending,
        the affected rows are read from its staging directory.
        """
        if not (pending := self._pending()):
            return self._in_place(days)
        df = self._staged(pending)
        if days is not None:
            df = df.filter(is_in_dates(self.day_column, days))
        if "days" in pending:
            is_staged = is_in_dates(self.day_column, _parse_pending_days(pending))
            df = df.union(self._in_place(days).filter(~is_staged))
        return df

    def files(self) -> dict[date, PartitionFiles]:
        """Return file statistics per date partition, using only the directory listing."""
        if not paths.matches_any(self.spark, f"{self._folder_of('*')}/*.parquet"):
            return {}
        files_df = self.spark.read.format("binaryFile").load(self.path)
        stats_df = files_df.groupBy(F.to_date(self.day_column)).agg(
            F.count("*"), F.sum("length"), F.bit_xor(F.xxhash64("_metadata.file_name"))
        )
        return {day: PartitionFiles(*stats) for day, *stats in stats_df.collect()}

    def replace(self, df: DataFrame, prepartitioned: bool = False) -> Table:
        """Overwrite the table. After a failure, ``read`` returns either the old or the new data.

        Set ``prepartitioned`` to skip rebalancing when ``df`` still has the file layout of a
        table with the same partitioning.
        """
        if self.is_built():
            self.rewrite(df)
        else:
            self._made_its_folder |= not paths.exists(self.spark, self.path)
            self._overwrite(self._balanced(df, prepartitioned), "static")
        return self

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files."""
        self.recover()
        self._writer(self._balanced(df)).mode("append").parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> set[date]:
        """Overwrite the partitions present in ``df`` and return their dates.

        All other partitions are left unchanged.
        """
        self.recover()
        return self._overwrite_days((), self._balanced(df))

    def replace_days(
        self, days: Collection[date], df: DataFrame, prepartitioned: bool = False
    ) -> None:
        """Overwrite the ``days`` partitions with ``df``, clearing any that have no rows in it.

        A cleared partition's directory is deleted only if this instance created the table.
        Directories from earlier runs are overwritten with empty data instead. See ``replace``
        for ``prepartitioned``.
        """
        self.recover()
        self._overwrite_days(days, self._balanced(df, prepartitioned))

    def replace_partition(self, value: date | int, df: DataFrame) -> None:
        """Overwrite one partition with ``df``, which may be empty, without a shuffle."""
        data_columns = [
            name for name in self.columns if name not in self.layout.partition_by
        ]
        if self.layout.cluster_by:
            df = df.sortWithinPartitions(*self.layout.cluster_by)
        writer = self._described(df.select(*data_columns)).write
        writer.mode("overwrite").parquet(self._folder_of(value), compression=CODEC)

    def rewrite(self, df: DataFrame, days: Collection[date] | None = None) -> None:
        """Overwrite ``days``, or the whole table, with ``df``, which may derive from this table.

        An interrupted overwrite would lose the only copy of the data. The rows are therefore
        staged next to the table and marked as pending first, and ``recover`` completes the
        overwrite from the staged copy.
        """
        self._rewrite(df, {} if days is None else {"days": sorted(map(str, days))})

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> set[date]:
        """Compact partitions that have too many files for their size, and return their dates.

        Decompressed data can be dozens of times the file size, so no task holds a whole file in
        memory. Rows are sorted in runs of about ``SORTED_RUN_ROWS``, which are concatenated in
        each output file.
        """
        self.recover()
        partition_stats = sorted(self.files().items())
        target_counts = {
            day: -(-stats.size_bytes // target_bytes) for day, stats in partition_stats
        }
        days = [
            day for day, stats in partition_stats if stats.count > target_counts[day]
        ]
        if days:
            plan = {
                "days": list(map(str, days)),
                "files": [target_counts[day] for day in days],
            }
            self._rewrite(self._in_runs(self.read(days)), plan)
        return set(days)

    def recover(self) -> None:
        """Complete an interrupted ``rewrite``. Called before starting a new write."""
        if not (pending := self._pending()):
            return
        staged_df = self._staged(pending)
        if "files" in pending:
            file_counts = dict(zip(_parse_pending_days(pending), pending["files"]))
            # Without concurrent writers, Spark sorts by date even if a task writes only one date.
            with setting(self.spark, "spark.sql.maxConcurrentOutputFileWriters", "2"):
                self._overwrite_days(
                    file_counts, self._in_files(staged_df, file_counts), sort=False
                )
        elif "days" in pending:
            self._overwrite_days(
                _parse_pending_days(pending), self._balanced(staged_df)
            )
        else:
            self._overwrite(self._balanced(staged_df), "static")
        paths.write_note(self.spark, self._pending_note, {})

    def _rewrite(self, df: DataFrame, plan: dict) -> None:
        self.recover()
        staging = Scratch(self.spark, "staging", beside=self.path)
        pending = plan | {"rows": f"{staging.folder}/rows"}
        try:
            df.select(*self.columns).write.parquet(pending["rows"], compression=CODEC)
        except Exception:
            staging.discard()
            raise
        paths.write_note(self.spark, self._pending_note, pending)
        self.recover()
        staging.discard()

    def _pending(self) -> dict:
        return paths.read_json_metadata(self.spark, self._pending_note)

    def _staged(self, pending: dict) -> DataFrame:
        return self.spark.read.schema(self.layout.schema).parquet(pending["rows"])

    def _in_place(self, days: Collection[date] | None) -> DataFrame:
        source_path = self.path
        if days is not None:
            source_path = self._folder_of("{" + ",".join(map(str, sorted(days))) + "}")
        if not paths.matches_any(self.spark, source_path):
            return self._no_rows()
        reader = self.spark.read.schema(self.layout.schema).option(
            "basePath", self.path
        )
        return reader.parquet(source_path).select(*self.columns)

    def _folder_of(self, value: date | int | str) -> str:
        return f"{self.path}/{self.day_column}={value}"

    def _no_rows(self) -> DataFrame:
        return literal_rows(self.spark, self.layout.schema)

    def _described(self, df: DataFrame) -> DataFrame:
        return self.layout.description.attach(df) if self.layout.description else df

    def _balanced(self, df: DataFrame, prepartitioned: bool = False) -> DataFrame:
        """Select the declared columns and rebalance by partition unless ``prepartitioned``.

        Rebalancing yields one file for a small partition and several for a large one.
        """
        df = df.select(*self.columns)
        partition_by = self.layout.partition_by
        return (
            df.hint("rebalance", *partition_by)
            if partition_by and not prepartitioned
            else df
        )

    def _in_runs(self, df: DataFrame) -> DataFrame:
        """Range-partition ``df`` into sorted runs of bounded size, even with skewed sort keys."""
        num_runs = df.count() // SORTED_RUN_ROWS + 1
        range_keys = (
            *self.layout.partition_by,
            *self.layout.cluster_by,
            F.xxhash64(*self.columns),
        )
        return self._sorted(df.repartitionByRange(num_runs, *range_keys))

    def _in_files(self, df: DataFrame, file_counts: Mapping[date, int]) -> DataFrame:
        """Repartition ``df`` so that each date produces at most ``file_counts[day]`` files.

        Files map to tasks by partition ID rather than by hash, so each task writes only one.
        """

        def lookup_by_day(values: Iterable[int]) -> Column:
            return F.create_map(*map(F.lit, chain(*zip(file_counts, values))))[
                F.col(self.day_column)
            ]

        day_offset = lookup_by_day(accumulate(file_counts.values(), initial=0))
        file_index = F.pmod(
            F.xxhash64(*self.columns, "_metadata.row_index"),
            lookup_by_day(file_counts.values()),
        )
        return df.repartitionById(
            sum(file_counts.values()), (day_offset + file_index).cast("int")
        )

    def _sorted(self, df: DataFrame) -> DataFrame:
        partition_by = self.layout.partition_by
        cluster_by = self.layout.cluster_by
        return df.sortWithinPartitions(*partition_by, *cluster_by) if cluster_by else df

    def _writer(self, balanced_df: DataFrame, sort: bool = True) -> DataFrameWriter:
        df = self._described(balanced_df)
        if sort:
            df = self._sorted(df)
        # Some clusters disable the _SUCCESS marker that ``is_built`` depends on.
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        return writer.option("compression", CODEC).partitionBy(
            *self.layout.partition_by
        )

    def _overwrite(
        self, balanced_df: DataFrame, overwrite_mode: str, sort: bool = True
    ) -> None:
        writer = self._writer(balanced_df, sort).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.mode("overwrite").parquet(self.path)

    def _overwrite_days(
        self, days: Collection[date], balanced_df: DataFrame, sort: bool = True
    ) -> set[date]:
        observation = Observation()
        days_metric = F.collect_set(self.day_column).alias("days")
        self._overwrite(balanced_df.observe(observation, days_metric), "dynamic", sort)
        written_days = set(observation.get["days"])
        for day in set(days) - written_days:
            file_system, partition_path = paths.resolve(
                self.spark, self._folder_of(day.isoformat())
            )
            if self._made_its_folder:
                file_system.delete(partition_path, True)
            elif file_system.exists(partition_path):
                self.replace_partition(day, self._no_rows())
        return written_days


def _parse_pending_days(pending: dict) -> list[date]:
    return [date.fromisoformat(day) for day in pending["days"]]
