"""An append-only table, bucketed and sorted by key so that joins do not shuffle it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from docklane.session import shuffle_partition_count
from docklane.storage import paths


class BucketedTable:
    """A single-writer Parquet table in ``folder``. Each append writes one file per bucket.

    ``buckets`` is fixed when the folder is first used, and defaults to the session's shuffle
    partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        buckets: int | None = None,
    ):
        self._spark = spark
        self._schema = schema
        self._keys = keys
        self.folder = folder.rstrip("/")
        metadata_path = f"{self.folder}/_buckets.json"
        if not (metadata := paths.read_json_metadata(spark, metadata_path)):
            metadata = {"buckets": buckets or shuffle_partition_count(spark)}
            paths.write_note(spark, metadata_path, metadata)
        self.buckets = metadata["buckets"]

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        with self._in_catalog() as table_name:
            return self._spark.table(table_name)

    def dealt_alike(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the buckets, so a join on the keys needs no extra shuffle."""
        return df.repartition(self.buckets, *self._keys)

    def append(self, partitioned_df: DataFrame) -> None:
        """Append rows already partitioned by ``dealt_alike``. Columns must be in schema order."""
        with self._in_catalog() as table_name:
            partitioned_df.write.insertInto(table_name)

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        """Temporarily register the folder as an external table; bucketing requires a catalog."""
        table_name = f"bucketed_{uuid4().hex}"
        keys = ", ".join(self._keys)
        file_system, hadoop_path = paths.resolve(self._spark, self.folder)
        uri = (
            str(file_system.makeQualified(hadoop_path))
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self._spark.sql(
            f"CREATE TABLE {table_name} ({self._schema}) USING parquet "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS "
            f"LOCATION '{uri}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")
