"""Raw layer reload. Each table is overwritten atomically and independently of the others."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklane.models.trips import DEFAULT_RULES, TripRules
from docklane.operators.rows import union_all
from docklane.plans.loads import clean_trips_with_ingest_ts
from docklane.sources.feeds import current_station_info
from docklane.sources.weather import weather_rows
from docklane.storage.table import Table
from docklane.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


class ReloadResult(NamedTuple):
    """Result of reloading one table; ``error`` is None on success."""

    relation: str
    table: Table
    error: str | None

    def summary(self) -> DataFrame:
        """Return a one-row summary of the table's current state."""
        timestamp_col = (
            "started_at" if "started_at" in self.table.columns else "ingest_ts"
        )
        return self.table.read().agg(
            F.lit(self.relation).alias("relation"),
            F.lit(self.error is None).alias("replaced"),
            F.count("*").alias("row_count"),
            F.max(timestamp_col).alias("newest_at"),
        )


def reload_raw_tables(
    warehouse: Warehouse,
    read_source: Callable[[str], DataFrame],
    rules: TripRules = DEFAULT_RULES,
    fault: Callable[[DataFrame], DataFrame] | None = None,
) -> list[ReloadResult]:
    """Overwrite the trip, station and weather tables; ``read_source`` reads each input by name.

    A load that fails at any point from read to write leaves its table unchanged and is reported in
    the results. ``fault`` is an optional fault injection hook applied to each load's DataFrame.
    """
    load_specs = {
        "clean_trips": (
            warehouse.trips,
            "raw_trips",
            lambda rows: clean_trips_with_ingest_ts(rows, rules),
        ),
        "load_station_info": (
            warehouse.station_info,
            "station_feeds",
            current_station_info,
        ),
        "load_weather": (warehouse.weather, "weather_payloads", weather_rows),
    }
    results = []
    for relation, (table, source, transform) in load_specs.items():
        error = None
        try:
            rows = transform(read_source(source))
            table.replace(fault(rows) if fault else rows)
        except (PySparkException, Py4JJavaError) as exc:
            error = str(exc).partition("\n\tat ")[0].strip()
            log.error("%s was not reloaded: %s", table.path, error)
        results.append(ReloadResult(relation, table, error))
    return results


def failing_at_the_end(rows: DataFrame) -> DataFrame:
    """Inject a failing task after the tasks that write ``rows``, to test failure recovery."""
    error = F.raise_error(F.concat(F.lit("Failure drill, task "), F.col("id")))
    single_row_df = rows.sparkSession.range(1, numPartitions=1)
    return union_all([rows, single_row_df.select(error.alias(rows.columns[0]))])
