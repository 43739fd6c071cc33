"""The data dictionary, generated from the registered SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklane.models.expectations import CHECKS
from docklane.models.views import LAYERS, view_name
from docklane.operators.rows import stack_rows, union_all
from docklane.storage.descriptions import Description


def _profile_columns(spark: SparkSession, relation: str, prefix: str) -> DataFrame:
    df = spark.table(view_name(relation, prefix))
    null_counts = df.selectExpr(
        *(f"count_if({column} is null) as {column}" for column in df.columns)
    )
    description = Description.of(df)

    def format_check_names(column: str) -> str:
        return ",".join(
            sorted(c.name for c in CHECKS.get(relation, ()) if c.column == column)
        )

    column_profiles = (
        {
            "column_name": F.lit(field.name),
            "layer": F.lit(LAYERS[relation]),
            "data_type": F.lit(field.dataType.simpleString()),
            "checks": F.lit(format_check_names(field.name)),
            "null_rows": F.col(field.name),
            "relation_description": F.lit(description.row),
            "column_description": F.lit(description.columns[field.name]),
        }
        for field in df.schema
    )
    return stack_rows(
        null_counts.withColumn("relation", F.lit(relation)),
        ["relation"],
        *column_profiles,
    )


def data_dictionary(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Return one row per column of the ``register_sql_views`` views, scanning each view once."""
    return union_all(_profile_columns(spark, relation, prefix) for relation in LAYERS)
