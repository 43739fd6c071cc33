"""Corpus table readers, row keys, holdout folds and deterministic sampling."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from docklane.operators.rows import first_per_key
from docklane.session import configure
from docklane.storage.scratch import Scratch

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
ROW_KEY_TYPE = "struct<no_id: boolean, doc_id: bigint, text_hash: bigint>"

# Text lengths vary by orders of magnitude, so limit the Arrow batches sent to Python by byte size.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Apply the library's default Spark settings and an Arrow batch size limit, where unset."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(8 << 20))
    return configure(spark)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``<data_dir>/documents.parquet``."""
    return (
        configure_for_text(spark)
        .read.schema(DOCUMENTS_SCHEMA)
        .parquet(f"{data_dir}/documents.parquet")
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``<data_dir>/labels.parquet``."""
    return (
        configure_for_text(spark)
        .read.schema(LABELS_SCHEMA)
        .parquet(f"{data_dir}/labels.parquet")
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``crc32(string(doc_id)) % num_folds`` equals ``fold``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on ``seeds``."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / (1 << 53)


def row_key() -> Column:
    """Build a non-null key from a row's id and text hash that sorts by ``doc_id``, nulls last.

    Results are joined back to the documents on this key, so they match the right row even if ids
    are null or duplicated. Only rows with the same id and text share a key.
    """
    # Match the stored key type exactly; a cast in the join would cause a second shuffle.
    return F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text")).cast(ROW_KEY_TYPE)


def join_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Join each distinct ``key`` to one matching document, returned as the struct column ``row``.

    Texts are shuffled once, with map-side deduplication before the shuffle.
    """
    non_text_cols = (
        F.col(f"`{name.replace('`', '``')}`") for name in docs.drop("text").columns
    )
    tiebreaker = F.xxhash64(*(column.cast("string") for column in non_text_cols))
    keyed_docs = docs.select(
        row_key().alias("key"), tiebreaker.alias("tie"), F.struct("*").alias("row")
    )
    return first_per_key(keyed_docs, ["key"], ["tie"]).drop("tie").join(keys, "key")


def select_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each distinct ``key``."""
    return join_documents_by_key(docs, keys.select("key").distinct()).select("row.*")


def _stratified_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the smallest ``draw`` in each ``stratum``.

    Draws are uniform, so each stratum's row count gives a cutoff to prefilter rows before ranking.
    """
    stratum_counts = F.broadcast(df.groupBy("stratum").count())
    candidates = df.join(stratum_counts, "stratum").filter(
        F.col("draw") * F.col("count") < 2 * max_rows + 50
    )
    ranked = candidates.withColumn("turn", F.row_number().over(_sampling_window()))
    return ranked.filter(F.col("turn") <= max_rows).drop("turn", "count")


def _sampling_window() -> WindowSpec:
    return Window.partitionBy("stratum").orderBy("draw", "doc_id")


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_chars: int,
    per_label: bool = False,
) -> pa.Table:
    """Collect a bounded, deterministic training sample of whole documents with their ``label``.

    ``labels`` must have ``doc_id`` and ``label`` columns. Documents are sampled in id-hash order
    until ``max_rows`` or ``max_chars`` is reached. The limits apply to the whole sample, or to each
    label if ``per_label`` is set. Null ids and labels are excluded. If an id has multiple labels or
    texts, the minimum is used.
    """
    labelled_ids = (
        labels.filter(F.isnotnull("label"))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .withColumn("stratum", F.col("label") if per_label else F.lit(0))
        .withColumn("draw", deterministic_uniform("doc_id"))
    )
    with Scratch(docs.sparkSession, "sample") as scratch:
        sampled_ids = F.broadcast(
            _stratified_sample(scratch.keep(labelled_ids), max_rows)
        )
        sampled_docs = scratch.keep(
            first_per_key(docs.join(sampled_ids, "doc_id"), ["doc_id"], ["text"])
        )
        within_budget = (
            sampled_docs.select(
                "doc_id", "stratum", "draw", F.length(text_or_empty()).alias("chars")
            )
            .filter(F.col("chars") <= max_chars)
            .withColumn("chars", F.sum("chars").over(_sampling_window()))
            .filter(F.col("chars") <= max_chars)
        )
        sample = sampled_docs.join(
            F.broadcast(within_budget.select("doc_id")), "doc_id"
        ).toArrow()
    return sample.sort_by("draw").drop_columns(["stratum", "draw"])
