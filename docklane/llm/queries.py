"""Queries that run the corpus operators on all of ``documents`` with production parameters."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docklane.llm import mixing, sharding
from docklane.llm.corpus import in_fold, read_documents, read_labels, text_or_empty
from docklane.llm.dedup import DigestIndex, compute_digests
from docklane.llm.findings import RULES
from docklane.llm.language import LanguageModel
from docklane.llm.packing import pack_documents
from docklane.llm.quality import QualityModel
from docklane.llm.secret_scan import scan_secrets
from docklane.llm.similarity import jaccard_clusters
from docklane.llm.tokens import resolve_tokenizer_path
from docklane.llm.toxicity import ToxicityModel
from docklane.storage.scratch import materialize

NUM_SHARDS = 40
SOURCE_WEIGHTS = (1, 2, 3)
VOCABULARY_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_TEXT_ID = 1

# DuckDB SQL equivalent of ``exact_copies``.
EXACT_COPIES_SQL = (
    resources.files(__package__) / "sql" / "exact_copies.sql"
).read_text("utf-8")


def _training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    labels_df = read_labels(spark, data_dir).filter(~in_fold(0, 5))
    return labels_df.select("doc_id", F.col(label_col).alias("label"))


def _predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 20% of labels."""
    docs_df = read_documents(spark, data_dir)
    model = QualityModel.fit(docs_df, _training_labels(spark, data_dir, "quality"))
    return _predictions(model.score(docs_df), threshold=0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out 20% of labels."""
    docs_df = read_documents(spark, data_dir)
    model = ToxicityModel.fit(docs_df, _training_labels(spark, data_dir, "toxic"))
    return _predictions(model.score(docs_df), threshold=0.5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents from training."""
    docs_df = read_documents(spark, data_dir)
    is_held_out = in_fold(2, 4)
    predictions_df = LanguageModel.fit(docs_df.filter(~is_held_out)).identify(docs_df)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a hash of rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULES
        ),
        F.sha2(format_spans(filter_spans(*RULES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    return jaccard_clusters(read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document piece with its position in a sequence of at most 4,096 tokens."""
    docs_df = read_documents(spark, data_dir)
    return pack_documents(
        docs_df,
        resolve_tokenizer_path(VOCABULARY_FILE),
        SEQUENCE_TOKENS,
        END_OF_TEXT_ID,
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by byte size."""
    records_df = read_documents(spark, data_dir).select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        sharding.text_key().alias("key"),
    )
    records_df = materialize(records_df, "records")
    return sharding.assign_shards(
        records_df, NUM_SHARDS, F.col("key"), F.col("size")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized source mixture."""
    sizes_df = read_documents(spark, data_dir).select(
        "doc_id", "source", mixing.word_count().alias("size")
    )
    weights = mixing.cycling_weights(SOURCE_WEIGHTS)
    return mixing.plan_mix(materialize(sizes_df, "sizes"), weights, size=F.col("size"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document retained by exact deduplication.

    The corpus is loaded into a new index in two batches ordered by id, so the second half is
    deduplicated against the stored first half.
    """
    digests_df = compute_digests(read_documents(spark, data_dir))
    median_id = digests_df.agg(F.percentile_approx("key.doc_id", 0.5, 100)).first()[0]
    in_first_batch = F.coalesce(F.col("key.doc_id") <= F.lit(median_id), F.lit(False))
    index = DigestIndex(spark)
    index.add(digests_df.filter(in_first_batch))
    index.add(digests_df.filter(~in_first_batch))
    return index.verdicts(digests_df).select(
        "key.doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
