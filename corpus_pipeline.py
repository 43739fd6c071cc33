"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input schema. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from docklane.llm.corpus import configure_for_text, read_documents
from docklane.llm.dedup import drop_exact_duplicates
from docklane.llm.language import LanguageModel
from docklane.llm.mixing import cycling_weights, mix_documents
from docklane.llm.packing import pack_documents
from docklane.llm.queries import (
    END_OF_TEXT_ID,
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    VOCABULARY_FILE,
)
from docklane.llm.similarity import drop_near_duplicates
from docklane.llm.tokens import resolve_tokenizer_path
from docklane.session import cluster_session
from docklane.storage.scratch import materialize, run_scratch


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the ``lang`` labels and drop texts with no dominant language.

    Null texts and texts without letters are dropped. A null ``lang`` does not exclude a row, but
    if no row is labelled, no language can be identified.
    """
    configure_for_text(spark)
    return LanguageModel.fit(docs).keep_identified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the lowest id."""
    configure_for_text(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster (word 5-gram Jaccard threshold of 0.8)."""
    configure_for_text(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights; copies share an id."""
    configure_for_text(spark)
    return mix_documents(docs, cycling_weights(SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including upsampled copies, and pack the chunks into sequences."""
    configure_for_text(spark)
    return pack_documents(
        docs, resolve_tokenizer_path(VOCABULARY_FILE), SEQUENCE_TOKENS, END_OF_TEXT_ID
    )


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, write the packed chunks, and clean up the run's scratch space."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = cluster_session("corpus-pipeline")
    with run_scratch(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
