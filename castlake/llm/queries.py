"""Corpus operators with production settings, each exposed as a function of ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``NAME.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.functions.scalar import coalesce_default
from castlake.llm.embedding_links import group_similar_embeddings
from castlake.llm.frames import text_or_empty, word_count
from castlake.llm.fuzzy_lines import drop_fuzzy_duplicate_lines
from castlake.llm.mixing import MixConfig, plan_mix
from castlake.llm.packing import pack_sequences
from castlake.llm.quality import QualityModel, fit_quality_model, with_quality
from castlake.llm.repeated_text import drop_repeated_text
from castlake.llm.simhash import simhash_groups
from castlake.llm.site_templates import extract_main_text
from castlake.llm.token_counts import with_token_counts
from castlake.sources.tables import ParquetFolder

TRAINING_MIX = MixConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)
TOKENIZER_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_main_text(ParquetFolder(spark, data_dir).read("pages"))
    return extracted_df.select("page_id", "url", "text", "n_chars", "template_blocks")


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages that already appear in an earlier document."""
    deduped_df = drop_repeated_text(read_documents(spark, data_dir))
    return deduped_df.select("doc_id", "text", "removed_chars", "removed_spans")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 20% holdout set."""
    docs = read_documents(spark, data_dir)
    scored_df = with_quality(docs, train_quality_model(docs, data_dir))
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def fuzzy_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line."""
    deduped_df = drop_fuzzy_duplicate_lines(read_documents(spark, data_dir))
    return deduped_df.select("doc_id", "text", "removed_lines")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix."""
    plan_df = plan_mix(read_documents(spark, data_dir), TRAINING_MIX)
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash_groups(read_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document's words in the packed training sequences."""
    return pack_sequences(read_documents(spark, data_dir), word_count())


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and near-duplicate group."""
    return group_similar_embeddings(ParquetFolder(spark, data_dir).read("embeddings"))


def document_token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL
    )
    return with_token_counts(read_documents(spark, data_dir), model_path).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetFolder(spark, data_dir).read("documents")


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a model on ``docs`` and the labels in ``data_dir``, excluding the holdout set."""
    labels_df = ParquetFolder(docs.sparkSession, data_dir).read("labels")
    return fit_quality_model(docs, labels_df.where(~_is_held_out()))


def _is_held_out() -> Column:
    return coalesce_default(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, False)
