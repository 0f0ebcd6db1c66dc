"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input columns and keep ``n_chars`` up to date. Every stage
accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.llm.frames import NON_SPACE, apply_preserving_columns, word_count
from castlake.llm.fuzzy_lines import drop_fuzzy_duplicate_lines
from castlake.llm.mixing import apply_mix_plan, plan_mix
from castlake.llm.packing import pack_sequences
from castlake.llm.quality import with_quality
from castlake.llm.queries import TRAINING_MIX, train_quality_model, read_documents
from castlake.llm.simhash import drop_near_duplicates
from castlake.runtime.scratch import scratch_folder, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality model, including null and blank texts."""
    model = train_quality_model(docs, sf_dir)
    return apply_preserving_columns(
        docs, lambda df: with_quality(df, model).where("predicted = 1")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines and drop documents that become blank as a result.

    Texts that were already null or blank are kept. Duplicate rows produce identical results.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        deduplicated_df = drop_fuzzy_duplicate_lines(df)
        return deduplicated_df.where(
            (F.size("removed_lines") == 0) | F.col("text").rlike(NON_SPACE)
        )

    return _recompute_char_counts(apply_preserving_columns(docs, deduplicate_lines))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix. A document sampled twice appears twice with its original ID.

    A null source is treated as a separate source. Texts with no words are never sampled.
    """
    return _recompute_char_counts(
        apply_preserving_columns(
            docs, lambda df: apply_mix_plan(plan_mix(df, TRAINING_MIX))
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's words into sequences. A text with no words yields a row with no sequence."""
    return pack_sequences(docs, word_count())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet to the shared scratch directory and read back. A
    stage's input and intermediate tables are released as soon as its output is written.
    """
    docs = read_documents(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        output_dir = scratch_folder(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_dir.path)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.parquet(output_dir.path)
        previous_dir = output_dir
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("bigint")
    )
