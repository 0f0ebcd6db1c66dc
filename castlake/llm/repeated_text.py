"""Deduplicate lines and passages across a corpus, keeping the first occurrence.

Each text is reduced to digests of its normalised units, which are grouped across the corpus. The
first occurrence of a digest (the ``owner``) is kept and all others are removed. Digests are
pre-aggregated before the shuffle, and hot keys, such as a unit found in a third of all documents,
are salted when the first occurrences are joined back.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.functions.scalar import coalesce_default
from castlake.llm import text_units
from castlake.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    alias_columns,
    text_or_empty,
    with_lookup,
)
from castlake.llm.text_units import RepeatRules
from castlake.llm.workers import make_row_udf
from castlake.operators.skew import skew_join
from castlake.runtime.scratch import keeps_only_result, materialize

_DIGEST_COLUMNS = ["digest", "digest_tail"]
_OWNER_KEY = ["owner_rank", "owner_hash"]
_OWNER_RANGE = ["owner_start", "owner_end"]

_UNITS_SCHEMA = "array<struct<digest: bigint, digest_tail: int, start: int, end: int, needed: int, times: int>>"
_CHAINS_SCHEMA = "array<struct<start: int, end: int, owner_rank: bigint, owner_hash: bigint, owner_start: int>>"
_CONTEXT_SCHEMA = (
    "array<struct<owner_start: int, owner_end: int, before: string, after: string>>"
)
_REMOVAL_RESULT_SCHEMA = "text string, spans array<struct<start: int, end: int>>"


def drop_repeated_text(
    docs: DataFrame, rules: RepeatRules = RepeatRules()
) -> DataFrame:
    """Remove duplicate spans from each ``text`` and add ``removed_spans`` and ``removed_chars``.

    A span has a ``start`` and an exclusive ``end``, in code points of the original text. The first
    occurrence has the smallest ``doc_id``, nulls last, then the smallest offset. Rows with the same
    id rank equally and are not deduplicated against each other. Null and empty texts are unchanged.
    """
    remove_udf = make_row_udf(
        docs.sparkSession, partial(text_units.cut, rules=rules), _REMOVAL_RESULT_SCHEMA
    )

    def remove_repeats(matches: Column) -> Column:
        # Only send texts with spans to remove to the Python UDF.
        result = remove_udf(
            F.when(matches.isNotNull(), F.col("text")),
            matches["repeats"],
            matches["echoes"],
        )
        removed_chars = F.length(text_or_empty()) - F.length(result["text"])
        return F.struct(
            F.coalesce(result["text"], "text").alias("text"),
            coalesce_default(result["spans"], F.array()).alias("removed_spans"),
            coalesce_default(removed_chars, 0).cast("bigint").alias("removed_chars"),
        )

    texts = docs.select(*alias_columns(document_key()), "text")
    return with_lookup(
        docs, document_key(), _find_repeats(texts, rules), remove_repeats
    )


@keeps_only_result
def _find_repeats(texts: DataFrame, rules: RepeatRules) -> DataFrame:
    """Return each affected document's ``repeats`` with the context of their first occurrences."""
    affected_df = _find_unit_chains(texts, rules)
    chains_df = affected_df.select(*DOCUMENT_KEY, F.inline("chains")).withColumn(
        "owner_end", F.col("owner_start") + F.col("end") - F.col("start")
    )
    context_df = _extract_context(texts, chains_df, rules)
    repeats_df = (
        skew_join(chains_df, context_df, [*_OWNER_KEY, *_OWNER_RANGE])
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.collect_list(F.struct("start", "end", "before", "after")).alias("repeats")
        )
    )
    return affected_df.drop("chains").join(repeats_df, DOCUMENT_KEY, "left")


@keeps_only_result
def _find_unit_chains(texts: DataFrame, rules: RepeatRules) -> DataFrame:
    """Return one row per document that has duplicate spans.

    ``chains`` are spans first seen in earlier documents; ``echoes`` repeat within the document.
    """
    spark = texts.sparkSession
    units_udf = make_row_udf(
        spark, partial(text_units.first_units, rules=rules), _UNITS_SCHEMA
    )
    units_df = materialize(texts.select(*DOCUMENT_KEY, F.inline(units_udf("text"))))

    # Nearly all units are unique, and the digest prefix is enough to filter those out.
    counts_df = units_df.groupBy("digest").agg(
        (F.sum("times") >= F.min("needed")).alias("recurs")
    )
    recurring_df = materialize(counts_df.where("recurs").drop("recurs"))
    candidates_df = materialize(
        skew_join(units_df.drop("needed"), recurring_df, "digest", "left_semi")
    )

    occurrence = F.struct(
        F.col("rank").alias("owner_rank"),
        F.col("text_hash").alias("owner_hash"),
        F.col("start").alias("owner_start"),
    )
    first_seen_df = candidates_df.groupBy(*_DIGEST_COLUMNS).agg(
        F.min(occurrence).alias("owner")
    )
    owners_df = materialize(first_seen_df.select(*_DIGEST_COLUMNS, "owner.*"))
    cross_doc_df = skew_join(candidates_df, owners_df, _DIGEST_COLUMNS).where(
        "rank > owner_rank"
    )

    cross_doc_span = F.struct("start", "end", *_OWNER_KEY, "owner_start").alias(
        "repeat"
    )
    intra_doc_span = F.struct("start", "end").alias("echo")
    intra_doc_df = candidates_df.where("times > 1").select(
        *DOCUMENT_KEY, intra_doc_span
    )
    spans_df = cross_doc_df.select(*DOCUMENT_KEY, cross_doc_span).unionByName(
        intra_doc_df, allowMissingColumns=True
    )
    spans_by_doc_df = spans_df.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set("repeat").alias("repeats"), F.collect_set("echo").alias("echoes")
    )
    chains_udf = make_row_udf(spark, text_units.chained, _CHAINS_SCHEMA)
    return spans_by_doc_df.select(
        *DOCUMENT_KEY, "echoes", chains_udf("repeats").alias("chains")
    )


def _extract_context(
    texts: DataFrame, chains_df: DataFrame, rules: RepeatRules
) -> DataFrame:
    """Extract the words before and after the first occurrence of each distinct duplicated range."""
    ranges = F.collect_set(F.struct(*_OWNER_RANGE))
    ranges_df = materialize(chains_df.groupBy(*_OWNER_KEY).agg(ranges.alias("ranges")))
    context_udf = make_row_udf(
        texts.sparkSession,
        partial(text_units.surroundings, rules=rules),
        _CONTEXT_SCHEMA,
    )
    # Force a sort-merge join: arrays are far smaller on disk than in memory, so the size estimate
    # could wrongly trigger a broadcast.
    owners_df = texts.toDF(*_OWNER_KEY, "text").join(
        ranges_df.hint("merge"), _OWNER_KEY
    )
    return materialize(
        owners_df.select(
            *_OWNER_KEY, F.inline(context_udf("text", "ranges"))
        ).distinct()
    )
