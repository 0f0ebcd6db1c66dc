"""Remove near-duplicate lines from a corpus, keeping one line per group.

Distinct lines that share a MinHash band are candidates. They are verified by the exact Jaccard
similarity of their character shingles, and matches are grouped with union-find.

To avoid enumerating all pairs in a bucket, each line is first verified against the bucket's most
representative line, which resolves a near-duplicate group of any size in linear time. Only lines
left outside the bucket's largest group are compared with the other members, using a tiled join
pruned by an exact bound. The resulting groups match those from verifying all pairs in every bucket.
"""

from types import ModuleType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.functions.scalar import coalesce_default
from castlake.llm import line_kernels, line_signatures
from castlake.llm.frames import DOCUMENT_KEY, document_key, alias_columns, with_lookup
from castlake.llm.line_signatures import LineMatchConfig, may_be_similar
from castlake.llm.union_find import union_find, with_roots
from castlake.operators.relational import union_all
from castlake.operators.skew import HotKeys, skew_join
from castlake.runtime.scratch import keeps_only_result, materialize
from castlake.runtime.session import CODEGEN_SETTINGS, default_settings
from castlake.runtime.sizing import estimate_partition_count

_LINES_PER_CHUNK = 512


def drop_fuzzy_duplicate_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove near-duplicate lines from ``text``, keeping the first occurrence in each group.

    Lines are split on line feeds and trimmed of spaces before comparison. Occurrences are ordered by
    ``doc_id`` (nulls last), text hash and line number. The added ``removed_lines`` column holds the
    original zero-based line numbers. Blank lines and null or empty texts are preserved. Rows with
    the same id and text are treated as one document and get the same result.

    Lines are identified by 64-bit hashes: among 10^11 lines, about one in 200 million collides with
    another.
    """

    def remove_lines(lookup_entry: Column) -> Column:
        removed = lookup_entry["removed_lines"]

        def join_remaining_lines(lines: Column) -> Column:
            kept_indices = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), removed
            )
            return F.array_join(
                F.transform(kept_indices, lambda index: lines[index]), "\n"
            )

        deduplicated_text = F.transform(
            F.array(F.split("text", "\n")), join_remaining_lines
        )[0]
        return F.struct(
            F.when(removed.isNull(), F.col("text"))
            .otherwise(deduplicated_text)
            .alias("text"),
            coalesce_default(removed, F.array()).alias("removed_lines"),
        )

    with default_settings(docs.sparkSession, CODEGEN_SETTINGS):
        duplicates = _find_duplicate_lines(_lines(docs), matching)
    return with_lookup(docs, document_key(), duplicates, remove_lines)


def _lines(docs: DataFrame) -> DataFrame:
    line = F.trim("line")
    is_non_blank = (F.ascii("line") > 32) | F.col("line").rlike(r"\S")
    return (
        docs.select(*alias_columns(document_key()), "text")
        .select(
            *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .where(is_non_blank)
        .withColumns({"line": line, "line_id": F.xxhash64(line)})
    )


@keeps_only_result
def _find_duplicate_lines(lines: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return ``removed_lines`` for each document that has lines to remove."""
    keys = _select_backend(matching).band_keys(lines, matching)
    buckets = F.array(keys.drop("line_id", "copies").columns)
    entries = keys.select(F.explode(buckets).alias("bucket"), "line_id")
    with_counts = HotKeys(entries, "bucket").with_totals(entries, lines=F.count("*"))
    members = materialize(with_counts.where(F.col("lines") > 1))
    occurrences = _find_line_occurrences(
        lines, candidates=members, repeated=keys.where(F.col("copies") > 1)
    )
    texts = materialize(occurrences.select("line_id", "line").dropna().distinct())
    forest = _group_candidates(members, texts, matching)

    position = F.struct(*DOCUMENT_KEY, "line_no")
    grouped = materialize(
        with_roots(occurrences.drop("line"), "line_id", forest).drop("line_id")
    )
    first_positions = materialize(
        grouped.groupBy("root").agg(F.min(position).alias("first"))
    )
    duplicates = skew_join(grouped, first_positions, "root").where(
        position != F.col("first")
    )
    line_numbers = F.sort_array(F.collect_set("line_no"))
    return duplicates.groupBy(*DOCUMENT_KEY).agg(line_numbers.alias("removed_lines"))


def _find_line_occurrences(
    lines: DataFrame, candidates: DataFrame, repeated: DataFrame
) -> DataFrame:
    """Return all occurrences of candidate or repeated lines, keeping text only for candidates."""
    flagged_dfs = [
        candidates.selectExpr("line_id", "true"),
        repeated.selectExpr("line_id", "false"),
    ]
    by_line_id = union_all(
        df.toDF("line_id", "is_candidate") for df in flagged_dfs
    ).groupBy("line_id")
    line_flags = materialize(
        by_line_id.agg(F.bool_or("is_candidate").alias("is_candidate"))
    )
    occurrences = lines.join(line_flags, "line_id").withColumn(
        "line", F.expr("if(is_candidate, line, NULL)")
    )
    return materialize(occurrences.drop("is_candidate"))


def _group_candidates(
    members: DataFrame, texts: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Build the union-find forest of similar lines that share a bucket."""
    hot_buckets = HotKeys(members, "bucket")
    with_centers = materialize(_with_centers(members, hot_buckets, texts))
    forest = union_find(
        _verify_pairs(with_centers.select("line_id", "center"), texts, matching)
    )

    non_centers = with_centers.where("lines > 2 AND line_id != center").select(
        "bucket", "line_id"
    )
    grouped = materialize(
        with_roots(non_centers, "line_id", forest).withColumnRenamed("root", "group")
    )
    new_edges = _verify_pairs(
        _cross_group_candidate_pairs(grouped, hot_buckets, texts, matching),
        texts,
        matching,
    )
    return forest if new_edges.isEmpty() else union_find(forest.union(new_edges))


def _with_centers(
    members: DataFrame, hot_buckets: HotKeys, texts: DataFrame
) -> DataFrame:
    """Add each bucket's ``center``: the line with the largest total bucket size, shortest on ties.

    This picks the original among near-duplicates, or the line with the least extra text among lines
    that share a passage.
    """
    bucket_totals = members.groupBy("line_id").agg(F.sum("lines").alias("company"))
    scores = bucket_totals.join(
        texts.select("line_id", (-F.length("line")).alias("brevity")), "line_id"
    )
    center = F.max(F.struct("company", "brevity", "line_id"))
    with_centers = hot_buckets.with_totals(
        members.join(scores, "line_id"), center=center
    )
    return with_centers.select(
        *members.columns, F.col("center.line_id").alias("center")
    )


def _cross_group_candidate_pairs(
    members: DataFrame,
    hot_buckets: HotKeys,
    texts: DataFrame,
    matching: LineMatchConfig,
) -> DataFrame:
    """Return candidate pairs of lines that share a bucket but have a different ``group``."""
    group_sizes = members.groupBy("bucket", "group").agg(F.count("*").alias("lines"))
    buckets = group_sizes.groupBy("bucket").agg(
        F.max_by("group", "lines").alias("main_group"),
        F.ceil((F.sum("lines") - F.max("lines")) / _LINES_PER_CHUNK).alias("tile_rows"),
        F.ceil(F.sum("lines") / _LINES_PER_CHUNK).alias("tile_columns"),
    )
    multi_group_buckets = materialize(buckets.where(F.col("tile_rows") > 0))
    unresolved = materialize(hot_buckets.join(members, multi_group_buckets))
    unresolved_texts = _repartition_for_parallelism(
        texts.join(unresolved, "line_id", "left_semi"), "line_id"
    )
    with_parity = unresolved.join(
        materialize(_select_backend(matching).parity_maps(unresolved_texts, matching)),
        "line_id",
    )

    def replicate_to_tiles(
        df: DataFrame, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        assigned = df.withColumn(hash_axis, F.pmod("line_id", f"{hash_axis}s"))
        return assigned.withColumn(
            replica_axis, F.explode(F.sequence(F.lit(0), F.col(f"{replica_axis}s") - 1))
        )

    # Similar lines have similar shingle counts, so they fall in the same or adjacent size classes.
    size_class = F.floor(F.log(1.01 / matching.similarity, "size"))
    adjacent_classes = F.explode(F.sequence(size_class - 1, size_class + 1))
    minority_lines = replicate_to_tiles(
        with_parity.where("group != main_group"), "tile_row", "tile_column"
    )
    minority_lines = minority_lines.withColumn("size_class", adjacent_classes).alias(
        "stray"
    )
    bucket_lines = replicate_to_tiles(with_parity, "tile_column", "tile_row")
    bucket_lines = bucket_lines.withColumn("size_class", size_class).alias("other")
    return (
        minority_lines.join(
            bucket_lines, ["bucket", "tile_row", "tile_column", "size_class"]
        )
        .where("other.group = other.main_group OR other.group < stray.group")
        .where(may_be_similar("stray", "other", matching))
        .select("stray.line_id", "other.line_id")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Return the distinct line id pairs whose exact Jaccard similarity meets the threshold."""
    distinct = materialize(pairs.toDF("a", "b").where("a != b").distinct())
    with_line_a = HotKeys(distinct, "a").join(distinct, texts.toDF("a", "line_a"))
    text_pairs = _repartition_for_parallelism(
        HotKeys(distinct, "b").join(with_line_a, texts.toDF("b", "line_b")), "a", "b"
    )
    scored = (
        _select_backend(matching)
        .with_similarity(text_pairs, matching)
        .select("a", "b", "similarity")
    )
    is_similar = F.col("similarity") >= matching.similarity
    return materialize(scored).where(is_similar).drop("similarity")


def _select_backend(matching: LineMatchConfig) -> ModuleType:
    return line_kernels if matching.use_numpy else line_signatures


def _repartition_for_parallelism(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Spread small but compute-heavy data across all tasks, since Spark would coalesce it."""
    return df.repartition(estimate_partition_count(df), *partition_cols)
