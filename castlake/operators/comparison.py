"""Exact source-to-target reconciliation. Comparisons are null-safe and count duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.functions.aggregates import total
from castlake.functions.scalar import any_of, concat_matching_names
from castlake.operators.relational import union_all
from castlake.operators.skew import skew_join


def compare_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row with each side's total and unmatched row counts, comparing source columns.

    Uses a union and aggregation instead of a join, so duplicates are combined before the shuffle.
    """
    combined = union_all(
        [
            source.withColumn("_in_source", F.lit(True)),
            target.withColumn("_in_source", F.lit(False)),
        ]
    )
    row_counts = combined.groupBy(*source.columns).agg(
        F.count_if("_in_source").alias("_source_rows"),
        F.count_if(~F.col("_in_source")).alias("_copy_rows"),
    )
    source_count = F.col("_source_rows")
    target_count = F.col("_copy_rows")
    matched_count = F.least(source_count, target_count)
    summary = row_counts.agg(
        total(source_count).alias("source_rows"),
        total(target_count).alias("dest_rows"),
        total(source_count - matched_count).alias("missing_rows"),
        total(target_count - matched_count).alias("surplus_rows"),
    )
    return summary.withColumn(
        "matches", F.col("missing_rows") + F.col("surplus_rows") == 0
    )


def compare_keys(source: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one comparison row per target key. Source keys must be unique and non-null.

    ``in_source`` flags keys that exist in the source. ``copy_rows`` counts the key's target rows,
    ``equal_rows`` counts those matching the source row, and ``changed_columns`` lists the columns
    that differ in any of them. Target-only columns take their maximum over the matching rows.
    """
    value_cols = [name for name in source.columns if name not in key]
    extra_cols = [name for name in target.columns if name not in source.columns]
    source_lookup = source.select(*key, F.struct(*value_cols).alias("_original"))
    in_source = F.col("_original").isNotNull()
    diffs = {
        name: ~F.col(name).eqNullSafe(F.col("_original")[name]) for name in value_cols
    }
    is_equal = in_source & ~any_of(diffs.values())
    changed_cols = concat_matching_names(
        {name: F.bool_or(condition) for name, condition in diffs.items()}
    )
    return (
        skew_join(target, source_lookup, key, "left")
        .groupBy(*key)
        .agg(
            F.bool_or(in_source).alias("in_source"),
            F.count("*").alias("copy_rows"),
            F.count_if(is_equal).alias("equal_rows"),
            changed_cols.alias("changed_columns"),
            *(F.max(F.when(is_equal, F.col(name))).alias(name) for name in extra_cols),
        )
    )
