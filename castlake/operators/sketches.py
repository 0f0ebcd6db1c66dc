"""Approximate aggregates using mergeable, fixed-size sketches.

Sketches are built in a single scan and shuffled in place of the raw rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from castlake.functions.aggregates import total
from castlake.operators.skew import HotKeys, Key, key_columns
from castlake.runtime.scratch import materialize

# A HyperLogLog sketch with k = 2**lg_config_k registers has a standard error of 1.04 / sqrt(k).
_DEFAULT_LG_CONFIG_K = 14
_PER_ROW_LG_CONFIG_K = 12

_RANK_ACCURACY = 1000
_COUNTERS_PER_FREQUENT_VALUE = 50

# For whole-table aggregates, per-task sketches are merged into this many groups before the final
# merge.
_MERGE_GROUPS = 512

# Bounds within this ratio guarantee an estimate with at most 2.5% error.
_TIGHT_BOUNDS_RATIO = 1.05


def distinct_sketch(column: str, lg_config_k: int = _DEFAULT_LG_CONFIG_K) -> Column:
    """Build an HLL sketch of the group's non-null values of any type, including empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), lg_config_k
    )


def estimate_union_cardinality(sketch_col: str) -> Column:
    """Estimate the number of distinct values in the union of the group's sketches."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact ``non_null_count`` and its ``approx_distinct`` (0.8% error)."""
    partials_df = _group_for_partial_merge(df).agg(
        *(
            F.struct(
                F.count(name).alias("rows"), distinct_sketch(name).alias("sketch")
            ).alias(name)
            for name in df.columns
        )
    )
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            total(f"{name}.rows").alias("non_null_count"),
            estimate_union_cardinality(f"{name}.sketch").alias("approx_distinct"),
        )
        for name in df.columns
    ]
    return partials_df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def frequent_values(df: DataFrame, column: str, min_support: float = 0.01) -> DataFrame:
    """Find values that occur in at least a ``min_support`` fraction of the non-null rows.

    Returns each ``key_value`` with its ``approx_rows``. Values above half of ``min_support`` may
    appear as false positives. The frequency error is under a tenth of ``min_support``.
    """
    cutoff = 0.75 * min_support
    top_k = int(1 / cutoff) + 1
    max_tracked = F.lit(top_k * _COUNTERS_PER_FREQUENT_VALUE)
    partials_df = _group_for_partial_merge(df.select(column).dropna()).agg(
        F.count("*").alias("rows"),
        F.call_function("approx_top_k_accumulate", F.col(column), max_tracked).alias(
            "sketch"
        ),
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    summary_df = partials_df.groupBy(F.lit(column).alias("column_name")).agg(
        F.sum("rows").alias("rows"),
        F.call_function("approx_top_k_estimate", merged_sketch, F.lit(top_k)).alias(
            "top"
        ),
    )
    return (
        summary_df.select("column_name", "rows", F.inline("top"))
        .where(F.col("count") >= cutoff * F.col("rows"))
        .select("column_name", F.col("item").cast("string"), "count")
        .toDF("column_name", "key_value", "approx_rows")
    )


def approx_percentiles(
    df: DataFrame, keys: Key, column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles per key, with a rank error of at most 0.1%.

    Returns one row per key and ``percent``, with its ``value`` and the exact ``value_count``.
    """
    keys = key_columns(keys)
    fractions = [percent / 100 for percent in percentiles]
    summary_df = (
        df.where(F.col(column).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx(column, fractions, _RANK_ACCURACY).alias("value"),
        )
    )
    percentile_values = F.arrays_zip(F.lit(list(percentiles)).alias("percent"), "value")
    return summary_df.select(*keys, "value_count", F.inline(percentile_values))


def approx_neighborhood_sizes(
    bridge_df: DataFrame, entity_col: str, member_col: str
) -> DataFrame:
    """Estimate the two-hop neighborhood size of each entity in a bridge table.

    Returns the exact ``path_count`` and ``approx_neighbors``, the number of distinct endpoints.
    The endpoint count is bounded below by the highest degree among the entity's members and above
    by its path count. When one member dominates, these bounds are tight enough to use directly,
    which avoids joining a hot member's large sketch to all of its entities. The remaining entities
    merge one sketch per member.
    """
    edges_df = bridge_df.select(entity_col, member_col)
    hot_members = HotKeys(edges_df, member_col)
    hot_entities = HotKeys(edges_df, entity_col)
    degrees_df = edges_df.groupBy(member_col).agg(
        F.count("*").alias("links"), F.count_distinct(entity_col).alias("degree")
    )
    bounds_df = materialize(
        hot_members.join(edges_df, degrees_df)
        .groupBy(entity_col)
        .agg(
            F.sum("links").alias("path_count"),
            F.max("degree").alias("least"),
            (F.sum(F.col("degree") - 1) + 1).alias("most"),
        )
    )
    loose_bounds_df = bounds_df.where(
        F.col("most") > F.col("least") * _TIGHT_BOUNDS_RATIO
    ).select(entity_col)
    sketches_df = edges_df.groupBy(member_col).agg(
        distinct_sketch(entity_col, _PER_ROW_LG_CONFIG_K).alias("sketch")
    )
    estimates_df = (
        hot_members.join(
            hot_entities.join(edges_df, loose_bounds_df, "left_semi"), sketches_df
        )
        .groupBy(entity_col)
        .agg(estimate_union_cardinality("sketch").alias("estimate"))
    )
    estimate = F.coalesce("estimate", F.shiftright(F.col("least") + F.col("most"), 1))
    return bounds_df.join(estimates_df, entity_col, "left").select(
        entity_col,
        "path_count",
        F.least(F.greatest(estimate, F.col("least")), F.col("most")).alias(
            "approx_neighbors"
        ),
    )


def _group_for_partial_merge(df: DataFrame) -> GroupedData:
    return df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )
