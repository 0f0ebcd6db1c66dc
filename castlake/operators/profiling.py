"""Exact profiling statistics for tables and columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from castlake.functions.aggregates import total
from castlake.operators.ordering import preceding_sum, with_running_aggregates
from castlake.operators.relational import (
    group_count,
    prepend_literal_columns,
    union_all,
)
from castlake.operators.skew import HotKeys, Key, key_columns


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute control totals to detect missing rows, lost nulls and truncated strings in a copy.

    Returns one row with ``row_count``, ``null_values`` across all columns and ``text_chars``
    across all string columns.
    """
    null_counts = [F.count_if(F.col(name).isNull()) for name in df.columns]
    char_counts = [
        total(F.length(field.name)) for field in df.schema if _is_text(field)
    ]
    zero = F.lit(0).cast("bigint")
    return df.agg(
        F.count("*").alias("row_count"),
        sum(null_counts, zero).alias("null_values"),
        sum(char_counts, zero).alias("text_chars"),
    )


def compute_control_totals_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute one row of control totals per table, labeled with ``table_name``."""
    return union_all(
        prepend_literal_columns(compute_control_totals(df), table_name=name)
        for name, df in tables.items()
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null and distinct counts, min, max and max string length for each column."""
    return union_all(_profile_column(df, field) for field in df.schema)


def exact_percentiles(
    df: DataFrame, keys: Key, column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute the named nearest-rank percentiles of a non-null integer column for each key.

    Spark's exact percentile holds all of a key's values in one task's memory. This instead builds
    a histogram and ranks it with a running sum, which splits large groups across tasks.
    """
    keys = key_columns(keys)
    hot_keys = HotKeys(df, keys)
    histogram_df = group_count(df, [*keys, column], "_rows")
    ranked_df = with_running_aggregates(
        histogram_df, hot_keys, [column], _below=preceding_sum("_rows")
    )
    joined_df = hot_keys.join(ranked_df, group_count(df, keys, "_size"))
    return joined_df.groupBy(*keys).agg(
        *(
            F.max(
                F.when(F.col("_below") * 100 < F.col("_size") * percent, F.col(column))
            ).alias(name)
            for name, percent in percentiles.items()
        )
    )


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    value = F.col("value")
    length = F.length(value) if _is_text(field) else F.lit(None).cast("int")
    histogram_df = group_count(
        df.select(F.col(field.name).alias("value")), "value", "rows"
    )
    return histogram_df.agg(
        F.lit(field.name).alias("column_name"),
        total("rows").alias("row_count"),
        total(F.when(value.isNull(), F.col("rows"))).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.min(value).cast("string").alias("min_value"),
        F.max(value).cast("string").alias("max_value"),
        F.max(length).alias("max_length"),
    )


def _is_text(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)
