"""Projections, filters, counts and rankings."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castlake.functions.aggregates import concat_sorted
from castlake.functions.scalar import ColumnOrName
from castlake.operators.skew import Key, key_columns

_MAX_SEQUENCE_LENGTH = 4096


def stage_table(df: DataFrame) -> DataFrame:
    """Build a pass-through staging model with all rows and the source's current schema."""
    return df.select("*")


def project_columns(
    df: DataFrame, keep: Sequence[str], derived: Mapping[str, Column] | None = None
) -> DataFrame:
    """Select the columns in ``keep`` (``*`` for all), followed by the ``derived`` columns."""
    return df.select(
        *keep, *(expr.alias(name) for name, expr in (derived or {}).items())
    )


def with_column_comments(df: DataFrame, descriptions: Mapping[str, str]) -> DataFrame:
    """Set column comments in the schema metadata. Unlisted columns keep their existing comments."""
    for name in descriptions.keys() & df.columns:
        df = df.withMetadata(name, {"comment": descriptions[name]})
    return df


def with_non_inlined_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns that are evaluated once per row, however often they are referenced.

    Spark inlines a column's expression into every filter on it, which would repeat expensive work
    such as parsing. A single-row generator acts as an optimizer barrier and prevents this.
    """
    row_struct = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", F.inline(F.array(row_struct)))


def repeat_rows(df: DataFrame, count: Column, name: str) -> DataFrame:
    """Repeat each row ``count`` times (at least 1), with a zero-based index in column ``name``.

    Explodes in chunks to avoid building one large array.
    """
    chunk_starts = F.sequence(F.lit(0), count - 1, F.lit(_MAX_SEQUENCE_LENGTH))
    indices = F.sequence(
        F.col(name), F.least(F.col(name) + _MAX_SEQUENCE_LENGTH, count) - 1
    )
    return df.withColumn(name, F.explode(chunk_starts)).withColumn(
        name, F.explode(indices)
    )


def prepend_literal_columns(df: DataFrame, **literals: str) -> DataFrame:
    """Prepend literal columns, typically to identify the source of each row in a union."""
    return df.select(
        *(F.lit(value).alias(name) for name, value in literals.items()), "*"
    )


def filter_equals(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Return rows where ``column`` equals ``value``. Quotes and wildcards are matched literally."""
    return df.where(F.col(column) == F.lit(value))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count``, which is 0 for an empty table."""
    return df.agg(F.count("*").alias("row_count"))


def group_count(df: DataFrame, keys: Key, name: str = "row_count") -> DataFrame:
    """Count rows per key. Null keys are grouped together."""
    return df.groupBy(*key_columns(keys)).agg(F.count("*").alias(name))


def group_count_non_null(
    df: DataFrame, keys: Key, column: str, name: str = "value_count"
) -> DataFrame:
    """Count non-null values per key, so unmatched keys from an outer join get a count of 0."""
    return df.groupBy(*key_columns(keys)).agg(F.count(column).alias(name))


def group_string_agg(
    df: DataFrame, keys: Key, column: str, sep: str = ",", name: str = "value_list"
) -> DataFrame:
    """Concatenate each key's non-null strings in sorted order, or return null if it has none.

    The result is a single value, so it is subject to Spark's 2 GB limit per value.
    """
    return df.groupBy(*key_columns(keys)).agg(concat_sorted(column, sep).alias(name))


def preview_limit(df: DataFrame, n: int = 5, order_by: Key | None = None) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or ``n`` arbitrary rows if it is omitted."""
    return (df.orderBy(*key_columns(order_by)) if order_by else df).limit(n)


def top_per_group(
    df: DataFrame, keys: Key, order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, with a one-based row number in ``place``.

    Spark pushes the limit into each map task before the shuffle, so even a heavily skewed key
    shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns(keys)).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def latest_per_key(df: DataFrame, keys: Key, version_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_col``."""
    window = Window.partitionBy(*key_columns(keys)).orderBy(F.desc(version_col))
    ranked_df = df.withColumn("_age", F.row_number().over(window))
    return ranked_df.where(F.col("_age") == 1).drop("_age")
