"""Column expressions for documents and helpers for adding columns to arbitrary DataFrames."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.functions.scalar import all_of, coalesce_default

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"

DOCUMENT_KEY = ["rank", "text_hash"]

_MAX_RANK = 2**63 - 1


def text_or_empty() -> Column:
    return coalesce_default("text", "")


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(f"{NON_SPACE}+")).cast("bigint")


def document_key() -> dict[str, Column]:
    """Return a composite document key that sorts by ``doc_id`` (nulls last), then by text hash.

    The key depends only on the row, so it is deterministic across scans and retries.
    """
    rank = coalesce_default(F.col("doc_id").cast("bigint"), _MAX_RANK)
    return dict(zip(DOCUMENT_KEY, (rank, F.xxhash64("text"))))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    temp_name = unused_column_name(df, "record")
    with_struct = df.withColumn(temp_name, struct_col)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def with_lookup(
    df: DataFrame,
    join_keys: Mapping[str, Column],
    lookup: DataFrame,
    build_result: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``lookup`` and add the fields of the struct returned by ``build_result``.

    ``join_keys`` maps each key column of ``lookup`` to an expression on ``df``. The lookup must have
    at most one row per key. ``build_result`` receives the matching row as a struct, or null if there
    is none. Both join sides come directly from a shuffle, so Spark can split skewed keys.
    """
    temp_name = unused_column_name(df, "lookup_entry")
    entries = lookup.select(F.struct("*").alias(temp_name))
    condition = all_of(
        value == F.col(temp_name)[column] for column, value in join_keys.items()
    )
    return with_struct_fields(
        df.join(entries, condition, "left"), build_result(F.col(temp_name))
    ).drop(temp_name)


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator``, keeping its output rows and ``text`` but restoring all other columns.

    Columns added by the operator are dropped and cannot overwrite input columns of the same name.
    """
    temp_name = unused_column_name(docs, "original")
    result = operator(docs.withColumn(temp_name, F.struct("*").dropFields("text")))
    columns = {
        c: F.col(c) if c == "text" else F.col(temp_name)[c] for c in docs.columns
    }
    return result.select(*alias_columns(columns))
