"""Build a data catalog with descriptions, lineage and completeness for each table and column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.catalog import SOURCE_TABLES
from castlake.operators.relational import (
    prepend_literal_columns,
    union_all,
    with_column_comments,
)
from castlake.plans.models import MODELS, PASS_THROUGH_MODELS
from castlake.plans.upkeep import MergeOnReadSource
from castlake.sources.tables import Source, materialize_table, scan_source
from castlake.sources.warehouse import Warehouse

DATA_CATALOG = "data_catalog"


def document_models(source: Source, warehouse: Warehouse) -> DataFrame:
    """Write and return ``data_catalog``, with one row per column of the models and their sources.

    Columns, counts and model descriptions are read from the stored tables.
    """
    entries = []
    for spec in SOURCE_TABLES:
        if spec.name in PASS_THROUGH_MODELS:
            df = with_column_comments(scan_source(source, spec.name), spec.descriptions)
            catalog_df = build_catalog_entries(df, spec.description, built_from=())
            entries.append(
                prepend_literal_columns(
                    catalog_df, layer="source", table_name=spec.name
                )
            )
    for name, model in MODELS.items():
        df = MergeOnReadSource(warehouse).read(name)
        description = warehouse.notes(name).get("description")
        catalog_df = build_catalog_entries(df, description, model.built_from)
        entries.append(
            prepend_literal_columns(catalog_df, layer="model", table_name=name)
        )
    return materialize_table(union_all(entries), warehouse, DATA_CATALOG)


def build_catalog_entries(
    df: DataFrame, description: str | None, built_from: tuple[str, ...]
) -> DataFrame:
    """Build one catalog row per column in a single scan, using column comments as descriptions."""
    column_entries = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.count("*").alias("row_count"),
            F.count_if(df[field.name].isNull()).alias("null_count"),
            F.lit(",".join(sorted(built_from)) or None)
            .cast("string")
            .alias("built_from"),
            F.lit(description).cast("string").alias("table_description"),
            F.lit(field.metadata.get("comment"))
            .cast("string")
            .alias("column_description"),
        )
        for position, field in enumerate(df.schema, 1)
    ]
    return df.agg(F.array(*column_entries).alias("columns")).select(F.inline("columns"))
