"""Restore tables from a dump script and report drift between a dump and the current data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.catalog import SOURCE_TABLES
from castlake.functions.aggregates import total
from castlake.functions.dump_text import decode_line
from castlake.functions.scalar import coalesce_default
from castlake.operators.comparison import compare_keys
from castlake.operators.profiling import compute_control_totals_by_table
from castlake.operators.relational import (
    count_rows,
    group_count,
    prepend_literal_columns,
    project_columns,
    union_all,
    with_non_inlined_columns,
)
from castlake.operators.skew import skew_join
from castlake.runtime.scratch import materialize
from castlake.schema import TableSpec
from castlake.sources.dumps import (
    REJECT_REASON,
    extract_block_layouts,
    extract_data_lines,
    extract_lines_with_layout,
    parse_lines,
)
from castlake.sources.replication import write_tables
from castlake.sources.tables import Destination

REJECTED_LINES = "rejected_lines"


def restore_dump(
    dump_df: DataFrame,
    destination: Destination,
    specs: Sequence[TableSpec] = SOURCE_TABLES,
) -> None:
    """Overwrite the given tables with their rows from the dump. Constraints are not checked.

    Lines with the wrong field count or a value that doesn't match its column's type are written
    to the ``rejected_lines`` table with their ``line_no`` and the rejection reason.
    """
    write_tables(_parse_tables(dump_df, specs), destination)


def build_restore_report(
    destination: Destination, specs: Sequence[TableSpec] = SOURCE_TABLES
) -> DataFrame:
    """Report loaded rows, rejected lines and control totals per table for the last restore."""
    totals_df = compute_control_totals_by_table(
        {spec.name: destination.read(spec.name) for spec in specs}
    )
    reject_counts_df = group_count(
        destination.read(REJECTED_LINES), "table_name", "rejected"
    )
    return totals_df.join(reject_counts_df, "table_name", "left").select(
        "table_name",
        F.col("row_count").alias("loaded_rows"),
        coalesce_default("rejected", 0).alias("rejected_lines"),
        "null_values",
        "text_chars",
    )


def restore_dump_as_text(dump_df: DataFrame, destination: Destination) -> list[str]:
    """Restore every table in a dump with string columns and return the table names.

    No predefined schema is needed. Each table is named ``SCHEMA.TABLE`` and has the union of its
    blocks' columns, in order of first appearance. Columns missing from a block are null. Lines
    whose field count doesn't match their block are written to ``rejected_lines``. The dump is
    decoded once, regardless of the number of tables.
    """
    layouts_df = materialize(extract_block_layouts(dump_df))
    columns_df = layouts_df.select(
        "table_name", "line_no", F.posexplode("columns").alias("at", "name")
    )
    first_seen_df = columns_df.groupBy("table_name", "name").agg(
        F.min(F.struct("line_no", "at"))
    )
    columns_by_table: dict[str, list[str]] = {}
    for table, column, _ in sorted(first_seen_df.collect(), key=lambda row: row[2]):
        columns_by_table.setdefault(table, []).append(column)

    joined_df = skew_join(
        extract_lines_with_layout(dump_df), layouts_df.drop("line_no"), "layout"
    )
    decoded_df = with_non_inlined_columns(
        joined_df, {"fields": decode_line(F.col("line_text"))}
    )
    rejected_text = F.when(F.size("fields") != F.size("columns"), F.col("line_text"))
    lines_df = materialize(
        decoded_df.withColumn("line_text", rejected_text).sortWithinPartitions(
            "table_name"
        )
    )
    is_rejected = F.col("line_text").isNotNull()
    field_map = F.map_from_arrays("columns", "fields")
    outputs = {
        table: lines_df.where((F.col("table_name") == table) & ~is_rejected).select(
            *(field_map[column].alias(column) for column in columns)
        )
        for table, columns in columns_by_table.items()
    }
    outputs[REJECTED_LINES] = lines_df.where(is_rejected).select(
        "table_name", "line_no", "line_text"
    )
    write_tables(outputs, destination)
    return list(columns_by_table)


def build_column_report(
    destination: Destination, table_names: Sequence[str]
) -> DataFrame:
    """Report per-column statistics for tables written by :func:`restore_dump_as_text`.

    Includes counts of loaded rows, rejected lines, nulls and characters.
    """
    reject_counts_df = group_count(
        destination.read(REJECTED_LINES), "table_name", "rejected"
    )
    column_totals = [
        prepend_literal_columns(
            _compute_column_totals(destination.read(t)), table_name=t
        )
        for t in table_names
    ]
    empty_df = prepend_literal_columns(
        _compute_column_totals(reject_counts_df), table_name=""
    ).limit(0)
    return (
        union_all([empty_df, *column_totals])
        .join(reject_counts_df, "table_name", "left")
        .select(
            "table_name",
            "column_name",
            "position",
            "loaded_rows",
            coalesce_default("rejected", 0).alias("rejected_lines"),
            "null_count",
            "text_chars",
        )
    )


def compute_dump_drift(
    dump_df: DataFrame,
    current_tables: Mapping[str, DataFrame],
    specs: Sequence[TableSpec] = SOURCE_TABLES,
) -> DataFrame:
    """Count each table's keys ``added``, ``removed``, ``changed`` and ``unchanged`` since a dump.

    Malformed lines and lines with a null in any key column are skipped.
    """
    in_current = F.col("in_source")
    is_changed = F.col("equal_rows") < F.col("copy_rows")
    count_exprs = [
        (F.max("row_count") - F.count_if(in_current)).alias("added"),
        F.count_if(~in_current).alias("removed"),
        F.count_if(in_current & is_changed).alias("changed"),
        F.count_if(in_current & ~is_changed).alias("unchanged"),
    ]
    dump_tables = _parse_tables(dump_df, specs)
    reports = []
    for spec in specs:
        current_df = current_tables[spec.name].select(*spec.names)
        diff_df = compare_keys(
            current_df, dump_tables[spec.name].dropna(subset=spec.key), spec.key
        )
        report_df = union_all(
            [diff_df, count_rows(current_df.select(*spec.key).distinct())]
        ).agg(*count_exprs)
        reports.append(prepend_literal_columns(report_df, table_name=spec.name))
    return union_all(reports)


def _parse_tables(
    dump_df: DataFrame, specs: Sequence[TableSpec]
) -> dict[str, DataFrame]:
    """Parse the dump into one DataFrame per table, plus ``rejected_lines``.

    The dump is parsed once and materialized, and each output reads only its own columns.
    """
    schemas = {spec.name: spec.schema for spec in specs}
    lines_df = parse_lines(
        extract_data_lines(dump_df).where(F.col("table_name").isin(*schemas)), schemas
    )
    is_valid = F.col(REJECT_REASON).isNull()
    outputs = {name: F.when(is_valid, F.col(name)) for name in schemas}
    outputs[REJECTED_LINES] = F.when(
        ~is_valid, F.struct("table_name", "line_no", "line_text", REJECT_REASON)
    )
    parsed_df = materialize(project_columns(lines_df, [], outputs))
    return {
        name: parsed_df.where(F.col(name).isNotNull()).select(f"{name}.*")
        for name in outputs
    }


def _compute_column_totals(df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.count("*").alias("loaded_rows"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            total(F.length(name)).alias("text_chars"),
        )
        for position, name in enumerate(df.columns, 1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
