"""Read-only commands."""

from pyspark.sql import SparkSession

from castlake.commands.output import write_or_show
from castlake.operators.comparison import compare_rows
from castlake.operators.data_tests import Suite, parse_suite
from castlake.operators.profiling import compute_control_totals_by_table
from castlake.operators.relational import prepend_literal_columns, union_all
from castlake.plans.elt import check_models
from castlake.plans.models import MODEL_TESTS
from castlake.plans.upkeep import MergeOnReadSource
from castlake.queries import all_queries
from castlake.sources.replication import read_tables
from castlake.sources.tables import Destination, Source, scan_source
from castlake.sources.warehouse import Warehouse


def check(source: Source, suite: Suite | None) -> int:
    """Run the declared data tests. The exit status is 1 if any fails."""
    tests = parse_suite(suite) if suite else MODEL_TESTS
    report = sorted(check_models(source, tests).collect())
    for row in report:
        status = "pass" if row.passed else f"FAIL ({row.failures})"
        print(f"{row.rule}({row.table_name}.{row.column_name}): {status}")
    return 0 if all(row.passed for row in report) else 1


def verify(source: Source, destination: Destination, tables: list[str] | None) -> int:
    """Compare the destination's tables with the source's. The exit status is 1 if any differs."""
    replica = (
        MergeOnReadSource(destination)
        if isinstance(destination, Warehouse)
        else destination
    )
    comparisons_df = union_all(
        prepend_literal_columns(
            compare_rows(scan_source(source, name), replica_df), table_name=name
        )
        for name, replica_df in read_tables(replica, tables).items()
    )
    report = sorted(comparisons_df.collect())
    for row in report:
        print(
            f"{row.table_name}: {row.missing_rows} missing, {row.surplus_rows} surplus"
        )
    return 0 if all(row.matches for row in report) else 1


def totals(source: Source, tables: list[str] | None) -> None:
    """Show control totals for each table: row count, null count and text length."""
    write_or_show(compute_control_totals_by_table(read_tables(source, tables)))


def describe(source: Source, tables: list[str] | None) -> None:
    """List every column with its type and description."""
    for name, df in read_tables(source, tables).items():
        for field in df.schema:
            print(
                f"{name}.{field.simpleString()}  {field.metadata.get('comment', '')}".rstrip()
            )


def sql(
    text: str, source: Source, tables: list[str] | None, output: str | None
) -> None:
    """Run a Spark SQL query over the source's tables."""
    for name, df in read_tables(source, tables).items():
        df.createOrReplaceTempView(name)
    write_or_show(source.spark.sql(text), output)


def queries() -> None:
    """List the built-in queries and their descriptions."""
    for name, query_fn in all_queries().items():
        print(f"{name}: {query_fn.__doc__}")


def query(spark: SparkSession, name: str, path: str, output: str | None) -> None:
    """Run a built-in query on a folder of NAME.parquet tables."""
    write_or_show(all_queries()[name](spark, path), output)


COMMANDS = (check, verify, totals, describe, sql, queries, query)
