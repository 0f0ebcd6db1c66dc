"""Declarative column-level data quality tests for built tables, combined into a single report."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.functions.aggregates import total
from castlake.operators.constraints import check_foreign_key, check_unique
from castlake.operators.relational import prepend_literal_columns, union_all
from castlake.schema import TableSpec

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
RANGE = "range"
MAX_LENGTH = "max_length"
FOREIGN_KEY = "foreign_key"

FAILURE_KEY = ("column_name", "rule", "value")

# Row-level rules. Each builds a failure condition from a column and the test's arguments.
_ROW_RULES = {
    NOT_NULL: lambda value: value.isNull(),
    ACCEPTED_VALUES: lambda value, *accepted: ~value.isin(*accepted),
    RANGE: lambda value, low, high: ~value.between(low, high),
    MAX_LENGTH: lambda value, max_length: F.length(value) > max_length,
}

Suite = Mapping[str, Mapping[str, Sequence[str] | Mapping[str, Sequence[Any]]]]


@dataclass(frozen=True)
class DataTest:
    """A data quality rule applied to one column. Nulls fail only the ``not_null`` rule.

    ``unique`` counts one failure per duplicated value; other rules count one per row. ``arguments``
    holds the allowed values for ``accepted_values``, the bounds for ``range``, the limit in code
    points for ``max_length``, or the parent table and column for ``foreign_key``.
    """

    table: str
    column: str
    rule: str
    arguments: tuple = ()

    def __post_init__(self):
        if self.rule not in (*_ROW_RULES, UNIQUE, FOREIGN_KEY):
            raise ValueError(
                f"unknown rule {self.rule!r} for {self.table}.{self.column}"
            )
        if bool(self.arguments) == (self.rule in (NOT_NULL, UNIQUE)):
            raise ValueError(
                f"wrong arguments for {self.rule} on {self.table}.{self.column}"
            )


def parse_suite(suite: Suite) -> list[DataTest]:
    """Parse a suite definition, written in Python or loaded from JSON, into a list of tests.

    Accepts ``{table: {rule: [column, ...]}}`` or ``{table: {rule: {column: [argument, ...]}}}``.
    """
    return [
        DataTest(
            table,
            name,
            rule,
            tuple(columns[name]) if isinstance(columns, Mapping) else (),
        )
        for table, rules in suite.items()
        for rule, columns in rules.items()
        for name in columns
    ]


def build_constraint_tests(spec: TableSpec) -> list[DataTest]:
    """Build a test for each length, range and foreign key constraint in the table spec."""
    tests = []
    for column in spec.columns:
        length_args = None if column.max_length is None else (column.max_length,)
        args_by_rule = {
            MAX_LENGTH: length_args,
            RANGE: column.between,
            FOREIGN_KEY: column.parent,
        }
        for rule, arguments in args_by_rule.items():
            if arguments:
                tests.append(DataTest(spec.name, column.name, rule, arguments))
    return tests


def get_required_tables(tests: Sequence[DataTest]) -> list[str]:
    """Return the names of the tables the tests read, including foreign key parents."""
    parents = {test.arguments[0] for test in tests if test.rule == FOREIGN_KEY}
    return sorted({test.table for test in tests} | parents)


def run_data_tests(
    tables: Mapping[str, DataFrame], tests: Iterable[DataTest]
) -> DataFrame:
    """Run the tests and return a report with one row per test.

    The columns are ``table_name``, ``column_name``, ``rule``, ``failures`` and ``passed``.
    All row-level rules for a table share one scan. Test failures are reported, not raised.
    """
    counts_by_table, reports = {}, []
    for test in dict.fromkeys(tests):
        if test.rule in _ROW_RULES:
            counts_by_table.setdefault(test.table, {})[test] = F.count_if(
                _failure_condition(test)
            )
        else:
            report = _build_report(
                _find_orphan_rows(tables, test), {test: F.count("*")}
            )
            reports.append(prepend_literal_columns(report, table_name=test.table))
    for table, counts in counts_by_table.items():
        reports.append(
            prepend_literal_columns(
                _build_report(tables[table], counts), table_name=table
            )
        )
    if not reports:
        raise ValueError("no tests are declared")
    return union_all(reports)


def find_failing_values(df: DataFrame, tests: Iterable[DataTest]) -> DataFrame:
    """Return each ``value`` that fails one of a table's tests, as a string, with its ``row_count``.

    Uses a single aggregation so that ``df`` can be a stream, which rules out foreign key tests.
    """
    candidates = []
    for test in tests:
        if test.rule == FOREIGN_KEY:
            raise ValueError(
                f"{test.table}.{test.column} can't be tested without its parent"
            )
        value = F.col(test.column)
        is_candidate = (
            value.isNotNull() if test.rule == UNIQUE else _failure_condition(test)
        )
        candidates.append(
            F.when(
                is_candidate,
                _test_result_struct(test, value.cast("string").alias("value")),
            )
        )
    return (
        df.select(F.inline(F.array(*candidates)))
        .where(F.col("rule").isNotNull())
        .groupBy(*FAILURE_KEY)
        .agg(F.count("*").alias("row_count"))
        .where((F.col("rule") != UNIQUE) | (F.col("row_count") > 1))
    )


def report_failing_values(
    failing_values: DataFrame, tests: Iterable[DataTest]
) -> DataFrame:
    """Build one table's test report from the output of :func:`find_failing_values`."""
    failures = {}
    for test in tests:
        matches_test = (F.col("column_name") == test.column) & (
            F.col("rule") == test.rule
        )
        failures[test] = total(
            F.when(matches_test, 1 if test.rule == UNIQUE else F.col("row_count"))
        )
    return _build_report(failing_values, failures)


def _failure_condition(test: DataTest) -> Column:
    return _ROW_RULES[test.rule](F.col(test.column), *test.arguments)


def _find_orphan_rows(tables: Mapping[str, DataFrame], test: DataTest) -> DataFrame:
    if test.rule == UNIQUE:
        return check_unique(tables[test.table], test.column)
    parent, key = test.arguments
    return check_foreign_key(tables[test.table], test.column, tables[parent], key)


def _build_report(df: DataFrame, failures: Mapping[DataTest, Column]) -> DataFrame:
    """Build one report row per test from its failure count aggregate."""
    results = [
        _test_result_struct(test, count.alias("failures"))
        for test, count in failures.items()
    ]
    report = df.agg(F.array(*results).alias("results")).select(F.inline("results"))
    return report.withColumn("passed", F.col("failures") == 0)


def _test_result_struct(test: DataTest, result: Column) -> Column:
    column = F.lit(test.column).alias("column_name")
    rule = F.lit(test.rule).alias("rule")
    return F.struct(column, rule, result)
