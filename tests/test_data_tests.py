import pytest

from castlake.operators.data_tests import (
    DataTest,
    parse_suite,
    find_failing_values,
    report_failing_values,
    run_data_tests,
)
from tests.support import rows, table

DATA = [
    (1, "a"),
    (1, "bb"),
    (1, ""),
    (2, None),
    (2, "a"),
    (9, "\U0001f3ac"),
    (None, "a"),
]
RULES = {
    "not_null": ["n", "s"],
    "unique": ["n"],
    "accepted_values": {"s": ["a", ""]},
    "range": {"n": [1, 9]},
    "max_length": {"s": [1]},
}
EXPECTED_REPORT = [
    ("n", "not_null", 1, False),
    ("n", "range", 0, True),
    ("n", "unique", 2, False),
    ("s", "accepted_values", 2, False),
    ("s", "max_length", 1, False),
    ("s", "not_null", 1, False),
]


@pytest.fixture
def tested(spark):
    return table(spark, "n int, s string", DATA)


def test_suite_reports_all_tests_even_after_failure(spark):
    df = table(
        spark,
        "k int, s string",
        [(1, ""), (1, "a"), (1, "b"), (None, "c"), (None, "d")],
    )
    tests = parse_suite({"t": {"unique": ["k", "s"], "not_null": ["k", "s"]}})
    assert rows(run_data_tests({"t": df}, tests)) == [
        ("t", "k", "not_null", 2, False),
        ("t", "k", "unique", 1, False),
        ("t", "s", "not_null", 0, True),
        ("t", "s", "unique", 0, True),
    ]
    with pytest.raises(ValueError):
        DataTest("t", "k", "positive")


def test_nulls_fail_only_not_null_rule(tested):
    report_df = run_data_tests({"t": tested}, parse_suite({"t": RULES}))
    assert rows(report_df.drop("table_name")) == EXPECTED_REPORT


def test_report_from_failing_values_matches_suite_report(tested):
    tests = parse_suite({"t": RULES})
    failures_df = find_failing_values(tested, tests)
    assert ("n", "unique", "1", 3) in rows(failures_df)
    assert rows(report_failing_values(failures_df, tests)) == EXPECTED_REPORT


def test_foreign_key_rule_counts_one_failure_per_orphan_row(spark, tested):
    tests = parse_suite({"t": {"foreign_key": {"n": ["parent", "id"]}}})
    report_df = run_data_tests({"t": tested, "parent": spark.range(2)}, tests)
    assert rows(report_df) == [("t", "n", "foreign_key", 3, False)]
    with pytest.raises(ValueError):
        find_failing_values(tested, tests)


@pytest.mark.parametrize(("rule", "arguments"), [("range", ()), ("unique", (1,))])
def test_rejects_invalid_rule_arguments(rule, arguments):
    with pytest.raises(ValueError):
        DataTest("t", "n", rule, arguments)
