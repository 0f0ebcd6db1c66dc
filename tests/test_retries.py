"""Tests for task retries, where every input task fails once after emitting its rows."""

import pytest
from pyspark import TaskContext

from castlake.catalog import ACTORS, FILM_ACTORS, FILM_CHANGES, FILMS
from castlake.operators.ordering import assign_serial_ids
from castlake.plans.edits import read_current_rows
from castlake.plans.incremental import merge_changes
from castlake.plans.models import film_ratings
from castlake.queries import get_query_sql
from castlake.queries.inputs import read
from castlake.runtime.scratch import save
from tests.support import assert_same_rows, rows, run_sql


def failing_once(df):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("loss of a task, made up for the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.fixture
def numbers(spark):
    return failing_once(spark.range(0, 3000, 3, numPartitions=4))


def test_scratch_table_writes_and_counts_each_row_once_on_retry(numbers):
    saved = save(numbers)
    assert saved.count == saved.rows.count() == 1000


def test_serial_ids_stay_contiguous_on_retry(numbers):
    assert rows(assign_serial_ids(numbers, "n", "id", 0)) == [
        (3 * n, n) for n in range(1000)
    ]


def test_replace_and_merge_do_not_duplicate_rows_on_retry(
    spark, awkward_dir, warehouse
):
    films, feed = map(failing_once, read(spark, awkward_dir, FILMS, FILM_CHANGES))
    warehouse.replace(FILMS.name, films)
    merge_changes(warehouse, FILMS, feed)
    expected = run_sql(awkward_dir, get_query_sql("merge_film_changes"))
    assert_same_rows(read_current_rows(warehouse, FILMS.name), expected)
