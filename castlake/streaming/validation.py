"""Streaming row validation and data quality tests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from castlake.catalog import FILMS
from castlake.operators.data_tests import (
    FAILURE_KEY,
    find_failing_values,
    report_failing_values,
)
from castlake.plans.edits import read_current_rows, merge_rows
from castlake.plans.inserts import validate_film_rows
from castlake.plans.models import MODEL_TESTS
from castlake.runtime.concurrency import run_concurrently
from castlake.sources.warehouse import Warehouse
from castlake.streaming.runner import BatchDeduplicator, start_job

ACCEPTED_FILMS = "accepted_films"
QUARANTINED_FILMS = "quarantined_films"
TEST_REPORT = "film_test_report"
TEST_OFFENDERS = "film_test_offenders"

FILM_TESTS = [test for test in MODEL_TESTS if test.table == FILMS.name]


def start_film_inserts(
    warehouse: Warehouse, offered: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Validate manually entered films row by row, deduplicating on ``row_id``.

    Valid rows are cast to their target types and appended to ``accepted_films``. Invalid rows go to
    ``quarantined_films`` with their raw values and the first column and rule that failed.
    """
    return start_job(
        "film_inserts", offered, warehouse, _accept_or_quarantine_films, interval
    )


def start_data_tests(
    warehouse: Warehouse, loaded: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``film_test_report`` with the results of the film data tests over all rows so far.

    ``film_test_offenders`` lists the failing values. Batches don't rescan earlier rows: the state
    store keeps a count per ID, no matter how far apart its rows arrive.
    """
    failing_values = find_failing_values(loaded, FILM_TESTS)
    return start_job(
        "data_tests", failing_values, warehouse, _update_test_report, interval
    )


def _accept_or_quarantine_films(warehouse: Warehouse, batch: DataFrame) -> None:
    raw_values = F.struct(*FILMS.value_names).alias("as_typed")
    deduplicator = BatchDeduplicator(
        validate_film_rows(batch.select("*", raw_values)), "row_id"
    )
    is_valid = F.col("failed_rule").isNull()
    accepted = deduplicator.not_in(warehouse, ACCEPTED_FILMS).where(is_valid)
    quarantined = deduplicator.not_in(warehouse, QUARANTINED_FILMS).where(~is_valid)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(
            ACCEPTED_FILMS, accepted.select("row_id", "batch_id", *FILMS.value_names)
        ),
        lambda: warehouse.append(
            QUARANTINED_FILMS,
            quarantined.select(
                "row_id", "batch_id", "as_typed.*", "failed_column", "failed_rule"
            ),
        ),
    )


def _update_test_report(warehouse: Warehouse, offenders: DataFrame) -> None:
    # Merge even on a retry, to advance the state. The counts are absolute, so this is idempotent.
    merge_rows(warehouse.tagged(None), TEST_OFFENDERS, offenders, FAILURE_KEY)
    report = report_failing_values(
        read_current_rows(warehouse, TEST_OFFENDERS), FILM_TESTS
    )
    warehouse.replace(TEST_REPORT, report)
