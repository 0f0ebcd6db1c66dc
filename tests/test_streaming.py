"""Tests for streaming jobs with out-of-order events, duplicate events and mid-batch failures."""

import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from castlake.catalog import FILM_CHANGES, FILMS
from castlake.plans.upkeep import MergeOnReadSource
from castlake.sources.warehouse import Warehouse
from castlake.streaming import timelines, totals
from castlake.streaming.jobs import STREAM_JOBS, start_stream
from tests.awkward_catalog import generate_edge_case_tables
from tests.support import (
    create_arrow_table,
    make_timestamp,
    film,
    rows,
    stop_at_commit,
    table,
    write_tables,
)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


def write_landing_file(landing, spec, data):
    feed_dir = landing / spec.name
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(spec.schema, data), feed_dir / ".arriving")
    (feed_dir / ".arriving").rename(feed_dir / f"{time.monotonic_ns()}.parquet")


def run_stream_to_completion(job_name, warehouse, landing):
    start_stream(job_name, warehouse, str(landing)).awaitTermination()


def run_with_restart(job_name, warehouse, landing, failing_table):
    """Run the job over three batches, interrupting the second at the commit to `failing_table`.

    Return a directory of catalog tables whose feeds contain every delivered row.
    """
    tables = generate_edge_case_tables()
    feeds = {spec: tables.pop(spec) for spec in STREAM_JOBS[job_name].feeds}
    for batch_index in range(3):
        for spec, data in feeds.items():
            batch_rows = data[batch_index::3] + random.Random(batch_index).sample(
                data, 15
            )
            write_landing_file(landing, spec, batch_rows)
            tables.setdefault(spec, []).extend(batch_rows)
        if batch_index == 1:
            with stop_at_commit(failing_table):
                run_stream_to_completion(job_name, warehouse, landing)
        else:
            run_stream_to_completion(job_name, warehouse, landing)
    return write_tables(landing.parent / "delivered", tables)


def test_late_changes_update_then_retract_band_transition(spark, warehouse, landing):
    warehouse.replace("films", table(spark, FILMS, [film(1, "2.0")]))

    def apply_change_and_read_log(change_id, score):
        write_landing_file(
            landing,
            FILM_CHANGES,
            [
                (
                    change_id,
                    "update",
                    *film(1, score),
                    make_timestamp(),
                    make_timestamp(),
                )
            ],
        )
        # The first call may return based on a file listing that started before the file landed.
        for _ in range(2):
            query.processAllAvailable()
        log = MergeOnReadSource(warehouse).read(timelines.BAND_TRANSITIONS)
        return rows(log.drop("film_id", "changed_at"))

    (landing / FILM_CHANGES.name).mkdir(parents=True)
    query = start_stream(
        "rating_category_moves", warehouse, str(landing), "100 milliseconds"
    )
    try:
        assert apply_change_and_read_log(9, "4.0") == [(9, "Poor", "GOOD")]
        assert apply_change_and_read_log(3, "3.0") == [
            (3, "Poor", "Average"),
            (9, "Average", "GOOD"),
        ]
        assert apply_change_and_read_log(5, "4.4") == [
            (3, "Poor", "Average"),
            (5, "Average", "GOOD"),
        ]
    finally:
        query.stop()


def test_default_session_counts_very_late_changes_with_rocksdb_state_store(
    spark, tmp_path, landing
):
    warehouse = Warehouse(spark.newSession(), str(tmp_path / "warehouse"))
    for days in ((1, 1, 900), (0, 1)):
        changes = [
            (
                day,
                "update",
                *film(1),
                make_timestamp(days=day),
                make_timestamp(days=day),
            )
            for day in days
        ]
        write_landing_file(landing, FILM_CHANGES, changes)
        query = start_stream("change_counts", warehouse, str(landing))
        query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    counts = warehouse.read(totals.HOURLY_CHANGES).select(
        "window_start", "change_count"
    )
    assert rows(counts) == [(make_timestamp(days=day), 1) for day in (0, 1, 900)]


def test_stream_applies_first_batch_after_checkpoint_reset(spark, warehouse, tmp_path):
    warehouse.replace("films", table(spark, FILMS, []))
    for film_id in (1, 2):
        landing = tmp_path / f"landing-{film_id}"
        write_landing_file(
            landing,
            FILM_CHANGES,
            [(film_id, "insert", *film(film_id), make_timestamp(), make_timestamp())],
        )
        run_stream_to_completion("film_replica", warehouse, landing)
        Path(warehouse.folder.path, "_checkpoints").rename(
            tmp_path / f"retired-{film_id}"
        )
    assert rows(MergeOnReadSource(warehouse).read("films").select("film_id")) == [
        (1,),
        (2,),
    ]
