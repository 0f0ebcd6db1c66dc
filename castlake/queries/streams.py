"""Queries that run the streaming jobs against recorded feeds.

Each query replays its feeds in arrival order, stops and restarts the stream partway through, and
returns the job's output table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from castlake.catalog import (
    CAST_CHANGES,
    FILM_CHANGES,
    FILM_INSERTS,
    FILMS,
    LOADED_FILMS,
)
from castlake.operators.relational import prepend_literal_columns, union_all
from castlake.plans.edits import read_current_rows
from castlake.plans.refresh import MODEL_INPUTS, read_film_ratings, sync_film_ratings
from castlake.queries.inputs import (
    create_scratch_warehouse,
    read,
    create_seeded_warehouse,
)
from castlake.schema import TableSpec
from castlake.streaming import replicas, timelines, totals, validation
from castlake.streaming.replay import replay


def stream_film_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a replica of the films table from its CDC stream."""
    warehouse = create_seeded_warehouse(spark, data_dir, FILMS)
    _replay(
        spark, data_dir, partial(replicas.start_film_replica, warehouse), FILM_CHANGES
    )
    return read_current_rows(warehouse, FILMS.name)


def stream_film_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the film_ratings model from the film and cast CDC streams."""
    warehouse = create_scratch_warehouse(spark)
    sync_film_ratings(warehouse, read(spark, data_dir, *MODEL_INPUTS))
    job = partial(replicas.start_film_ratings, warehouse)
    _replay(spark, data_dir, job, FILM_CHANGES, CAST_CHANGES)
    return read_film_ratings(warehouse)


def stream_film_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate manually entered films on arrival, accepting or quarantining each row."""
    warehouse = create_scratch_warehouse(spark)
    job = partial(validation.start_film_inserts, warehouse)
    _replay(spark, data_dir, job, FILM_INSERTS, arrival="row_id")
    accepted = warehouse.read(validation.ACCEPTED_FILMS)
    quarantined = warehouse.read(validation.QUARANTINED_FILMS).select(
        "row_id", "failed_column"
    )
    outputs = [
        prepend_literal_columns(accepted, status="accepted"),
        prepend_literal_columns(quarantined, status="quarantined"),
    ]
    return union_all(outputs).select(
        "row_id", "status", "failed_column", *FILMS.value_names
    )


def stream_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the results of the seven data tests on films as loads are appended."""
    warehouse = create_scratch_warehouse(spark)
    job = partial(validation.start_data_tests, warehouse)
    _replay(spark, data_dir, job, LOADED_FILMS, arrival="loaded_at")
    return warehouse.read(validation.TEST_REPORT)


def stream_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count film changes per commit hour, assigning late events to their event-time hour."""
    warehouse = create_scratch_warehouse(spark)
    _replay(
        spark, data_dir, partial(totals.start_change_counts, warehouse), FILM_CHANGES
    )
    return warehouse.read(totals.HOURLY_CHANGES)


def stream_rating_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of films in each rating category."""
    warehouse = create_scratch_warehouse(spark)
    job = partial(
        totals.start_rating_category_counts, warehouse, *read(spark, data_dir, FILMS)
    )
    _replay(spark, data_dir, job, FILM_CHANGES)
    return warehouse.read(totals.BAND_COUNTS)


def stream_rating_category_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a log of rating category transitions, correcting it as late events arrive."""
    warehouse = create_scratch_warehouse(spark)
    job = partial(
        timelines.start_rating_category_moves, warehouse, *read(spark, data_dir, FILMS)
    )
    _replay(spark, data_dir, job, FILM_CHANGES)
    return read_current_rows(warehouse, timelines.BAND_TRANSITIONS)


def stream_new_film_casting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the credits added to each new film within a day of its insertion."""
    warehouse = create_scratch_warehouse(spark)
    job = partial(timelines.start_new_film_casting, warehouse)
    _replay(spark, data_dir, job, FILM_CHANGES, CAST_CHANGES)
    return read_current_rows(warehouse, timelines.NEW_FILM_CASTING)


def _replay(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    *feeds: TableSpec,
    arrival: str = "received_at",
) -> None:
    feed_dfs = dict(zip(feeds, read(spark, data_dir, *feeds)))
    replay(feed_dfs, F.col(arrival).cast("double"), job)
