"""Registry of streaming jobs and their required inputs."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from castlake.catalog import (
    CAST_CHANGES,
    FILM_CHANGES,
    FILM_INSERTS,
    FILMS,
    LOADED_FILMS,
)
from castlake.schema import TableSpec
from castlake.sources.warehouse import Warehouse
from castlake.streaming import replicas, timelines, totals, validation
from castlake.streaming.runner import read_feed


class StreamJob(NamedTuple):
    start: Callable[..., StreamingQuery]
    feeds: tuple[TableSpec, ...]
    starts_from: tuple[TableSpec, ...] = ()


STREAM_JOBS = {
    "film_replica": StreamJob(replicas.start_film_replica, (FILM_CHANGES,)),
    "film_ratings": StreamJob(
        replicas.start_film_ratings, (FILM_CHANGES, CAST_CHANGES)
    ),
    "film_inserts": StreamJob(validation.start_film_inserts, (FILM_INSERTS,)),
    "data_tests": StreamJob(validation.start_data_tests, (LOADED_FILMS,)),
    "change_counts": StreamJob(totals.start_change_counts, (FILM_CHANGES,)),
    "rating_category_counts": StreamJob(
        totals.start_rating_category_counts, (FILM_CHANGES,), starts_from=(FILMS,)
    ),
    "rating_category_moves": StreamJob(
        timelines.start_rating_category_moves, (FILM_CHANGES,), starts_from=(FILMS,)
    ),
    "new_film_casting": StreamJob(
        timelines.start_new_film_casting, (FILM_CHANGES, CAST_CHANGES)
    ),
}


def start_stream(
    name: str,
    warehouse: Warehouse,
    landing_path: str,
    interval: str | None = None,
    max_bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a job on files arriving in ``landing_path``, which has one subdirectory per feed."""
    job = STREAM_JOBS[name]
    initial_tables = [warehouse.read(spec.name) for spec in job.starts_from]
    feeds = [
        read_feed(
            warehouse.spark, f"{landing_path}/{spec.name}", spec, max_bytes_per_batch
        )
        for spec in job.feeds
    ]
    return job.start(warehouse, *initial_tables, *feeds, interval=interval)
