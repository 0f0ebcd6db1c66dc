"""Incrementally update the films table and the film ratings model from CDC streams."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from castlake.catalog import CAST_CHANGES, FILM_CHANGES, FILMS
from castlake.plans.incremental import merge_changes
from castlake.plans.refresh import refresh_film_ratings
from castlake.sources.warehouse import Warehouse
from castlake.streaming.runner import combine_feeds, select_feed_rows, start_job


def start_film_replica(
    warehouse: Warehouse, film_changes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Merge changes into the ``films`` table. A late change never overwrites a newer one."""

    def apply_batch(batch_warehouse: Warehouse, batch: DataFrame) -> None:
        merge_changes(batch_warehouse, FILMS, batch)

    return start_job("film_replica", film_changes, warehouse, apply_batch, interval)


def start_film_ratings(
    warehouse: Warehouse,
    film_changes: DataFrame,
    cast_changes: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``films``, ``film_actors`` and ``film_ratings`` tables.

    A credit that arrives before its film is stored and appears in the model once the film arrives.
    """

    def apply_batch(batch_warehouse: Warehouse, batch: DataFrame) -> None:
        refresh_film_ratings(
            batch_warehouse,
            select_feed_rows(batch, FILM_CHANGES),
            select_feed_rows(batch, CAST_CHANGES),
        )

    feeds = combine_feeds({FILM_CHANGES: film_changes, CAST_CHANGES: cast_changes})
    return start_job("film_ratings", feeds, warehouse, apply_batch, interval)
