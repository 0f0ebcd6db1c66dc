"""Batch jobs over the two change feeds."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from castlake.catalog import (
    CAST_CHANGES,
    FILM_ACTORS,
    FILM_CATEGORY,
    FILM_CHANGES,
    FILMS,
)
from castlake.operators.changes import classify_changes, table_as_of, version_history
from castlake.operators.relational import prepend_literal_columns, union_all
from castlake.plans import audits, incremental, refresh, upkeep
from castlake.plans.edits import read_current_rows
from castlake.queries.inputs import (
    create_scratch_warehouse,
    read,
    read_tables_by_name,
    create_seeded_warehouse,
)
from castlake.runtime.scratch import bounded_tasks
from castlake.sources.tables import materialize_table

RECOVERY_POINT = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
COMPACTION_CUTOFF = datetime.datetime(2026, 3, 22, tzinfo=datetime.timezone.utc)


def merge_film_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the film change feed into a stored copy of the films table."""
    warehouse = create_seeded_warehouse(spark, data_dir, FILMS)
    incremental.merge_changes(warehouse, FILMS, *read(spark, data_dir, FILM_CHANGES))
    return read_current_rows(warehouse, FILMS.name)


def merge_cast_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cast change feed into a stored, deduplicated copy of the film_actors table."""
    [links], warehouse = read(spark, data_dir, FILM_ACTORS), create_scratch_warehouse(
        spark
    )
    warehouse.replace(FILM_ACTORS.name, links.distinct())
    incremental.merge_changes(
        warehouse, FILM_ACTORS, *read(spark, data_dir, CAST_CHANGES)
    )
    return read_current_rows(warehouse, FILM_ACTORS.name)


def refresh_film_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main model, then refresh it incrementally from both change feeds."""
    warehouse = create_scratch_warehouse(spark)
    refresh.sync_film_ratings(warehouse, read(spark, data_dir, *refresh.MODEL_INPUTS))
    refresh.refresh_film_ratings(
        warehouse, *read(spark, data_dir, FILM_CHANGES, CAST_CHANGES)
    )
    return refresh.read_film_ratings(warehouse)


def fold_change_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three weeks of both feeds into their tables and return the compacted logs."""
    feeds = upkeep.CHANGE_LOGS.values()
    warehouse = create_seeded_warehouse(spark, data_dir, *upkeep.CHANGE_LOGS, *feeds)
    upkeep.compact_change_logs(warehouse, COMPACTION_CUTOFF, keep=0)
    logs = union_all(
        prepend_literal_columns(warehouse.read(feed.name), feed=feed.name)
        for feed in feeds
    )
    columns = [
        "feed",
        "change_id",
        *FILM_ACTORS.key,
        "change_type",
        "state",
        "expired_changes",
    ]
    return logs.select(*columns)


def film_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize every version of each film with its validity period (SCD Type 2)."""
    tables = read(spark, data_dir, FILMS, FILM_CHANGES)
    with bounded_tasks(*tables):
        history = version_history(*tables, FILMS)
        return materialize_table(
            history, create_scratch_warehouse(spark), "film_history"
        )


def cast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the validity periods of each film-actor credit (SCD Type 2)."""
    tables = read(spark, data_dir, FILM_ACTORS, CAST_CHANGES)
    with bounded_tasks(*tables):
        history = version_history(*tables, FILM_ACTORS)
        return materialize_table(
            history, create_scratch_warehouse(spark), "cast_history"
        )


def films_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the films table as of one day after the extract."""
    return table_as_of(
        *read(spark, data_dir, FILMS, FILM_CHANGES), FILMS, RECOVERY_POINT
    )


def film_change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each film change modified and whether it is consistent with the prior state."""
    return classify_changes(*read(spark, data_dir, FILMS, FILM_CHANGES), FILMS)


def cast_changes_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cast change to its film as of the time of the change."""
    return audits.cast_changes_as_of(
        *read(spark, data_dir, CAST_CHANGES, FILM_CHANGES, FILMS)
    )


def delete_films_with_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete withdrawn films, cascading to their credits and categories, and count the deleted rows."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, FILMS, FILM_ACTORS, FILM_CATEGORY
    )
    return incremental.purge_withdrawn_films(
        warehouse, *read(spark, data_dir, FILM_CHANGES)
    )


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize replication lag, duplicates and out-of-order changes per feed and day."""
    feeds = read_tables_by_name(spark, data_dir, (FILM_CHANGES, CAST_CHANGES))
    return audits.summarize_feed_lag(
        union_all(prepend_literal_columns(df, feed=name) for name, df in feeds.items())
    )
