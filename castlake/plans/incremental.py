"""Apply change feeds to stored tables incrementally, writing only the changed rows.

A table's edit log tracks the last change per key, including deletes. A feed can therefore be split
into any batches, applied in any order and replayed after an interruption with the same result.
"""

from pyspark.sql import DataFrame

from castlake.catalog import FILM_ACTORS, FILM_CATEGORY, FILMS
from castlake.operators.bridges import enrich_left_join
from castlake.operators.changes import (
    DELETED,
    LAST_CHANGE_ID,
    get_latest_changes,
    filter_unapplied_changes,
)
from castlake.operators.relational import group_count
from castlake.operators.skew import HotKeys
from castlake.plans.edits import (
    read_applied_changes,
    read_current_rows,
    merge_rows,
    rewrite_table,
)
from castlake.runtime.concurrency import map_concurrently
from castlake.runtime.scratch import materialize
from castlake.schema import TableSpec
from castlake.sources.tables import MissingTableError, materialize_table
from castlake.sources.warehouse import Warehouse

PURGED_FILMS = "purged_films"

_PURGE_COUNT_COLUMNS = {
    FILMS.name: "film_rows",
    FILM_ACTORS.name: "cast_rows",
    FILM_CATEGORY.name: "category_rows",
}


def get_pending_changes(
    warehouse: Warehouse, spec: TableSpec, feed: DataFrame
) -> DataFrame:
    """Return the feed's latest change per key, skipping any already applied or superseded."""
    changes = get_latest_changes(feed, spec)
    applied = read_applied_changes(warehouse, spec.name)
    return (
        changes
        if applied is None
        else filter_unapplied_changes(changes, applied, spec.key)
    )


def merge_changes(warehouse: Warehouse, spec: TableSpec, feed: DataFrame) -> None:
    """Apply a feed's upserts and deletes to a stored table, adding a ``last_change_id`` column."""
    if not warehouse.exists(spec.name):
        raise MissingTableError(
            f"{spec.name} must be loaded before changes are merged into it"
        )
    merge_rows(
        warehouse, spec.name, get_pending_changes(warehouse, spec, feed), spec.key
    )


def purge_withdrawn_films(warehouse: Warehouse, film_changes: DataFrame) -> DataFrame:
    """Purge films whose latest change is a delete, cascading to their credits and categories.

    Child rows are deleted first to maintain referential integrity, and a rerun completes an
    interrupted purge. The deletes and all previously merged changes remain tracked, so a
    late-arriving change can't restore a deleted row. Returns the deleted row counts per film, as
    written to ``purged_films``. In a tagged warehouse, a rerun reports counts for the entire purge
    rather than just that attempt.
    """
    deletes = get_latest_changes(film_changes, FILMS).where(DELETED)
    tombstones = materialize(_exclude_superseded_deletes(warehouse, deletes))
    tables = {name: read_current_rows(warehouse, name) for name in _PURGE_COUNT_COLUMNS}
    hot_keys = {name: HotKeys(df, "film_id") for name, df in tables.items()}

    counts = [
        group_count(
            hot_keys[name].join(tables[name], tombstones, "left_semi"),
            "film_id",
            column,
        )
        for name, column in _PURGE_COUNT_COLUMNS.items()
    ]
    deleted_counts = enrich_left_join(
        tombstones.select("film_id"), counts, "film_id"
    ).fillna(0)
    report = materialize_table(deleted_counts, warehouse, PURGED_FILMS)

    def purge(name: str) -> None:
        rewrite_table(
            warehouse, name, hot_keys[name].join(tables[name], tombstones, "left_anti")
        )

    map_concurrently(warehouse.spark, [FILM_ACTORS.name, FILM_CATEGORY.name], purge)
    merge_rows(warehouse, FILMS.name, tombstones, FILMS.key)
    purge(FILMS.name)
    return report


def _exclude_superseded_deletes(warehouse: Warehouse, deletes: DataFrame) -> DataFrame:
    """Drop deletes superseded by a later change that was already merged from another batch."""
    applied = read_applied_changes(warehouse, FILMS.name)
    if applied is None:
        return deletes
    joined = deletes.join(applied.toDF("film_id", "applied"), "film_id", "left")
    return joined.where(f"applied IS NULL OR applied <= {LAST_CHANGE_ID}").drop(
        "applied"
    )
