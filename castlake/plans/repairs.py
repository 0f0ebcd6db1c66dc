"""Repair a target films table whose constraints are no longer enforced."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.catalog import FILMS, LOADED_FILMS
from castlake.functions.scalar import coalesce_default
from castlake.operators.changes import DELETED
from castlake.operators.comparison import compare_keys
from castlake.plans.edits import read_current_rows, merge_rows
from castlake.runtime.scratch import materialize
from castlake.sources.warehouse import Warehouse

SYNC_LOG = "loaded_films_sync_log"
NULL_ID_FILMS = "loaded_films_without_id"


def sync_loaded_films(warehouse: Warehouse, films: DataFrame) -> DataFrame:
    """Reconcile the stored ``loaded_films`` with ``films``, writing only the differences.

    Returns one row per id that needed an ``insert``, ``delete``, ``update`` or ``dedupe``, and
    appends them to ``loaded_films_sync_log``. Rows that already match keep their ``loaded_at``.
    """
    action = (
        F.when(F.col("copy_rows").isNull(), "insert")
        .when(~F.col("in_source"), "delete")
        .when(F.col("equal_rows") == 0, "update")
        .when(F.col("copy_rows") > 1, "dedupe")
    )
    source = films.select(*FILMS.names)
    target = read_current_rows(warehouse, LOADED_FILMS.name)
    comparison = source.join(compare_keys(source, target, FILMS.key), "film_id", "full")
    with_actions = comparison.withColumns(
        {"action": action, "synced_at": F.current_timestamp()}
    )
    changes = materialize(with_actions.where(F.col("action").isNotNull()))

    is_matched = F.col("action").isin("update", "dedupe")
    sync_log = changes.select(
        "film_id",
        "action",
        coalesce_default("copy_rows", 0).alias("stored_rows"),
        F.when(is_matched, F.col("changed_columns")).alias("changed_columns"),
        "synced_at",
    )
    corrections = changes.select(
        *FILMS.names,
        coalesce_default("loaded_at", F.col("synced_at")).alias("loaded_at"),
        (F.col("action") == "delete").alias(DELETED),
    )
    # Write the log first: after an interrupted run, an action may be logged twice but is never missed.
    warehouse.append(SYNC_LOG, sync_log)
    merge_rows(warehouse, LOADED_FILMS.name, corrections, FILMS.key)
    return sync_log.drop("synced_at")


def dedupe_loaded_films(loaded_films: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write each film's most recently loaded row and return it with its row count in ``copies``.

    Ties are broken by the greatest values in column order; values from different rows are never
    mixed. Rows with a null id are first quarantined in ``loaded_films_without_id``, skipping those
    already there, so reruns are idempotent.
    """
    has_id = F.col("film_id").isNotNull()
    latest_row = F.max(F.struct("loaded_at", *FILMS.value_names)).alias("row")
    deduplicated = (
        loaded_films.where(has_id)
        .groupBy("film_id")
        .agg(latest_row, F.count("*").alias("copies"))
    )
    repaired = materialize(
        deduplicated.select("*", "row.*").select(*LOADED_FILMS.names, "copies")
    )
    null_id_rows = loaded_films.where(~has_id).select(*LOADED_FILMS.names)
    if warehouse.exists(NULL_ID_FILMS):
        null_id_rows = null_id_rows.exceptAll(warehouse.read(NULL_ID_FILMS))
    warehouse.append(NULL_ID_FILMS, null_id_rows)
    warehouse.replace(LOADED_FILMS.name, repaired.drop("copies"))
    return repaired
