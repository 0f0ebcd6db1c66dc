"""Running counts, updated incrementally with each micro-batch's delta."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from castlake.catalog import FILMS
from castlake.functions.dates import to_micros, micros_between, utc_hour
from castlake.operators.changes import drop_tombstones
from castlake.operators.relational import union_all
from castlake.plans.edits import read_current_rows, merge_rows
from castlake.plans.incremental import get_pending_changes
from castlake.plans.reports import rating_category_counts
from castlake.runtime.scratch import materialize
from castlake.schema import TableSpec
from castlake.sources.warehouse import Warehouse
from castlake.streaming.runner import dedupe_stream, start_job

HOURLY_CHANGES = "hourly_change_counts"
BAND_COUNTS = "rating_category_counts"
FILM_SCORES = TableSpec(
    "film_scores", (FILMS["film_id"], FILMS["user_rating"]), key=FILMS.key
)

LATENESS_THRESHOLD = datetime.timedelta(hours=1)


def start_change_counts(
    warehouse: Warehouse, changes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``hourly_change_counts``: total and late changes per UTC commit hour and type.

    Every change is kept in state so it is counted once, no matter how late a duplicate arrives.
    """
    is_late = micros_between("changed_at", "received_at") > to_micros(
        LATENESS_THRESHOLD
    )
    events = changes.select(
        "change_id", "changed_at", "change_type", is_late.alias("is_late")
    )
    deduplicated = dedupe_stream(events)
    return start_job(
        "change_counts", deduplicated, warehouse, _update_hourly_change_counts, interval
    )


def start_rating_category_counts(
    warehouse: Warehouse,
    films: DataFrame,
    changes: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``rating_category_counts``. ``films`` is read only on the first run.

    Each film's current score is stored in ``film_scores`` so that a change can decrement the count
    for the film's previous rating band.
    """
    if not warehouse.exists(BAND_COUNTS):
        warehouse.replace(FILM_SCORES.name, films.select(*FILM_SCORES.names))
        warehouse.replace(
            BAND_COUNTS, rating_category_counts(warehouse.read(FILM_SCORES.name))
        )
    return start_job(
        "rating_category_counts", changes, warehouse, _update_band_counts, interval
    )


def _update_hourly_change_counts(warehouse: Warehouse, fresh: DataFrame) -> None:
    keys = ["window_start", "change_type"]
    hourly_groups = fresh.withColumn("window_start", utc_hour("changed_at")).groupBy(
        *keys
    )
    # State only advances when the batch is read, so materialize it even if the write is skipped.
    deltas = materialize(
        hourly_groups.agg(
            F.count("*").alias("change_count"),
            F.count_if("is_late").alias("late_count"),
        )
    )
    warehouse.replace(
        HOURLY_CHANGES, _add_stored_totals(warehouse, HOURLY_CHANGES, deltas, keys)
    )


def _update_band_counts(warehouse: Warehouse, batch: DataFrame) -> None:
    pending_changes = materialize(get_pending_changes(warehouse, FILM_SCORES, batch))
    previous_scores = read_current_rows(warehouse, FILM_SCORES.name).join(
        pending_changes, "film_id", "left_semi"
    )
    decrements = rating_category_counts(previous_scores).withColumn(
        "film_count", -F.col("film_count")
    )
    increments = rating_category_counts(drop_tombstones(pending_changes))
    deltas = union_all([increments, decrements])
    counts = _add_stored_totals(warehouse, BAND_COUNTS, deltas, ["rating_category"])
    # Write the counts first, because they are derived from the pre-batch scores.
    warehouse.replace(BAND_COUNTS, counts.where(F.col("film_count") > 0))
    merge_rows(warehouse, FILM_SCORES.name, pending_changes, FILM_SCORES.key)


def _add_stored_totals(
    warehouse: Warehouse, table: str, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``deltas`` plus any stored totals, summing each non-key column by ``keys``."""
    measures = [name for name in deltas.columns if name not in keys]
    dfs = [deltas, warehouse.read(table)] if warehouse.exists(table) else [deltas]
    return (
        union_all(dfs)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
