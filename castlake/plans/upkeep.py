"""Maintenance jobs that limit warehouse growth by compacting tables and expiring old versions.

Run these between the jobs that write the tables, since a table supports only one writer at a time.
"""

import datetime
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.catalog import CAST_CHANGES, FILM_ACTORS, FILM_CHANGES, FILMS
from castlake.functions.scalar import coalesce_default
from castlake.operators.relational import latest_per_key
from castlake.operators.skew import HotKeys
from castlake.plans import refresh
from castlake.plans.edits import (
    read_current_rows,
    edits_of,
    compact_edits,
    has_uncompacted_writes,
)
from castlake.plans.incremental import merge_changes
from castlake.plans.models import FILM_RATINGS
from castlake.runtime.concurrency import map_concurrently
from castlake.runtime.scratch import materialize
from castlake.schema import TableSpec
from castlake.sources.warehouse import Warehouse

CHANGE_LOGS = {FILMS: FILM_CHANGES, FILM_ACTORS: CAST_CHANGES}

logger = logging.getLogger(__name__)


class MergeOnReadSource:
    """A source that reads warehouse tables with their edits applied."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self._warehouse = warehouse

    def tables(self) -> list[str]:
        names = self._warehouse.tables()
        return sorted({*names} - {*map(edits_of, names)})

    def read(self, name: str) -> DataFrame:
        if name == FILM_RATINGS:
            return refresh.read_film_ratings(self._warehouse)
        return read_current_rows(self._warehouse, name)


def compact_tables(warehouse: Warehouse) -> list[str]:
    """Compact every table that has edits or appends, and return their names."""
    warehouse = warehouse.tagged(None)
    is_refreshed = refresh.resume_last_refresh(warehouse)
    source = MergeOnReadSource(warehouse)
    to_compact = {
        name: source.read(name)
        for name in source.tables()
        if has_uncompacted_writes(warehouse, name)
    }
    for name in to_compact.keys() & refresh.LEDGER_KEYS:
        to_compact[name] = refresh.sum_ledger_entries(
            to_compact[name], name
        ).sortWithinPartitions(refresh.LEDGER_KEYS[name])
    if FILM_ACTORS.name in to_compact:
        to_compact[FILM_ACTORS.name] = to_compact[
            FILM_ACTORS.name
        ].sortWithinPartitions("film_id")
    map_concurrently(
        warehouse.spark,
        to_compact,
        lambda name: compact_edits(warehouse, name, to_compact[name]),
    )
    if is_refreshed and to_compact:
        refresh.mark_as_refreshed(warehouse)
    return list(to_compact)


def expire_versions(warehouse: Warehouse, keep: int) -> list[str]:
    """Run :meth:`Warehouse.expire` on every table, retaining ``keep`` previous versions of each."""
    return [
        path for name in warehouse.tables() for path in warehouse.expire(name, keep)
    ]


def compact_change_logs(
    warehouse: Warehouse, cutoff: datetime.datetime, keep: int = 1
) -> None:
    """Merge changes received before ``cutoff`` into ``films`` and ``film_actors``, and compact the logs.

    The latest such change per key stays in its log with ``state`` set to ``folded`` and the number
    of superseded changes in ``expired_changes``. Superseded changes are removed regardless of when
    they were received, and the ``folded`` change takes precedence if they are redelivered. All other
    changes stay ``pending``. Each table is written before its log, so a rerun completes an
    interrupted run. ``keep`` previous versions remain readable.
    """
    warehouse = warehouse.tagged(None)

    def compact_log(spec: TableSpec) -> None:
        feed = CHANGE_LOGS[spec]
        compacted_log = materialize(
            _build_compacted_log(warehouse.read(feed.name), feed, spec, cutoff)
        )
        merge_changes(warehouse, spec, compacted_log.where(F.col("state") == "folded"))
        if has_uncompacted_writes(warehouse, spec.name):
            compact_edits(warehouse, spec.name, read_current_rows(warehouse, spec.name))
        warehouse.replace(feed.name, compacted_log)
        for name in (spec.name, edits_of(spec.name), feed.name):
            for path in warehouse.expire(name, keep):
                logger.info("%s is from an earlier run and may be deleted", path)

    map_concurrently(warehouse.spark, CHANGE_LOGS, compact_log)


def _build_compacted_log(
    change_log: DataFrame, feed: TableSpec, spec: TableSpec, cutoff: datetime.datetime
) -> DataFrame:
    prior_expired_count = (
        coalesce_default("expired_changes", 0)
        if "state" in change_log.columns
        else F.lit(0)
    )
    with_prior_counts = change_log.select(
        *feed.names, prior_expired_count.alias("so_far")
    )
    changes = materialize(latest_per_key(with_prior_counts, "change_id", "so_far"))

    hot_keys = HotKeys(changes, spec.key)
    change_id = F.col("change_id")
    last_id_before_cutoff = F.max(
        F.when(F.col("received_at") < F.lit(cutoff), change_id)
    )
    is_expired = coalesce_default(change_id < F.col("folded_id"), False)
    is_compacted = change_id.eqNullSafe(F.col("folded_id"))
    with_cutoff_id = hot_keys.with_totals(changes, folded_id=last_id_before_cutoff)
    with_expired_counts = hot_keys.with_totals(
        with_cutoff_id, expired=F.sum(is_expired.cast("int") + F.col("so_far"))
    )
    return with_expired_counts.where(~is_expired).select(
        *feed.names,
        F.when(is_compacted, "folded").otherwise("pending").alias("state"),
        F.when(is_compacted, F.col("expired")).otherwise(0).alias("expired_changes"),
    )
