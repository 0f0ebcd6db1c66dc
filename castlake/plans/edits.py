"""Merge-on-read upserts and deletes, backed by an edit log.

Parquet rows can't be updated in place, and rewriting a table for every batch would cost as much as
a full load. Instead, a merge appends its rows to ``NAME_edits``. Reads combine the latest edit for
each edited key with the base rows for all other keys. Compaction runs as a separate job and writes
that result back to the base table. A full reload of the table invalidates its edit log.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.operators.changes import LAST_CHANGE_ID, drop_tombstones, anti_join_keys
from castlake.operators.lookups import KeyFilter
from castlake.operators.relational import latest_per_key, union_all
from castlake.runtime.sizing import estimate_partition_count
from castlake.sources.buckets import BucketSpec, KeyedTable
from castlake.sources.warehouse import Warehouse

_EDIT_SEQUENCE_COLUMN = "_edit"


def edits_of(name: str) -> str:
    return f"{name}_edits"


def read_current_rows(
    warehouse: Warehouse, name: str, key_filter: KeyFilter | None = None
) -> DataFrame:
    """Read a table with its uncompacted edits applied, optionally restricted by ``key_filter``."""

    def read(table: str) -> DataFrame:
        if key_filter is None:
            return warehouse.read(table)
        return key_filter.select_from(warehouse.read_by(table, key_filter.key))

    base = read(name)
    log_metadata = _get_edit_metadata(warehouse, name)
    last_compacted, pending_count = _get_compaction_backlog(
        warehouse, name, log_metadata
    )
    if not pending_count:
        return base
    edits = read(edits_of(name)).where(F.col(_EDIT_SEQUENCE_COLUMN) > last_compacted)
    latest = (
        edits
        if pending_count == 1
        else latest_per_key(edits, log_metadata["key"], _EDIT_SEQUENCE_COLUMN)
    )
    unchanged = anti_join_keys(base, edits, log_metadata["key"])
    return union_all([unchanged, drop_tombstones(latest).drop(_EDIT_SEQUENCE_COLUMN)])


def read_current_keyed_table(warehouse: Warehouse, name: str, key: str) -> KeyedTable:
    """Like :func:`read_current_rows`, but preserve bucketing. ``key`` must be the sole merge key."""
    base = warehouse.read_by(name, key)
    last_compacted, pending_count = _get_compaction_backlog(
        warehouse, name, _get_edit_metadata(warehouse, name)
    )
    if not pending_count:
        return base
    edits = warehouse.read(edits_of(name)).where(
        F.col(_EDIT_SEQUENCE_COLUMN) > last_compacted
    )
    colocated = base.buckets.colocated(edits)
    latest = (
        colocated
        if pending_count == 1
        else latest_per_key(colocated, key, _EDIT_SEQUENCE_COLUMN)
    )
    # A null-safe join can't use the buckets, so handle null keys separately.
    is_null = F.col(key).isNull()
    parts = [
        base.where(~is_null).join(edits.select(key), "left_anti"),
        anti_join_keys(base.rows().where(is_null), edits.where(is_null), [key]),
        drop_tombstones(latest).drop(_EDIT_SEQUENCE_COLUMN),
    ]
    return KeyedTable(base.buckets, [(df, base.buckets) for df in parts])


def merge_rows(
    warehouse: Warehouse, name: str, df: DataFrame, key: Sequence[str], **metadata: Any
) -> None:
    """Upsert the rows of ``df`` by key, deleting the keys flagged as ``_deleted``.

    Keys must be unique in ``df``, and only its rows are written. Creates the table if it is missing.
    """
    if not warehouse.exists(name):
        warehouse.tagged(None).replace(name, drop_tombstones(df).limit(0))
    log_metadata = _get_edit_metadata(warehouse, name)
    if log_metadata and log_metadata["key"] != list(key):
        raise ValueError(
            f"{name} is merged by {log_metadata['key']}, not by {list(key)}"
        )
    sequence_number = warehouse.version(edits_of(name)) + 1
    metadata |= {
        "key": list(key),
        "last_edit": sequence_number,
        "load": _get_last_full_load_version(warehouse, name),
    }
    write = warehouse.append if log_metadata else warehouse.replace
    write(
        edits_of(name),
        df.withColumn(_EDIT_SEQUENCE_COLUMN, F.lit(sequence_number)),
        **metadata,
    )


def insert_rows(
    warehouse: Warehouse, name: str, df: DataFrame, **metadata: Any
) -> Mapping[str, Any]:
    """Insert rows with new keys, via the edit log if there is one so they supersede tombstones.

    Returns the write's metadata. A retry returns the metadata stored by the first attempt.
    """
    for table in (name, edits_of(name)):
        if warehouse.has_written(table):
            return warehouse.notes(table)
    if log_metadata := _get_edit_metadata(warehouse, name):
        merge_rows(warehouse, name, df, log_metadata["key"], **metadata)
    else:
        warehouse.append(name, df, **metadata)
    return metadata


def rewrite_table(
    warehouse: Warehouse, name: str, df: DataFrame, buckets: BucketSpec | None = None
) -> None:
    """Overwrite the current rows. Unlike a full reload, this keeps the record of applied changes.

    Unless ``buckets`` is given, the table keeps its bucketing, and the count grows with the data.
    """
    if buckets is None and (current_spec := warehouse.buckets(name)):
        resized_spec = BucketSpec(
            current_spec.column, max(current_spec.count, estimate_partition_count(df))
        )
        buckets = resized_spec.sparing_hot_keys(warehouse.read(name))
    metadata = dict(warehouse.notes(name))
    if log_metadata := _get_edit_metadata(warehouse, name):
        metadata |= {
            "load": log_metadata["load"],
            "folded_edit": log_metadata["last_edit"],
        }
    warehouse.replace(name, df, buckets=buckets, **metadata)


def compact_edits(warehouse: Warehouse, name: str, current_rows: DataFrame) -> None:
    """Rewrite the table as ``current_rows`` and reduce its edit log to each key's last change ID."""
    rewrite_table(warehouse, name, current_rows)
    if log_metadata := _get_edit_metadata(warehouse, name):
        applied = read_applied_changes(warehouse, name)
        retained = (
            applied
            if applied is not None
            else current_rows.select(*log_metadata["key"]).limit(0)
        )
        warehouse.replace(
            edits_of(name),
            retained.withColumn(_EDIT_SEQUENCE_COLUMN, F.lit(0)),
            **log_metadata,
        )


def read_applied_changes(warehouse: Warehouse, name: str) -> DataFrame | None:
    """Return ``last_change_id`` per key changed or deleted by a feed, or None if none was applied."""
    log_metadata = _get_edit_metadata(warehouse, name)
    if (
        not log_metadata
        or LAST_CHANGE_ID not in (edits := warehouse.read(edits_of(name))).columns
    ):
        return None
    return edits.groupBy(*log_metadata["key"]).agg(
        F.max(LAST_CHANGE_ID).alias(LAST_CHANGE_ID)
    )


def has_uncompacted_writes(warehouse: Warehouse, name: str) -> bool:
    """Return whether the table was edited or appended to since its last full overwrite."""
    last_edit = _get_edit_metadata(warehouse, name).get("last_edit", 0)
    has_pending_edits = last_edit > warehouse.notes(name).get("folded_edit", 0)
    return has_pending_edits or warehouse.version(name) > warehouse.replaced_at(name)


def _get_edit_metadata(warehouse: Warehouse, name: str) -> Mapping[str, Any]:
    """Return the edit log's metadata, including its merge key and last sequence number.

    The result is empty if the table has had no edits since its last full load.
    """
    metadata = warehouse.notes(edits_of(name))
    return (
        metadata
        if "load" in metadata
        and metadata["load"] == _get_last_full_load_version(warehouse, name)
        else {}
    )


def _get_compaction_backlog(
    warehouse: Warehouse, name: str, log_metadata: Mapping[str, Any]
) -> tuple[int, int]:
    """Return the last compacted sequence number and the number of edits since then."""
    last_compacted = warehouse.notes(name).get("folded_edit", 0)
    return (
        last_compacted,
        log_metadata.get("last_edit", last_compacted) - last_compacted,
    )


def _get_last_full_load_version(warehouse: Warehouse, name: str) -> int:
    """Return the table version of the last full load."""
    return warehouse.notes(name).get("load") or warehouse.replaced_at(name)
