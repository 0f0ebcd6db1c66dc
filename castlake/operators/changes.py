"""Change data capture (CDC): deduplicate a change feed, apply it to a table and build row history.

A feed has the columns ``change_id`` (higher is later; rows with the same ID are duplicates) and
``change_type``, plus the full after-image of the row.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.functions.scalar import all_of, coalesce_default, concat_matching_names
from castlake.operators.ordering import (
    first_after,
    last_before,
    preceding_sum,
    with_running_aggregates,
)
from castlake.operators.relational import latest_per_key, union_all
from castlake.operators.skew import HotKeys
from castlake.runtime.sizing import fits_broadcast
from castlake.schema import TableSpec

LAST_CHANGE_ID = "last_change_id"
DELETED = "_deleted"


def is_delete() -> Column:
    return F.col("change_type") == "delete"


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Filter out tombstones (delete markers) and drop the ``_deleted`` column, if present."""
    if DELETED not in df.columns:
        return df
    return df.where(~coalesce_default(DELETED, False)).drop(DELETED)


def get_latest_changes(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest change per key: the table columns, ``last_change_id`` and ``_deleted``."""
    changes = feed.select(
        *spec.names,
        F.col("change_id").alias(LAST_CHANGE_ID),
        is_delete().alias(DELETED),
    )
    return latest_per_key(changes, spec.key, LAST_CHANGE_ID)


def filter_unapplied_changes(
    changes: DataFrame, applied: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep each key's latest change unless ``applied`` has an equal or later ``last_change_id``."""
    changed_keys = changes.select(*key)
    # Pre-filtering evaluates the changes twice, and only avoids shuffling ``applied`` if broadcast.
    if fits_broadcast(changed_keys):
        applied = applied.join(changed_keys, list(key), "left_semi")
    applied = applied.select(*key, F.col(LAST_CHANGE_ID).alias("_applied"))
    is_newer = F.col("_applied").isNull() | (F.col(LAST_CHANGE_ID) > F.col("_applied"))
    return (
        changes.join(applied, list(key), "left")
        .where(is_newer)
        .select(*changes.columns)
    )


def anti_join_keys(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``keys_df``, using null-safe equality."""
    return df.join(*_prepare_key_join(keys_df, key), "left_anti")


def flag_matching_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag the rows with a null-safe key match in ``keys_df``, whose keys must be unique."""
    aliased_keys, join_condition = _prepare_key_join(keys_df, key)
    joined = df.join(
        aliased_keys.withColumn(flag_col, F.lit(True)), join_condition, "left"
    )
    return joined.select(*df.columns, F.col(flag_col).isNotNull().alias(flag_col))


def apply_changes(
    table: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply upserts and deletes to the table. ``changes`` must hold the latest change per key."""
    upserts = drop_tombstones(changes).select(*table.columns)
    return anti_join_keys(table, changes, key).unionByName(upserts)


def table_as_of(
    snapshot: DataFrame, feed: DataFrame, spec: TableSpec, as_of: datetime.datetime
) -> DataFrame:
    """Reconstruct the table at ``as_of`` from a snapshot and the changes committed after it."""
    committed = feed.where(F.col("changed_at") <= F.lit(as_of))
    return apply_changes(snapshot, get_latest_changes(committed, spec), spec.key)


def version_history(snapshot: DataFrame, feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Build an SCD Type 2 history: every version of each row with its validity period.

    Versions are numbered from 1 per key. ``valid_from`` is null for the row from ``snapshot``, and
    ``valid_to`` is null for the current version. No-op changes don't create a version, and a
    delete only closes the current one.
    """
    hot_keys = HotKeys(feed, spec.key)
    periods = with_running_aggregates(
        _state_transitions(snapshot, feed, spec, hot_keys).where(_is_state_changed()),
        hot_keys,
        change_order(),
        earlier_versions=preceding_sum(F.col("state.present").cast("int")),
        valid_to=first_after("changed_at"),
    )
    return periods.where("state.present").select(
        *spec.key,
        (F.col("earlier_versions") + 1).alias("version"),
        *(f"state.{name}" for name in spec.value_names),
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )


def classify_changes(
    snapshot: DataFrame, feed: DataFrame, spec: TableSpec
) -> DataFrame:
    """Classify each change's effect as ``created``, ``removed``, ``altered`` or ``none``.

    ``changed_columns`` is set only if the row exists both before and after the change.
    ``contradicts_state`` flags an insert of an existing row, or an update or delete of a missing
    one, which indicates that the feed has lost changes or started from a different snapshot.
    """
    is_present = F.col("state.present")
    was_present = coalesce_default("previous.present", False)
    effect = (
        F.when(is_present & ~was_present, "created")
        .when(was_present & ~is_present, "removed")
        .when(is_present & _is_state_changed(), "altered")
        .otherwise("none")
    )
    diffs = {
        name: ~F.col("state")[name].eqNullSafe(F.col("previous")[name])
        for name in spec.value_names
    }
    transitions = _state_transitions(snapshot, feed, spec, HotKeys(feed, spec.key))
    return transitions.where(F.col("change_id").isNotNull()).select(
        "change_id",
        *spec.key,
        "change_type",
        effect.alias("effect"),
        F.when(is_present & was_present, concat_matching_names(diffs)).alias(
            "changed_columns"
        ),
        ((F.col("change_type") == "insert") == was_present).alias("contradicts_state"),
    )


def change_order() -> list[Column]:
    """Return the sort keys for commit order, with the snapshot row (null ``change_id``) first."""
    return [
        F.col("change_id").isNotNull().cast("int"),
        coalesce_default("change_id", 0),
    ]


def _prepare_key_join(
    keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the aliased key columns and a null-safe join condition on them."""
    aliased_keys = keys_df.select(
        *(F.col(name).alias(f"_other_{name}") for name in key)
    )
    return aliased_keys, all_of(
        F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in key
    )


def _state_transitions(
    snapshot: DataFrame, feed: DataFrame, spec: TableSpec, hot_keys: HotKeys
) -> DataFrame:
    """Return the ``state`` and ``previous`` state for each snapshot row and distinct change."""
    is_present = ~is_delete()
    # All deleted states share one struct value which, unlike null, carries forward to the next row.
    values = [F.when(is_present, F.col(name)).alias(name) for name in spec.value_names]
    state = F.struct(is_present.alias("present"), *values)
    initial = snapshot.withColumn("change_type", F.lit("insert"))
    changes = feed.select(
        *spec.names, "change_id", "change_type", "changed_at"
    ).distinct()
    states = union_all([initial, changes]).select(
        *spec.key, "change_id", "change_type", "changed_at", state.alias("state")
    )
    return with_running_aggregates(
        states, hot_keys, change_order(), previous=last_before("state")
    )


def _is_state_changed() -> Column:
    return ~F.col("state").eqNullSafe(F.col("previous"))
