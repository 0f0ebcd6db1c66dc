"""Database replication. Executors copy each table directly, without a shuffle or a dump file."""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.catalog import SOURCE_JOURNAL
from castlake.operators.changes import apply_changes, get_latest_changes
from castlake.operators.profiling import compute_control_totals_by_table
from castlake.operators.relational import (
    count_rows,
    filter_equals,
    prepend_literal_columns,
    union_all,
)
from castlake.operators.skew import skew_join
from castlake.runtime.concurrency import map_concurrently
from castlake.runtime.scratch import materialize
from castlake.schema import TableSpec
from castlake.sources.tables import Destination, Source, scan_source


def read_tables(
    source: Source, tables: Sequence[str] | None = None
) -> dict[str, DataFrame]:
    """Read the given tables, or all source tables by default. Fails if any can't be read."""
    names = source.tables() if tables is None else tables
    if not names:
        raise ValueError("the source has no tables")
    return map_concurrently(source.spark, names, lambda name: scan_source(source, name))


def write_tables(tables: Mapping[str, DataFrame], destination: Destination) -> None:
    """Overwrite independent tables concurrently. Fails if any write fails."""
    map_concurrently(
        destination.spark, tables, lambda name: destination.replace(name, tables[name])
    )


def replicate_database(
    source: Source, destination: Destination, tables: Sequence[str] | None = None
) -> DataFrame:
    """Copy tables unchanged, overwriting existing copies. Nothing is written if a table is missing.

    Returns one row per table with ``source_rows`` and the destination metrics ``dest_rows``,
    ``null_values`` and ``text_chars``.
    """
    source_tables = read_tables(source, tables)
    write_tables(source_tables, destination)
    source_counts = union_all(
        prepend_literal_columns(count_rows(df), table_name=name)
        for name, df in source_tables.items()
    )
    dest_totals = compute_control_totals_by_table(
        {name: destination.read(name) for name in source_tables}
    )
    return source_counts.withColumnRenamed("row_count", "source_rows").join(
        dest_totals.withColumnRenamed("row_count", "dest_rows"), "table_name"
    )


def snapshot_database(
    source: Source,
    destination: Destination,
    specs: Sequence[TableSpec],
    until: datetime.datetime | None = None,
) -> int | None:
    """Snapshot a live source as of a single commit and return that commit's entry ID.

    Tables and their partitions are read without locks, so each reflects a different point in time.
    The source journal is read afterwards, and every key written by a committed transaction is set
    to its latest committed write. This completes partially captured transactions; all other rows
    were unchanged during the reads. Rolled-back and in-flight transactions are excluded.

    The journal must go back to the first read. ``until`` excludes later commits and must not be
    earlier than the last read.
    """
    specs_by_name = {spec.name: spec for spec in specs}
    source_tables = read_tables(source, list(specs_by_name))
    staged_tables = map_concurrently(
        source.spark, source_tables, lambda name: materialize(source_tables[name])
    )

    # Pin the last commit first, so any later journal read includes every entry up to it.
    commit_entries = filter_equals(
        scan_source(source, SOURCE_JOURNAL.name), "entry_type", "commit"
    )
    eligible_commits = (
        commit_entries.where(F.col("logged_at") <= F.lit(until))
        if until
        else commit_entries
    )
    [last_commit_id] = eligible_commits.agg(F.max("entry_id")).first()
    is_within_cutoff = F.col("entry_id") <= F.lit(last_commit_id)
    journal = materialize(
        scan_source(source, SOURCE_JOURNAL.name).where(is_within_cutoff)
    )
    committed_txn_ids = (
        filter_equals(journal, "entry_type", "commit").select("txn_id").distinct()
    )
    committed_entries = materialize(
        skew_join(journal, materialize(committed_txn_ids), "txn_id", "left_semi")
    )
    change_feed = committed_entries.withColumnsRenamed(
        {"entry_id": "change_id", "entry_type": "change_type"}
    )

    def build_table_snapshot(spec: TableSpec) -> DataFrame:
        changes = get_latest_changes(
            filter_equals(change_feed, "table_name", spec.name), spec
        )
        return apply_changes(staged_tables[spec.name], changes, spec.key)

    write_tables(
        {name: build_table_snapshot(spec) for name, spec in specs_by_name.items()},
        destination,
    )
    return last_commit_id
