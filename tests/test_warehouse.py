from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from castlake.plans.edits import insert_rows, read_current_rows, merge_rows
from castlake.plans.upkeep import expire_versions, compact_tables
from castlake.runtime.folders import Folder
from castlake.sources.commits import CommitLog
from castlake.sources.tables import MissingTableError, materialize_table, scan_source
from castlake.sources.warehouse import Warehouse
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    inject_task_failure,
    rows,
    rows_written,
    table,
)

TABLE_SCHEMA = "k bigint, v string"
CHANGES_SCHEMA = f"{TABLE_SCHEMA}, _deleted boolean"
INITIAL_ROWS = [(1, "a"), (2, None), (2, None)]


@pytest.fixture
def stored(spark, warehouse):
    warehouse.replace("t", table(spark, TABLE_SCHEMA, INITIAL_ROWS))
    return warehouse


def list_data_dirs(warehouse):
    return set(Path(warehouse.folder.path).glob("*/data-*"))


def merge(warehouse, name, changes):
    merge_rows(warehouse, name, changes, ["k"])


def test_table_can_be_overwritten_from_itself(stored):
    doubled_df = materialize_table(
        stored.read("t").withColumn("k", F.col("k") * 2), stored, "t"
    )
    assert rows(doubled_df) == [(2, "a"), (4, None), (4, None)]


@pytest.mark.parametrize("write", [Warehouse.replace, Warehouse.append, merge])
def test_failed_write_is_rolled_back(stored, write):
    dirs_before = list_data_dirs(stored)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        write(stored, "t", inject_task_failure(stored.read("t")).coalesce(1))
    assert rows(read_current_rows(stored, "t")) == INITIAL_ROWS
    assert list_data_dirs(stored) == dirs_before


def test_reader_keeps_snapshot_until_version_expires(spark, stored):
    snapshot_df, [old_data_dir] = stored.read("t"), list_data_dirs(stored)
    stored.replace("t", table(spark, "other int", []))
    assert rows(snapshot_df) == INITIAL_ROWS
    assert stored.read("t").dtypes == [("other", "int")]
    assert stored.expire("t", keep=0) == [] and not old_data_dir.exists()


def test_expiration_limits_versions_and_preserves_untracked_dirs(spark, stored):
    untracked_dir = Path(stored.folder.path, "t", "data-of-another-run")
    untracked_dir.mkdir()
    for batch_id in range(5):
        stored.replace("t", table(spark, TABLE_SCHEMA, [(batch_id, "loaded")]))
        stored.append("t", table(spark, TABLE_SCHEMA, [(batch_id, "more")]))
        assert expire_versions(stored, keep=1) == [str(untracked_dir)]
        assert len(list_data_dirs(stored)) <= 5
    previous_snapshot = stored.as_of({"t": stored.replaced_at("t") - 1})
    assert (
        rows(previous_snapshot.read("t")) == [(3, "loaded"), (3, "more")]
        and untracked_dir.exists()
    )


def test_uncommitted_files_are_never_read(spark, stored):
    for name in ("t", "half_written"):
        table(spark, TABLE_SCHEMA, [(9, "z")]).write.parquet(
            f"{stored.folder.path}/{name}/data-killed"
        )
    assert stored.tables() == ["t"]
    assert rows(stored.read("t")) == INITIAL_ROWS
    with pytest.raises(MissingTableError):
        scan_source(stored, "half_written")


def test_append_allows_new_columns_but_rejects_type_changes(spark, stored):
    stored.append("t", table(spark, "w int, k bigint", [(7, 3)]))
    assert rows(stored.read("t")) == [
        *((*row, None) for row in INITIAL_ROWS),
        (3, None, 7),
    ]
    with pytest.raises(TypeError):
        stored.append("t", table(spark, "k string", [("x",)]))


def test_merge_writes_only_changed_rows(spark, stored):
    stored.append("t", table(spark, TABLE_SCHEMA, [(None, "no key"), (3, "c")]))
    changes = [(2, "b", False), (None, None, True), (3, None, True), (4, "d", None)]
    with rows_written(stored) as write_counts:
        merge(stored, "t", table(spark, CHANGES_SCHEMA, changes))
    assert write_counts == {"t_edits": 4}
    assert rows(read_current_rows(stored, "t")) == [(1, "a"), (2, "b"), (4, "d")]
    with pytest.raises(ValueError):
        merge_rows(stored, "t", table(spark, CHANGES_SCHEMA, changes), ["v"])


def test_reinserting_deleted_key_writes_one_row(spark, stored):
    merge(stored, "t", table(spark, CHANGES_SCHEMA, [(2, None, True)]))
    with rows_written(stored) as write_counts:
        insert_rows(stored, "t", table(spark, TABLE_SCHEMA, [(2, "back")]))
    assert write_counts == {"t_edits": 1}
    assert rows(read_current_rows(stored, "t")) == [(1, "a"), (2, "back")]


def test_overwrite_invalidates_earlier_edits(spark, stored):
    merge(stored, "t", table(spark, CHANGES_SCHEMA, [(2, None, True)]))
    stored.replace("t", table(spark, TABLE_SCHEMA, INITIAL_ROWS))
    assert rows(read_current_rows(stored, "t")) == INITIAL_ROWS
    merge(stored, "t", table(spark, CHANGES_SCHEMA, [(1, None, True)]))
    assert rows(read_current_rows(stored, "t")) == INITIAL_ROWS[1:]


@pytest.mark.parametrize("stored_rows", [0, 1000])
def test_compacting_merges_preserves_deletes(spark, warehouse, stored_rows):
    expected = {100 + k: "old" for k in range(stored_rows)}
    warehouse.replace("t", table(spark, TABLE_SCHEMA, expected.items()))
    for batch_id in range(7):
        changes = [
            (batch_id, "new", False),
            (batch_id - 2, None, True),
            (50, str(batch_id), False),
        ]
        merge(warehouse, "t", table(spark, CHANGES_SCHEMA, changes))
        if batch_id == 3:
            assert (
                compact_tables(warehouse) == ["t"] and compact_tables(warehouse) == []
            )
    assert dict(rows(read_current_rows(warehouse, "t"))) == {
        **expected,
        5: "new",
        6: "new",
        50: "6",
    }
    compact_tables(warehouse)
    expire_versions(warehouse, keep=0)
    assert (
        len(list_data_dirs(warehouse)) == 2
        and warehouse.read("t").count() == stored_rows + 3
    )


def test_compacting_appends_preserves_latest_write_tag(spark, warehouse):
    for batch_id in range(7):
        warehouse.tagged(str(batch_id)).append(
            "t", table(spark, TABLE_SCHEMA, [(batch_id, "x")])
        )
    compact_tables(warehouse)
    expire_versions(warehouse, keep=0)
    assert rows(warehouse.read("t")) == [(batch_id, "x") for batch_id in range(7)]
    assert len(list_data_dirs(warehouse)) == 1 and warehouse.tagged("6").has_written(
        "t"
    )


def test_tagged_write_is_idempotent(spark, stored):
    for tag in ("monday", "monday", "tuesday"):
        stored.tagged(tag).append("t", table(spark, TABLE_SCHEMA, [(9, tag)]))
    assert rows(stored.read("t")) == [*INITIAL_ROWS, (9, "monday"), (9, "tuesday")]


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_table_name_validation_prevents_path_traversal(spark, warehouse, name):
    with pytest.raises(ValueError):
        warehouse.replace(name, spark.range(1))


def test_exactly_one_concurrent_commit_succeeds_per_version(spark, tmp_path):
    commit_log = CommitLog(Folder(spark, str(tmp_path)))
    with ThreadPoolExecutor(8) as pool:
        for version in range(1, 20):
            futures = [
                pool.submit(commit_log.commit, {"number": version, "writer": n})
                for n in range(8)
            ]
            errors = [future.exception() for future in futures]
            assert sum(isinstance(error, FileExistsError) for error in errors) == 7
            assert commit_log.latest()["writer"] == errors.index(None)
