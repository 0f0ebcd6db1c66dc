"""Tests that bucketed tables, which avoid join shuffles, give the same rows as unbucketed ones."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from castlake.catalog import ACTORS, CAST_CHANGES, FILM_ACTORS, FILM_CHANGES, FILMS
from castlake.plans.edits import read_current_rows, read_current_keyed_table, merge_rows
from castlake.plans.models import film_ratings
from castlake.plans.refresh import (
    MODEL_INPUTS,
    read_film_ratings,
    refresh_film_ratings,
    sync_film_ratings,
)
from castlake.plans.upkeep import compact_tables
from castlake.sources.buckets import BucketSpec
from castlake.sources.warehouse import Warehouse
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    make_timestamp,
    inject_task_failure,
    film,
    rows,
    table,
)

ID_VALUE_SCHEMA = "id bigint, value bigint"


@pytest.fixture
def warehouse(large_scale, tmp_path):
    return Warehouse(large_scale, str(tmp_path / "the editor's warehouse"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_includes_bucketed_hot_key_and_appended_rows(large_scale, warehouse, how):
    ids = [1] * 9 + [2] * 9 + [None] * 9 + [3, 3, 4]
    initial_df = table(
        large_scale, ID_VALUE_SCHEMA, [(id_, i % 2) for i, id_ in enumerate(ids)]
    )
    warehouse.replace(
        "pairs", initial_df, buckets=BucketSpec("id", 3).sparing_hot_keys(initial_df)
    )
    warehouse.append(
        "pairs", table(large_scale, ID_VALUE_SCHEMA, [(1, 7), (3, 7), (5, 7)])
    )
    lookup_df = table(
        large_scale, "id bigint, label bigint", [(1, 0), (3, 1), (5, 2), (None, 3)]
    )

    keyed_table = warehouse.read_by("pairs", "id")
    assert [part.count() for part, _ in keyed_table.parts] == [3, 30]
    assert rows(keyed_table.join(lookup_df, how)) == rows(
        warehouse.read("pairs").join(lookup_df, "id", how)
    )
    assert not [
        t.name
        for t in large_scale.catalog.listTables()
        if t.name.startswith("castlake_")
    ]


def test_merge_upserts_null_keys_and_compaction_preserves_bucketing(
    large_scale, warehouse
):
    initial_df = table(
        large_scale, ID_VALUE_SCHEMA, [(None, 0), (None, 0), (1, 0), (2, 0)]
    )
    warehouse.replace("pairs", initial_df, buckets=BucketSpec("id", 3))
    for upserts in ([(1, 1), (3, 1)], [(None, 2), (1, 2)]):
        merge_rows(
            warehouse, "pairs", table(large_scale, ID_VALUE_SCHEMA, upserts), ["id"]
        )
        keyed_table = read_current_keyed_table(warehouse, "pairs", "id")
        assert rows(keyed_table.rows()) == rows(read_current_rows(warehouse, "pairs"))

    assert compact_tables(warehouse) == ["pairs"]
    assert warehouse.buckets("pairs").column == "id"
    assert rows(warehouse.read_by("pairs", "id").rows()) == [
        (None, 2),
        (1, 2),
        (2, 0),
        (3, 1),
    ]


def test_failed_bucketed_write_leaves_no_orphan_files(large_scale, warehouse):
    initial_df = table(large_scale, ID_VALUE_SCHEMA, [(1, 0)])
    warehouse.replace("pairs", initial_df, buckets=BucketSpec("id", 3))
    table_dir = Path(warehouse.folder.path, "pairs")
    entries_before = set(table_dir.iterdir())
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        warehouse.replace(
            "pairs", inject_task_failure(initial_df), buckets=BucketSpec("id", 3)
        )
    assert set(table_dir.iterdir()) == entries_before
    assert rows(warehouse.read("pairs")) == [(1, 0)]


def test_sync_overwrites_tracked_inputs_and_incremental_changes(large_scale, warehouse):
    film_actors = [(0, id_) for id_ in range(9)] + [(id_, 0) for id_ in range(1, 9)]
    inputs = [
        table(large_scale, FILMS, [film(id_, "3.0") for id_ in range(9)]),
        table(large_scale, FILM_ACTORS, film_actors),
        table(large_scale, ACTORS, [(id_, f"Actor {id_}") for id_ in range(5)]),
    ]
    changes_df = table(
        large_scale,
        FILM_CHANGES,
        [(1, "update", *film(0, "5.0"), make_timestamp(), make_timestamp())],
    )
    sync_film_ratings(warehouse, inputs)
    refresh_film_ratings(warehouse, changes_df, table(large_scale, CAST_CHANGES, []))
    updated_inputs = [read_current_rows(warehouse, spec.name) for spec in MODEL_INPUTS]
    assert rows(read_film_ratings(warehouse)) == rows(film_ratings(*updated_inputs))

    sync_film_ratings(warehouse, inputs)
    assert rows(read_film_ratings(warehouse)) == rows(film_ratings(*inputs))
