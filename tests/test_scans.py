"""Tests for the number of table scans needed to build and refresh the film ratings model."""

import pytest
from pyspark.sql import functions as F

from castlake.catalog import ACTORS, CAST_CHANGES, FILM_ACTORS, FILM_CHANGES, FILMS
from castlake.operators import lookups
from castlake.operators.skew import HotIds
from castlake.plans.incremental import merge_changes, get_pending_changes
from castlake.plans.refresh import (
    MODEL_INPUTS,
    read_film_ratings,
    refresh_film_ratings,
    sync_film_ratings,
)
from castlake.queries.inputs import read, create_seeded_warehouse
from castlake.sources.buckets import BucketSpec
from castlake.sources.warehouse import Warehouse
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    make_timestamp,
    film,
    get_physical_plan,
    rows,
    table,
)


@pytest.fixture
def warehouse(large_scale, tmp_path):
    return Warehouse(large_scale, str(tmp_path / "warehouse"))


@pytest.fixture
def sampled(large_scale, monkeypatch):
    """Capture the input files of every DataFrame sampled during the test."""
    dataframe_cls = type(large_scale.range(0))
    sampled_files = []
    original_sample = dataframe_cls.sample

    def sample_spy(df, *args, **kwargs):
        sampled_files.append(" ".join(df.inputFiles()))
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(dataframe_cls, "sample", sample_spy)
    return sampled_files


def test_build_samples_once_and_read_does_not_reaggregate(
    large_scale, warehouse, sampled
):
    films = [film(id_, "3.0") for id_ in range(9)]
    links = [(id_, 1) for id_ in range(9)]
    inputs = {FILMS: films, FILM_ACTORS: links, ACTORS: [(1, "Ann")]}
    sync_film_ratings(warehouse, [table(large_scale, *item) for item in inputs.items()])
    assert len(sampled) == 1
    model = read_film_ratings(warehouse)
    assert "Aggregate" not in get_physical_plan(model)
    assert rows(model.select("actors", "avg_actor_rating")) == [("Ann", 3.0)] * 9


def test_build_and_refresh_agree_on_null_duplicate_and_orphaned_ids(
    large_scale, warehouse
):
    films = [film(1, "2.0"), film(2, "5.0"), film(3), film(4, "1.0"), film(None, "4.0")]
    links = [(1, 1), (1, 2), (2, 2), (2, None), (3, 3), (4, None), (9, 1), (None, 1)]
    actors = [(1, "Ann"), (1, "Anne"), (3, None), (None, "Nobody")]
    inputs = {FILMS: films, FILM_ACTORS: links, ACTORS: actors}
    sync_film_ratings(warehouse, [table(large_scale, *item) for item in inputs.items()])
    columns = ["film_id", "actors", "actor_count", "avg_actor_rating"]
    initial_rows = [
        (None, None, 0, 4.0),
        (1, "Ann,Anne", 2, 3.0),
        (2, None, 0, 3.5),
        (3, None, 1, None),
        (4, None, 0, 1.0),
    ]
    assert rows(warehouse.read("film_ratings").select(*columns)) == initial_rows

    feed = table(
        large_scale,
        FILM_CHANGES,
        [(1, "insert", *film(9), make_timestamp(), make_timestamp())],
    )
    refresh_film_ratings(warehouse, feed, table(large_scale, CAST_CHANGES, []))
    assert rows(read_film_ratings(warehouse).select(*columns)) == [
        *initial_rows,
        (9, "Ann,Anne", 2, 2.0),
    ]


def test_refresh_samples_credits_once_per_batch(
    large_scale, awkward_dir, warehouse, sampled
):
    sync_film_ratings(warehouse, read(large_scale, awkward_dir, *MODEL_INPUTS))
    refresh_film_ratings(
        warehouse, *read(large_scale, awkward_dir, FILM_CHANGES, CAST_CHANGES)
    )
    # The second sample covers only the inserted and deleted credits.
    assert sum("/scope-" in files for files in sampled) == 2


def test_get_pending_changes_scans_large_batch_once(large_scale, awkward_dir):
    warehouse = create_seeded_warehouse(large_scale, awkward_dir, FILMS)
    [feed] = read(large_scale, awkward_dir, FILM_CHANGES)
    merge_changes(warehouse, FILMS, feed)
    pending = get_pending_changes(warehouse, FILMS, feed)
    assert get_physical_plan(pending).count("FileScan parquet [change_id") == 1
    assert rows(pending) == []


def test_hot_id_filter_prunes_buckets(large_scale, warehouse):
    warehouse.replace("ids", large_scale.range(30), buckets=BucketSpec("id", 3))
    skew_aware_spec = BucketSpec("id", 3).sparing_hot_keys(
        table(large_scale, "id bigint", [(7,)] * 9)
    )
    _, hot_df = skew_aware_spec.split(warehouse.read_by("ids", "id").rows())
    assert "SelectedBucketsCount: 1 out of 3" in get_physical_plan(hot_df.distinct())
    assert rows(hot_df) == [(7,)]


def test_hot_id_split_covers_all_rows_whether_or_not_null_is_hot(large_scale):
    data = [(1, None)] * 9 + [(None, 1), (2, 2)]
    df = table(large_scale, "a bigint, b int", data)
    for hot_ids in HotIds.of_each(df, "a", "b"):
        assert rows(df.where(hot_ids.is_hot)) == data[:9]
        assert rows(df.where(~hot_ids.is_hot)) == data[9:]
        lookup = large_scale.range(3).toDF(*hot_ids.key)
        assert rows(hot_ids.join(df, lookup, "left")) == rows(
            df.join(lookup, hot_ids.key, "left")
        )
    assert not any(
        hot_ids.row_estimates for hot_ids in HotIds.of_each(df.limit(0), "a", "b")
    )


@pytest.mark.parametrize(
    "ids", [[], [None, 1, 1], [1] * 9 + [2], [1] * 9 + [2, 3], [1, 2, 3] * 3]
)
def test_key_filter_includes_keys_beyond_probed_rows(
    large_scale, warehouse, monkeypatch, ids
):
    monkeypatch.setattr(lookups, "MAX_LISTED_KEYS", 2)
    monkeypatch.setattr(lookups, "_PROBED_ROWS", 4)
    warehouse.replace("ids", large_scale.range(5))
    key_filter = lookups.KeyFilter(table(large_scale, "id bigint", zip(ids)), "id")
    assert rows(key_filter.select_from(warehouse.read_by("ids", "id"))) == rows(
        zip(set(ids) - {None})
    )


def test_key_filter_stops_scanning_when_key_limit_is_exceeded(large_scale, warehouse):
    warehouse.replace("ids", large_scale.range(5))
    fail_on_second_partition = F.assert_true(
        F.col("id") < 100_000, INJECTED_FAILURE_MESSAGE
    ).isNull()
    key_filter = lookups.KeyFilter(
        large_scale.range(0, 200_000, 1, 2).where(fail_on_second_partition), "id"
    )
    stored = warehouse.read_by("ids", "id")
    assert key_filter.narrow(stored) is stored
