import pytest
from pyspark.sql import functions as F

from castlake.catalog import (
    ACTORS,
    CAST_CHANGES,
    FILM_ACTORS,
    FILM_CATEGORY,
    FILM_CHANGES,
    FILM_INSERTS,
    FILMS,
    LOADED_FILMS,
)
from castlake.plans import refresh
from castlake.plans.duplicates import MERGED_ACTOR_IDS, merge_duplicate_actors
from castlake.plans.edits import read_current_rows
from castlake.plans.incremental import merge_changes, purge_withdrawn_films
from castlake.plans.models import FILM_RATINGS
from castlake.plans.refresh import (
    read_film_ratings,
    refresh_film_ratings,
    sync_film_ratings,
)
from castlake.plans.repairs import (
    SYNC_LOG,
    NULL_ID_FILMS,
    dedupe_loaded_films,
    sync_loaded_films,
)
from castlake.plans.upkeep import CHANGE_LOGS, compact_change_logs
from castlake.queries import get_query_sql
from castlake.queries.inputs import read, create_seeded_warehouse
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_same_rows,
    make_timestamp,
    inject_task_failure,
    film,
    rows,
    rows_written,
    run_sql,
    stop_at_commit,
    table,
)


def get_table_versions(warehouse):
    return {name: warehouse.version(name) for name in warehouse.tables()}


def test_merge_is_order_independent_and_idempotent(spark, awkward_dir):
    warehouse = create_seeded_warehouse(spark, awkward_dir, FILMS)
    [feed] = read(spark, awkward_dir, FILM_CHANGES)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        merge_changes(warehouse, FILMS, inject_task_failure(feed))
    assert rows(warehouse.read("films")) == rows(*read(spark, awkward_dir, FILMS))

    is_recent = F.col("change_id") > 60 * 2**33
    merge_changes(warehouse, FILMS, feed.where(is_recent))
    merge_changes(warehouse, FILMS, feed.where(~is_recent))
    versions_after_merge = get_table_versions(warehouse)
    merge_changes(warehouse, FILMS, feed)
    assert get_table_versions(warehouse) == versions_after_merge
    expected = run_sql(awkward_dir, get_query_sql("merge_film_changes"))
    assert_same_rows(read_current_rows(warehouse, "films"), expected)


def test_refresh_propagates_only_to_films_with_shared_actors(spark, warehouse):
    warehouse.replace(
        "films", table(spark, FILMS, [film(id_, "3.0") for id_ in range(1, 6)])
    )
    warehouse.replace("actors", table(spark, ACTORS, []))
    links = [(1, 1), (2, 1), (2, 2), (3, 2), (4, 3), (5, 3)]
    warehouse.replace("film_actors", table(spark, FILM_ACTORS, links))
    sync_film_ratings(warehouse)

    updates = [film(1, "5.0"), film(4, "3.0", title="Renamed")]
    feed = [
        (change_id, "update", *row, make_timestamp(), make_timestamp())
        for change_id, row in enumerate(updates)
    ]
    feeds = table(spark, FILM_CHANGES, feed), table(spark, CAST_CHANGES, [])
    with rows_written(warehouse) as write_counts:
        refresh_film_ratings(warehouse, *feeds)
    refreshed = read_film_ratings(warehouse)
    assert rows(refreshed.select("film_id", "title", "actors", "avg_actor_rating")) == [
        (1, "Film", None, 4.0),
        (2, "Film", None, 3.5),
        (3, "Film", None, 3.0),
        (4, "Renamed", None, 3.0),
        (5, "Film", None, 3.0),
    ]
    assert write_counts == {
        refresh.LAST_REFRESH: 2,
        "films_edits": 2,
        "film_ratings_edits": 2,
        refresh.ACTOR_TOTALS: 1,
        refresh.FILM_TOTALS: 2,
    }


@pytest.mark.parametrize("is_merged_first", [True, False])
def test_late_changes_do_not_restore_deleted_rows_after_purge(
    spark, warehouse, is_merged_first
):
    def make_feed(spec, change_id, change_type, *row):
        return table(
            spark,
            spec,
            [(change_id, change_type, *row, make_timestamp(), make_timestamp())],
        )

    warehouse.replace("films", table(spark, FILMS, [film(1), film(2)]))
    warehouse.replace(
        "film_actors", table(spark, FILM_ACTORS, [(1, 1), (2, 1), (2, 2)])
    )
    warehouse.replace("film_category", table(spark, FILM_CATEGORY, []))
    merge_changes(warehouse, FILM_ACTORS, make_feed(CAST_CHANGES, 10, "delete", 2, 2))
    if is_merged_first:
        merge_changes(warehouse, FILMS, make_feed(FILM_CHANGES, 10, "delete", *film(1)))
    purge_withdrawn_films(warehouse, make_feed(FILM_CHANGES, 10, "delete", *film(1)))

    merge_changes(warehouse, FILMS, make_feed(FILM_CHANGES, 5, "update", *film(1)))
    merge_changes(warehouse, FILM_ACTORS, make_feed(CAST_CHANGES, 5, "insert", 2, 2))
    assert rows(read_current_rows(warehouse, "films").select("film_id")) == [(2,)]
    assert rows(
        read_current_rows(warehouse, "film_actors").select(*FILM_ACTORS.key)
    ) == [(2, 1)]


@pytest.mark.parametrize("unwritten", ["films", "cast_changes"])
def test_log_compaction_preserves_state_after_interruption(
    spark, awkward_dir, unwritten
):
    specs = (*CHANGE_LOGS, *CHANGE_LOGS.values())
    cutoff = make_timestamp(days=1)
    interrupted, baseline = (
        create_seeded_warehouse(spark, awkward_dir, *specs) for _ in range(2)
    )
    compact_change_logs(baseline, cutoff)
    with stop_at_commit(unwritten):
        compact_change_logs(interrupted, cutoff, keep=0)
    compact_change_logs(interrupted, cutoff, keep=0)

    for (spec, feed_spec), query_name in zip(
        CHANGE_LOGS.items(), ("merge_film_changes", "merge_cast_changes")
    ):
        log, [full_log] = interrupted.read(feed_spec.name), read(
            spark, awkward_dir, feed_spec
        )
        assert rows(log) == rows(baseline.read(feed_spec.name))
        assert rows(interrupted.read(spec.name)) == rows(baseline.read(spec.name))
        assert (
            sum(1 + row.expired_changes for row in log.collect())
            == full_log.distinct().count()
        )
        for batch in (
            log.where("state = 'pending'"),
            full_log.join(log, "change_id", "anti"),
        ):
            merge_changes(interrupted, spec, batch)
            assert_same_rows(
                read_current_rows(interrupted, spec.name),
                run_sql(awkward_dir, get_query_sql(query_name)),
            )


def test_interrupted_purge_leaves_no_orphans_and_completes_on_rerun(spark, awkward_dir):
    specs = (FILMS, FILM_ACTORS, FILM_CATEGORY)
    warehouse = create_seeded_warehouse(spark, awkward_dir, *specs).tagged("purge-1")
    [feed] = read(spark, awkward_dir, FILM_CHANGES)
    with stop_at_commit("film_category"):
        purge_withdrawn_films(warehouse, feed)
    assert (warehouse.version("film_actors"), warehouse.version("films")) == (2, 1)

    report = purge_withdrawn_films(warehouse, feed)
    assert_same_rows(
        report, run_sql(awkward_dir, get_query_sql("delete_films_with_links"))
    )
    for spec, original in zip(specs, read(spark, awkward_dir, *specs)):
        remaining = original.join(report, "film_id", "left_anti").select(*spec.names)
        assert rows(warehouse.read(spec.name)) == rows(remaining)


def test_sync_matches_source_and_preserves_load_timestamps(spark, awkward_dir):
    warehouse = create_seeded_warehouse(spark, awkward_dir, LOADED_FILMS)
    films, loaded = read(spark, awkward_dir, FILMS, LOADED_FILMS)
    log = sync_loaded_films(warehouse, films)
    synced = read_current_rows(warehouse, LOADED_FILMS.name)
    assert rows(synced.drop("loaded_at")) == rows(films)
    assert synced.where("loaded_at IS NULL").isEmpty()
    unchanged_rows = rows(
        loaded.where("film_id IS NOT NULL").join(log, "film_id", "left_anti")
    )
    assert unchanged_rows and set(unchanged_rows) <= set(rows(synced))

    assert sync_loaded_films(warehouse, films).isEmpty()
    assert rows(warehouse.read(SYNC_LOG).drop("synced_at")) == rows(log)


def test_deduplication_keeps_whole_rows_and_quarantines_null_ids(spark, warehouse):
    older = (*film(1, "5.0", "Z"), make_timestamp())
    survivor = (*film(1, None, "B"), make_timestamp(days=1))
    tied = (*film(1, "4.0", None), make_timestamp(days=1))
    null_id_row = (*film(None), make_timestamp())
    loaded = table(
        spark, LOADED_FILMS, [older, survivor, tied, tied, null_id_row, null_id_row]
    )
    for _ in range(2):
        assert rows(dedupe_loaded_films(loaded, warehouse)) == [(*survivor, 4)]
    assert rows(warehouse.read(LOADED_FILMS.name)) == [survivor]
    assert rows(warehouse.read(NULL_ID_FILMS)) == [null_id_row] * 2


def test_merge_duplicate_actors_writes_survivors_links_and_id_mapping(spark, warehouse):
    actors = table(spark, ACTORS, [(3, " ÉVA  lee"), (2, "Éva Lee"), (4, ""), (5, " ")])
    links = table(spark, FILM_ACTORS, [(1, 2), (1, 3), (7, 3), (7, 5), (7, 99)])
    merge_duplicate_actors(actors, links, warehouse)
    assert rows(warehouse.read(MERGED_ACTOR_IDS)) == [(3, 2)]
    assert rows(warehouse.read("actors")) == [(2, "Éva Lee"), (4, ""), (5, " ")]
    assert rows(warehouse.read("film_actors")) == [(1, 2), (7, 2), (7, 5), (7, 99)]

    merge_duplicate_actors(
        warehouse.read("actors"), warehouse.read("film_actors"), warehouse
    )
    assert rows(warehouse.read(MERGED_ACTOR_IDS)) == [(3, 2)]
    actors_with_lower_id = warehouse.read("actors").union(
        table(spark, ACTORS, [(1, "éva lee")])
    )
    merge_duplicate_actors(
        actors_with_lower_id, warehouse.read("film_actors"), warehouse
    )
    assert rows(warehouse.read(MERGED_ACTOR_IDS)) == [(2, 1), (3, 1)]
