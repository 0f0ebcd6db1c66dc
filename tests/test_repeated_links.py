"""Tests for a bridge table with duplicate credits that violate its primary key."""

import pytest

from castlake.catalog import FILM_ACTORS, SOURCE_TABLES
from castlake.plans.network import similar_films
from castlake.queries import all_queries, get_query_sql
from tests.awkward_catalog import generate_edge_case_tables
from tests.support import assert_same_rows, rows, run_sql, table, write_tables


@pytest.fixture(scope="module")
def repeats_dir(tmp_path_factory):
    tables = generate_edge_case_tables()
    links = tables[FILM_ACTORS]
    tables[FILM_ACTORS] = links + links[::2] + [(45, 25), (45, 26), (46, 26)] * 10
    return write_tables(tmp_path_factory.mktemp("repeats"), tables)


@pytest.mark.parametrize(
    "name",
    [
        "costar_pairs",
        "similar_films",
        "top_actors_per_category",
        "merge_cast_changes",
    ],
)
def test_queries_with_set_semantics_ignore_duplicate_credits(
    any_scale, awkward_dir, repeats_dir, name
):
    expected = run_sql(awkward_dir, get_query_sql(name))
    assert_same_rows(run_sql(repeats_dir, get_query_sql(name)), expected)
    assert_same_rows(all_queries()[name](any_scale, repeats_dir), expected)


def test_similar_films_ignores_null_duplicate_and_orphaned_credits(any_scale):
    casts = {
        1: [7, 8, None],
        2: [7, 8, 8],
        3: [7, 7, None],
        4: [9],
        5: [7, 8],
        None: [7, 8],
    }
    credits = [
        (film_id, actor_id) for film_id, cast in casts.items() for actor_id in cast
    ]
    links = table(any_scale, "film_id bigint, actor_id bigint", credits)
    films = table(any_scale, "film_id bigint", [(1,), (2,), (2,), (3,), (4,), (None,)])
    assert rows(similar_films(links, films)) == [(1, 1, 2, 2), (2, 1, 1, 2)]
    assert rows(similar_films(links.limit(0), films)) == []


def test_duplicate_credits_do_not_inflate_related_film_counts(
    spark, awkward_dir, repeats_dir
):
    query = all_queries()["approx_related_film_counts"]
    baseline, with_duplicates = (
        query(spark, path).drop("path_count") for path in (awkward_dir, repeats_dir)
    )
    assert dict(rows(with_duplicates)) == pytest.approx(dict(rows(baseline)), abs=1)
