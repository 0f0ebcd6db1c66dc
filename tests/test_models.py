from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from castlake.catalog import ACTORS, FILM_ACTORS, FILMS
from castlake.operators.bridges import shared_member_avg, shared_member_join
from castlake.plans.models import (
    MODEL_TESTS,
    film_ratings,
    film_ratings_for_ids,
    specific_movie,
)
from castlake.queries.inputs import read
from tests.support import assert_same_rows, film, get_physical_plan, rows, table

ACTOR_ROWS = [(1, "Ann"), (2, "Bo"), (3, "Ann"), (4, "Cy"), (5, "Di")]
FILM_ACTOR_ROWS = [
    (1, 1),
    (1, 2),
    (2, 1),
    (2, 2),
    (3, 1),
    (3, 3),
    (4, 99),
    (5, 99),
    (8, 2),
    (9, 4),
    (77, 3),
]

# Expected values are computed by hand. For film 1, averaging the per-actor means would give
# 4.6917, and averaging over distinct films would give 4.6333.
SCORE_AND_EXPECTED = {
    1: ("5.0", "Excellent", "Ann,Bo", 2, 4.68),
    2: ("4.5", "Excellent", "Ann,Bo", 2, 4.68),
    3: ("4.4", "GOOD", "Ann,Ann", 2, 4.575),
    4: ("4.0", "GOOD", None, 0, 3.95),
    5: ("3.9", "Average", None, 0, 3.95),
    6: ("3.0", "Average", None, 0, 3.0),
    7: ("2.9", "Poor", None, 0, 2.9),
    8: (None, "Poor", "Bo", 1, 4.75),
    9: (None, "Poor", "Cy", 1, None),
    10: ("1.0", "Poor", None, 0, 1.0),
}
EXPECTED = [
    (*film(id_, score), *rest) for id_, (score, *rest) in SCORE_AND_EXPECTED.items()
]


@pytest.fixture
def inputs(any_scale):
    films = table(any_scale, FILMS, [row[:6] for row in EXPECTED])
    return (
        films,
        table(any_scale, FILM_ACTORS, FILM_ACTOR_ROWS),
        table(any_scale, ACTORS, ACTOR_ROWS),
    )


def test_film_ratings_weights_by_path_count_and_handles_orphaned_links(inputs):
    assert_same_rows(film_ratings(*inputs), EXPECTED)


def test_film_ratings_for_ids_matches_full_model(any_scale, inputs):
    film_ids = table(any_scale, "film_id bigint", [(1,), (4,), (6,), (77,)])
    expected = [row for row in EXPECTED if row[0] in (1, 4, 6)]
    assert_same_rows(film_ratings_for_ids(film_ids, *inputs), expected)


def test_cast_list_is_in_code_point_order_and_keeps_empty_names(spark):
    names = ["\U0001f3ac", "\uff5e", "b", "", "B", "É", ""]
    actors = table(spark, ACTORS, enumerate(names))
    links = table(spark, FILM_ACTORS, [(1, actor) for actor in range(len(names))])
    [row] = film_ratings(table(spark, FILMS, [film(1)]), links, actors).collect()
    assert row.actors == ",".join(sorted(names))


@given(
    links=st.sets(st.tuples(st.integers(0, 9), st.integers(0, 4)), min_size=8),
    scores=st.lists(st.none() | st.decimals(1, 5, places=1), min_size=8, max_size=8),
)
def test_shared_member_avg_matches_average_over_all_paths(large_scale, links, scores):
    bridge = table(large_scale, "item bigint, tag bigint", links)
    items = table(large_scale, "item bigint, score decimal(2,1)", enumerate(scores))
    paths = shared_member_join(bridge, items, "item", "tag")
    expected = paths.groupBy("item").agg(F.avg(F.col("other_score").cast("double")))
    assert_same_rows(shared_member_avg(bridge, items, "item", "tag", "score"), expected)


def test_shared_member_avg_rejects_floating_point_measures(spark):
    items = table(spark, "item bigint, score double", [(1, 0.5)])
    with pytest.raises(TypeError):
        shared_member_avg(
            items.withColumn("tag", F.lit(1)), items, "item", "tag", "score"
        )


@pytest.mark.parametrize("title", ["O'Clock", "%", "x' OR '1'='1", "Dunkirk"])
def test_title_filter_requires_exact_match(spark, title):
    titles = [title, title, f"{title} ", f"_{title}", "dunkirk", "O\u2019Clock"]
    films = table(
        spark, FILMS, [film(index, title=text) for index, text in enumerate(titles)]
    )
    assert rows(specific_movie(films, title).select("film_id")) == [(0,), (1,)]


def test_title_filter_is_pushed_down_to_scan(spark, small_dir):
    assert "EqualTo(title,Dunkirk)" in get_physical_plan(
        specific_movie(*read(spark, small_dir, FILMS))
    )


def test_film_ratings_scales_with_one_actor_in_every_film(spark):
    num_films = 200_000
    ids = spark.range(num_films).toDF("film_id")
    score = (F.col("film_id") % 2 * 4 + 1).cast("decimal(2,1)").alias("user_rating")
    films = table(spark, FILMS, []).unionByName(
        ids.select("*", score), allowMissingColumns=True
    )
    links = ids.withColumn("actor_id", F.lit(1).cast("bigint"))
    ratings = film_ratings(films, links, table(spark, ACTORS, ACTOR_ROWS))
    assert rows(
        ratings.groupBy("user_rating", "actors", "avg_actor_rating").count()
    ) == [
        (Decimal("1.0"), "Ann", 3.0, num_films // 2),
        (Decimal("5.0"), "Ann", 3.0, num_films // 2),
    ]


def test_twenty_one_model_tests_are_declared():
    assert len(set(MODEL_TESTS)) == 21
