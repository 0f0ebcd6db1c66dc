"""Compare approximate query results with exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from castlake.catalog import ACTORS, FILM_ACTORS, FILM_CATEGORY, FILMS
from castlake.plans.audits import find_foreign_key_violations
from castlake.plans.estimates import PRICE_PERCENTS, sample_catalog
from castlake.queries import get_query_sql, estimates
from castlake.queries.inputs import read
from castlake.sources.replication import read_tables
from tests.support import rows, run_sql


@pytest.fixture(
    params=[("spark", "medium_dir"), ("large_scale", "awkward_dir")], ids="-".join
)
def case(request):
    return [request.getfixturevalue(name) for name in request.param]


def query_exact_rows(case, sql):
    return rows(run_sql(case[1], sql))


def test_approx_distinct_counts_within_tolerance(case):
    actual = rows(estimates.approx_column_distincts(*case))
    for approx_row, exact_row in zip(
        actual, query_exact_rows(case, get_query_sql("profile_columns")), strict=True
    ):
        table_name, column, row_count, null_count, distinct_count, *_ = exact_row
        expected_distinct = pytest.approx(distinct_count, rel=0.05, abs=1)
        assert approx_row == (
            table_name,
            column,
            row_count - null_count,
            expected_distinct,
        )


def test_approx_heavy_hitters_within_tolerance(case):
    actual = rows(estimates.approx_heavy_keys(*case))
    for spec, column in estimates.MONITORED_KEYS:
        sql = f"SELECT {column}::VARCHAR, count({column}) FROM {spec.name} GROUP BY ALL"
        exact_counts = dict(query_exact_rows(case, sql))
        n = sum(exact_counts.values())
        heavy_hitters = {
            value: count
            for *column_ref, value, count in actual
            if column_ref == [spec.name, column]
        }
        assert {
            value for value, count in exact_counts.items() if count >= n / 100
        } <= set(heavy_hitters)
        for value, count in heavy_hitters.items():
            assert exact_counts[value] >= n / 200
            assert count == pytest.approx(exact_counts[value], abs=n / 1000)


def test_approx_actors_per_category_within_tolerance(case):
    exact_rows = query_exact_rows(
        case,
        """
        SELECT category_name, year(release_date) // 10 * 10 AS decade, count(DISTINCT actor_id)
        FROM films JOIN film_category USING (film_id) JOIN film_actors USING (film_id)
        WHERE release_date IS NOT NULL
        GROUP BY CUBE (category_name, decade)
        """,
    )
    expected = [
        (*group, pytest.approx(count, rel=0.04, abs=1)) for *group, count in exact_rows
    ]
    assert rows(estimates.approx_actors_per_category(*case)) == expected


def test_approx_price_quantiles_within_rank_tolerance(case):
    sql = """
        SELECT category_name, list(price ORDER BY price)
        FROM films JOIN (SELECT DISTINCT film_id, category_name FROM film_category) USING (film_id)
        WHERE price IS NOT NULL
        GROUP BY ALL
    """
    sorted_prices = dict(query_exact_rows(case, sql))
    actual = rows(estimates.approx_price_quantiles(*case))
    assert [row[:2] for row in actual] == [
        (category, p) for category in sorted_prices for p in PRICE_PERCENTS
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for category, percentile, n, price in actual:
        min_rank = bisect_left(sorted_prices[category], price) + 1
        max_rank = bisect_right(sorted_prices[category], price)
        assert n == len(sorted_prices[category]) and min_rank <= max_rank
        assert min_rank - n / 100 - 1 <= n * percentile / 100 <= max_rank + n / 100 + 1


def test_approx_related_film_counts_within_tolerance(case):
    exact_rows = query_exact_rows(
        case,
        """
        SELECT films.film_id, count(there.film_id), count(DISTINCT there.film_id)
        FROM films LEFT JOIN film_actors here USING (film_id)
        LEFT JOIN film_actors there USING (actor_id)
        GROUP BY ALL
        """,
    )
    expected = [
        (*row, pytest.approx(count, rel=0.05, abs=1)) for *row, count in exact_rows
    ]
    assert rows(estimates.approx_related_film_counts(*case)) == expected


def test_ten_percent_sample_is_deterministic_and_keeps_referential_integrity(
    spark, medium_dir, warehouse
):
    tables = read(spark, medium_dir, FILMS, FILM_ACTORS, ACTORS, FILM_CATEGORY)
    films_df, film_actors_df, actors_df, categories_df = tables
    sample_catalog(*(df.repartition(3) for df in tables), warehouse)
    sampled_tables = read_tables(warehouse)

    sampled_ids_df = sampled_tables["films"].select("film_id")
    assert rows(sampled_ids_df) == rows(
        estimates.sample_catalog(spark, medium_dir).select("film_id")
    )
    sampled_counts = dict(rows(sampled_tables["films"].groupBy("rating").count()))
    for rating, n in rows(films_df.groupBy("rating").count()):
        assert abs(sampled_counts.get(rating, 0) - n / 10) <= 1 + 1.5 * math.sqrt(n)

    assert find_foreign_key_violations(
        sampled_tables, [FILM_ACTORS, FILM_CATEGORY]
    ).isEmpty()
    credits_df = film_actors_df.join(sampled_ids_df, "film_id").join(
        actors_df, "actor_id"
    )
    assert rows(sampled_tables["film_actors"]) == rows(
        credits_df.select(*FILM_ACTORS.names)
    )
    assert rows(sampled_tables["actors"]) == rows(
        credits_df.select(*ACTORS.names).distinct()
    )
    expected_categories_df = categories_df.join(sampled_ids_df, "film_id").select(
        *FILM_CATEGORY.names
    )
    assert rows(sampled_tables["film_category"]) == rows(expected_categories_df)
