import datetime
import random
from decimal import Decimal

import pytest

from castlake.catalog import ACTORS, FILM_ACTORS, FILM_CATEGORY, FILM_INSERTS, FILMS
from castlake.operators.admission import find_conflicting_batches
from castlake.operators.constraints import (
    cast_to_schema,
    check_primary_key,
    check_type_bounds,
)
from castlake.plans.inserts import (
    REJECTED_FILM_BATCHES,
    insert_cast_batches,
    insert_film_batches,
)
from tests.support import film, rows, table

CAST_CASES = {
    "price": {
        " +7.5 ": Decimal("7.50"),
        ".99": Decimal("0.99"),
        "-0.005": Decimal("-0.01"),
        "999.994": Decimal("999.99"),
        "0" * 50 + "1.5": Decimal("1.50"),
        "1.004" + "9" * 50: Decimal("1.00"),
        **dict.fromkeys(["999.995", "9" * 45, "", "1e1", "12,49", "1\n", "\u0661"]),
    },
    "release_date": {
        " 2024-02-29 ": datetime.date(2024, 2, 29),
        **dict.fromkeys(
            ["2021", "2023-02-29", "2020-1-5", "2020-01-05T00", "0000-01-01", ""]
        ),
    },
    "rating": {
        "": "",
        " 12+" + " " * 9: " 12+      ",
        "x" * 11: None,
        "x" * 10 + "\t": None,
    },
}


@pytest.mark.parametrize("column", CAST_CASES)
def test_cast_to_schema_parses_strings_strictly(spark, column):
    cases = CAST_CASES[column]
    raw_df = table(
        spark, f"given string, {column} string", [(t, t) for t in [None, *cases]]
    )
    expected = [
        (text, value, column if value is None else "") for text, value in cases.items()
    ]
    assert rows(cast_to_schema(raw_df, FILMS)) == rows([(None, None, ""), *expected])


def test_type_bounds_apply_to_higher_precision_decimals(spark):
    prices = [(1, Decimal("999.994")), (2, Decimal("-999.995")), (3, None)]
    prices_df = table(spark, "film_id bigint, price decimal(9,3)", prices)
    assert rows(check_type_bounds(prices_df, FILMS, ["film_id"])) == [
        (2, "price", "-999.995")
    ]


@pytest.fixture
def small_catalog(spark, warehouse):
    warehouse.replace("films", table(spark, FILMS, [film(1), film(2)]))
    warehouse.replace(
        "actors", table(spark, ACTORS, [(id_, "Ann") for id_ in range(1, 5)])
    )
    warehouse.replace("film_actors", table(spark, FILM_ACTORS, [(1, 1)]))
    return warehouse


def test_rejected_film_batches_are_reported_and_consume_no_ids(spark, small_catalog):
    inserts = [
        (1, 7, "Valid, in a bad batch", None, None, None, None),
        (2, 7, "Rounds out of range", None, None, None, "5.05"),
        (3, 8, None, "soon", None, None, None),
        (4, 9, "Film", "2001-02-03", "9.99", "ALL", None),
    ]
    insert_film_batches(small_catalog, table(spark, FILM_INSERTS, inserts * 2))
    assert rows(small_catalog.read("films")) == [film(1), film(2), film(3)]
    assert rows(small_catalog.read(REJECTED_FILM_BATCHES)) == [
        (7, 1, 2, "user_rating", "range"),
        (8, 1, 3, "title", "not_null"),
    ]


def test_rejected_cast_batch_is_not_written_and_does_not_block_others(
    spark, small_catalog
):
    batches = {1: [1, 9], 2: [1, 2], 3: [2, 3], 4: [3], 5: [3, 4]}
    inserts = [
        (batch_id, 2, actor_id)
        for batch_id, actor_ids in batches.items()
        for actor_id in actor_ids
    ]
    schema = "row_id bigint, batch_id bigint, film_id bigint, actor_id bigint"
    inserts_df = table(
        spark, schema, [(row_id, *row) for row_id, row in enumerate(inserts)]
    )
    statuses = [
        status for *_, status in rows(insert_cast_batches(small_catalog, inserts_df))
    ]
    assert statuses == [
        "unknown_actor",
        "admitted",
        "already_stored",
        "admitted",
        "already_stored",
    ]
    stored_df = small_catalog.read("film_actors")
    assert rows(stored_df) == [(1, 1), (2, 1), (2, 2), (2, 3)]
    assert check_primary_key(stored_df, FILM_ACTORS.key).isEmpty()


def test_batch_conflict_resolution_matches_serial_execution(any_scale):
    rng = random.Random(3)
    batches = {batch_id: set(rng.sample(range(60), 3)) for batch_id in range(80)}
    batches |= {100 + step: {100 + step, 101 + step} for step in range(9)}
    batches |= {200 + retry: {200} for retry in range(50)}
    inserted_keys, expected = set(), []
    for batch_id, keys in batches.items():
        if keys & inserted_keys:
            expected.append((batch_id,))
        else:
            inserted_keys |= keys
    batch_keys = [(batch_id, key) for batch_id, keys in batches.items() for key in keys]
    assert (
        rows(
            find_conflicting_batches(
                table(any_scale, "b bigint, k int", batch_keys), "b", ["k"]
            )
        )
        == expected
    )
