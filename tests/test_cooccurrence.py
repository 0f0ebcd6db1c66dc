"""Compare co-occurrence counts with a brute-force join, with group keys skewed on both sides."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from castlake.operators.cooccurrence import find_frequent_cooccurrences
from tests.support import rows, table

PAIR_COLUMNS = ("item", "label")


def generate_memberships(seed, num_members):
    rng = random.Random(seed)
    sizes = [
        num_members * 4 // 5,
        num_members * 3 // 5,
        num_members // 2,
        *rng.choices(range(4), k=60),
    ]
    return [
        (g, m)
        for g, size in enumerate(sizes)
        for m in rng.sample(range(num_members), size)
    ]


ITEMS = generate_memberships(1, 70)
LABELS = generate_memberships(2, 15)
EXPECTED_COOCCURRENCES = Counter(
    (item, label) for g, item in ITEMS for h, label in LABELS if g == h
)


@pytest.fixture
def tables(any_scale):
    return table(any_scale, "g int, item int", ITEMS), table(
        any_scale, "g int, label int", LABELS
    )


@pytest.mark.parametrize("at_least", [1, 3])
def test_frequent_cooccurrences_match_brute_force(tables, at_least):
    expected = [
        (*pair, count)
        for pair, count in EXPECTED_COOCCURRENCES.items()
        if count >= at_least
    ]
    assert rows(
        find_frequent_cooccurrences(*tables, "g", PAIR_COLUMNS, at_least)
    ) == rows(expected)


def test_avoids_join_explosion_for_group_with_all_items_and_labels(spark):
    """A naive join on the group containing every item and label would produce ten billion rows."""
    size = 100_000
    group_col = F.explode(F.array("id", F.lit(-1))).alias("g")
    items_df, labels_df = (
        spark.range(size).select(group_col, F.col("id").alias(name))
        for name in PAIR_COLUMNS
    )
    result_df = find_frequent_cooccurrences(items_df, labels_df, "g", PAIR_COLUMNS, 2)
    assert rows(result_df.groupBy(F.expr("item = label"), "meetings").count()) == [
        (True, 2, size)
    ]
