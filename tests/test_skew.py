import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from castlake.functions.scalar import bucket_index
from castlake.operators.ordering import (
    assign_serial_ids,
    first_after,
    last_before,
    min_after,
    preceding_sum,
    with_running_aggregates,
)
from castlake.operators.relational import top_per_group
from castlake.operators.skew import HOT_KEY_SETTING, HotKeys, skew_join
from tests.support import get_physical_plan, rows, table


@pytest.fixture(scope="module")
def fixed_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set(HOT_KEY_SETTING, "2000")
    return session


def get_max_task_load_fraction(df):
    row_counts = (
        df.select(F.spark_partition_id().alias("task"), "*")
        .toPandas()["task"]
        .value_counts()
    )
    return row_counts.max() / row_counts.sum()


@pytest.mark.parametrize(
    "operation",
    [
        lambda df: skew_join(df, df.groupBy("k").count(), "k"),
        lambda df: HotKeys(df, "k").with_totals(df, size=F.count("*")),
        lambda df: with_running_aggregates(
            df, HotKeys(df, "k"), ["id"], before=preceding_sum("id")
        ),
    ],
    ids=["join", "totals", "running"],
)
def test_hot_key_is_distributed_across_partitions(fixed_partitions, operation):
    skewed_df = fixed_partitions.range(60_000).withColumn(
        "k", F.col("id") % 2 * F.col("id")
    )
    assert get_max_task_load_fraction(skewed_df.repartition("k")) > 0.5
    assert get_max_task_load_fraction(operation(skewed_df)) < 0.15


def test_duplicate_rows_are_distributed_across_partitions(fixed_partitions):
    ids = fixed_partitions.range(0, 60_000, 1, numPartitions=60)
    skewed_df = ids.select((F.col("id") % 2 * F.col("id")).alias("k"))
    assert (
        get_max_task_load_fraction(skew_join(skewed_df, skewed_df.distinct(), "k"))
        < 0.15
    )
    numbered = assign_serial_ids(skewed_df, "n", "k")
    assert (
        max(count for _, count in rows(numbered.groupBy(F.input_file_name()).count()))
        < 9000
    )
    assert [serial for _, serial in rows(numbered)] == list(range(1, 60_001))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(large_scale, how):
    keys = (
        [(1, "a")] * 40 + [(None, "a")] * 20 + [(2, "a")] * 10 + [(1, "b"), (3, None)]
    )
    facts = table(
        large_scale, "n int, k bigint, s string", [(n, *k) for n, k in enumerate(keys)]
    )
    lookup_rows = [
        (1, "a", "x"),
        (1, "a", "y"),
        (1, "b", "z"),
        (None, "a", "n"),
        (9, "a", "unused"),
    ]
    int_key_lookup = table(large_scale, "k int, s string, found string", lookup_rows)
    salted = skew_join(facts, int_key_lookup, ["k", "s"], how)
    unsalted = facts.join(int_key_lookup, ["k", "s"], how)
    assert "_salt" in get_physical_plan(salted)
    assert rows(salted.select(unsalted.columns)) == rows(unsalted)


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        skew_join(spark.range(1), spark.range(1), "id", "full")


def test_running_aggregates_carry_across_hot_key_range_boundaries(any_scale):
    rng = random.Random(1)
    keys = [None, 1, 1, 1, *range(2, 12)]
    values = [None, None, None, -1, 2, 7]
    data = [
        (rng.choice(keys[:4] * 9 + keys), t - 50, rng.choice(values))
        for t in range(200)
    ]
    df = table(any_scale, "k bigint, t bigint, v int", data)
    actual = with_running_aggregates(
        df,
        HotKeys(df, "k"),
        ["t"],
        last=last_before("v"),
        total=preceding_sum("v"),
        following=first_after("v"),
        least=min_after("v"),
    )

    expected = []
    for _, group in groupby(rows(data), key=lambda row: row[0]):
        group = list(group)
        for index, row in enumerate(group):
            before = [v for *_, v in group[:index] if v is not None]
            after = [v for *_, v in group[index + 1 :] if v is not None]
            last = next(reversed(before), None)
            following = next(iter(after), None)
            expected.append(
                (*row, last, sum(before), following, min(after, default=None))
            )
    assert rows(actual) == expected


def test_serial_ids_have_no_gaps_across_ranges(fixed_partitions):
    data = [
        (name, n * 2**40) for name in (None, "", "b", "É") for n in range(-100, 100)
    ]
    df = table(
        fixed_partitions,
        "name string, n bigint",
        random.Random(2).sample(data, len(data)),
    )
    numbered = assign_serial_ids(df, "id", ["name", "n"], start=2**35)
    assert rows(numbered) == [(*row, serial) for serial, row in enumerate(data, 2**35)]


@pytest.mark.parametrize("bounds", [[], [3], [1, 3, 3, 4], [-1, 0, 2, 5, 9]])
def test_bucket_index_counts_bounds_at_or_below_value(spark, bounds):
    actual = spark.range(-2, 11).withColumn(
        "n", bucket_index(F.col("id"), bounds, "bigint")
    )
    assert rows(actual) == [
        (v, sum(bound <= v for bound in bounds)) for v in range(-2, 11)
    ]


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).withColumn("k", F.col("id") % 2), "k", ["id"], 3
    )
    assert "Partial" in get_physical_plan(top_df).partition("Exchange")[2]
