"""Data quality audits for an extracted database, its loads and its change feeds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.catalog import CERTIFICATES, FILMS, SOURCE_TABLES
from castlake.functions.aggregates import total
from castlake.functions.dates import MICROS_PER_SECOND, micros_between, utc_date
from castlake.functions.scalar import coalesce_default
from castlake.operators.changes import is_delete
from castlake.operators.constraints import check_foreign_key
from castlake.operators.data_tests import (
    ACCEPTED_VALUES,
    DataTest,
    build_constraint_tests,
)
from castlake.operators.ordering import min_after, with_running_aggregates
from castlake.operators.profiling import exact_percentiles
from castlake.operators.relational import (
    group_count,
    prepend_literal_columns,
    union_all,
)
from castlake.operators.skew import HotKeys
from castlake.operators.temporal import as_of_join
from castlake.runtime.scratch import bounded_tasks, materialize
from castlake.schema import TableSpec

# Constraints on the source tables in addition to their keys and required columns.
CONSTRAINT_TESTS = [
    *(test for spec in SOURCE_TABLES for test in build_constraint_tests(spec)),
    DataTest(FILMS.name, "rating", ACCEPTED_VALUES, CERTIFICATES),
]

_LAG_PERCENTILES = {"median_lag": 50, "p99_lag": 99, "max_lag": 100}


def find_foreign_key_violations(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec] = SOURCE_TABLES
) -> DataFrame:
    """Return one row per violation with ``table_name``, ``column_name`` and the child's keys."""
    violations = []
    for spec in specs:
        key_cols = list(
            dict.fromkeys([*spec.key, *(column.name for column in spec.foreign_keys)])
        )
        for column in spec.foreign_keys:
            parent_table, parent_key = column.parent
            child_df = tables[spec.name].select(*key_cols)
            orphans_df = check_foreign_key(
                child_df, column.name, tables[parent_table], parent_key
            )
            violations.append(
                prepend_literal_columns(
                    orphans_df, table_name=spec.name, column_name=column.name
                )
            )
    with bounded_tasks(*tables.values()):
        return materialize(union_all(violations))


def audit_loads(loaded_df: DataFrame) -> DataFrame:
    """Break down the rows appended by each load to detect duplicate loads.

    A film's first row in a load counts toward ``new_films``, or ``reloaded_films`` if an earlier
    load contained the film. Its remaining rows in that load count toward ``repeated_rows``.
    """
    has_id = F.col("film_id").isNotNull()
    row_count = F.col("copies")
    film_counts_df = group_count(loaded_df, ["loaded_at", "film_id"], "copies")
    load_stats_df = film_counts_df.groupBy("loaded_at").agg(
        F.sum(row_count).alias("row_count"),
        F.count("film_id").alias("films"),
        total(F.when(has_id, row_count - 1)).alias("repeated_rows"),
        total(F.when(~has_id, row_count)).alias("rows_without_id"),
    )
    first_seen_df = (
        loaded_df.where(has_id)
        .groupBy("film_id")
        .agg(F.min("loaded_at").alias("loaded_at"))
    )
    new_films = coalesce_default("debuts", 0)
    return load_stats_df.join(
        group_count(first_seen_df, "loaded_at", "debuts"), "loaded_at", "left"
    ).select(
        "loaded_at",
        "row_count",
        new_films.alias("new_films"),
        (F.col("films") - new_films).alias("reloaded_films"),
        "repeated_rows",
        "rows_without_id",
    )


def summarize_feed_lag(feeds_df: DataFrame) -> DataFrame:
    """Summarize lag, redeliveries and out-of-order changes per ``feed`` and UTC commit date.

    Lag percentiles are exact and reported in seconds. A change is out of order if a later change
    for the same feed and film arrived first. All metrics except ``redelivered`` ignore duplicates.
    """
    film_key = ["feed", "film_id"]
    day_key = ["feed", "change_date"]
    changes_df = group_count(
        feeds_df, [*film_key, "change_id", "changed_at", "received_at"], "deliveries"
    )
    arrivals_df = with_running_aggregates(
        changes_df,
        HotKeys(feeds_df, film_key),
        ["change_id"],
        overtaken_at=min_after("received_at"),
    )
    metrics_df = materialize(
        arrivals_df.select(
            "feed",
            utc_date("changed_at").alias("change_date"),
            micros_between("changed_at", "received_at").alias("lag"),
            "deliveries",
            (F.col("overtaken_at") < F.col("received_at")).alias("overtaken"),
        )
    )
    counts_df = metrics_df.groupBy(*day_key).agg(
        F.count("*").alias("changes"),
        F.sum(F.col("deliveries") - 1).alias("redelivered"),
        F.count_if("overtaken").alias("out_of_order"),
    )
    percentiles_df = exact_percentiles(metrics_df, day_key, "lag", _LAG_PERCENTILES)
    lag_seconds = [
        (F.col(name) / MICROS_PER_SECOND).alias(name) for name in _LAG_PERCENTILES
    ]
    report_df = counts_df.join(percentiles_df, day_key)
    return report_df.select(
        *day_key, "changes", "redelivered", *lag_seconds, "out_of_order"
    )


def cast_changes_as_of(
    cast_changes_df: DataFrame, film_changes_df: DataFrame, films_df: DataFrame
) -> DataFrame:
    """Enrich each cast change with its film's state as of the commit time.

    ``film_existed`` is false if the film had been deleted or not yet inserted.
    """
    credits_df = cast_changes_df.select(
        "change_id", "film_id", "actor_id", "changed_at"
    ).distinct()
    details = F.struct("title", "user_rating")
    versions_df = film_changes_df.select(
        "change_id",
        "film_id",
        "changed_at",
        F.when(~is_delete(), details).alias("details"),
    ).distinct()
    matched_df = as_of_join(
        credits_df, versions_df, "film_id", "changed_at", "change_id"
    )

    snapshot_df = films_df.select("film_id", details.alias("extracted"))
    state = F.when(F.col("as_of").isNull(), F.col("extracted")).otherwise(
        F.col("as_of.details")
    )
    return (
        HotKeys(cast_changes_df, "film_id")
        .join(matched_df, snapshot_df, "left")
        .select(
            *credits_df.columns,
            state.isNotNull().alias("film_existed"),
            state["title"].alias("title"),
            state["user_rating"].alias("user_rating"),
        )
    )
