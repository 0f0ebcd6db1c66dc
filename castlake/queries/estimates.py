"""Approximate queries with stated error bounds, and catalog sampling."""

from pyspark.sql import DataFrame, SparkSession

from castlake.catalog import ACTORS, FILM_ACTORS, FILM_CATEGORY, FILM_CHANGES, FILMS
from castlake.operators.bridges import enrich_left_join
from castlake.operators.relational import (
    group_count,
    prepend_literal_columns,
    union_all,
)
from castlake.operators.sketches import approx_distinct_counts, frequent_values
from castlake.plans import estimates
from castlake.queries.inputs import create_scratch_warehouse, read, read_tables_by_name
from castlake.sources.tables import materialize_table

MONITORED_KEYS = (
    (FILM_ACTORS, "film_id"),
    (FILM_ACTORS, "actor_id"),
    (FILM_CATEGORY, "category_name"),
    (FILM_CHANGES, "film_id"),
)


def approx_column_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each source column."""
    tables = read_tables_by_name(spark, data_dir)
    return union_all(
        prepend_literal_columns(approx_distinct_counts(df), table_name=name)
        for name, df in tables.items()
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: key values that account for roughly 1% or more of their table's rows."""
    return union_all(
        prepend_literal_columns(
            frequent_values(*read(spark, data_dir, spec), column), table_name=spec.name
        )
        for spec, column in MONITORED_KEYS
    )


def approx_actors_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct actors per category and decade, merging stored sketches for the totals."""
    sketches = estimates.build_actor_sketches(
        *read(spark, data_dir, FILMS, FILM_ACTORS, FILM_CATEGORY)
    )
    stored_sketches = materialize_table(
        sketches, create_scratch_warehouse(spark), "actor_sketches"
    )
    return estimates.combine_actor_sketches(stored_sketches)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ticket price quantiles for each category."""
    return estimates.price_quantiles(*read(spark, data_dir, FILMS, FILM_CATEGORY))


def approx_related_film_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct films that contribute to each film's cast score."""
    return estimates.estimate_related_film_counts(
        *read(spark, data_dir, FILMS, FILM_ACTORS)
    )


def sample_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% random sample of the catalog and count each sampled film's cast and category rows."""
    warehouse = create_scratch_warehouse(spark)
    tables = read(spark, data_dir, FILMS, FILM_ACTORS, ACTORS, FILM_CATEGORY)
    estimates.sample_catalog(*tables, warehouse)
    link_counts = [
        group_count(warehouse.read(FILM_ACTORS.name), "film_id", "cast_rows"),
        group_count(warehouse.read(FILM_CATEGORY.name), "film_id", "category_rows"),
    ]
    sampled_films = warehouse.read(FILMS.name).select("film_id", "rating")
    return enrich_left_join(sampled_films, link_counts, "film_id").fillna(0)
