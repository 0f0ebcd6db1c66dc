"""Queries for the nightly ELT job, its models, and the aggregates behind film_ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.catalog import ACTORS, DEFAULT_TITLE, FILM_ACTORS, FILM_CATEGORY, FILMS
from castlake.functions.scalar import coalesce_default
from castlake.operators.bridges import enrich_left_join, shared_member_avg
from castlake.operators.profiling import compute_control_totals_by_table
from castlake.operators.relational import (
    count_rows,
    group_count,
    group_count_non_null,
    group_string_agg,
    prepend_literal_columns,
    preview_limit,
    project_columns,
    union_all,
)
from castlake.plans import documentation, elt, models, network, reports
from castlake.plans.measures import distinct_category_links
from castlake.queries.inputs import FEATURED_TITLE, create_scratch_warehouse, read
from castlake.runtime.scratch import materialize
from castlake.sources.embedded import embedded_database
from castlake.sources.tables import ParquetFolder, materialize_table


def film_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize film_ratings: each film's rating category, cast and average actor rating."""
    ratings = models.film_ratings(*read(spark, data_dir, FILMS, FILM_ACTORS, ACTORS))
    return materialize_table(
        ratings, create_scratch_warehouse(spark), models.FILM_RATINGS
    )


def specific_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize specific_movie for the default and featured titles and return the union."""
    [films] = read(spark, data_dir, FILMS)
    lookups = (
        models.specific_movie(films, title) for title in (DEFAULT_TITLE, FEATURED_TITLE)
    )
    return union_all(
        materialize_table(df, create_scratch_warehouse(spark), models.SPECIFIC_MOVIE)
        for df in lookups
    )


def run_elt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ELT job twice into one destination and return control totals for its ten tables."""
    source = ParquetFolder(spark, data_dir)
    destination = create_scratch_warehouse(spark)
    elt.run_elt(source, destination, FEATURED_TITLE)
    model_tables = elt.run_elt(source, destination, FEATURED_TITLE)
    raw = destination.layer(elt.RAW_LAYER)
    layers = {
        elt.RAW_LAYER: {name: raw.read(name) for name in raw.tables()},
        elt.MODEL_LAYER: model_tables,
    }
    return union_all(
        prepend_literal_columns(compute_control_totals_by_table(tables), layer=name)
        for name, tables in layers.items()
    )


def run_elt_into_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ELT job twice into an embedded database and return its table sizes and keys."""
    with embedded_database(spark) as database:
        for _ in range(2):
            elt.run_elt(ParquetFolder(spark, data_dir), database, FEATURED_TITLE)
        return materialize(elt.database_report(database))


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the five models from loaded tables and return their row counts and column names."""
    model_tables = elt.build_models(
        ParquetFolder(spark, data_dir), create_scratch_warehouse(spark)
    )
    return union_all(
        prepend_literal_columns(count_rows(df), model_name=name).withColumn(
            "column_names", F.lit(",".join(df.columns))
        )
        for name, df in model_tables.items()
    )


def document_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and publish a catalog of model and source columns."""
    source = ParquetFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    elt.build_models(source, warehouse)
    return documentation.document_models(source, warehouse)


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and run their 21 data tests."""
    warehouse = create_scratch_warehouse(spark)
    elt.build_models(ParquetFolder(spark, data_dir), warehouse)
    return elt.check_models(warehouse)


def publish_tested_film_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid film_ratings rows, quarantine the rest and return each film's status."""
    warehouse = create_scratch_warehouse(spark)
    ratings = models.film_ratings(*read(spark, data_dir, FILMS, FILM_ACTORS, ACTORS))
    elt.publish_tested_film_ratings(ratings, warehouse)
    outputs = [
        prepend_literal_columns(
            warehouse.read(models.FILM_RATINGS), status="published", failed_columns=""
        ),
        prepend_literal_columns(
            warehouse.read(elt.QUARANTINED_RATINGS), status="quarantined"
        ),
    ]
    return union_all(outputs).select(
        "film_id", "status", "failed_columns", "actor_count"
    )


def film_ratings_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five film_ratings rows from the full inputs without building the whole model."""
    films, film_actors, actors = read(spark, data_dir, FILMS, FILM_ACTORS, ACTORS)
    preview_ids = materialize(
        preview_limit(films.select("film_id"), order_by="film_id")
    )
    return models.film_ratings_for_ids(preview_ids, films, film_actors, actors)


def rating_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the films in each rating category."""
    return reports.rating_category_counts(*read(spark, data_dir, FILMS))


def film_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film with its rating category, for consumers that don't need cast data."""
    [films] = read(spark, data_dir, FILMS)
    return project_columns(films, ["*"], {"rating_category": models.rating_category()})


def film_cast_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per film and credit, keeping films with no cast and credits with no actor."""
    return network.film_cast_rows(*read(spark, data_dir, FILMS, FILM_ACTORS, ACTORS))


def cast_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each film's actor names in sorted order; null if the film has no actors."""
    cast_df = film_cast_rows(spark, data_dir)
    return group_string_agg(cast_df, ["film_id", "title"], "actor_name", name="actors")


def cast_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each film's credits that reference an existing actor."""
    cast_df = film_cast_rows(spark, data_dir)
    return group_count_non_null(cast_df, "film_id", "actor_id", name="actor_count")


def cast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rating of the cast's films per credited film id, with no fallback."""
    film_actors, films = read(spark, data_dir, FILM_ACTORS, FILMS)
    avg_ratings = shared_member_avg(
        film_actors, films, "film_id", "actor_id", "user_rating"
    )
    return avg_ratings.toDF("film_id", "avg_actor_rating")


def film_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count credits and categories per film to help identify incomplete records."""
    films, film_actors, film_category = read(
        spark, data_dir, FILMS, FILM_ACTORS, FILM_CATEGORY
    )
    count_inputs = {
        "credit_count": film_actors,
        "category_count": distinct_category_links(film_category),
    }
    count_dfs = [group_count(df, "film_id", name) for name, df in count_inputs.items()]
    return project_columns(
        enrich_left_join(films, count_dfs, "film_id"),
        ["film_id", "title"],
        {name: coalesce_default(name, 0) for name in count_inputs},
    )


def shared_actor_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film-actor-film paths used in the featured title's average actor rating."""
    return network.shared_actor_paths(
        *read(spark, data_dir, FILMS, FILM_ACTORS), FEATURED_TITLE
    )
