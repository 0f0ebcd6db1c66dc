"""Reports on films, actors, categories and accounts."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from castlake.catalog import ACTORS, FILM_ACTORS, FILM_CATEGORY, FILMS, USERS
from castlake.plans import reports
from castlake.queries.inputs import read

EXTRACTED_ON = datetime.date(2026, 3, 1)


def actor_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's film count, average rating, active period and top-rated film."""
    return reports.actor_ratings(*read(spark, data_dir, ACTORS, FILM_ACTORS, FILMS))


def cast_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's point-in-time cast rating using only the cast's earlier films."""
    return reports.cast_track_record(*read(spark, data_dir, FILMS, FILM_ACTORS))


def film_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's categories and the average rating of films in those categories."""
    return reports.film_category_ratings(*read(spark, data_dir, FILMS, FILM_CATEGORY))


def category_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize releases, price, rating and five-year rolling rating by category and year."""
    return reports.category_year_summary(*read(spark, data_dir, FILMS, FILM_CATEGORY))


def catalog_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of totals over decade, certificate and rating category."""
    return reports.catalog_cube(*read(spark, data_dir, FILMS, FILM_ACTORS, ACTORS))


def top_films_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated films in each category."""
    return reports.top_films_per_category(*read(spark, data_dir, FILMS, FILM_CATEGORY))


def top_actors_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten actors in each category, ranked by their films' ratings."""
    tables = read(spark, data_dir, ACTORS, FILM_ACTORS, FILMS, FILM_CATEGORY)
    return reports.top_actors_per_category(*tables)


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring category pairs and their lift."""
    return reports.category_pairs(*read(spark, data_dir, FILM_CATEGORY))


def user_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize accounts by email domain and age band as of the extract date."""
    return reports.user_age_profile(*read(spark, data_dir, USERS), EXTRACTED_ON)
