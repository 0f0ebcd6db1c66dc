"""Catalog models (tables derived from the sources) and their data tests."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.catalog import (
    ACTORS,
    DEFAULT_TITLE,
    FILM_ACTORS,
    FILMS,
    DEFAULT_RATING_BUCKET,
    RATING_BUCKETS,
)
from castlake.functions.aggregates import concat_sorted
from castlake.functions.scalar import coalesce_default, threshold_bucket
from castlake.operators.bridges import (
    enrich_left_join,
    member_totals,
    sum_totals,
    mean_from_totals,
)
from castlake.operators.data_tests import NOT_NULL, UNIQUE, parse_suite
from castlake.operators.relational import (
    filter_equals,
    project_columns,
    with_column_comments,
)
from castlake.operators.skew import HotKeys, skew_join
from castlake.runtime.scratch import materialize
from castlake.sources.tables import Destination

FILM_RATINGS = "film_ratings"
SPECIFIC_MOVIE = "specific_movie"
PASS_THROUGH_MODELS = (FILMS.name, FILM_ACTORS.name, ACTORS.name)
MODEL_NAMES = (*PASS_THROUGH_MODELS, SPECIFIC_MOVIE, FILM_RATINGS)


@dataclass(frozen=True)
class Model:
    """A model's table and column descriptions, and its direct dependencies as ``layer.table``."""

    name: str
    description: str
    columns: Mapping[str, str]
    built_from: tuple[str, ...]

    def store(self, df: DataFrame, destination: Destination, **metadata: Any) -> None:
        """Overwrite the model's table, persisting its descriptions on every write."""
        commented = with_column_comments(df, self.columns)
        destination.replace(
            self.name, commented, description=self.description, **metadata
        )


MODELS = {
    **{
        spec.name: Model(
            spec.name, spec.description, spec.descriptions, (f"source.{spec.name}",)
        )
        for spec in (FILMS, FILM_ACTORS, ACTORS)
    },
    SPECIFIC_MOVIE: Model(
        SPECIFIC_MOVIE, "The films of one title", FILMS.descriptions, ("model.films",)
    ),
    FILM_RATINGS: Model(
        FILM_RATINGS,
        "One row per film, with its rating band, its cast and the cast's mean score",
        {
            **FILMS.descriptions,
            "rating_category": "Band of the viewers' score",
            "actors": "Names of the cast, sorted and joined by commas",
            "actor_count": "Number of credited actors that have a record",
            "avg_actor_rating": "Mean score of the cast's films, once per shared actor",
        },
        tuple(f"model.{name}" for name in PASS_THROUGH_MODELS),
    ),
}

MODEL_TESTS = parse_suite(
    {
        FILMS.name: {UNIQUE: ["film_id"], NOT_NULL: FILMS.names},
        ACTORS.name: {UNIQUE: ["actor_id"], NOT_NULL: ACTORS.names},
        FILM_ACTORS.name: {NOT_NULL: FILM_ACTORS.names},
        FILM_RATINGS: {
            UNIQUE: ["film_id"],
            NOT_NULL: [
                "film_id",
                "title",
                "release_date",
                "price",
                "user_rating",
                "rating_category",
                "actor_count",
                "avg_actor_rating",
            ],
        },
    }
)


def get_tested_columns(model: str, rule: str) -> list[str]:
    """Return the columns of ``model`` that have a test for ``rule``."""
    return [
        test.column for test in MODEL_TESTS if (test.table, test.rule) == (model, rule)
    ]


def rating_category() -> Column:
    """Map ``user_rating`` to its rating bucket. Null ratings go in the lowest bucket."""
    return threshold_bucket("user_rating", RATING_BUCKETS, DEFAULT_RATING_BUCKET)


def specific_movie(films: DataFrame, title: str = DEFAULT_TITLE) -> DataFrame:
    """Return all films that match ``title`` exactly."""
    return filter_equals(films, "title", title)


def film_ratings(
    films: DataFrame, film_actors: DataFrame, actors: DataFrame
) -> DataFrame:
    """Return each film with its rating bucket, cast list, cast size and mean cast rating.

    ``actors`` and ``actor_count`` cover only credited actors that have a record. ``avg_actor_rating``
    averages the ratings of the cast's films, counting each film once per shared actor ID. It includes
    the film itself and IDs missing from ``actors``, and falls back to the film's own rating.
    """
    film_hot_keys = HotKeys(film_actors, "film_id")
    totals = actor_totals(films, film_actors, film_hot_keys)
    return build_rating_rows(
        films, cast_summaries(film_actors, actors, totals, film_hot_keys)
    )


def film_ratings_for_ids(
    film_ids: DataFrame, films: DataFrame, film_actors: DataFrame, actors: DataFrame
) -> DataFrame:
    """Compute :func:`film_ratings` for ``film_ids``, aggregating totals only for their actors."""
    links = film_actors.select(*FILM_ACTORS.names)
    film_hot_keys = HotKeys(links, "film_id")
    credits = materialize(film_hot_keys.join(links, film_ids, "left_semi"))
    actor_ids = credits.select("actor_id").distinct()
    actor_credits = skew_join(links, actor_ids, "actor_id", "left_semi")
    cast_members = actors.join(actor_ids, "actor_id", "left_semi")
    summaries = cast_summaries(
        credits,
        cast_members,
        actor_totals(films, actor_credits, film_hot_keys),
        film_hot_keys,
    )
    return build_rating_rows(films.join(film_ids, "film_id", "left_semi"), summaries)


def actor_totals(
    films: DataFrame, links: DataFrame, film_hot_keys: HotKeys
) -> DataFrame:
    """Compute the sum and count of film ratings for each actor."""
    return member_totals(links, films, film_hot_keys, "actor_id", "user_rating")


def cast_summaries(
    links: DataFrame, actors: DataFrame, totals: DataFrame, film_hot_keys: HotKeys
) -> DataFrame:
    """Aggregate actor names, actor count and summed :func:`actor_totals` per credited film ID."""
    # Join names and totals first so that links, the largest table, is joined only once.
    actor_details = actor_names(actors).join(totals, "actor_id", "full")
    credits = skew_join(links.select(*FILM_ACTORS.names), actor_details, "actor_id")
    return (
        film_hot_keys.colocated(credits)
        .groupBy("film_id")
        .agg(*cast_list_aggregates(), *sum_totals())
    )


def actor_names(actors: DataFrame) -> DataFrame:
    """Select the actor columns required by :func:`cast_list_aggregates`."""
    return actors.select("actor_id", "actor_name", F.lit(True).alias("exists"))


def cast_list_aggregates() -> list[Column]:
    """Return the aggregate expressions for a film's actor names and actor count."""
    return [
        concat_sorted("actor_name").alias("actors"),
        F.count("exists").alias("actor_count"),
    ]


def build_rating_rows(films: DataFrame, *summaries: DataFrame) -> DataFrame:
    """Build the model's rows from films and their :func:`cast_summaries`, in one or more tables."""
    return project_columns(
        enrich_left_join(films.select(*FILMS.names), summaries, "film_id"),
        keep=FILMS.names,
        derived={
            "rating_category": rating_category(),
            "actors": F.col("actors"),
            "actor_count": coalesce_default("actor_count", 0),
            "avg_actor_rating": mean_cast_score(films),
        },
    )


def mean_cast_score(films: DataFrame) -> Column:
    """Compute the mean cast rating from a film's summed totals, falling back to its own rating."""
    mean_rating = mean_from_totals(films.schema["user_rating"].dataType)
    return coalesce_default(mean_rating, F.col("user_rating").cast("double"))
