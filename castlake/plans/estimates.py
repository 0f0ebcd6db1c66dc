"""Low-cost approximate catalog statistics, and catalog sampling for development."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.catalog import ACTORS, FILM_ACTORS, FILM_CATEGORY, FILMS
from castlake.functions.dates import decade
from castlake.functions.scalar import stable_uniform
from castlake.operators.bridges import enrich_left_join
from castlake.operators.relational import union_all
from castlake.operators.sketches import (
    approx_neighborhood_sizes,
    approx_percentiles,
    distinct_sketch,
    estimate_union_cardinality,
)
from castlake.operators.skew import HotKeys, skew_join
from castlake.plans.measures import join_categories
from castlake.sources.replication import write_tables
from castlake.sources.tables import Destination, materialize_table

PRICE_PERCENTS = (10, 25, 50, 75, 90, 99)


def build_actor_sketches(
    films: DataFrame, film_actors: DataFrame, film_category: DataFrame
) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of the distinct actors per category and decade.

    Very large casts are pre-aggregated per film, so the category join fans out only their sketch.
    """
    group_keys = ["category_name", "decade"]
    sketch_agg = distinct_sketch("actor_id").alias("sketch")
    film_decades = films.select(
        "film_id", decade("release_date").alias("decade")
    ).dropna()
    film_groups = join_categories(film_decades, film_category)
    is_hot = HotKeys(film_actors, "film_id").is_hot
    partials = [
        film_actors.where(~is_hot)
        .join(film_groups, "film_id")
        .groupBy(*group_keys)
        .agg(sketch_agg),
        film_actors.where(is_hot)
        .groupBy("film_id")
        .agg(sketch_agg)
        .join(film_groups, "film_id"),
    ]
    return (
        union_all(partials)
        .groupBy(*group_keys)
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def combine_actor_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct actors over a cube of category and decade, without rereading the credits."""
    return sketches.cube("category_name", "decade").agg(
        estimate_union_cardinality("sketch").alias("approx_actors")
    )


def price_quantiles(
    films: DataFrame, film_category: DataFrame, percents: Sequence[int] = PRICE_PERCENTS
) -> DataFrame:
    """Compute approximate ticket price percentiles for each category."""
    prices = join_categories(films.select("film_id", "price"), film_category)
    return approx_percentiles(prices, "category_name", "price", percents).select(
        "category_name",
        "percent",
        F.col("value_count").alias("film_count"),
        F.col("value").alias("approx_price"),
    )


def estimate_related_film_counts(films: DataFrame, film_actors: DataFrame) -> DataFrame:
    """Count the paths behind each film's cast rating and estimate the distinct films they reach."""
    sizes = approx_neighborhood_sizes(film_actors, "film_id", "actor_id")
    counts = enrich_left_join(films.select("film_id"), [sizes], "film_id").fillna(0)
    return counts.withColumnRenamed("approx_neighbors", "approx_related_films")


def sample_catalog(
    films: DataFrame,
    film_actors: DataFrame,
    actors: DataFrame,
    film_category: DataFrame,
    destination: Destination,
    fraction: float = 0.1,
    seed: int = 0,
) -> None:
    """Write a random sample of the films with their categories, credits and actors.

    Sampling depends only on the film ID and the seed. The result has no orphaned foreign keys.
    """
    is_sampled = stable_uniform("film_id", seed) < fraction
    sampled_ids = materialize_table(
        films.where(is_sampled), destination, FILMS.name
    ).select("film_id")

    def filter_to_sample(child: DataFrame) -> DataFrame:
        # Reuse the sampling predicate to filter the child table at scan time, before any shuffle.
        return skew_join(child.where(is_sampled), sampled_ids, "film_id", "left_semi")

    actor_hot_keys = HotKeys(film_actors.where(is_sampled), "actor_id")
    credits = actor_hot_keys.join(
        filter_to_sample(film_actors), actors.select("actor_id"), "left_semi"
    )
    child_tables = {
        FILM_ACTORS.name: credits,
        FILM_CATEGORY.name: filter_to_sample(film_category),
    }
    write_tables(child_tables, destination)
    credited_ids = destination.read(FILM_ACTORS.name).select("actor_id").distinct()
    destination.replace(ACTORS.name, actors.join(credited_ids, "actor_id", "left_semi"))
