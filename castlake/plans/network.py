"""Graph analytics on actors linked by shared films, and films linked by shared actors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.operators.bridges import (
    bridge_left_join,
    enrich_left_join,
    shared_member_join,
)
from castlake.operators.communities import find_communities
from castlake.operators.diffusion import harmonic_fill, compute_pagerank
from castlake.operators.graphs import breadth_first, connected_components, star_edges
from castlake.operators.overlaps import greatest_overlaps, repeated_overlaps
from castlake.operators.relational import prepend_literal_columns, union_all
from castlake.operators.skew import skew_join
from castlake.plans.measures import score_mean, score_units
from castlake.plans.models import specific_movie
from castlake.runtime.scratch import bounded_job, materialize


def film_cast_rows(
    films: DataFrame, film_actors: DataFrame, actors: DataFrame
) -> DataFrame:
    """Left join films to their actors, keeping films without a cast and links to missing actors."""
    titles = films.select("film_id", "title")
    return bridge_left_join(titles, film_actors, actors, "film_id", "actor_id")


def shared_actor_paths(
    films: DataFrame, film_actors: DataFrame, title: str
) -> DataFrame:
    """Return every film-actor-film path used in the cast rating of the films with this title."""
    film_details = films.select("film_id", "title", "user_rating")
    source_films = specific_movie(films, title)
    return shared_member_join(
        film_actors, film_details, "film_id", "actor_id", source_films
    )


@bounded_job
def costar_pairs(film_actors: DataFrame, films: DataFrame) -> DataFrame:
    """Find actor pairs that share at least two existing films, with those films' mean rating."""
    weights = films.select("film_id", score_units().alias("weight"))
    return repeated_overlaps(film_actors, "actor_id", "film_id", weights).select(
        F.col("a").alias("actor_id_a"),
        F.col("b").alias("actor_id_b"),
        F.col("shared").alias("shared_films"),
        score_mean("weight_sum", "weight_count").alias("avg_user_rating"),
    )


@bounded_job
def similar_films(film_actors: DataFrame, films: DataFrame, n: int = 5) -> DataFrame:
    """For each film, return the top ``n`` films by number of shared actors (minimum two)."""
    film_ids = films.select("film_id")
    links = skew_join(
        film_actors.select("film_id", "actor_id"), film_ids, "film_id", "left_semi"
    )
    top_matches = greatest_overlaps(
        materialize(links.distinct()), "film_id", "actor_id", n
    )
    return top_matches.toDF("film_id", "place", "other_film_id", "shared_actors")


def cast_components(actors: DataFrame, film_actors: DataFrame) -> DataFrame:
    """Assign every actor ID to its connected component in the co-star graph."""
    actor_ids = union_all(
        table.select("actor_id") for table in (actors, film_actors)
    ).distinct()
    return connected_components(
        actor_ids, star_edges(film_actors, "film_id", "actor_id")
    )


def actor_separation(films: DataFrame, film_actors: DataFrame, title: str) -> DataFrame:
    """Return each credited actor's shortest-path distance from a title's cast, and predecessor."""
    source_films = specific_movie(films, title).select("film_id")
    source_cast = skew_join(film_actors, source_films, "film_id", "left_semi")
    distances = breadth_first(film_actors, "film_id", "actor_id", source_cast)
    credited_ids = film_actors.select("actor_id").distinct()
    actor_distances = enrich_left_join(credited_ids, [distances], "actor_id")
    return actor_distances.withColumnRenamed("via", "via_actor_id")


@bounded_job
def actor_influence(film_actors: DataFrame) -> DataFrame:
    """Compute actor PageRank on the co-star graph, normalized to mean 1 and accurate to 1%."""
    return compute_pagerank(film_actors, "film_id", "actor_id").toDF(
        "actor_id", "influence"
    )


def propagate_ratings(films: DataFrame, film_actors: DataFrame) -> DataFrame:
    """Impute each unrated film's rating as the converged mean of the films that share its actors.

    ``origin`` is ``given``, ``propagated``, or ``none`` if there is no path to a rated film.
    """
    imputed = harmonic_fill(films, film_actors, "actor_id", "film_id", "user_rating")
    known_rating = F.col("user_rating").cast("double")
    origin = (
        F.when(known_rating.isNotNull(), "given")
        .when(F.col("filled").isNotNull(), "propagated")
        .otherwise("none")
    )
    return enrich_left_join(films, [imputed], "film_id").select(
        "film_id",
        F.coalesce(known_rating, "filled").alias("filled_rating"),
        origin.alias("origin"),
    )


@bounded_job
def actor_communities(film_actors: DataFrame) -> DataFrame:
    """Detect densely connected communities in the bipartite film-actor graph."""
    film_nodes, actor_nodes = find_communities(film_actors, "film_id", "actor_id")
    return union_all(
        prepend_literal_columns(
            nodes.drop("degree").toDF("node_id", "community_id"), node_type=node_type
        )
        for node_type, nodes in (("film", film_nodes), ("actor", actor_nodes))
    )
