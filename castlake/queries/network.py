"""Graph queries over the film-actor network."""

from pyspark.sql import DataFrame, SparkSession

from castlake.catalog import ACTORS, FILM_ACTORS, FILMS
from castlake.plans import network
from castlake.queries.inputs import FEATURED_TITLE, read


def costar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actor pairs with more than one shared film, along with those films' ratings."""
    return network.costar_pairs(*read(spark, data_dir, FILM_ACTORS, FILMS))


def similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's five most similar films by cast overlap."""
    return network.similar_films(*read(spark, data_dir, FILM_ACTORS, FILMS))


def cast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of actors linked by shared films, to reveal isolated groups."""
    return network.cast_components(*read(spark, data_dir, ACTORS, FILM_ACTORS))


def actor_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's degrees of separation from the cast of the featured title."""
    return network.actor_separation(
        *read(spark, data_dir, FILMS, FILM_ACTORS), FEATURED_TITLE
    )


def actor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's centrality in the graph of shared films."""
    return network.actor_influence(*read(spark, data_dir, FILM_ACTORS))


def propagate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ratings from films that share actors."""
    return network.propagate_ratings(*read(spark, data_dir, FILMS, FILM_ACTORS))


def actor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected actors and films."""
    return network.actor_communities(*read(spark, data_dir, FILM_ACTORS))
