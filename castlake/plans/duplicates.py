"""Detect and merge duplicate films, actors and users that unique constraints don't catch."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.catalog import ACTORS, FILM_ACTORS
from castlake.functions.scalar import coalesce_default
from castlake.functions.text import clean_name, folded
from castlake.operators.duplicates import duplicate_groups, one_edit_pairs
from castlake.operators.graphs import connected_components, star_edges
from castlake.operators.overlaps import similar_sets
from castlake.operators.relational import union_all
from castlake.operators.skew import skew_join
from castlake.plans.edits import rewrite_table
from castlake.runtime.scratch import bounded_job, materialize
from castlake.sources.tables import materialize_table
from castlake.sources.warehouse import Warehouse

MERGED_ACTOR_IDS = "merged_actor_ids"


def find_duplicate_films(films: DataFrame) -> DataFrame:
    """Find films with the same normalized title and release date, and the ID to keep for each."""
    normalized = films.select(
        "film_id", clean_name("title").alias("title"), "release_date"
    )
    groups = duplicate_groups(normalized, ["title", "release_date"], "film_id")
    return groups.select(
        "film_id", F.col("kept_id").alias("kept_film_id"), "group_size"
    )


@bounded_job
def near_duplicate_casts(
    film_actors: DataFrame, threshold: Fraction = Fraction(4, 5), min_cast: int = 3
) -> DataFrame:
    """Find all film pairs whose casts have a Jaccard similarity of at least ``threshold``."""
    pairs = similar_sets(film_actors, "film_id", "actor_id", threshold, min_cast)
    return pairs.toDF("film_id_a", "film_id_b", "shared_actors", "similarity")


def find_duplicate_user_groups(users: DataFrame) -> DataFrame:
    """Group users that match transitively on email, or on full name and date of birth."""
    identity_columns = ["first_name", "last_name", "date_of_birth"]
    text_columns = ["first_name", "last_name", "email"]
    normalized = users.withColumns({name: folded(name) for name in text_columns})
    edges = union_all(
        star_edges(normalized.select("id", *key), key, "id")
        for key in (["email"], identity_columns)
    )
    return connected_components(users.select("id"), edges).toDF(
        "id", "group_id", "group_size"
    )


def find_similar_actor_names(actors: DataFrame) -> DataFrame:
    """Find all pairs of normalized names at edit distance 1, with each name's lowest actor ID."""
    normalized = actors.select(
        "actor_id", clean_name("actor_name").alias("name")
    ).dropna()
    distinct_names = normalized.groupBy("name").agg(F.min("actor_id").alias("actor_id"))
    return one_edit_pairs(distinct_names, "name", "actor_id")


def merge_duplicate_actors(
    actors: DataFrame, film_actors: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Deduplicate actors by normalized name, keeping the lowest ID and remapping credits to it.

    Updates ``merged_actor_ids``, which maps every ID ever merged to its current surviving ID. Then
    writes ``film_actors`` before ``actors``, so no credit is orphaned between the writes. Returns
    the new credits with counts of their original rows (``source_links``) and of those that were
    remapped (``moved_links``).
    """
    normalized = actors.select("actor_id", clean_name("actor_name").alias("name"))
    merged_ids = (
        duplicate_groups(normalized, "name", "actor_id")
        .where(F.col("actor_id") != F.col("kept_id"))
        .select("actor_id", F.col("kept_id").alias("surviving_id"))
    )
    if warehouse.exists(MERGED_ACTOR_IDS):
        merged_ids = _compose_id_mappings(
            warehouse.read(MERGED_ACTOR_IDS), materialize(merged_ids)
        )
    id_mapping = materialize_table(merged_ids, warehouse, MERGED_ACTOR_IDS)
    links = materialize(
        skew_join(
            film_actors.select(*FILM_ACTORS.names), id_mapping, "actor_id", "left"
        )
        .groupBy(
            "film_id",
            coalesce_default("surviving_id", F.col("actor_id")).alias("actor_id"),
        )
        .agg(
            F.count("*").alias("source_links"),
            F.count("surviving_id").alias("moved_links"),
        )
    )
    rewrite_table(warehouse, FILM_ACTORS.name, links.select(*FILM_ACTORS.names))
    rewrite_table(
        warehouse, ACTORS.name, actors.join(id_mapping, "actor_id", "left_anti")
    )
    return links


def _compose_id_mappings(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Compose two ID mappings, resolving earlier surviving IDs that have since been merged."""
    earlier_only = earlier.join(later, "actor_id", "left_anti")
    resolved = skew_join(
        earlier_only, later.toDF("surviving_id", "final_id"), "surviving_id", "left"
    )
    return later.union(
        resolved.select("actor_id", F.coalesce("final_id", "surviving_id"))
    )
