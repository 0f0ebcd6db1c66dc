"""Reports on films, actors, categories and users."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castlake.catalog import DEFAULT_RATING_BUCKET, RATING_BUCKETS
from castlake.functions.aggregates import concat_sorted, total
from castlake.functions.dates import age_on, decade, floor_to
from castlake.functions.scalar import coalesce_default
from castlake.functions.text import email_domain
from castlake.operators.bridges import enrich_left_join, shared_member_avg
from castlake.operators.cooccurrence import find_frequent_cooccurrences
from castlake.operators.overlaps import all_overlaps
from castlake.operators.relational import group_count, top_per_group, union_all
from castlake.operators.skew import HotKeys, skew_join
from castlake.plans.measures import (
    avg_user_rating,
    join_categories,
    distinct_category_links,
    price_mean,
    price_units,
    score_mean,
    score_units,
)
from castlake.plans.models import rating_category
from castlake.runtime.scratch import bounded_job, materialize

_CUBE_DIMENSIONS = ("decade", "rating", "rating_category")


def rating_category_counts(films: DataFrame) -> DataFrame:
    """Count the films in each non-empty rating category."""
    categorized_films = films.withColumn("rating_category", rating_category())
    return group_count(categorized_films, "rating_category", "film_count")


@bounded_job
def actor_ratings(
    actors: DataFrame, film_actors: DataFrame, films: DataFrame
) -> DataFrame:
    """Return each actor's film count, mean score, first and last release, and top-rated film."""
    film_details = films.select("film_id", "release_date", "user_rating")
    rank_key = F.when(
        F.col("user_rating").isNotNull(), F.struct(-F.col("user_rating"), "film_id")
    )
    actor_stats = (
        skew_join(film_actors, film_details, "film_id")
        .groupBy("actor_id")
        .agg(
            F.count("*").alias("film_count"),
            F.count("user_rating").alias("rated_count"),
            avg_user_rating(),
            F.min("release_date").alias("first_release"),
            F.max("release_date").alias("last_release"),
            F.min(rank_key)["film_id"].alias("best_film_id"),
        )
    )
    return enrich_left_join(actors, [actor_stats], "actor_id").fillna(
        0, ["film_count", "rated_count"]
    )


def cast_track_record(films: DataFrame, film_actors: DataFrame) -> DataFrame:
    """Average the scores of each cast's strictly earlier films, counted once per shared actor.

    The running totals are computed over one row per actor and release date, so even a hot actor's
    window partition is bounded by the number of distinct dates.
    """
    dated_films = films.where(F.col("release_date").isNotNull())
    film_details = dated_films.select("film_id", "release_date", "user_rating")
    credits = materialize(skew_join(film_actors, film_details, "film_id"))

    actor_date_key = ["actor_id", "release_date"]
    actor_window = Window.partitionBy("actor_id").orderBy("release_date")
    prior_window = actor_window.rowsBetween(Window.unboundedPreceding, -1)
    running_totals = (
        credits.groupBy(*actor_date_key)
        .agg(F.sum(score_units()).alias("units"), F.count("user_rating").alias("paths"))
        .select(
            *actor_date_key,
            *(
                F.sum(name).over(prior_window).alias(name)
                for name in ("units", "paths")
            ),
        )
    )
    prior_stats = (
        skew_join(credits.drop("user_rating"), running_totals, actor_date_key)
        .groupBy("film_id")
        .agg(
            F.sum("paths").alias("prior_paths"),
            score_mean(F.sum("units"), F.sum("paths")).alias("prior_avg_rating"),
        )
    )
    return enrich_left_join(films.select("film_id"), [prior_stats], "film_id").fillna(
        0, "prior_paths"
    )


def film_category_ratings(films: DataFrame, film_category: DataFrame) -> DataFrame:
    """Compute the main model's per-film summary over categories instead of actors."""
    links = materialize(distinct_category_links(film_category))
    list_aggregates = [
        concat_sorted("category_name").alias("categories"),
        F.count("*").alias("listed"),
    ]
    summaries = shared_member_avg(
        links, films, "film_id", "category_name", "user_rating", list_aggregates
    )
    film_score = F.col("user_rating").cast("double")
    return enrich_left_join(films, [summaries], "film_id").select(
        "film_id",
        "categories",
        coalesce_default("listed", 0).alias("category_count"),
        coalesce_default("shared_avg", film_score).alias("avg_category_rating"),
    )


def category_year_summary(
    films: DataFrame, film_category: DataFrame, window_years: int = 5
) -> DataFrame:
    """Return film count, mean price, mean score and moving average score per category and release year.

    The moving average weights all films in the trailing ``window_years`` calendar years equally.
    """
    dated_films = films.where(F.col("release_date").isNotNull()).select(
        "film_id", F.year("release_date").alias("release_year"), "price", "user_rating"
    )
    yearly_stats = (
        join_categories(dated_films, film_category)
        .groupBy("category_name", "release_year")
        .agg(
            F.count("*").alias("film_count"),
            price_mean(F.sum(price_units()), F.count("price")).alias("avg_price"),
            avg_user_rating(),
            F.sum(score_units()).alias("units"),
            F.count("user_rating").alias("rated"),
        )
    )
    category_window = Window.partitionBy("category_name").orderBy("release_year")
    trailing_window = category_window.rangeBetween(1 - window_years, Window.currentRow)
    moving_avg = score_mean(
        F.sum("units").over(trailing_window), F.sum("rated").over(trailing_window)
    )
    return yearly_stats.withColumn("moving_avg_rating", moving_avg).drop(
        "units", "rated"
    )


def catalog_cube(
    films: DataFrame, film_actors: DataFrame, actors: DataFrame
) -> DataFrame:
    """Build a cube of films, prices, credits and distinct actors by decade, rating and rating category.

    ``rolled_up`` is the grouping ID: it adds 4, 2 and 1, respectively, for each rolled-up dimension.
    """
    films_with_dims = films.withColumns(
        {"decade": decade("release_date"), "rating_category": rating_category()}
    )
    base_aggregates = films_with_dims.groupBy(*_CUBE_DIMENSIONS).agg(
        F.count("*").alias("films"),
        F.sum(price_units()).alias("units"),
        F.count("price").alias("priced"),
    )
    film_cube = base_aggregates.cube(*_CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("films").alias("films"),
        price_mean(F.sum("units"), F.sum("priced")).alias("avg_price"),
    )
    credits = skew_join(
        film_actors, films_with_dims.select("film_id", *_CUBE_DIMENSIONS), "film_id"
    )
    matched_credits = HotKeys(film_actors, "actor_id").join(
        credits, actors.select("actor_id"), "left_semi"
    )
    return (
        union_all([film_cube, _credit_cube(matched_credits)])
        .groupBy("rolled_up", *_CUBE_DIMENSIONS)
        .agg(
            total("films").alias("film_count"),
            F.max("avg_price").alias("avg_price"),
            total("credits").alias("credit_count"),
            total("actors").alias("distinct_actors"),
        )
    )


def _credit_cube(credits: DataFrame) -> DataFrame:
    """Count credits and distinct actors for each group of the cube.

    A distinct count shuffles each actor once per group. Pivoting the four rating categories into
    columns instead of grouping by them shuffles less than a third as many rows.
    """
    rating_labels = [label for _, label in RATING_BUCKETS] + [DEFAULT_RATING_BUCKET]
    grouping_sets = [["decade", "rating"], ["decade"], ["rating"], []]
    actor_counts = credits.groupingSets(
        [["actor_id", *dims] for dims in grouping_sets], "actor_id", "decade", "rating"
    ).agg(
        (F.grouping_id() * 2).cast("int").alias("rolled_up"),
        *(
            F.count_if(F.col("rating_category") == label).alias(label)
            for label in rating_labels
        ),
    )
    credits_by_label = {label: F.col(label) for label in rating_labels} | {
        None: sum(map(F.col, rating_labels))
    }
    measures = [
        F.struct(
            (F.col("rolled_up") + int(label is None)).alias("rolled_up"),
            F.lit(label).cast("string").alias("rating_category"),
            F.sum(credit_count).alias("credits"),
            F.count_if(credit_count > 0).alias("actors"),
        )
        for label, credit_count in credits_by_label.items()
    ]
    groups = actor_counts.groupBy("rolled_up", "decade", "rating").agg(
        F.array(*measures).alias("all")
    )
    return groups.select("decade", "rating", F.inline("all")).where(
        F.col("credits") > 0
    )


def top_films_per_category(
    films: DataFrame, film_category: DataFrame, n: int = 10
) -> DataFrame:
    """Return the ``n`` top-rated films per category, breaking ties by the lowest film id."""
    rated_films = films.where(F.col("user_rating").isNotNull()).select(
        "film_id", "title", "user_rating"
    )
    order_by = [F.desc("user_rating"), "film_id"]
    top_films = top_per_group(
        join_categories(rated_films, film_category), "category_name", order_by, n
    )
    return top_films.select("category_name", "place", *rated_films.columns)


@bounded_job
def top_actors_per_category(
    actors: DataFrame,
    film_actors: DataFrame,
    films: DataFrame,
    film_category: DataFrame,
    n: int = 10,
    min_films: int = 3,
) -> DataFrame:
    """Return the top ``n`` actors per category by mean score over at least ``min_films`` of its films."""
    rated_films = films.where(F.col("user_rating").isNotNull()).select(
        "film_id", "user_rating"
    )
    actor_stats = find_frequent_cooccurrences(
        film_actors,
        join_categories(rated_films, film_category),
        "film_id",
        ("actor_id", "category_name"),
        min_films,
        avg_user_rating(),
    ).withColumnRenamed("meetings", "rated_count")
    order_by = [F.desc("avg_user_rating"), F.desc("rated_count"), "actor_id"]
    top_actors = top_per_group(
        actor_stats.join(actors, "actor_id"), "category_name", order_by, n
    )
    return top_actors.select(
        "category_name",
        "place",
        "actor_id",
        "actor_name",
        "rated_count",
        "avg_user_rating",
    )


def category_pairs(film_category: DataFrame) -> DataFrame:
    """Return category pairs that share films. A ``lift`` above 1 means above-chance co-occurrence."""
    links = materialize(distinct_category_links(film_category))
    film_count = links.select("film_id").distinct().count()
    category_counts = group_count(links, "category_name")
    pairs = materialize(all_overlaps(links, "category_name", "film_id"))
    count_product = F.col("films_a").cast("double") * F.col("films_b")
    return (
        pairs.join(category_counts.toDF("a", "films_a"), "a")
        .join(category_counts.toDF("b", "films_b"), "b")
        .select(
            F.col("a").alias("category_a"),
            F.col("b").alias("category_b"),
            F.col("shared").alias("shared_films"),
            (F.col("shared") * float(film_count) / count_product).alias("lift"),
        )
    )


def user_age_profile(users: DataFrame, as_of_date: datetime.date) -> DataFrame:
    """Count users by ten-year age band on ``as_of_date`` and email domain. Invalid values become null."""
    user_dims = users.select(
        floor_to(age_on("date_of_birth", as_of_date), 10).alias("age_band"),
        email_domain("email").alias("email_domain"),
    )
    return group_count(user_dims, user_dims.columns, "user_count")
