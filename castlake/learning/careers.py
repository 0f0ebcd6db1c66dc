"""Cluster actors into career segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.functions.scalar import coalesce_default
from castlake.operators.skew import skew_join
from castlake.plans.measures import avg_user_rating
from castlake.runtime.scratch import save

# Centroids that move less than this many standard deviations have converged.
_CONVERGENCE_TOLERANCE = 0.02


def segment_actors(
    actors: DataFrame,
    film_actors: DataFrame,
    films: DataFrame,
    num_segments: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Cluster actors by film count, average user rating and average release year.

    Runs k-means on standardized features, with the film count log-transformed first. Actors
    with a null value for either average are excluded.
    """
    film_details_df = films.select("film_id", "user_rating", "release_date")
    career_stats_df = (
        skew_join(film_actors, film_details_df, "film_id")
        .groupBy("actor_id")
        .agg(
            F.count("*").alias("film_count"),
            avg_user_rating(),
            F.avg(F.year("release_date")).alias("avg_release_year"),
        )
        .dropna()
        .join(actors, "actor_id", "left_semi")
    )
    feature_exprs = {
        "output": F.log("film_count"),
        "acclaim": F.col("avg_user_rating"),
        "era": F.col("avg_release_year"),
    }
    moments = {
        name: F.array(F.avg(expr), F.stddev_pop(expr))
        for name, expr in feature_exprs.items()
    }
    saved_stats = save(career_stats_df, **moments)
    if not saved_stats.count:
        return saved_stats.rows.withColumn("segment", F.lit(0))

    standardized = {}
    for name, expr in feature_exprs.items():
        mean, stddev = saved_stats.metrics[name]
        standardized[name] = coalesce_default(
            F.try_divide(expr - mean, F.lit(stddev)), 0.0
        )
    assembler = VectorAssembler(inputCols=list(feature_exprs), outputCol="features")
    features_df = assembler.transform(saved_stats.rows.withColumns(standardized))
    # Spark's block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        tol=_CONVERGENCE_TOLERANCE,
        solver="row",
        predictionCol="segment",
    )
    return (
        kmeans.fit(features_df)
        .transform(features_df)
        .select(*career_stats_df.columns, "segment")
    )
