"""Predict missing user ratings, certificates and categories for films.

Every fifth film is held out. Holdout labels are excluded from training, and holdout films are
scored along with the films that have missing values, so each run reports evaluation metrics.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.catalog import CERTIFICATES, FILMS
from castlake.learning import evidence
from castlake.learning.clue_model import FeatureEffectModel
from castlake.learning.evidence import (
    SMOOTHING,
    film_clues,
    is_held_out,
    with_clue_values,
)
from castlake.learning.proposals import Proposals
from castlake.operators.relational import group_count, top_per_group
from castlake.operators.skew import HotKeys, skew_join
from castlake.plans.measures import join_categories
from castlake.runtime.scratch import bounded_job, bounded_tasks, materialize, save

_SHARED_FEATURES = (evidence.ACTOR, evidence.CATEGORY, evidence.DECADE, evidence.PRICE)
SCORE_FEATURES = (*_SHARED_FEATURES, evidence.CERTIFICATE)
CERTIFICATE_FEATURES = _SHARED_FEATURES
CATEGORY_FEATURES = (evidence.ACTOR, evidence.CERTIFICATE, evidence.ANY_FILM)

_CERTIFICATE_TARGETS = {
    f"chance_{index}": name for index, name in enumerate(CERTIFICATES)
}


def predict_user_rating(
    films: DataFrame, film_actors: DataFrame, film_category: DataFrame, model_path: str
) -> Proposals:
    """Train and save a user rating model, then apply it to unrated and holdout films."""
    score = F.col("user_rating").cast("double")
    rating_bounds = FILMS["user_rating"].between
    labels_df = (
        films.where(~is_held_out()).select("film_id", score.alias("score")).dropna()
    )
    with bounded_tasks(films, film_actors, film_category):
        features_df = film_clues(films, film_actors, film_category, SCORE_FEATURES)
        model = FeatureEffectModel.fit(
            labels_df, features_df, SCORE_FEATURES, default=sum(rating_bounds) / 2
        )
        model.save(model_path)

        inference_df = _select_films_to_predict(
            films, "user_rating", is_missing=score.isNull()
        )
        predictions = save(
            score_films(model, inference_df, features_df),
            held_out_films=F.count(score),
            rmse=F.sqrt(F.avg(F.pow(F.col("predicted_rating") - score, 2))),
            baseline_rmse=F.sqrt(F.avg(F.pow(model.means["score"] - score, 2))),
        )
    return Proposals("scores", predictions.rows, predictions.metrics)


def score_films(
    model: FeatureEffectModel, films: DataFrame, clues: DataFrame
) -> DataFrame:
    """Add the model's ``predicted_rating``, clamped to the declared ``user_rating`` range."""
    low, high = (F.lit(float(bound)) for bound in FILMS["user_rating"].between)
    prediction = F.least(F.greatest(F.col("score"), low), high)
    return model.predict(films, clues).select(
        *films.columns, prediction.alias("predicted_rating")
    )


def predict_certificate(
    films: DataFrame, film_actors: DataFrame, film_category: DataFrame, model_path: str
) -> Proposals:
    """Train and save a certificate model, then predict missing, invalid and holdout values."""
    certificate = F.when(F.col("rating").isin(*CERTIFICATES), F.col("rating"))
    one_hot = [
        (certificate == c).cast("double").alias(t)
        for t, c in _CERTIFICATE_TARGETS.items()
    ]
    labels_df = films.where(certificate.isNotNull() & ~is_held_out()).select(
        "film_id", *one_hot
    )
    with bounded_tasks(films, film_actors, film_category):
        features_df = film_clues(
            films, film_actors, film_category, CERTIFICATE_FEATURES
        )
        model = FeatureEffectModel.fit(labels_df, features_df, CERTIFICATE_FEATURES)
        model.save(model_path)

        most_common = _CERTIFICATE_TARGETS[max(model.means, key=model.means.get)]
        predictions = save(
            apply_certificate_model(
                model,
                _select_films_to_predict(
                    films, "rating", is_missing=certificate.isNull()
                ),
                features_df,
            ),
            held_out_films=F.count(certificate),
            accuracy=_fraction_true(certificate == F.col("predicted_certificate")),
            baseline_accuracy=_fraction_true(certificate == most_common),
        )
    return Proposals("certificates", predictions.rows, predictions.metrics)


def apply_certificate_model(
    model: FeatureEffectModel, films: DataFrame, clues: DataFrame
) -> DataFrame:
    """Add ``predicted_certificate``, the certificate with the highest model score."""
    class_scores = [
        F.struct(F.col(target).alias("chance"), F.lit(name).alias("name"))
        for target, name in _CERTIFICATE_TARGETS.items()
    ]
    prediction = F.greatest(*class_scores)["name"].alias("predicted_certificate")
    return model.predict(films, clues).select(*films.columns, prediction)


def suggest_categories(
    films: DataFrame, film_actors: DataFrame, film_category: DataFrame, n: int = 3
) -> Proposals:
    """Suggest the top ``n`` categories, ranked, for each uncategorized or holdout film.

    Each feature votes for every category of its training films, weighted by relative frequency,
    so a credit fans out to at most one row per category name.
    A constant feature shared by all films ensures that films without a cast also get suggestions.
    """
    with bounded_tasks(films, film_actors, film_category):
        labels_df = materialize(join_categories(films.select("film_id"), film_category))
        features_df = film_clues(films, film_actors, film_category, CATEGORY_FEATURES)
        suggestions_df = _top_voted_categories(
            films, features_df, labels_df.where(~is_held_out()), n
        )
        return Proposals(
            "categories", suggestions_df, _hit_rates(suggestions_df, labels_df)
        )


@bounded_job
def _top_voted_categories(
    films: DataFrame, clues: DataFrame, training: DataFrame, n: int
) -> DataFrame:
    """Rank categories. Votes are joined as one row per feature and exploded in the summing task."""
    film_hot_keys = HotKeys(clues, "film_id")
    cooccurrences_df = group_count(
        film_hot_keys.join(clues, training), ["clue", "category_name"], "meetings"
    )
    distributions_df = cooccurrences_df.groupBy("clue").agg(
        F.collect_list(F.struct("category_name", "meetings")).alias("met"),
        F.sum("meetings").alias("total"),
    )

    # Scale to integer millionths so sums are order-independent and ties break deterministically.
    def compute_vote_weight(count: Column) -> Column:
        frequency = count / (F.col("total") + SMOOTHING)
        return (frequency.cast("decimal(7,6)") * 10**6).cast("int")

    vote_weights = F.transform("met.meetings", compute_vote_weight).alias("vote")
    feature_votes_df = materialize(
        distributions_df.select("clue", "met.category_name", vote_weights)
    )

    inference_df = films.select("film_id").join(
        training.select("film_id").distinct(), "film_id", "anti"
    )
    film_features_df = materialize(film_hot_keys.join(clues, inference_df, "left_semi"))
    exploded_votes = F.inline(F.arrays_zip("category_name", "vote"))
    film_votes_df = with_clue_values(film_features_df, feature_votes_df, clues).select(
        "film_id", exploded_votes
    )
    vote_totals_df = film_votes_df.groupBy("film_id", "category_name").agg(
        F.sum("vote").alias("votes")
    )
    top_categories_df = top_per_group(
        vote_totals_df, "film_id", [F.desc("votes"), "category_name"], n
    )
    return top_categories_df.select("film_id", "place", "category_name")


def _hit_rates(
    suggestions_df: DataFrame, labels_df: DataFrame
) -> dict[str, float | None]:
    """Compute holdout hit rates for the top suggestion and the most-common-category baseline."""
    category_counts_df = group_count(labels_df.where(~is_held_out()), "category_name")
    [most_common] = category_counts_df.agg(
        F.max_by("category_name", "row_count")
    ).first()
    top_suggestions_df = suggestions_df.where(F.col("place") == 1).select(
        "film_id", F.col("category_name").alias("first")
    )
    film_hits_df = (
        skew_join(labels_df.where(is_held_out()), top_suggestions_df, "film_id")
        .groupBy("film_id")
        .agg(
            F.bool_or(F.col("category_name") == F.col("first")).alias("hit"),
            F.bool_or(F.col("category_name") == most_common).alias("baseline_hit"),
        )
    )
    metrics_df = film_hits_df.agg(
        F.count("*").alias("held_out_films"),
        _fraction_true(F.col("hit")).alias("hit_rate"),
        _fraction_true(F.col("baseline_hit")).alias("baseline_hit_rate"),
    )
    return metrics_df.first().asDict()


def _select_films_to_predict(
    films: DataFrame, label_column: str, is_missing: Column
) -> DataFrame:
    inference_df = films.where(is_held_out() | is_missing)
    return inference_df.select("film_id", is_held_out().alias("held_out"), label_column)


def _fraction_true(condition: Column) -> Column:
    """Return the fraction of rows where ``condition`` is true, ignoring nulls."""
    return F.avg(condition.cast("double"))
