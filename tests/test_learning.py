"""Tests for data leakage and holdout metrics, computed independently of what the jobs report."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from castlake.catalog import ACTORS, CERTIFICATES, FILM_ACTORS, FILM_CATEGORY, FILMS
from castlake.learning import film_details
from castlake.learning.careers import segment_actors
from castlake.queries.inputs import read
from tests.support import film, rows, table

FEATURE_SOURCES = (FILMS, FILM_ACTORS, FILM_CATEGORY)


def group_by_key(records):
    groups = defaultdict(list)
    for key, *_, value in records:
        groups[key].append(value)
    return groups


def test_certificate_predictions_beat_majority_class_baseline(
    spark, medium_dir, tmp_path
):
    tables = read(spark, medium_dir, *FEATURE_SOURCES)
    result = film_details.predict_certificate(*tables, str(tmp_path))
    labels = dict(rows(tables[0].select("film_id", "rating")))
    predicted = dict(rows(result.rows.select("film_id", "predicted_certificate")))
    assert set(predicted) == {
        f for f, c in labels.items() if f % 5 == 0 or c not in CERTIFICATES
    }

    [(majority_class, _)] = Counter(
        c for f, c in labels.items() if f not in predicted
    ).most_common(1)
    holdout_ids = [f for f in predicted if labels[f] in CERTIFICATES]
    accuracy = np.mean([labels[f] == predicted[f] for f in holdout_ids])
    assert accuracy > np.mean([labels[f] == majority_class for f in holdout_ids]) + 0.12
    assert result.quality["accuracy"] == pytest.approx(accuracy)


@pytest.mark.parametrize(("known", "expected"), [(None, 3.0), ("4.5", 4.5)])
def test_rating_prediction_handles_missing_or_constant_labels(
    spark, tmp_path, known, expected
):
    films = table(spark, FILMS, [film(1, known), film(2, known), film(5, "1.0")])
    empty_tables = (table(spark, spec, []) for spec in (FILM_ACTORS, FILM_CATEGORY))
    result = film_details.predict_user_rating(films, *empty_tables, str(tmp_path))
    assert {row.predicted_rating for row in result.rows.collect()} == {expected}


def test_category_ranked_fourth_per_actor_can_rank_first_overall(spark):
    """Each actor in film 0 has three exclusive categories with three films each, plus two Farce films."""
    actor_categories = {
        a: [f"{a}{suffix}" for suffix in "xyz"] * 3 + ["Farce"] * 2 for a in range(8)
    }
    actor_category_pairs = [
        (a, name) for a, names in actor_categories.items() for name in names
    ]
    training_rows = [
        (5 * n + 1, *pair)
        for n, pair in enumerate(actor_category_pairs + [(99, c) for c in "ABC" * 20])
    ]
    result = film_details.suggest_categories(
        table(
            spark, FILMS, [film(0), *(film(film_id) for film_id, _, _ in training_rows)]
        ),
        table(
            spark,
            FILM_ACTORS,
            [(0, a) for a in actor_categories] + [row[:2] for row in training_rows],
        ),
        table(spark, FILM_CATEGORY, [(f, f, name) for f, _, name in training_rows]),
    )
    assert rows(result.rows)[0] == (0, 1, "Farce")


def test_career_segments_have_low_within_cluster_variance(spark, medium_dir):
    careers = segment_actors(
        *read(spark, medium_dir, ACTORS, FILM_ACTORS, FILMS)
    ).toPandas()
    features = careers[["avg_user_rating", "avg_release_year"]].assign(
        n=np.log(careers.film_count)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    squared_errors = (
        features - features.groupby(careers.segment).transform("mean")
    ) ** 2
    assert set(careers.segment) == set(range(8))
    assert squared_errors.to_numpy().sum() < 0.34 * (features**2).to_numpy().sum()


def test_identical_careers_share_a_segment(spark):
    actors = table(spark, ACTORS, [(actor, "Ann") for actor in range(4)])
    links = table(spark, FILM_ACTORS, [(1, 0), (1, 1), (1, 99), (2, 2), (77, 0)])
    films = table(spark, FILMS, [film(1, "4.0"), film(2)])
    first, second = rows(segment_actors(actors, links, films))
    assert (first[:4], second[0], second[1:]) == ((0, 1, 4.0, 2001.0), 1, first[1:])
