import random
from collections import Counter

import numpy as np
import pytest

from castlake.catalog import FILM_ACTORS, FILMS
from castlake.plans import network
from castlake.queries.inputs import read
from tests.support import film, rows, table

CASES = [("spark", "small_dir"), ("large_scale", "awkward_dir")]


def build_incidence_matrix(links, film_ids):
    """Return the film-by-actor incidence matrix and the linked actor IDs in column order."""
    actor_ids = sorted({actor for _, actor in links})
    edges = set(links)
    return (
        np.array([[(f, a) in edges for a in actor_ids] for f in film_ids], float),
        actor_ids,
    )


@pytest.mark.parametrize(("session", "data"), CASES)
def test_influence_is_within_one_percent_of_exact_pagerank(request, session, data):
    [film_actors] = read(*map(request.getfixturevalue, (session, data)), FILM_ACTORS)
    links = rows(film_actors)
    matrix, actor_ids = build_incidence_matrix(
        links, sorted({film_id for film_id, _ in links})
    )
    transition = (matrix / matrix.sum(0)).T @ (matrix / matrix.sum(1, keepdims=True))
    expected = np.linalg.solve(
        np.eye(len(transition)) - 0.85 * transition.T, np.full(len(transition), 0.15)
    )
    actual = dict(rows(network.actor_influence(film_actors)))
    assert actual == pytest.approx(dict(zip(actor_ids, expected)), rel=0.01)


def test_influence_is_uniform_when_each_actor_has_one_film(spark):
    links = table(spark, FILM_ACTORS, [(1, 1), (2, 2), (2, 3)])
    assert dict(rows(network.actor_influence(links))) == pytest.approx(
        {1: 1, 2: 1, 3: 1}
    )


@pytest.mark.parametrize(("session", "data"), CASES)
def test_propagated_ratings_match_exact_solution(request, session, data):
    films, film_actors = read(
        *map(request.getfixturevalue, (session, data)), FILMS, FILM_ACTORS
    )
    film_ids, scores = zip(*rows(films.select("film_id", "user_rating")))
    matrix, _ = build_incidence_matrix(rows(film_actors), film_ids)
    adjacency = matrix @ matrix.T
    expected = np.array(scores, float)
    rated = reachable = ~np.isnan(expected)
    for _ in film_ids:
        reachable = reachable | (adjacency @ reachable > 0)
    imputed = reachable & ~rated
    laplacian = np.diag(adjacency.sum(1)) - adjacency
    expected[imputed] = np.linalg.solve(
        laplacian[imputed][:, imputed], adjacency[imputed][:, rated] @ expected[rated]
    )

    _, actual, origins = zip(*rows(network.propagate_ratings(films, film_actors)))
    assert imputed.any()
    assert np.array(actual, float) == pytest.approx(expected, rel=0.001, nan_ok=True)
    assert list(origins) == list(
        np.select([rated, imputed], ["given", "propagated"], "none")
    )


def test_rating_propagation_converges_on_ill_conditioned_graph(spark):
    """Cover a chain between two rated films, a large clique with one, and an unrated component."""
    scores = {0: "1.0", 8: "5.0", 100: "2.5"}
    links = [(film_id, film_id + offset) for film_id in range(9) for offset in (0, 1)]
    links += [(film_id, 100) for film_id in range(100, 3000)] + [(20, 20), (21, 20)]
    film_ids = {film_id for film_id, _ in links} | {22}
    films = table(
        spark, FILMS, [film(film_id, scores.get(film_id)) for film_id in film_ids]
    )
    propagated = network.propagate_ratings(films, table(spark, FILM_ACTORS, links))

    actual = dict(rows(propagated.drop("origin")))
    assert [actual.pop(film_id) for film_id in (20, 21, 22)] == [None] * 3
    expected = {film_id: 1 + film_id / 2 for film_id in range(9)}
    assert actual == pytest.approx(
        expected | dict.fromkeys(range(100, 3000), 2.5), rel=0.001
    )


def test_communities_have_high_modularity_and_do_not_depend_on_partitioning(
    spark, large_scale, medium_dir
):
    [film_actors] = read(spark, medium_dir, FILM_ACTORS)
    assignments = rows(network.actor_communities(film_actors))
    [large_scale_links] = read(large_scale, medium_dir, FILM_ACTORS)
    assert (
        rows(network.actor_communities(large_scale_links.repartition(5))) == assignments
    )

    community = {(node_type, node): label for node_type, node, label in assignments}
    links = rows(film_actors)
    assert len(assignments) == len({f for f, _ in links}) + len({a for _, a in links})
    endpoint_labels = [(community["film", f], community["actor", a]) for f, a in links]
    degrees = Counter(label for pair in endpoint_labels for label in pair)
    random_baseline = sum(
        (degree / (2 * len(endpoint_labels))) ** 2 for degree in degrees.values()
    )
    assert (
        sum(a == b for a, b in endpoint_labels) / len(endpoint_labels) - random_baseline
        > 0.66
    )


def test_communities_do_not_span_connected_components(spark):
    links = [
        (offset + f, offset + a)
        for offset in (0, 10, 20)
        for f in (0, 1)
        for a in (1, 2, 3)
    ]
    assignments = rows(network.actor_communities(table(spark, FILM_ACTORS, links)))
    assert len({(label, node // 10) for _, node, label in assignments}) == len(
        {row[2] for row in assignments}
    )
