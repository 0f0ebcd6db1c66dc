import math

import numpy as np
import pytest

from castlake.llm.embedding_links import CosineSearch, group_similar_embeddings
from castlake.llm.queries import near_duplicate_embeddings
from castlake.llm.rotation_codes import RotationCodec
from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.support import rows, run_sql, table

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def make_vector_with_cosine_similarity(vector, cosine, rng):
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit_vector) * unit_vector
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def brute_force_embedding_clusters(vectors):
    unit_vectors = np.array(vectors, np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    cluster_ids = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()) - 1, cluster_ids[n], cluster_ids[n] == n)
        for n in cluster_ids
    ]


@pytest.mark.parametrize("cosine", [0.0, 0.9])
def test_cosine_estimates_are_unbiased_and_within_error_bound(cosine):
    unit_vector = np.eye(24)[0]
    pair = np.array(
        [
            unit_vector,
            make_vector_with_cosine_similarity(
                unit_vector, cosine, np.random.default_rng(0)
            ),
        ]
    )
    left = np.array([0])
    right = np.array([1])
    errors = []
    bounds = []
    for seed in range(400):
        codec = RotationCodec(24, seed)
        codes, factors = codec.encode(pair)
        errors.append(
            codec.estimate(codec.signs(codes), factors, left, right).item() - cosine
        )
        bounds.append(codec.deviation(factors, left, right, cosine).item())
    assert abs(np.mean(errors)) < 4 * np.std(errors) / 20
    assert np.std(errors) < min(bounds) and max(bounds) < 0.1


def test_clusters_match_brute_force(any_scale):
    """Cover pairs around the threshold, a chain, a cluster needing tiling, and exact duplicates."""
    rng = np.random.default_rng(1)
    vectors = list(rng.normal(size=(400, 64)))
    vectors += [
        7
        * make_vector_with_cosine_similarity(vectors[n], 0.9 + (n % 2 - 0.5) / 1e4, rng)
        for n in range(200)
    ]
    for _ in range(12):
        vectors.append(make_vector_with_cosine_similarity(vectors[-1], 0.92, rng))
    vectors += [
        make_vector_with_cosine_similarity(vectors[300], 0.95, rng) for _ in range(150)
    ] + [vectors[300]] * 30
    embeddings_df = table(
        any_scale,
        EMBEDDINGS_SCHEMA,
        [(n, vector.tolist()) for n, vector in enumerate(vectors)],
    )
    assert rows(
        group_similar_embeddings(embeddings_df, CosineSearch(piece_rows=60))
    ) == brute_force_embedding_clusters(vectors)


def test_handles_edge_case_vectors_and_extra_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    data = [
        *enumerate(invalid_vectors * 2),
        (20, [1e-300, 0.0]),
        (20, [1e-300, 0.0]),
        (21, [1e300, -0.0]),
    ]
    data += [
        (None, [1e300, 0.0]),
        (22, [1.0, 0.0, 0.0]),
        (23, [2.0]),
        (24, [3.0]),
        (25, [-1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, "vec_id bigint, embedding array<double>", data)
    )
    assert rows(group_similar_embeddings(embeddings_df)) == [
        (None, 3, 20, False),
        *[(n, 0, n, True) for n in range(12)],
        *[(20, 3, 20, True), (20, 3, 20, True), (21, 3, 20, False), (22, 0, 22, True)],
        *[(23, 1, 23, True), (24, 1, 23, False), (25, 0, 25, True)],
    ]
    assert group_similar_embeddings(table(spark, EMBEDDINGS_SCHEMA, [])).isEmpty()


def test_clusters_match_brute_force_on_sample_data(spark, medium_dir):
    embeddings = rows(run_sql(medium_dir, "SELECT vec_id, embedding FROM embeddings"))
    assert rows(
        near_duplicate_embeddings(spark, medium_dir)
    ) == brute_force_embedding_clusters([v for _, v in embeddings])
