import random
import re
from itertools import combinations

import pytest
import xxhash

from castlake.llm.queries import near_duplicate_documents
from castlake.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    simhash,
    simhash_groups,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    split_on_ascii_whitespace,
    create_documents_df,
    are_conflicting_columns_preserved,
    generate_text,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import rows, run_sql, table


def reference_simhash(text):
    words = split_on_ascii_whitespace(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_simhash_clusters(fingerprints, max_distance=4):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        " \x0b\n",
        "One",
        "É É\xa0É\x1cx",
        "a b c d e",
        "a A " * 9,
        generate_text(1, 66_000),
    ],
    ids=range(8),
)
def test_simhash_matches_reference_implementation(text):
    assert simhash(text) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    ("distance", "planned_for"), [(4, 400), (4, 10**10), (0, 400), (7, 10**5)]
)
def test_fingerprint_edges_yield_same_clusters_as_brute_force(
    large_scale, distance, planned_for
):
    rng = random.Random(2)
    fingerprints = [0, 2**63, 2**64 - 1]
    while len(fingerprints) < 150:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([1, 3, 4, 4, 5, 8, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    signed = {value - (value >> 63 << 64) for value in fingerprints}
    fingerprints_df = table(
        large_scale, "fingerprint bigint", [(value,) for value in signed]
    )
    edges = rows(
        find_fingerprint_edges(fingerprints_df, planned_for, distance, piece_rows=24)
    )
    assert find_connected_components(signed, edges) == brute_force_simhash_clusters(
        {v: v for v in signed}, distance
    )


def test_near_duplicates_match_brute_force_on_sample_data(spark, medium_dir):
    docs = rows(run_sql(medium_dir, "SELECT doc_id, text FROM documents"))
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    clusters = brute_force_simhash_clusters(fingerprints)
    assert any(
        fingerprints[doc_id] != fingerprints[root_id]
        for doc_id, root_id in clusters.items()
    )
    expected = [
        (doc_id, f"{value:016x}", clusters[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert rows(near_duplicate_documents(spark, medium_dir)) == expected


def test_handles_edge_case_rows_and_preserves_extra_columns(any_scale):
    text = generate_text(1, 3000)
    data = [
        (None, text),
        (9, f"{text} more"),
        *[(7, text)] * 9,
        (3, None),
        (2, " "),
        (None, "x"),
    ]
    docs_df = with_conflicting_columns(table(any_scale, DOCUMENT_SCHEMA, data))
    clusters = rows(simhash_groups(docs_df).drop("fingerprint"))
    assert clusters == [(None, None), (None, 7), (2, 2), (3, 2), *[(7, 7)] * 9, (9, 7)]
    deduplicated = drop_near_duplicates(docs_df).collect()
    assert are_conflicting_columns_preserved(deduplicated) and len(
        deduplicated[0]
    ) == len(docs_df.columns)
    assert rows(row[:2] for row in deduplicated) == [(None, "x"), (2, " "), (7, text)]


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(create_documents_df(spark, [])).isEmpty()
