from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from castlake.llm.syncmers import ClosedSyncmers, with_fingerprints, with_matches
from castlake.llm.workers import code_points
from tests.llm.corpus import (
    create_documents_df,
    are_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, table

SCHEME = ClosedSyncmers()
SMALL = ClosedSyncmers(k=7, s=2)
TEXT_STRATEGY = st.text("ab é🎬", max_size=80)


def is_closed_syncmer(kmer, s):
    def hash_smer(smer):
        return sum(ord(c) * 0x9E3779B1 ** (s - i) for i, c in enumerate(smer)) % 2**32

    smer_hashes = [hash_smer(kmer[i : i + s]) for i in range(len(kmer) - s + 1)]
    return min(smer_hashes) in (smer_hashes[0], smer_hashes[-1])


def find_syncmer_offsets(text):
    return [i for i in range(len(text) - 6) if is_closed_syncmer(text[i : i + 7], 2)]


@settings(max_examples=300)
@given(TEXT_STRATEGY)
def test_syncmer_positions_match_reference_and_have_bounded_gaps(text):
    positions = SMALL.positions(code_points(text))
    assert positions.tolist() == find_syncmer_offsets(text)
    assert np.diff(positions).max(initial=0) <= SMALL.k - SMALL.s


@settings(max_examples=300)
@given(TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY)
def test_match_returns_jaccard_similarity_and_common_spans(left, shared, right):
    a, b = left + shared, shared + right + shared
    counts_a, counts_b = (
        Counter([t[i : i + 7] for i in find_syncmer_offsets(t)] or [t]) for t in (a, b)
    )
    similarity, spans = SMALL.anchors(a).match(SMALL.anchors(b))
    assert similarity == (counts_a & counts_b).total() / (counts_a | counts_b).total()
    assert all(
        a[start_a : start_a + size] == b[start_b : start_b + size]
        for start_a, start_b, size in spans
    )


def test_match_locates_shifted_passage():
    passage = generate_text(1, 200)
    prefix_a = generate_text(2, 50)
    prefix_b = generate_text(3, 90)
    _, spans = SCHEME.anchors(prefix_a + passage).match(
        SCHEME.anchors(prefix_b + passage + generate_text(4))
    )
    start_a, start_b, length = max(spans, key=lambda span: span[2])
    assert start_b - start_a == len(prefix_b) - len(prefix_a)
    assert length == pytest.approx(len(passage), abs=2 * (SCHEME.k - SCHEME.s))


def test_with_fingerprints_handles_edge_case_rows_without_shuffle(spark):
    long_text = generate_text(1, 200_000)
    texts = [None, "", "x", "y", long_text, long_text, long_text + generate_text(2, 9)]
    result_df = with_fingerprints(
        with_conflicting_columns(create_documents_df(spark, texts))
    )
    result_rows = sorted(result_df.collect())
    assert are_conflicting_columns_preserved(
        result_rows
    ) and "Exchange" not in get_physical_plan(result_df)
    digests = [row.fingerprint for row in result_rows]
    assert [digests.index(digest) for digest in digests] == [0, 0, 2, 3, 4, 4, 6]
    assert result_rows[4].anchor_positions[-1] > len(long_text) - 2 * SCHEME.k
    assert with_fingerprints(create_documents_df(spark, [])).isEmpty()


def test_with_matches_computes_similarity_between_columns(spark):
    a, b, c = (generate_text(n, 500) for n in range(3))
    pairs = [(None, ""), (a, a), (a, None), (a, b), (a + b, a + c)]
    result_df = with_matches(
        table(spark, "text string, other string", pairs), {"match": "other"}
    )
    similarities = [row.match.likeness for row in result_df.collect()]
    assert similarities == pytest.approx([1, 1, 0, 0, 1 / 3], abs=0.03)
