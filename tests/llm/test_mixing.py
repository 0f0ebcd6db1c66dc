from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from castlake.llm import mixing
from castlake.llm.apportionment import allocate_capped_shares, sainte_lague
from castlake.llm.mixing import MixConfig, apply_mix_plan, plan_mix
from castlake.llm.queries import TRAINING_MIX, source_mix
from tests.llm.corpus import (
    DOCUMENT_WITH_SOURCE_SCHEMA,
    split_on_ascii_whitespace,
    are_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows, run_sql, table


def allocate_with_caps(total, weights, caps):
    """Allocate ``total`` by weight, redistributing the excess until no share exceeds its cap."""
    capped = set()
    while True:
        uncapped = [i for i in range(len(caps)) if i not in capped]
        remaining = Fraction(total) - sum(caps[i] for i in capped)
        shares = {
            i: remaining * weights[i] / sum(weights[j] for j in uncapped)
            for i in uncapped
        }
        if not (over_cap := {i for i in uncapped if shares[i] > caps[i]}):
            return [shares.get(i, cap) for i, cap in enumerate(caps)]
        capped |= over_cap


def sum_by_group(records, column):
    sums = Counter()
    for row in records:
        sums[row.source] += row[column]
    return sums


@settings(max_examples=300)
@given(
    st.lists(st.integers(0, 40), min_size=1, max_size=8).filter(any), st.integers(0, 60)
)
def test_sainte_lague_matches_sequential_allocation(votes, seats):
    expected = [0] * len(votes)
    for _ in range(seats):
        expected[
            max(
                range(len(votes)), key=lambda i: Fraction(votes[i], 2 * expected[i] + 1)
            )
        ] += 1
    assert sainte_lague(votes, seats) == expected


@settings(max_examples=300)
@given(
    st.lists(st.tuples(st.integers(1, 5), st.integers(0, 50)), min_size=1),
    st.integers(0, 200),
)
def test_capped_shares_match_iterative_redistribution(sources, total):
    weights, caps = zip(*sources)
    assert allocate_capped_shares(Fraction(total), weights, caps) == allocate_with_caps(
        total, weights, caps
    )


def test_mix_meets_source_targets_on_sample_data(spark, medium_dir):
    result = source_mix(spark, medium_dir).collect()
    texts = rows(run_sql(medium_dir, "SELECT doc_id, text FROM documents"))
    assert rows((r.doc_id, r.size) for r in result) == [
        (i, len(split_on_ascii_whitespace(t))) for i, t in texts
    ]
    source_sizes = sum_by_group(result, "size")
    sampled_words = sum_by_group(result, "taken")
    sources = sorted(source_sizes)
    shares = allocate_with_caps(
        1.5 * source_sizes.total(),
        [5, 2, 1] * 7,
        [2 * source_sizes[source] for source in sources],
    )
    for row in result:
        assert (
            row.source_size == source_sizes[row.source]
            and 0 <= row.taken <= 2 * row.size
        )
        assert row.target == pytest.approx(float(shares[sources.index(row.source)]))
        assert abs(sampled_words[row.source] - row.target) <= TRAINING_MIX.block_words


def test_skewed_source_is_sharded_and_plan_is_deterministic(spark, large_scale):
    data = [
        (n, generate_text(n, 5 + n % 40), "ab"[n % 10 == 0]) for n in range(600)
    ] + [(-1, "x y", "c")]

    def build_plan(session, num_partitions, seed):
        config = MixConfig(
            {"a": 3, "b": 1}, 0.6, 3, block_words=8, shard_documents=20, seed=seed
        )
        return plan_mix(
            table(session, DOCUMENT_WITH_SOURCE_SCHEMA, data).repartition(
                num_partitions
            ),
            config,
        )

    plan_df = build_plan(spark, 1, 0)
    assert (
        rows(plan_df)
        == rows(build_plan(large_scale, 7, 0))
        != rows(build_plan(spark, 1, 1))
    )
    plan_rows = plan_df.collect()
    sampled_rows = apply_mix_plan(plan_df).collect()
    sampled_words = sum_by_group(plan_rows, "taken")
    assert all(abs(sampled_words[row.source] - row.target) <= 8 for row in plan_rows)
    assert sampled_words["a"] % 8 == sampled_words["b"] % 8 == sampled_words["c"] == 0
    assert 1 < sum(row.taken % row.size > 0 for row in plan_rows) <= 30

    word_counts = Counter()
    texts = {row.doc_id: row.text for row in plan_rows}
    for row in sampled_rows:
        word_counts[row.doc_id] += len(split_on_ascii_whitespace(row.text))
        assert texts[row.doc_id].startswith(row.text)
    assert word_counts == {row.doc_id: row.taken for row in plan_rows if row.taken}


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    """Sources sort by code point with nulls last, so U+FF5E precedes the emoji."""
    text = "a\xa0b\x0bc " * 100_000
    data = [
        (None, text, None),
        (1, text, "🎬"),
        *[(2, text, "～")] * 2,
        (3, None, ""),
        (4, " ", ""),
    ]
    result = plan_mix(
        with_conflicting_columns(table(spark, DOCUMENT_WITH_SOURCE_SCHEMA, data)),
        TRAINING_MIX,
    ).collect()
    assert len(result) == 6 and are_conflicting_columns_preserved(result)
    expected = {"": 0, "～": 1_600_000 / 3, "🎬": 800_000 / 3, None: 400_000}
    assert {row.source: row.target for row in result} == pytest.approx(expected)
    assert dict(sum_by_group(result, "taken")) == pytest.approx(
        expected, abs=TRAINING_MIX.block_words
    )
    assert apply_mix_plan(
        plan_mix(table(spark, DOCUMENT_WITH_SOURCE_SCHEMA, []), TRAINING_MIX)
    ).isEmpty()


def test_too_many_sources_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="at most 2 sources"):
        plan_mix(
            table(
                spark, DOCUMENT_WITH_SOURCE_SCHEMA, [(n, "x", str(n)) for n in range(3)]
            ),
            TRAINING_MIX,
        )
