import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from castlake.llm.packing import SEQUENCE_COSTS, best_fit, pack_sequences
from castlake.llm.queries import packed_sequences
from tests.llm.corpus import split_on_ascii_whitespace, with_conflicting_columns
from tests.support import rows, run_sql, table

DOC_SIZES_SCHEMA = "doc_id bigint, n bigint"
COST_BY_LENGTH = {4: 6, 10: 11, 16: 24}


def validate_and_get_fill_ratio(packed_rows, doc_sizes, sequence_lengths):
    """Assert that every token has a unique position and return the fraction of capacity used."""
    chunks_by_sequence = defaultdict(list)
    tokens_by_document = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.piece_start):
        assert tokens_by_document[row.doc_id, row.copy] == row.piece_start
        tokens_by_document[row.doc_id, row.copy] += row.piece_tokens
        assert (row.sequence_id is None) == (row.piece_tokens == 0)
        assert row.piece_start % max(sequence_lengths) == 0
        chunks_by_sequence[row.sequence_id].append(row)
    assert rows(
        (doc_id, size) for (doc_id, _), size in tokens_by_document.items()
    ) == rows(doc_sizes)

    chunks_by_sequence.pop(None, None)
    for chunks in chunks_by_sequence.values():
        used_tokens = 0
        for row in sorted(chunks, key=lambda row: row.position):
            assert row.position == used_tokens
            used_tokens += row.piece_tokens
        assert {row.sequence_length for row in chunks} == {
            min(n for n in sequence_lengths if n >= used_tokens)
        }
    return sum(tokens_by_document.values()) / sum(
        c[0].sequence_length for c in chunks_by_sequence.values()
    )


def test_best_fit_matches_hand_computed_example():
    """Size 12 needs the largest bin, 7 opens the cheapest per token, and the last is downsized."""
    placements = best_fit([12, 7, 4, 4, 3], COST_BY_LENGTH)
    assert placements == [(0, 16, 0), (1, 10, 0), (0, 16, 12), (2, 4, 0), (1, 10, 7)]
    assert best_fit([8, 8, 3, 2, 2, 1], COST_BY_LENGTH)[2] == (2, 4, 0)


@settings(max_examples=300)
@given(st.lists(st.integers(1, 16)))
def test_best_fit_matches_linear_scan_of_bins(sizes):
    sizes, free_space, expected = sorted(sizes, reverse=True), [], []
    for i, size in enumerate(sizes):
        if max(free_space, default=0) < size:
            candidate_lengths, remaining_tokens = [
                n for n in COST_BY_LENGTH if n >= size
            ], sum(sizes[i:])
            free_space.append(
                min(
                    candidate_lengths,
                    key=lambda n: COST_BY_LENGTH[n] / min(n, remaining_tokens),
                )
            )
        expected.append(
            free_space.index(min(space for space in free_space if space >= size))
        )
        free_space[expected[-1]] -= size
    assert [
        bin_index for bin_index, _, _ in best_fit(sizes, COST_BY_LENGTH)
    ] == expected


def test_fill_ratio_is_high_on_sample_data(spark, medium_dir):
    texts = rows(run_sql(medium_dir, "SELECT doc_id, text FROM documents"))
    doc_sizes = [
        (doc_id, len(split_on_ascii_whitespace(text))) for doc_id, text in texts
    ]
    assert (
        validate_and_get_fill_ratio(
            packed_sequences(spark, medium_dir).collect(), doc_sizes, SEQUENCE_COSTS
        )
        > 0.99
    )


def test_packs_edge_case_rows_across_groups_regardless_of_partitioning(spark):
    rng = random.Random(1)
    data = (
        [(n, rng.randint(1, 16)) for n in range(300)]
        + [(None, 5)] * 3
        + [(-1, 7)] * 5000
    )
    data += [(2**62, 100_000), (-2, 32), (-3, 0), (-4, None), (-5, -9)]
    docs = with_conflicting_columns(table(spark, DOC_SIZES_SCHEMA, data))
    result_df, repartitioned_result_df = (
        pack_sequences(docs.repartition(n), F.col("n"), COST_BY_LENGTH, 500)
        for n in (1, 5)
    )
    validate_and_get_fill_ratio(
        result_df.collect(),
        [(doc_id, max(n or 0, 0)) for doc_id, n in data],
        COST_BY_LENGTH,
    )
    assert rows(result_df) == rows(repartitioned_result_df)
    group_counts_df = (
        result_df.where("doc_id = -1").groupBy(F.shiftright("sequence_id", 32)).count()
    )
    assert max(count for _, count in rows(group_counts_df)) < 500


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_sequences(table(spark, DOC_SIZES_SCHEMA, []), F.col("n")).isEmpty()
    zero_token_df = pack_sequences(table(spark, DOC_SIZES_SCHEMA, [(1, 0)]), F.col("n"))
    assert rows(zero_token_df) == [(1, 0, 0, 0, None, None, None)]
    with pytest.raises(ValueError):
        pack_sequences(table(spark, DOC_SIZES_SCHEMA, []), F.col("n"), {0: 1})
