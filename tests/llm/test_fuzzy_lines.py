"""Tests for fuzzy line deduplication. All typos are synthetic."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from castlake.llm import line_kernels, line_signatures
from castlake.llm.fuzzy_lines import drop_fuzzy_duplicate_lines
from castlake.llm.line_signatures import LineMatchConfig
from castlake.llm.union_find import union_find
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    create_documents_df,
    are_conflicting_columns_preserved,
    generate_text,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import rows, table

SHINGLE_SIZE = LineMatchConfig().shingle_chars


def get_shingles(line):
    return {
        line[start : start + SHINGLE_SIZE]
        for start in range(max(len(line) - SHINGLE_SIZE + 1, 1))
    }


def jaccard_similarity(a, b):
    return len(a & b) / len(a | b)


def add_typos(line, rng, num_typos):
    for _ in range(num_typos):
        index = rng.randrange(len(line))
        line = line[:index] + rng.choice("xyz🎬") + line[index + 1 :]
    return line


def brute_force_deduplicate_lines(texts):
    lines = {
        (doc_id, n): line
        for doc_id, text in enumerate(texts)
        for n, line in enumerate(text.split("\n"))
    }
    shingles = {
        key: get_shingles(line.strip(" "))
        for key, line in lines.items()
        if line.strip()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if jaccard_similarity(shingles[a], shingles[b]) >= 0.8
    ]
    roots = find_connected_components(lines, edges)
    retained_keys = [key for key in lines if roots[key] == key]
    return [
        (doc_id, "\n".join(lines[key] for key in retained_keys if key[0] == doc_id))
        for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize(
    ("session", "use_numpy"), [("large_scale", False), ("spark", True)]
)
def test_deduplication_matches_brute_force(request, session, use_numpy):
    """Cover near duplicates around the threshold, a transitive chain and a common passage."""
    rng = random.Random(3)
    lines = [add_typos(generate_text(n % 12, 40), rng, n % 6) for n in range(150)]
    for _ in range(25):
        lines.append(add_typos(lines[-1], rng, 2))
    lines += [
        f"{generate_text(100 + n, 4 + n % 14)} {generate_text('passage', 60)}"
        for n in range(80)
    ]
    lines += ["", " \t", "ok", " ok ", "no"] * 3
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    docs = create_documents_df(request.getfixturevalue(session), texts)
    result_df = drop_fuzzy_duplicate_lines(docs, LineMatchConfig(use_numpy=use_numpy))
    assert rows(result_df.select("doc_id", "text")) == brute_force_deduplicate_lines(
        texts
    )


@pytest.mark.parametrize("chars", [25, 60, 700])
@pytest.mark.parametrize("steps", [line_signatures, line_kernels])
def test_lsh_bands_have_high_recall_at_similarity_threshold(spark, steps, chars):
    extended_chars = SHINGLE_SIZE - 1 + (chars - SHINGLE_SIZE + 1) * 5 // 4
    lines = [
        generate_text(n // 2, 200)[: extended_chars if n % 2 else chars]
        for n in range(2000)
    ]
    lines_df = table(spark, "line_id bigint, line string", enumerate(lines))
    buckets = [set() for _ in lines]
    for line_id, _, *keys in rows(steps.band_keys(lines_df, LineMatchConfig())):
        buckets[line_id].update(keys)
    assert np.mean([bool(a & b) for a, b in zip(buckets[::2], buckets[1::2])]) >= 0.98
    assert not any(a & b for a, b in zip(buckets[1::2], buckets[2::2]))


@pytest.mark.parametrize("use_numpy", [False, True])
def test_handles_edge_case_rows_and_preserves_extra_columns(
    spark, monkeypatch, use_numpy
):
    if not use_numpy:
        monkeypatch.delattr("pyspark.sql.functions.arrow_udf")
    long_line = generate_text(1, 60_000)
    data = [(None, "a\nb"), (1, None), (2, ""), (3, "\n\n"), *[(4, "a\n\na")] * 2]
    data += [(5, long_line), (6, f"x\n{long_line}!\ny"), (7, "\n".join(["z"] * 50_000))]
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, data))
    result = drop_fuzzy_duplicate_lines(
        docs, LineMatchConfig(use_numpy=use_numpy)
    ).collect()
    assert are_conflicting_columns_preserved(result)
    assert rows((row.doc_id, row.text, row.removed_lines) for row in result) == [
        *[
            (None, "b", [0]),
            (1, None, []),
            (2, "", []),
            (3, "\n\n", []),
            *[(4, "a\n", [2])] * 2,
        ],
        *[(5, long_line, []), (6, "x\ny", [1]), (7, "z", list(range(1, 50_000)))],
    ]


def test_handles_empty_input(spark):
    assert drop_fuzzy_duplicate_lines(
        create_documents_df(spark, []), LineMatchConfig(use_numpy=True)
    ).isEmpty()


def test_union_find_on_chain_and_star_graphs(large_scale):
    shuffled_nodes = random.Random(1).sample(range(60), 60)
    star_edges = [(2**62, -n) for n in range(1, 50)]
    edges = [
        *pairwise(shuffled_nodes),
        *pairwise(range(100, 130)),
        *star_edges,
        *star_edges,
        (500, 500),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    result_df = union_find(table(large_scale, "a bigint, b bigint", edges))
    assert rows(result_df) == rows(pair for pair in roots.items() if pair[0] != pair[1])
