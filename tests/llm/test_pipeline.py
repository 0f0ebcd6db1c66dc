import pytest

import corpus_pipeline
from castlake.llm.queries import read_documents
from tests.llm.corpus import (
    DOCUMENT_WITH_SOURCE_SCHEMA,
    split_on_ascii_whitespace,
    are_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows, run_sql, table

INPUT_SCHEMA = f"{DOCUMENT_WITH_SOURCE_SCHEMA}, n_chars bigint, score string, size string, taken string"


@pytest.fixture
def inputs_of_stages(monkeypatch):
    """Capture each stage's input schema and rows during a pipeline run."""
    captured_inputs = []

    def capture_inputs(stage):
        def wrapper(spark, docs, data_dir):
            captured_inputs.append((docs.dtypes, docs.collect()))
            return stage(spark, docs, data_dir)

        return wrapper

    stages = [(name, capture_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return captured_inputs


def test_pipeline_applies_every_stage(spark, medium_dir, inputs_of_stages):
    packed = corpus_pipeline.run(spark, medium_dir).collect()
    schemas, (_, filtered, line_deduped, doc_deduped, mixed) = zip(*inputs_of_stages)
    assert all(schema == read_documents(spark, medium_dir).dtypes for schema in schemas)
    labels = dict(rows(run_sql(medium_dir, "SELECT doc_id, quality FROM labels")))
    accepted_ids = {row.doc_id for row in filtered}
    assert sum(
        (doc_id in accepted_ids) == label for doc_id, label in labels.items()
    ) > 0.97 * len(labels)

    lines = [
        line for row in line_deduped for line in row.text.split("\n") if line.strip()
    ]
    assert len(lines) == len(set(lines)) and 0.8 * len(filtered) < len(
        line_deduped
    ) < len(filtered)
    assert set(doc_deduped) <= set(line_deduped)
    assert all(row.n_chars == len(row.text) for row in line_deduped + mixed)

    words_before, words_after = (
        sum(len(split_on_ascii_whitespace(r.text)) for r in records)
        for records in (doc_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.002)
    assert sum(row.piece_tokens for row in packed) == words_after
    assert {row.doc_id for row in packed} == {row.doc_id for row in mixed}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES[:-1]))
def test_handles_edge_case_rows_and_preserves_extra_columns(spark, small_dir, name):
    texts = [
        None,
        "",
        " ",
        generate_text(1),
        generate_text(1),
        generate_text(2, 50, 1000),
    ]
    data = [(n, text, None, None, "a", "b", "c") for n, text in enumerate(texts)]
    data += [data[3], (None, generate_text(3), "web", 1, "a", "b", "c")]
    docs = with_conflicting_columns(table(spark, INPUT_SCHEMA, data))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, small_dir).collect()
    assert are_conflicting_columns_preserved(result) and {
        row[4:7] for row in result
    } <= {("a", "b", "c")}
    doc_ids = [doc_id for (doc_id,) in rows(row[:1] for row in result)]
    expected = {
        "line_dedup": [None, 0, 1, 2, 3, 3, 5],
        "simhash_near_dedup": [None, 0, 3, 5],
    }
    assert (
        doc_ids == expected[name] if name in expected else not {0, 1, 2} & set(doc_ids)
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_every_stage_handles_empty_input(spark, small_dir, name):
    assert dict(corpus_pipeline.STAGES)[name](
        spark, table(spark, INPUT_SCHEMA, []), small_dir
    ).isEmpty()
