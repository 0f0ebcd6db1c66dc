from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from castlake.llm.queries import deduplicated_texts
from castlake.llm.repeated_text import drop_repeated_text
from castlake.llm.text_units import RepeatRules, cut, normalize_words, extract_units
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    create_documents_df,
    are_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows, run_sql, table

EXACT_LINE_RULES = RepeatRules(chance_words=0, window_words=None)


def deduplicate_texts(spark, texts, *rules):
    return [
        row.text
        for row in sorted(
            drop_repeated_text(create_documents_df(spark, texts), *rules).collect()
        )
    ]


def remove_spans(text, spans):
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


@pytest.mark.parametrize("rules", [EXACT_LINE_RULES, RepeatRules()])
def test_line_deduplication_matches_sequential_reference(any_scale, rules):
    texts = [
        "\n".join(generate_text(n * k % 23, 3) for k in range(7)) for n in range(40)
    ]
    seen, expected = set(), []
    for text in texts:
        unseen_lines = [
            line for line in dict.fromkeys(text.split("\n")) if line not in seen
        ]
        seen.update(unseen_lines)
        expected.append("\n".join(unseen_lines))
    assert deduplicate_texts(any_scale, texts, rules) == expected


def test_removes_short_duplicate_lines_paragraphs_and_texts_but_keeps_adjacent_text(
    spark,
):
    # The copyright notice and navigation menu are synthetic.
    originals = [
        "The cat\nAll rights reserved.\nThe end",
        "Hi",
        "Home\nShop\nHelp\n\nOne",
    ]
    later_texts = [
        "A cat\nAll rights reserved.\nThe start",
        "hi",
        "Home\nShop\nHelp\n\nTwo",
        "Hi\nyou",
    ]
    assert deduplicate_texts(spark, originals + later_texts) == [
        *originals,
        "A cat\nThe start",
        "",
        "Two",
        "Hi\nyou",
    ]


def test_corpus_frequency_distinguishes_short_boilerplate_from_coincidental_matches(
    spark,
):
    texts = [f"Read more\n{generate_text(n, 9)}\nRead more" for n in range(5)] + [
        "Yes\nWhy\nYes"
    ]
    expected = [
        f"Read more\n{generate_text(0, 9)}",
        *(generate_text(n, 9) for n in range(1, 5)),
        texts[-1],
    ]
    assert deduplicate_texts(spark, texts) == expected


def test_matching_ignores_case_whitespace_and_unicode_composition(spark):
    texts = ["Été  straße", "🎬\n été\tSTRASSE \nend"]
    _, second_row = sorted(
        drop_repeated_text(
            create_documents_df(spark, texts), EXACT_LINE_RULES
        ).collect()
    )
    assert second_row.text.split() == ["🎬", "end"] and second_row.text.count("\n") == 1
    assert (second_row.removed_spans, second_row.removed_chars) == ([(3, 18)], 15)


def test_removes_inline_duplicate_passages_at_exact_word_boundaries(any_scale):
    passages = [generate_text(f"passage {n}", 51) for n in range(30)]
    contexts = [
        (f"{generate_text(n, 30)} left{n}", f"right{n} {generate_text(f'{n}', 9)}")
        for n in range(90)
    ]
    texts = [
        f"{prefix} {passages[n % 30]} {suffix}"
        for n, (prefix, suffix) in enumerate(contexts)
    ]
    assert deduplicate_texts(any_scale, texts) == texts[:30] + [
        " ".join(context) for context in contexts[30:]
    ]


def test_keeps_short_common_lines_but_empties_duplicate_documents(spark):
    original = f"Hello.\n{generate_text(1, 12, lines=9)}\nBye."
    texts = [original, f"Hello.\n{generate_text(2)}\nBye.", original]
    assert deduplicate_texts(spark, texts) == [*texts[:2], ""]


def test_keeps_first_occurrence_of_duplicates_within_document(spark):
    line = generate_text(1, 40)
    [repeated_line_result, repeated_word_result] = deduplicate_texts(
        spark, [f"{line}\nmiddle\n{line}", "om " * 200_000]
    )
    assert repeated_line_result == f"{line}\nmiddle"
    assert repeated_word_result.split() == ["om"] * 25


@settings(max_examples=300)
@given(st.text(" \n\r\x1c\x85\xa0 abİß́", max_size=60))
def test_removing_reported_spans_reproduces_result(text):
    rules = RepeatRules(chance_words=0, window_words=3)
    result, spans = cut(
        text, None, [unit._asdict() for unit in extract_units(text, rules)], rules
    )
    assert remove_spans(text, spans) == result
    assert set(normalize_words(result)) == set(normalize_words(text))


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    line = generate_text(1)
    data = [
        (None, line),
        (5, line),
        (5, line),
        (2**62, line),
        (1, None),
        (2, ""),
        (3, " \n"),
    ]
    result = drop_repeated_text(
        with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, data))
    ).collect()
    assert are_conflicting_columns_preserved(result)
    assert rows((row.doc_id, row.text, row.removed_chars) for row in result) == [
        *[(None, "", len(line)), (1, None, 0), (2, "", 0), (3, " \n", 0)],
        *[(5, line, 0), (5, line, 0), (2**62, "", len(line))],
    ]
    assert deduplicate_texts(spark, []) == []


def test_no_long_duplicate_passages_remain_in_sample_data(spark, medium_dir):
    originals = dict(rows(run_sql(medium_dir, "SELECT doc_id, text FROM documents")))
    doc_id_by_ngram = {}
    preceding_text = ""
    line_counts = Counter()
    for row in sorted(deduplicated_texts(spark, medium_dir).collect()):
        original = originals[row.doc_id]
        words = normalize_words(row.text)
        assert remove_spans(original, row.removed_spans) == row.text
        for start in range(len(words) - 49):
            assert (
                doc_id_by_ngram.setdefault(tuple(words[start : start + 50]), row.doc_id)
                == row.doc_id
            )
        for start, end in row.removed_spans:
            span_prefix = " ".join(normalize_words(original[start:end])[:5])
            assert span_prefix in preceding_text or span_prefix in " ".join(
                normalize_words(original[: end - 2])
            )
        preceding_text += " ".join(normalize_words(original))
        original_lines = set(original.split("\n"))
        line_counts.update(
            tuple(normalize_words(line))
            for line in row.text.split("\n")
            if line in original_lines
        )
    assert all(
        count < (2 if len(line) > 2 else 10)
        for line, count in line_counts.items()
        if line
    )
