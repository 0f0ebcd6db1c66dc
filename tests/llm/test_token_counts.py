import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from castlake.llm.piece_vocabulary import PieceVocabulary
from castlake.llm.queries import TOKENIZER_MODEL, document_token_counts
from castlake.llm.token_counts import count_tokens, with_token_counts
from castlake.llm.token_transducer import TokenTransducer
from tests.llm.corpus import (
    create_documents_df,
    are_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows, run_sql


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL)


@pytest.fixture(scope="module")
def model(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def vocabulary(model):
    return PieceVocabulary.from_model(model)


@pytest.fixture(scope="module")
def agrees(model, vocabulary):
    shared_transducer = TokenTransducer(vocabulary)

    def assert_counts_match(texts, chunk_chars=64, transducer=shared_transducer):
        counts = count_tokens(transducer, texts, chunk_chars).tolist()
        assert counts == [len(tokens) for tokens in model.encode(texts)]

    return assert_counts_match


@pytest.mark.parametrize("chunk_chars", [1, 7, 64])
def test_counts_are_independent_of_chunk_boundaries(agrees, chunk_chars):
    edge_cases = [
        "",
        " ",
        "▁a▁ ▁",
        "<s></s><unk><0x0A>",
        "\x00\r\n\t;\r",
        "é ﬁ Ａ 🎬\U0010ffff �",
    ]
    whitespace_cases = [
        f"a{' ' * n}{suffix}"
        for n in range(50)
        for suffix in ("", "b", "the", "1", "\n")
    ]
    agrees(
        [
            *edge_cases,
            *whitespace_cases,
            generate_text(1, 300),
            "日本語のテキスト Привет, мир!",
        ],
        chunk_chars,
    )


def test_counts_match_for_repeated_patterns_with_long_range_state(agrees):
    patterns = ["a", " ", "-", "=", "ab", "abc", "*/", "\r"]
    agrees(
        [
            prefix + pattern * n
            for pattern in patterns
            for prefix in ("", "x", "xy")
            for n in (999, 4001)
        ]
    )


def test_counts_match_for_random_piece_sequences(agrees, model):
    rng = random.Random(1)
    pieces = [
        model.id_to_piece(piece_id) for piece_id in range(259, model.get_piece_size())
    ]
    agrees(
        [
            "".join(rng.choices(pieces[:limit], k=12))
            for limit in (300, 3000, None) * 150
        ]
    )


@settings(max_examples=100)
@given(texts=st.lists(st.text(max_size=40), min_size=1))
def test_counts_match_for_arbitrary_unicode(agrees, texts):
    agrees(texts, 16)


def test_counts_match_after_transition_cache_eviction(agrees, vocabulary):
    small_cache_transducer = TokenTransducer(vocabulary, max_transitions=10)
    for seed in range(3):
        agrees([generate_text(seed)], transducer=small_cache_transducer)


def test_rejects_invalid_bpe_vocabulary():
    with pytest.raises(ValueError, match="no BPE model"):
        PieceVocabulary({"a": -9, "b": -9, "c": -9, "ab": -2, "abc": -1})


def test_handles_edge_case_rows_and_extra_columns_without_shuffle(
    spark, model, model_path
):
    texts = [None, "", "x", "x", generate_text(1, 1000) * 400, "y"]
    result_df = with_token_counts(
        with_conflicting_columns(create_documents_df(spark, texts)), model_path
    )
    result_rows = sorted(result_df.coalesce(1).collect())
    assert are_conflicting_columns_preserved(
        result_rows
    ) and "Exchange" not in get_physical_plan(result_df)
    assert [row.n_tokens for row in result_rows] == [
        len(model.encode(text or "")) for text in texts
    ]
    assert with_token_counts(create_documents_df(spark, []), model_path).isEmpty()


def test_counts_match_sentencepiece_on_sample_data(spark, medium_dir, model):
    expected = []
    for doc_id, text in rows(run_sql(medium_dir, "SELECT doc_id, text FROM documents")):
        token_count = len(model.encode(text))
        expected.append((doc_id, len(text.encode()), token_count, token_count > 4096))
    assert rows(document_token_counts(spark, medium_dir)) == expected
