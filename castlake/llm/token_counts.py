"""Compute exact token counts with a compiled transducer, without materializing the tokens.

Texts are split into chunks at fixed offsets, even mid-word, and thousands of chunks are processed
in one vectorized pass. A chunk's state map gives the exit state and emitted count for each possible
entry state. These maps compose associatively, so a parallel prefix scan over a text's chunks yields
its token count. Texts are counted within their input partition, with no shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from castlake.llm.frames import text_or_empty
from castlake.llm.piece_vocabulary import PieceVocabulary
from castlake.llm.token_transducer import PADDING, START_STATE, TokenTransducer
from castlake.llm.workers import ship_library

_CHUNK_CHARS = 192
_LOOK_BACK_CHARS = 16
_CHARS_PER_BATCH = 1 << 21
_NO_STATE = -1


def with_token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of SentencePiece tokens in the full ``text``.

    ``model_path`` points to a BPE model with byte fallback; only the driver needs the file.
    BOS and EOS tokens are not counted, and special token names are treated as ordinary text. Null
    and empty texts have zero tokens. ID columns are not used.
    """
    spark = docs.sparkSession
    ship_library(spark)
    vocabulary = PieceVocabulary.from_model(
        SentencePieceProcessor(model_file=model_path)
    )
    # The broadcast size depends only on the vocabulary. Workers reuse the transducer and its
    # compiled transitions across tasks.
    transducer = spark.sparkContext.broadcast(TokenTransducer(vocabulary))

    @F.arrow_udf("bigint")
    def token_count(texts: pa.Array) -> pa.Array:
        batch_ids = (
            np.cumsum(pc.binary_length(texts).to_numpy() + _CHUNK_CHARS)
            // _CHARS_PER_BATCH
        )
        offsets = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
        batches = (
            texts[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
        )
        return pa.array(
            np.concatenate([count_tokens(transducer.value, batch) for batch in batches])
        )

    return docs.withColumn("n_tokens", token_count(text_or_empty()))


def count_tokens(
    transducer: TokenTransducer, texts: list[str], chunk_chars: int = _CHUNK_CHARS
) -> np.ndarray:
    """Return the token count of each text."""
    transducer.trim()
    chunk_counts = np.array([len(text) // chunk_chars + 1 for text in texts], np.int64)
    chunk_offsets = chunk_counts.cumsum() - chunk_counts
    chunks = np.full((chunk_counts.sum(), chunk_chars), PADDING, np.int32)
    for offset, text in zip(chunk_offsets, texts):
        symbols = transducer.symbols(text)
        chunks[offset:].reshape(-1)[: len(symbols)] = symbols
    positions = np.arange(len(chunks)) - np.repeat(chunk_offsets, chunk_counts)
    return _prefix_scan(*_build_state_maps(transducer, chunks, positions), positions)[
        chunk_offsets + chunk_counts - 1, 0
    ]


def _build_state_maps(
    transducer: TokenTransducer, chunks: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next chunk's entry index and the emitted count for each chunk and entry state.

    ``positions`` holds each chunk's index within its text. A short lookback almost always determines
    the entry state. When it doesn't, as in a long run of one letter, the missing state is added to
    all of the text's chunks with the same lookback state, until every exit has a matching entry.
    """
    non_initial = np.flatnonzero(positions)
    candidate_states = np.full(len(chunks), START_STATE)
    lookback_indices = non_initial[:, None] * chunks.shape[1] + np.arange(
        -_LOOK_BACK_CHARS, 0
    )
    candidate_states[non_initial], _ = transducer.run(
        candidate_states[non_initial], chunks.take(lookback_indices, mode="clip")
    )
    _, group_ids = np.unique(
        (non_initial - positions[non_initial]) << 32 | candidate_states[non_initial],
        return_inverse=True,
    )

    entries, exits, counts = (np.empty((len(chunks), 0), np.int64) for _ in range(3))
    while True:
        active = np.flatnonzero(candidate_states != _NO_STATE)
        end_states = np.full(len(chunks), _NO_STATE)
        emitted = np.zeros(len(chunks), np.int64)
        end_states[active], emitted[active] = transducer.run(
            candidate_states[active], chunks[active]
        )
        entries = np.column_stack([entries, candidate_states])
        exits = np.column_stack([exits, end_states])
        counts = np.column_stack([counts, emitted])

        previous_exits = exits[non_initial - 1]
        is_match = previous_exits[:, :, None] == entries[non_initial, None, :]
        rows, columns = np.nonzero(
            (previous_exits != _NO_STATE) & ~is_match.any(axis=2)
        )
        if not len(rows):
            next_entries = np.zeros_like(counts)
            next_entries[non_initial - 1] = is_match.argmax(axis=2)
            return next_entries, counts
        missing_states = np.full(len(non_initial), _NO_STATE)
        missing_states[group_ids[rows]] = previous_exits[rows, columns]
        candidate_states = np.full(len(chunks), _NO_STATE)
        candidate_states[non_initial] = missing_states[group_ids]


def _prefix_scan(
    next_entries: np.ndarray, counts: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Compose each chunk's state map with all earlier ones in its text, doubling the stride each step."""
    stride = 1
    while len(active := np.flatnonzero(positions >= stride)):
        entry_indices = next_entries[active - stride]
        counts[active] = counts[active - stride] + np.take_along_axis(
            counts[active], entry_indices, axis=1
        )
        next_entries[active] = np.take_along_axis(
            next_entries[active], entry_indices, axis=1
        )
        stride *= 2
    return counts
