"""SentencePiece BPE vocabulary and the valid transitions between its pieces.

A piece sequence is the BPE encoding of its own text if and only if the same holds for every
adjacent pair. Two adjacent pieces stay separate unless, while each is being built, the symbols at
their boundary form a piece with a higher merge priority. This reduces the merge order to a local
rule that a finite-state machine can apply.
"""

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"

# Placeholders for unknown characters of 1 to 4 UTF-8 bytes. Lone surrogates never occur in text.
BYTE_FALLBACKS = "\ud801\ud802\ud803\ud804"

_NO_MERGE_RANK = np.iinfo(np.int32).max
_NORMALISATION_PROBE = " ﬁ  Ａ\té "


class PieceVocabulary:
    """BPE vocabulary with ``pieces`` in code point order, so shared prefixes are contiguous."""

    def __init__(self, scores: Mapping[str, float]):
        ranks = {
            score: rank
            for rank, score in enumerate(sorted({*scores.values()}, reverse=True))
        }
        self._rank = {piece: ranks[score] for piece, score in scores.items()}
        self.pieces = sorted([*scores, *BYTE_FALLBACKS])
        self._number = {piece: piece_id for piece_id, piece in enumerate(self.pieces)}
        if not {character for piece in scores for character in piece} <= scores.keys():
            raise ValueError("every character of a piece must be a piece itself")

        self._partners = defaultdict(list)
        for piece, rank in self._rank.items():
            for split in range(1, len(piece)):
                if piece[:split] in scores and piece[split:] in scores:
                    self._partners[piece[:split]].append(
                        (self._number[piece[split:]], rank)
                    )

        prefixes = sorted(
            (self._number[prefix], piece_id, start_rank, end_rank)
            for piece_id, piece in enumerate(self.pieces)
            for prefix, start_rank, end_rank in self._edge_history(piece, 0)
        )
        self._beginnings = np.array(prefixes, np.int32)
        self._first_row = np.searchsorted(
            self._beginnings[:, 0], np.arange(len(self.pieces) + 1)
        )

    @classmethod
    def from_model(cls, model: SentencePieceProcessor) -> "PieceVocabulary":
        """Load a byte-fallback model whose only normalisation is to mark and prefix spaces."""
        piece_ids = range(model.get_piece_size())
        expected = f" {_NORMALISATION_PROBE}".replace(" ", SPACE_MARK)
        if model.normalize(_NORMALISATION_PROBE) != expected or not any(
            map(model.is_byte, piece_ids)
        ):
            raise ValueError(
                "the model must have byte fallback and leave its input unnormalised"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = (
            i for i in piece_ids if not any(check(i) for check in special_checks)
        )
        return cls({model.id_to_piece(i): model.get_score(i) for i in regular_ids})

    def successors(self, piece: str) -> int:
        """Return a bitmask of pieces that can follow ``piece``, or start a text if it is empty."""
        allowed = np.zeros(len(self.pieces), bool)
        allowed[self._beginnings[:, 1]] = True
        for suffix, start_rank, end_rank in self._edge_history(piece, -1):
            competing_merges = [
                pair for pair in self._partners.get(suffix, ()) if pair[1] < end_rank
            ]
            if not competing_merges:
                continue
            prefix_ids, ranks = np.array(competing_merges).T
            starts = self._first_row[prefix_ids]
            counts = self._first_row[prefix_ids + 1] - starts
            rows = np.repeat(starts + counts - counts.cumsum(), counts) + np.arange(
                counts.sum()
            )
            _, successor_ids, prefix_start_ranks, prefix_end_ranks = self._beginnings[
                rows
            ].T
            overlaps = (start_rank <= prefix_end_ranks) & (
                prefix_start_ranks < end_rank
            )
            allowed[
                successor_ids[overlaps & (np.repeat(ranks, counts) <= prefix_end_ranks)]
            ] = False
        return int.from_bytes(
            np.packbits(allowed, bitorder="little").tobytes(), "little"
        )

    def _edge_history(self, piece: str, edge: int) -> list[tuple[str, int, int]]:
        """Return the symbols at one edge of a piece as BPE builds it, with the merge ranks that
        create and consume each. Empty if BPE never builds the piece. Ties merge leftmost first.
        """
        symbols, last_rank = list(piece), -1
        history = [(symbol, last_rank) for symbol in symbols[edge:][:1]]
        while len(symbols) > 1:
            pairs = enumerate(zip(symbols, symbols[1:]))
            rank, pos = min(
                (self._rank.get(a + b, _NO_MERGE_RANK), pos) for pos, (a, b) in pairs
            )
            if rank == _NO_MERGE_RANK:
                return []
            if rank < last_rank:
                raise ValueError(
                    f"{piece!r} outranks one of its parts, so this is no BPE model"
                )
            symbols[pos : pos + 2], last_rank = [symbols[pos] + symbols[pos + 1]], rank
            if symbols[edge] != history[-1][0]:
                history.append((symbols[edge], rank))
        end_ranks = [start for _, start in history[1:]] + [_NO_MERGE_RANK]
        return [
            (symbol, start, end) for (symbol, start), end in zip(history, end_ranks)
        ]
