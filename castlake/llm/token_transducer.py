"""A deterministic finite-state transducer that reads characters and emits BPE token counts.

A state is the set of partially matched pieces, each with its preceding token count relative to the
running total. A transition emits the change in that total, which is negative when a character
causes earlier tokens to merge. Summing the emissions over a text gives its token count.

A corpus visits few of the many millions of possible states, so transitions are compiled lazily.
"""

import sys
from bisect import bisect_left

import numpy as np

from castlake.llm.piece_vocabulary import BYTE_FALLBACKS, SPACE_MARK, PieceVocabulary
from castlake.llm.workers import code_points

START_STATE = 0

# Pads a chunk to full length. Leaves the state unchanged and emits zero.
PADDING = 0

_UTF8_LIMITS = (0x80, 0x800, 0x10000)
_LAST_CHARACTER = chr(sys.maxunicode)


class TokenTransducer:
    """A lazily compiled transducer. Each Python worker caches its own states and transitions."""

    def __init__(self, vocabulary: PieceVocabulary, max_transitions: int = 1_000_000):
        self._vocabulary = vocabulary
        self._max_transitions = max_transitions
        self._alphabet = [
            "",
            *(piece for piece in vocabulary.pieces if len(piece) == 1),
        ]
        continuation_bytes = np.searchsorted(
            _UTF8_LIMITS, np.arange(sys.maxunicode + 1), side="right"
        )
        self._symbol_of = (
            self._alphabet.index(BYTE_FALLBACKS[0]) + continuation_bytes
        ).astype(np.int32)
        self._symbol_of[code_points("".join(self._alphabet))] = np.arange(
            1, len(self._alphabet)
        )
        self._symbol_of[ord(" ")] = self._symbol_of[ord(SPACE_MARK)]
        self._forget()

    def symbols(self, text: str) -> np.ndarray:
        """Encode a text as input symbols, prepending a space unless it is empty."""
        return self._symbol_of[code_points(text and f" {text}")]

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each chunk from its start state and return the final states and summed emissions."""
        emitted = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            keys = states.astype(np.int64) * len(self._alphabet) + symbols
            transitions, is_cached = self._table.find(keys)
            if not is_cached.all():
                missing_keys = np.unique(keys[~is_cached])
                compiled = [
                    self._compile(*divmod(k, len(self._alphabet)))
                    for k in missing_keys.tolist()
                ]
                self._table.add(missing_keys, np.array(compiled, np.int32))
                transitions[~is_cached], _ = self._table.find(keys[~is_cached])
            states = transitions[:, 0]
            emitted += transitions[:, 1]
        return states, emitted

    def trim(self) -> None:
        """Clear the transition cache if it exceeds its limit. Clearing invalidates state IDs."""
        if self._table.size > self._max_transitions:
            self._forget()

    def _forget(self) -> None:
        self._table = _TransitionTable()
        self._prefixes, self._states = _ValueIndexer(), _ValueIndexer()
        self._fresh_prefixes: dict[str, int] = {}
        self._states.number((self._prefix_after(""), 0))

    def _prefix_after(self, piece: str) -> int:
        """Return the ID of the empty prefix that follows ``piece``.

        A prefix is a tuple of its text, the index of the first piece that starts with it, and a
        bitmask of candidate pieces relative to that index.
        """
        if piece not in self._fresh_prefixes:
            successors = self._vocabulary.successors(piece)
            self._fresh_prefixes[piece] = self._prefixes.number(("", 0, successors))
        return self._fresh_prefixes[piece]

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        """Compute the next state and emission. A state's tuple alternates prefix IDs and counts."""
        if symbol == PADDING:
            return state, 0
        pieces = self._vocabulary.pieces
        entries = self._states.values[state]
        active_prefixes, completed_pieces = [], []
        for prefix_id, prior_count in zip(entries[::2], entries[1::2]):
            text, first_index, candidate_mask = self._prefixes.values[prefix_id]
            text += self._alphabet[symbol]
            low = bisect_left(pieces, text, first_index)
            high = bisect_left(pieces, text + _LAST_CHARACTER, low)
            candidate_mask = (candidate_mask >> (low - first_index)) & (
                (1 << (high - low)) - 1
            )
            if candidate_mask & 1 and pieces[low] == text:
                completed_pieces.append(
                    (text, prior_count + max(BYTE_FALLBACKS.find(text), 0) + 1)
                )
                candidate_mask -= 1
            if candidate_mask:
                active_prefixes.append(
                    (self._prefixes.number((text, low, candidate_mask)), prior_count)
                )

        # A text has a unique tokenization, so exactly one piece can end here.
        [(piece, emitted)] = completed_pieces
        active_prefixes.append((self._prefix_after(piece), emitted))
        entries = (
            value
            for prefix_id, prior_count in active_prefixes
            for value in (prefix_id, prior_count - emitted)
        )
        return self._states.number(tuple(entries)), emitted


class _ValueIndexer:
    """Assigns consecutive integer IDs to distinct values."""

    def __init__(self):
        self.values: list[tuple] = []
        self._numbers: dict[tuple, int] = {}

    def number(self, value: tuple) -> int:
        value_id = self._numbers.setdefault(value, len(self.values))
        if value_id == len(self.values):
            self.values.append(value)
        return value_id


class _TransitionTable:
    """A linear-probing hash table with vectorized lookups."""

    _FREE = -1
    _SCATTER = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self):
        self._allocate(12)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the value pair for each key and a mask of the keys that were found."""
        slots, stored_keys = self._probe(keys)
        return self._values.take(slots, axis=0), stored_keys == keys

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert distinct new keys, resizing to keep the load factor at or below one third."""
        if 3 * (self.size + len(keys)) > len(self._keys):
            occupied = self._keys != self._FREE
            keys = np.append(self._keys[occupied], keys)
            values = np.vstack([self._values[occupied], values])
            self._allocate((3 * len(keys)).bit_length())
        self.size += len(keys)
        while len(keys):
            slots, _ = self._probe(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def _allocate(self, bits: int) -> None:
        self.size, self._shift = 0, np.uint64(64 - bits)
        self._keys = np.full(1 << bits, self._FREE, np.int64)
        self._values = np.zeros((1 << bits, 2), np.int32)

    def _probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching or first free slot for each key, and the key stored in that slot."""
        slots = (keys.view(np.uint64) * self._SCATTER >> self._shift).view(np.int64)
        stored_keys = self._keys[slots]
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys != self._FREE))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self._keys)
            stored_keys[collisions] = self._keys[slots[collisions]]
            collisions = collisions[
                (stored_keys[collisions] != keys[collisions])
                & (stored_keys[collisions] != self._FREE)
            ]
        return slots, stored_keys
