"""Document fingerprinting with closed syncmers.

A k-mer (a substring of k characters) is a closed syncmer if its minimum-hash s-mer is its first or
its last. Selection depends only on the k-mer, so a passage yields the same anchors regardless of
position or context. About 2 in k - s + 1 positions are anchors, at most k - s apart, so two texts
with a common substring of 2k - s - 1 characters always share an anchor.

Texts are processed row by row, with no shuffle. Positions are zero-based code point offsets.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_hexdigest

from castlake.llm.frames import with_struct_fields
from castlake.llm.workers import code_points, make_row_udf

_HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)

_MATCH_SCHEMA = (
    "struct<fingerprint: string, likeness: double,"
    " spans: array<struct<start: int, other_start: int, length: int>>>"
)


@dataclass(frozen=True)
class Anchors:
    """A text's fingerprint: the start positions, hashes and width of its anchors."""

    positions: np.ndarray
    hashes: np.ndarray
    width: int

    @property
    def digest(self) -> str:
        return xxh3_128_hexdigest(self.hashes.tobytes() + self.positions.tobytes())

    def match(self, other: "Anchors") -> tuple[float, list[tuple[int, int, int]]]:
        """Return the multiset Jaccard similarity of two texts' anchors and their shared spans.

        The nth occurrence of an anchor is paired with its nth occurrence in the other text.
        Overlapping matches with the same offset merge into one ``(start, other_start, length)`` span.
        """
        keys, positions = self._occurrences
        other_keys, other_positions = other._occurrences
        other_indices = np.searchsorted(other_keys, keys).clip(max=len(other_keys) - 1)
        is_match = other_keys[other_indices] == keys
        match_count = int(is_match.sum())
        if not match_count:
            return 0.0, []
        order = positions[is_match].argsort()
        starts = positions[is_match][order]
        other_starts = other_positions[other_indices[is_match]][order]
        gaps = np.diff(starts)
        breaks = np.flatnonzero((gaps != np.diff(other_starts)) | (gaps > self.width))
        first = np.append(0, breaks + 1)
        last = np.append(breaks, match_count - 1)
        lengths = starts[last] - starts[first] + self.width
        spans = zip(
            starts[first].tolist(), other_starts[first].tolist(), lengths.tolist()
        )
        return match_count / (len(keys) + len(other_keys) - match_count), list(spans)

    @cached_property
    def _occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys that distinguish repeated occurrences of a hash, and their positions."""
        order = self.hashes.argsort(kind="stable")
        hashes = self.hashes[order]
        occurrence_ranks = np.arange(len(hashes)) - np.searchsorted(hashes, hashes)
        return hashes + occurrence_ranks.astype(np.uint64), self.positions[order]


@dataclass(frozen=True)
class ClosedSyncmers:
    """Closed syncmer scheme with k-mer (anchor) length ``k`` and s-mer length ``s``."""

    k: int = 16
    s: int = 5

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("s must be positive and less than k")

    def positions(self, symbols: np.ndarray) -> np.ndarray:
        """Return the start positions of the closed syncmers in an array of uint32 symbols."""
        if len(symbols) < self.k:
            return np.empty(0, np.int32)
        smer_hashes = np.zeros(len(symbols) - self.s + 1, np.uint32)
        for offset in range(self.s):
            smer_hashes += symbols[offset : offset + len(smer_hashes)]
            smer_hashes *= _HASH_MULTIPLIER_32
        minima = smer_hashes
        window_size = 1
        smers_per_kmer = self.k - self.s + 1
        while window_size < smers_per_kmer:
            shift = min(window_size, smers_per_kmer - window_size)
            minima = np.minimum(minima[:-shift], minima[shift:])
            window_size = window_size + shift
        is_syncmer = (minima == smer_hashes[: len(minima)]) | (
            minima == smer_hashes[smers_per_kmer - 1 :]
        )
        return np.flatnonzero(is_syncmer).astype(np.int32)

    def anchors(self, text: str | None) -> Anchors:
        """Compute a text's anchors. If it is empty or too short for a syncmer, hash it as one anchor."""
        symbols = code_points(text or "")
        positions = self.positions(symbols)
        if not len(positions):
            text_hash = np.array([xxh3_64_intdigest(symbols.tobytes())], np.uint64)
            return Anchors(np.zeros(1, np.int32), text_hash, len(symbols))
        hashes = np.einsum(
            "ij,j", sliding_window_view(symbols, self.k)[positions], self._weights
        )
        return Anchors(
            positions,
            (hashes ^ (hashes >> np.uint64(32))) * _HASH_MULTIPLIER_64,
            self.k,
        )

    @cached_property
    def _weights(self) -> np.ndarray:
        return np.array(
            [xxh3_64_intdigest(b"", offset) | 1 for offset in range(self.k)], np.uint64
        )


def with_fingerprints(
    docs: DataFrame, scheme: ClosedSyncmers = ClosedSyncmers()
) -> DataFrame:
    """Add ``anchor_positions``, ``anchor_hashes`` and their digest, ``fingerprint``, for ``text``.

    Identical texts get identical values, and null is treated as empty. ID columns are not used.
    """

    def compute_fingerprint(text: str | None) -> tuple:
        anchors = scheme.anchors(text)
        return anchors.digest, anchors.positions, anchors.hashes.view(np.int64)

    schema = (
        "fingerprint string, anchor_positions array<int>, anchor_hashes array<bigint>"
    )
    return with_struct_fields(
        docs, make_row_udf(docs.sparkSession, compute_fingerprint, schema)("text")
    )


def with_matches(
    docs: DataFrame,
    comparison_cols: dict[str, str],
    scheme: ClosedSyncmers = ClosedSyncmers(),
) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and compare it with other text columns in the same row.

    ``comparison_cols`` maps each output column to the text column to compare against. Each output
    holds that text's ``fingerprint``, the similarity (``likeness``, 0 to 1) and the shared ``spans``;
    see :meth:`Anchors.match`. Null is treated as empty, and identical texts have similarity 1.
    """

    def compare_texts(text: str | None, *other_texts: str | None) -> tuple:
        anchors = scheme.anchors(text)
        other_anchors = map(scheme.anchors, other_texts)
        return anchors.digest, *(
            (other.digest, *anchors.match(other)) for other in other_anchors
        )

    schema = ", ".join(
        [
            "fingerprint string",
            *(f"`{name}` {_MATCH_SCHEMA}" for name in comparison_cols),
        ]
    )
    return with_struct_fields(
        docs,
        make_row_udf(docs.sparkSession, compare_texts, schema)(
            "text", *comparison_cols.values()
        ),
    )
