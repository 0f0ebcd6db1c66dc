"""Split a text into hashed units for deduplication, and remove duplicate spans from it.

Words are split on whitespace and normalized with case folding and Unicode NFC. Units and duplicate
spans are half-open ranges of word indices.
"""

import re
import struct
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate, pairwise, takewhile
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_128_digest, xxh32_intdigest

from castlake.llm.syncmers import ClosedSyncmers

_WORD = re.compile(r"\S+")
_DIGEST_STRUCT = struct.Struct(">qi")
_SELECTOR_WORDS = 2


@dataclass(frozen=True)
class RepeatRules:
    """Thresholds for detecting duplicate text.

    Each non-blank line, each paragraph and the whole text is a unit, and a unit that occurs twice is
    a duplicate. Lines of up to ``chance_words`` words are the exception: unrelated texts share them
    by chance, so they must occur ``boilerplate_count`` times in the corpus.

    To detect passages embedded in other lines, about 2 in ``window_words`` of the sliding windows of
    that many words are also units, selected by content. A passage of twice that length always
    contains one. With ``window_words=None`` only whole lines are compared.
    """

    chance_words: int = 2
    boilerplate_count: int = 10
    window_words: int | None = 25


class TextUnit(NamedTuple):
    digest: tuple[int, int]
    start: int
    end: int
    needed: int


def normalize_words(text: str) -> list[str]:
    return _normalize_text(text).split()


def extract_units(text: str, rules: RepeatRules) -> list[TextUnit]:
    """Return a text's units sorted by start, each with the occurrence count ``needed`` for removal."""
    lines = _normalize_lines(text)
    words = [word for line in lines for word in line]
    line_offsets = list(accumulate(map(len, lines), initial=0))
    paragraphs = pairwise(
        [
            0,
            *(offset for offset, line in zip(line_offsets, lines) if not line),
            len(words),
        ]
    )
    ranges = {*pairwise(line_offsets), *paragraphs, (0, len(words))}
    if rules.window_words:
        word_hashes = np.fromiter(map(xxh32_intdigest, words), np.uint32, len(words))
        starts = ClosedSyncmers(rules.window_words, _SELECTOR_WORDS).positions(
            word_hashes
        )
        ranges.update((start, start + rules.window_words) for start in starts.tolist())

    # A whole-text match is a duplicate however short it is, so hash it differently from a line.
    is_short = 0 < len(words) <= rules.chance_words
    units = [TextUnit(_digest(["", *words]), 0, len(words), 2)] if is_short else []
    for start, end in sorted(ranges):
        if start < end:
            min_count = (
                2 if end - start > rules.chance_words else rules.boilerplate_count
            )
            units.append(TextUnit(_digest(words[start:end]), start, end, min_count))
    return units


def first_units(text: str | None, rules: RepeatRules) -> list[tuple[int, ...]]:
    """Return the first occurrence of each distinct unit, with its count in the text."""
    by_digest: dict[tuple, tuple] = {}
    for digest, start, end, min_count in extract_units(text or "", rules):
        seen = by_digest.get(digest)
        by_digest[digest] = (
            (*seen[:-1], seen[-1] + 1) if seen else (*digest, start, end, min_count, 1)
        )
    return list(by_digest.values())


def chained(repeats: Iterable[dict]) -> list[dict]:
    """Merge duplicate spans that are contiguous in both this text and the source (owner) text."""

    def alignment_key(repeat: dict) -> tuple:
        return (
            repeat["owner_rank"],
            repeat["owner_hash"],
            repeat["owner_start"] - repeat["start"],
        )

    merged: list[dict] = []
    for repeat in sorted(
        repeats, key=lambda repeat: (alignment_key(repeat), repeat["start"])
    ):
        if (
            merged
            and alignment_key(merged[-1]) == alignment_key(repeat)
            and repeat["start"] <= merged[-1]["end"]
        ):
            merged[-1]["end"] = max(merged[-1]["end"], repeat["end"])
        else:
            merged.append(dict(repeat))
    return merged


def surroundings(text: str, ranges: list[dict], rules: RepeatRules) -> list[tuple]:
    """Return each range with enough context on both sides to cover any undetected duplicate words."""
    words = normalize_words(text)
    context_size = rules.window_words or 0
    contexts = []
    for word_range in ranges:
        start = word_range["owner_start"]
        end = word_range["owner_end"]
        before = words[max(0, start - context_size) : start]
        after = words[end : end + context_size]
        contexts.append((start, end, " ".join(before), " ".join(after)))
    return contexts


def cut(
    text: str | None,
    repeats: list[dict] | None,
    echoes: list[dict] | None,
    rules: RepeatRules,
) -> tuple | None:
    """Return the deduplicated text and the removed spans as code point ranges in the original.

    Each cross-document duplicate in ``repeats`` is first extended over words matching its source
    context. If still shorter than a window, it is trimmed to whole lines, since an adjacent word may
    match by chance. ``echoes`` are the first occurrences of units duplicated within this text. Their
    later occurrences are also removed, except where they overlap the first.
    """
    if text is None:
        return None
    lines, ranges = _normalize_lines(text), []
    words = [word for line in lines for word in line]
    line_offsets = list(accumulate(map(len, lines), initial=0))
    for repeat in repeats or ():
        start, end = repeat["start"], repeat["end"]
        before = repeat["before"].split()
        after = repeat["after"].split()
        start -= _common_prefix_length(
            reversed(words[max(0, start - len(before)) : start]), reversed(before)
        )
        end += _common_prefix_length(words[end : end + len(after)], after)
        if end - start < (rules.window_words or 0):
            start, end = (
                line_offsets[bisect_left(line_offsets, start)],
                line_offsets[bisect_right(line_offsets, end) - 1],
            )
        ranges.append((start, end))
    repeated_ranges = {
        (occurrence["start"], occurrence["end"]) for occurrence in echoes or ()
    }
    first_by_digest: dict[tuple, TextUnit] = {}
    for unit in extract_units(text, rules) if repeated_ranges else ():
        first = first_by_digest.setdefault(unit.digest, unit)
        if first is not unit and (first.start, first.end) in repeated_ranges:
            ranges.append((max(unit.start, first.end), unit.end))

    spans = _to_character_spans(text, _merge_ranges(ranges))
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return (
        "".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2])),
        spans,
    )


def _digest(words: list[str]) -> tuple[int, int]:
    """Hash words to 96 bits, enough to make a collision unlikely among a trillion units."""
    return _DIGEST_STRUCT.unpack_from(xxh3_128_digest(" ".join(words)))


def _normalize_text(text: str) -> str:
    return unicodedata.normalize("NFC", text.casefold())


def _normalize_lines(text: str) -> list[list[str]]:
    return [line.split() for line in _normalize_text(text).split("\n")]


def _common_prefix_length(left: Iterable[str], right: Iterable[str]) -> int:
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(left, right)))


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _to_character_spans(text: str, ranges: list[list[int]]) -> list[tuple[int, int]]:
    """Map word ranges to character spans with whitespace on one side, leaving a newline if possible."""
    offsets = [
        0,
        *(offset for word in _WORD.finditer(text) for offset in word.span()),
        len(text),
    ]
    gaps = list(zip(offsets[::2], offsets[1::2]))
    spans = []
    for start, end in ranges:
        before, after = gaps[start], gaps[end]
        more_newlines_after = text.count("\n", *after) > text.count("\n", *before)
        include_gap_before = start > 0 and (more_newlines_after or end == len(gaps) - 1)
        spans.append(
            (before[0], after[0]) if include_gap_before else (before[1], after[1])
        )
    return spans
