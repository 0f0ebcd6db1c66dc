"""Language-agnostic document statistics for separating prose from low-quality text."""

import math
import unicodedata
from collections import Counter
from functools import cache

import numpy as np

from castlake.llm.workers import code_points

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_words",
    "upper_case_letters",
    "digits",
    "sentence_marks",
    "other_symbols",
    "short_words",
    "plain_words",
    "vocabulary_growth",
    "commonest_word",
    "stuttered_words",
    "repeated_triples",
    "repeated_lines",
    "finished_lines",
)

_SENTENCE_ENDS = ".!?…。！？।؟"
_SENTENCE_MARKS = _SENTENCE_ENDS + ",;:'\"-’“”«»、，"
_LOWER, _UPPER, _DIGIT, _SPACE, _MARK, _SYMBOL = range(6)

# The next Unicode planes contain only ideographs, so higher code points clip to the last entry.
_CLASSIFIED_CODE_POINTS = 0x20001


def text_statistics(text: str | None) -> list[float]:
    """Compute the features in :data:`STATISTICS`: log-scaled sizes, then ratios from 0 to 1.

    Returns all zeros if the text is null or has no words.
    """
    words = (text or "").lower().split()
    if not words:
        return [0.0] * len(STATISTICS)
    class_counts = np.bincount(
        _build_character_class_table().take(code_points(text), mode="clip"), minlength=6
    )
    lower, upper, digits, spaces, punctuation, symbols = class_counts.tolist()
    non_space_count = len(text) - spaces
    word_count = len(words)
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    word_lengths = np.fromiter(map(len, words), np.int32, word_count)
    frequencies = Counter(words)
    trigram_count = max(word_count - 2, 0)
    return [
        math.log(word_count),
        math.log(non_space_count / word_count),
        math.log(word_count / len(lines)),
        upper / max(lower + upper, 1),
        digits / non_space_count,
        punctuation / non_space_count,
        symbols / non_space_count,
        np.count_nonzero(word_lengths <= 3) / word_count,
        sum(map(str.isalpha, words)) / word_count,
        math.log(1 + len(frequencies)) / math.log(1 + word_count),
        (max(frequencies.values()) - 1) / word_count,
        sum(map(str.__eq__, words, words[1:])) / word_count,
        (trigram_count - len(set(zip(words, words[1:], words[2:])))) / word_count,
        1 - len(set(lines)) / len(lines),
        sum(line[-1] in _SENTENCE_ENDS for line in lines) / len(lines),
    ]


@cache
def _build_character_class_table() -> np.ndarray:
    return np.array(
        [_classify_character(chr(code)) for code in range(_CLASSIFIED_CODE_POINTS)],
        np.uint8,
    )


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character in _SENTENCE_MARKS:
        return _MARK
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    return _DIGIT if category[0] == "N" else _SYMBOL
