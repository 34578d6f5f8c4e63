"""Character, word and repetition counts that the quality operators use to compute their features."""

from __future__ import annotations

import unicodedata
from collections import Counter
from operator import eq
from typing import NamedTuple

import numpy as np

_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_SENTENCE_TERMINATORS = ".?…。？"
_REPEAT_WINDOW = 5


class TextCounts(NamedTuple):
    """One array per count, with one element per line or per text. The first eight fields count code points.

    ``echoes`` counts words that repeat the preceding word on the same line.
    """

    spaces: np.ndarray
    symbols: np.ndarray
    stops: np.ndarray
    exclamations: np.ndarray
    capitals: np.ndarray
    other_letters: np.ndarray
    digits: np.ndarray
    other_marks: np.ndarray
    word_chars: np.ndarray
    words: np.ndarray
    echoes: np.ndarray
    lines: np.ndarray
    finished_lines: np.ndarray
    repeated_lines: np.ndarray


_SPACE, _SYMBOL, _STOP, _EXCLAMATION, _CAPITAL, _LETTER, _DIGIT, _MARK = _CLASSES = (
    range(8)
)


def count_lines(texts: list[bytes]) -> tuple[TextCounts, np.ndarray]:
    """Return the counts for each non-blank line, and the index of the text that each line belongs to."""
    joined = b"".join(text + b"\n" for text in texts).decode(errors="replace")
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.int32)
    class_lookup = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(class_lookup)
    class_lookup[distinct_code_points] = [
        _classify_char(chr(code_point)) for code_point in distinct_code_points
    ]
    classes = class_lookup.astype(np.uint8)[code_points]

    line_ends = np.flatnonzero(code_points == ord("\n"))
    line_indices = np.repeat(np.arange(len(line_ends)), np.diff(line_ends, prepend=-1))
    flat_counts = np.bincount(
        line_indices * len(_CLASSES) + classes, minlength=len(line_ends) * len(_CLASSES)
    )
    class_counts = flat_counts.reshape(-1, len(_CLASSES)).T
    word_ends = np.flatnonzero((classes[:-1] != _SPACE) & (classes[1:] == _SPACE))
    word_counts = np.diff(np.searchsorted(word_ends, line_ends), prepend=0)
    has_words = word_counts > 0
    last_class = classes[word_ends[np.cumsum(word_counts)[has_words] - 1]]

    is_duplicate = []
    consecutive_repeats = []
    text_indices = []
    for text_index, text in enumerate(texts):
        lines, first_seen = text.split(b"\n"), {}
        is_duplicate += [
            first_seen.setdefault(line, line_index) != line_index
            for line_index, line in enumerate(lines)
        ]
        consecutive_repeats += [
            sum(map(eq, words, words[1:])) for words in map(bytes.split, lines)
        ]
        text_indices += [text_index] * len(lines)
    counts = TextCounts(
        *class_counts[:, has_words],
        word_chars=class_counts[_SYMBOL:, has_words].sum(axis=0),
        words=word_counts[has_words],
        echoes=np.array(consecutive_repeats, np.int64)[has_words],
        lines=np.ones(len(last_class), bool),
        finished_lines=(last_class == _STOP) | (last_class == _EXCLAMATION),
        repeated_lines=np.array(is_duplicate, bool)[has_words],
    )
    return counts, np.array(text_indices, np.int64)[has_words]


def sum_by_text(
    counts: TextCounts, text_indices: np.ndarray, num_texts: int
) -> TextCounts:
    """Sum the per-line counts for each text."""
    return TextCounts(
        *(
            np.bincount(text_indices, count, num_texts).astype(np.int64)
            for count in counts
        )
    )


def count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a 5-gram that occurs more than once in the text."""
    ngrams = list(zip(*(words[offset:] for offset in range(_REPEAT_WINDOW))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(ngram_counts.__getitem__, ngrams), np.int64) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(_REPEAT_WINDOW))))


def _classify_char(char: str) -> int:
    for chars, char_class in (
        (_SPACES, _SPACE),
        (_SYMBOLS, _SYMBOL),
        (_SENTENCE_TERMINATORS, _STOP),
        ("!！", _EXCLAMATION),
    ):
        if char in chars:
            return char_class
    category = unicodedata.category(char)
    return (
        _CAPITAL
        if category == "Lu"
        else {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _MARK)
    )
