"""Document fingerprinting by winnowing, implemented as SQL expressions that need no shuffle.

Each word n-gram is hashed, and the minimum hash in each sliding window is added to the fingerprint (the
rightmost on a tie). Two texts that share ``ngram_size + window_size - 1`` consecutive words therefore share
a hash positioned inside that passage, while overlaps shorter than ``ngram_size`` words never match.
About 2 / (window_size + 1) of the hashes are kept. See Schleimer, Wilkerson and Aiken, SIGMOD 2003.
"""

from __future__ import annotations

from quarterlens.functions import string
from quarterlens.llm.formulas import let

# Case, spacing and punctuation are ignored. Kana and Han are written without spaces, so each character is a word.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}&&[^\x{3040}-\x{9FFF}]]+|[\x{3040}-\x{9FFF}]"

_MAX_GRAM = 32


def fingerprint(text: str, ngram_size: int = 5, window_size: int = 8) -> str:
    """Build SQL for a text's fingerprint: an ordered array of ``hash`` and ``position`` (0-based word offset).

    A text with fewer than ``ngram_size`` words is treated as one n-gram, and one with fewer than
    ``window_size`` n-grams as one window. Nulls and texts without words produce an empty fingerprint.
    """
    if not 1 <= ngram_size <= _MAX_GRAM or window_size < 1:
        raise ValueError(f"gram must be 1 to {_MAX_GRAM} and window at least 1")
    min_positions = _window_minima("grams", window_size)
    selected_hashes = f"transform(array_distinct({min_positions}), k -> struct(grams[k] AS hash, k AS position))"
    return let(
        f"IF(size(hashes) = 0, array(), {let(selected_hashes, grams=_rolling_hashes('hashes', ngram_size))})",
        hashes=f"transform(regexp_extract_all(lower(coalesce({text}, '')), {string(_WORD_PATTERN)}, 0), w -> xxhash64(w))",
    )


def jaccard_similarity(left: str, right: str) -> str:
    """Build SQL for the Jaccard similarity of two fingerprints' hashes. Two empty fingerprints score 1."""
    intersection_size, union_size = (
        f"size({op}({left}.hash, {right}.hash))"
        for op in ("array_intersect", "array_union")
    )
    return f"coalesce(try_divide({intersection_size}, {union_size}), 1D)"


def format_fingerprint(fingerprint_expr: str) -> str:
    """Build SQL that formats a fingerprint as comma-separated ``HASH:position`` entries with hexadecimal hashes."""
    return f"array_join(transform({fingerprint_expr}, mark -> concat(hex(mark.hash), ':', mark.position)), ',')"


def _rolling_hashes(hashes: str, ngram_size: int) -> str:
    """Build SQL for the shift-and-xor rolling hash of every n-gram.

    The recurrence ``next = (previous ^ outgoing << ngram_size - 1) << 1 ^ incoming`` is unrolled
    because SQL lambdas carry no state between elements.
    """
    terms = " ^ ".join(
        f"shiftleft(padded[k + {offset}], {ngram_size - 1 - offset})"
        for offset in range(ngram_size)
    )
    padded = f"concat({hashes}, array_repeat(0L, {ngram_size} - size({hashes})))"
    return let(
        f"transform(sequence(0, size(padded) - {ngram_size}), k -> {terms})",
        padded=padded,
    )


def _window_minima(hashes: str, window_size: int) -> str:
    """Build SQL for the position of each window's rightmost minimum.

    Each pass merges pairs of windows, at most doubling their width.
    """
    min_positions = f"sequence(0, size({hashes}) - 1)"
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        offset = f"least({step}, size(best) - 1)"
        slices = f"slice(best, 1, size(best) - {offset}), slice(best, 1 + {offset}, size(best))"
        min_positions = let(
            f"zip_with({slices}, (l, r) -> IF({hashes}[r] <= {hashes}[l], r, l))",
            best=min_positions,
        )
        width += step
    return min_positions
