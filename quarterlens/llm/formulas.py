"""SQL expression builders for text and arrays, shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from quarterlens.functions import string

# A word is a run of characters other than ASCII whitespace, matching ``bytes.split``.
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: str) -> str:
    """Return SQL that splits ``text`` into words. Null yields an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {string(_WORD_PATTERN)}, 0)"


def utf8(text: str) -> str:
    """Return SQL that encodes ``text`` as UTF-8 bytes. Null yields an empty binary value."""
    return f"CAST(coalesce({text}, '') AS BINARY)"


def let(body: str, /, **bindings: str) -> str:
    """Return SQL that evaluates each binding once, in order, and exposes it by name to later bindings and ``body``.

    An expression inlined into a lambda would be re-evaluated for every array element.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def prefix_scan(values: str, combine: Callable[[str, str], str]) -> str:
    """Return SQL for the running sums or maxima of a named, non-empty array of non-negative numbers.

    Each pass doubles the range that an element covers, so the cost is O(n log n). Appending
    to an accumulator would copy the array at every step.
    """
    combined = combine("own", "coalesce(get(so_far, place - shiftleft(1, pass)), 0)")
    passes = f"sequence(0, CAST(log2(size({values})) AS INT))"
    return f"aggregate({passes}, {values}, (so_far, pass) -> transform(so_far, (own, place) -> {combined}))"
