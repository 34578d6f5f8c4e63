"""Detect and redact personally identifiable information (PII) using only SQL functions, without a shuffle.

Regular expressions find candidate spans, checksums and range checks validate them, and context words raise
or lower their score. The patterns are possessive or bounded, so long runs of letters or digits match in
linear time without overflowing the stack.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quarterlens.functions import with_sql_columns, double, string
from quarterlens.llm.formulas import let, prefix_scan

_CONTEXT_CHARS = 40
_CONTEXT_BOOST = 0.35
_CONTEXT_PENALTY = 0.2

# Context words suggesting that a number is a non-personal identifier rather than PII.
_NEGATIVE_CONTEXT_WORDS = (
    "version|release|build|isbn|sku|serial|invoice|order|tracking|part"
)

# Maps each IBAN length to the country codes that use it.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    Attributes:
        kind: label used in spans and in redacted text.
        pattern: Java regular expression that matches candidates.
        confirm: builds a SQL validation predicate from a candidate's SQL name.
        score: base confidence of a validated candidate, before context adjustments.
        context: ``|``-separated context words that boost the score.
    """

    kind: str
    pattern: str
    confirm: Callable[[str], str]
    score: float
    context: str


def _extract_digits(text: str) -> str:
    return f"regexp_replace({text}, '[^0-9]', '')"


def _digit_sum(digits: str, term: str) -> str:
    """Build SQL that sums ``term``, an expression over each ``digit`` and its zero-based index ``place``."""
    terms = (
        f"transform(CAST(split({digits}, '') AS ARRAY<INT>), (digit, place) -> {term})"
    )
    return f"aggregate({terms}, 0, (so_far, term) -> so_far + term)"


def _passes_luhn(text: str) -> str:
    checksum = _digit_sum(
        f"reverse({_extract_digits(text)})",
        "IF(place % 2 = 0, digit, 2 * digit - IF(digit > 4, 9, 0))",
    )
    return f"IF(length({_extract_digits(text)}) BETWEEN 12 AND 19, {checksum} % 10 = 0, false)"


def _passes_mod_97(text: str) -> str:
    rotated = f"replace(concat(substring({text}, 5), left({text}, 4)), ' ')"
    next_remainder = "IF(mark <= '9', rest * 10 + ascii(mark) - 48, rest * 100 + ascii(mark) - 55) % 97"
    return f"length({rotated}) BETWEEN 15 AND 34 AND aggregate(split({rotated}, ''), 0, (rest, mark) -> {next_remainder}) = 1"


def _passes_routing_checksum(text: str) -> str:
    return f"{_digit_sum(text, 'digit * array(3, 7, 1)[place % 3]')} % 10 = 0"


def _has_valid_octets(text: str) -> str:
    return f"forall(split({text}, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, false))"


def _has_phone_length(text: str) -> str:
    return f"length({_extract_digits(text)}) BETWEEN 9 AND 15"


def _is_issued_ssn(text: str) -> str:
    return f"NOT {text} RLIKE '^(000|666|9)|-00-|0000$'"


def _looks_random(text: str) -> str:
    """Build a SQL check for letters, digits and 6+ distinct characters, to exclude words, numbers and placeholders."""
    return f"{text} RLIKE '[0-9]' AND {text} RLIKE '[A-Za-z]' AND size(array_distinct(split({text}, ''))) >= 6"


def _iban_pattern() -> str:
    """Build the IBAN regex.

    Known countries match their exact length, so a match cannot extend into the next word. Other countries
    fall back to a variable-length pattern.
    """
    country_patterns = (
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_LENGTHS.items()
    )
    fallback_pattern = "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"(?=[A-Z]{{2}}[0-9]{{2}})\b(?:{'|'.join((*country_patterns, fallback_pattern))})\b"


_PHONE_WORDS = "phone|telephone|tel|mobile|cell|call|fax"
_CARD_WORDS = "card|credit|debit|visa|mastercard|amex"
_SECRET_WORDS = r"\w*(?:token|secret|password|passwd|pwd|key|credentials?)|auth|authorization|bearer"

# Common card number formats: digits grouped as 4-4-4-4 or 4-6-5.
_CARD_PATTERN = "[2-6][0-9]{3}(?:(?:[ -]?[0-9]{4}){3}|[ -]?[0-9]{6}[ -]?[0-9]{5})"

# Patterns for vendor-prefixed access keys, JSON Web Tokens and PEM private key blocks.
_KEY_PATTERNS = (
    r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    r"\b(?:gh[opsur]_|github_pat_|glpat-|sk-|sk_live_|xox[abprs]-|AIza)[\w-]{20,}+",
    r"\beyJ[\w-]{8,2000}+\.[\w-]{8,}+\.[\w-]{8,}+",
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\s\w+/=]++-----END [A-Z ]{0,20}PRIVATE KEY-----",
)

# PII types identified by format alone: negative context cannot lower their score below the default threshold.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: "true",
        0.9,
        "email|mail|contact|write",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _has_valid_octets,
        0.75,
        "ip|host|server|client|address",
    ),
    Recognizer("card", r"[0-9](?:[ -]?[0-9])++", _passes_luhn, 0.75, _CARD_WORDS),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _has_phone_length, 0.75, _PHONE_WORDS
    ),
)

RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban", _iban_pattern(), _passes_mod_97, 0.8, "iban|bank|account|transfer"
    ),
    # Match a card at either end of a longer digit run (e.g. before its expiry date), since the full run fails Luhn.
    Recognizer(
        "card_number",
        f"(?=[2-6])(?:(?<![0-9][ -]?){_CARD_PATTERN}(?=[ -][0-9])|(?<=[0-9][ -]){_CARD_PATTERN}(?![ -]?[0-9]))",
        _passes_luhn,
        0.6,
        _CARD_WORDS,
    ),
    Recognizer(
        "routing", r"\b[0-9]{9}\b", _passes_routing_checksum, 0.25, "routing|aba|bank"
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        _is_issued_ssn,
        0.55,
        "ssn|social security|taxpayer",
    ),
    Recognizer(
        "local_phone",
        r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        _has_phone_length,
        0.3,
        _PHONE_WORDS,
    ),
    Recognizer(
        "access_key",
        f"(?=[Aegsx-])(?:{'|'.join(_KEY_PATTERNS)})",
        _looks_random,
        0.85,
        _SECRET_WORDS,
    ),
    # Any assigned value is a candidate; it needs a secret-like name nearby to reach the default threshold.
    Recognizer(
        "secret",
        r"""(?<=[=:"' ])(?<=[=:] ?["']?|Bearer )[\w+~!@#$%^&*-][\w+~!@#$%^&*/.=-]{7,}+""",
        _looks_random,
        0.4,
        _SECRET_WORDS,
    ),
)


def with_pii_spans(
    docs: DataFrame,
    threshold: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add or replace ``spans`` with the PII matches that score at least ``threshold``.

    Each span has ``start``, ``end``, ``kind`` and ``score``. Offsets are in code points, and ``end`` is exclusive.
    Spans are sorted by start, then by recognizer order; spans of different kinds may overlap. Each recognizer
    uses its leftmost matches, and substrings of a match that fails validation are not retried. Null and empty
    texts have no spans. Rows are processed independently, so duplicate rows each get their own spans and
    empty input produces empty output.
    """
    return with_sql_columns(
        docs, spans=_find_spans("coalesce(text, '')", threshold, recognizers)
    )


def redact(
    docs: DataFrame,
    threshold: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``. Overlapping spans share one placeholder.

    Texts without PII, null texts and all other columns are unchanged.
    """

    # UTF-32 is fixed-width, so slicing needs no scan from the start. Prepending a BOM preserves a leading U+FEFF.
    def slice_text(start: str, end: str) -> str:
        return f"decode(concat(X'0000FEFF', substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"

    previous_end = "coalesce(get(reach, k - 1), 0)"
    fragment = f"IF(span.start < {previous_end}, '', concat({slice_text(previous_end, 'span.start')}, '[', upper(span.kind), ']'))"
    redacted = let(
        f"concat(array_join(transform(spans, (span, k) -> {fragment}), ''), {slice_text('array_max(ends)', 'length(text)')})",
        wide="encode(text, 'UTF-32')",
        ends="spans.end",
        reach=prefix_scan(
            "ends", lambda current, previous: f"greatest({current}, {previous})"
        ),
    )
    spans = _find_spans("coalesce(text, '')", threshold, recognizers)
    return with_sql_columns(
        docs, text=let(f"IF(size(spans) = 0, text, {redacted})", spans=spans)
    )


def _find_spans(text: str, threshold: float, recognizers: Sequence[Recognizer]) -> str:
    candidate_arrays = ", ".join(
        _score_candidates(text, recognizer, rank)
        for rank, recognizer in enumerate(recognizers)
    )
    sorted_spans = f"sort_array(filter(concat({candidate_arrays}), span -> span.score >= {double(threshold)}))"
    return f"transform({sorted_spans}, s -> struct(s.start AS start, s.end AS end, s.kind AS kind, s.score AS score))"


def _score_candidates(text: str, recognizer: Recognizer, rank: int) -> str:
    """Build SQL for one recognizer's scored spans, with null for candidates that fail validation.

    The matches and the gaps between them cover the whole text, so offsets are cumulative sums of their
    lengths. A candidate's context comes from the gaps on either side of it.
    """

    def has_context(keywords: str) -> str:
        context = f"concat(right(gaps[k], {_CONTEXT_CHARS}), ' ', left(gaps[k + 1], {_CONTEXT_CHARS}))"
        keyword_pattern = string(r"(?i)\b(?:" + keywords + r")\b")
        return f"int({context} RLIKE {keyword_pattern})"

    pattern = string(recognizer.pattern)
    adjustment = f"{double(_CONTEXT_BOOST)} * {has_context(recognizer.context)} - {double(_CONTEXT_PENALTY)} * {has_context(_NEGATIVE_CONTEXT_WORDS)}"
    span = (
        f"struct(ends[k] - length(candidate) AS start, {rank} AS rank, ends[k] AS end, "
        f"{string(recognizer.kind)} AS kind, round(least({double(recognizer.score)} + {adjustment}, 1D), 4) AS score)"
    )
    scored_spans = let(
        f"transform(candidates, (candidate, k) -> IF({recognizer.confirm('candidate')}, {span}, NULL))",
        gaps=f"split({text}, {pattern})",
        strides="transform(candidates, (candidate, k) -> length(gaps[k]) + length(candidate))",
        ends=prefix_scan(
            "strides", lambda current, previous: f"{current} + {previous}"
        ),
    )
    return let(
        f"IF(size(candidates) = 0, array(), {scored_spans})",
        candidates=f"regexp_extract_all({text}, {pattern}, 0)",
    )
