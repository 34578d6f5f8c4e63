"""String helpers for parsing numbers, normalizing metric names and handling row keys."""

from __future__ import annotations

from quarterlens.functions import double, string

# Characters allowed in a decimal number. A plain cast would also accept "NaN", "Infinity", "1d" and "0x1p3".
_NUMERIC_CHARS_PATTERN = r"^[0-9.eE +-]++\z"

# Matches a grid cell that starts with a minus sign, or contains only digits and dots with at least one digit.
_NUMERIC_CELL_PATTERN = r"^(?:-|\.*+[0-9][0-9.]*+\z)"

# Multipliers for the magnitude suffixes of scraped values, in order of precedence.
MAGNITUDES = {"B": 1e9, "M": 1e6, "K": 1e3}

_DATE_SUFFIX_LENGTH = len("-YYYY-MM-DD")


def parse_number(text: str) -> str:
    """Parse a decimal number as a double, returning null for any other text."""
    # Adding 0 normalizes -0 to 0; streaming state compares bitwise and would treat them as distinct.
    return f"IF({text} RLIKE {string(_NUMERIC_CHARS_PATTERN)}, try_cast({text} AS DOUBLE) + 0D, NULL)"


def parse_cell_number(text: str) -> str:
    """Parse a statement cell that may contain ``$``, spaces and a decimal comma.

    Most cells are plain numbers and skip the cleanup.
    """
    cleaned = f"translate({text}, ',$ ', '.')"
    return f"coalesce({parse_number(text)}, {parse_number(cleaned)})"


def is_missing_value(token: str) -> str:
    """Check whether a scraped value is null or contains a missing-value marker."""
    return f"({token} IS NULL OR contains({token}, 'N/A') OR contains({token}, 'NaN'))"


def parse_scaled_number(token: str) -> str:
    """Parse a scraped value such as ``25M``, ``-1.5B`` or ``>0``, returning null if it is invalid."""
    when_clauses = " ".join(
        f"WHEN contains({token}, '{suffix}') THEN {parse_number(f'replace({token}, {string(suffix)})')} * {double(scale)}"
        for suffix, scale in MAGNITUDES.items()
    )
    return f"CASE WHEN {token} = '>0' THEN 0D {when_clauses} ELSE {parse_number(token)} END"


def is_numeric_cell(token: str) -> str:
    """Check whether a grid cell is a numeric value rather than a title."""
    return f"({token} RLIKE {string(_NUMERIC_CELL_PATTERN)})"


def metric_name(title: str) -> str:
    """Normalize a line item title to a column name: ``SG&A Expenses`` becomes ``sgandaexpenses``."""
    return f"translate(lower(replace({title}, '&', 'and')), ' ,.-/()', '')"


def report_key(source_name: str, report_date: str) -> str:
    """Build the report store key, ``NAME-YYYY-MM-DD``."""
    return f"concat({source_name}, '-', string({report_date}))"


def source_name_of(key: str) -> str:
    """Extract the company name from a report key. The key may be space-padded and the name may contain hyphens."""
    return f"left(rtrim({key}), length(rtrim({key})) - {_DATE_SUFFIX_LENGTH})"


def row_label(quarter: str, ticker: str) -> str:
    """Build the label for a stock in a quarter, ``2023Q3_TICKER``, or null if the ticker is null."""
    return f"concat({quarter}, '_', {ticker})"
