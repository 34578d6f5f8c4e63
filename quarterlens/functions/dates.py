"""Helpers for calendar quarters and UTC timestamps.

A quarter is identified by a label, ``2023Q3``, or by a number, ``4 * year + quarter - 1``, which turns
offsets such as "a year later" into integer addition.
"""

from __future__ import annotations

import re
from datetime import date

QUARTERS_PER_YEAR = 4


def quarter_number(date_expr: str) -> str:
    """Return the quarter number for a date."""
    return f"(4 * year({date_expr}) + quarter({date_expr}) - 1)"


def quarter_label(date_expr: str) -> str:
    """Return the quarter label for a date."""
    return f"concat(year({date_expr}), 'Q', quarter({date_expr}))"


def quarter_number_to_label(number: str) -> str:
    """Convert a quarter number to its label."""
    return f"concat(({number}) div 4, 'Q', ({number}) % 4 + 1)"


def quarter_label_to_number(label: str) -> str:
    """Convert a quarter label to its number, or null if the label is malformed."""
    return f"IF({label} RLIKE r'^[0-9]{{4}}Q[1-4]\\z', 4 * int(left({label}, 4)) + int(right({label}, 1)) - 1, NULL)"


def shift_quarter(label: str, quarters: int = QUARTERS_PER_YEAR) -> str:
    """Shift a quarter label forward by ``quarters`` (one year by default)."""
    return quarter_number_to_label(f"{quarter_label_to_number(label)} + {quarters}")


def last_day_of_quarter(number: str) -> str:
    """Return the last calendar day of the quarter with the given number."""
    return f"last_day(make_date(int(({number}) div 4), 3 * (({number}) % 4 + 1), 1))"


def date_literal(day: date) -> str:
    """Format a Python date as a SQL date literal."""
    return f"DATE '{day.isoformat()}'"


def utc_midnight(day: date) -> str:
    """Return a timestamp literal for midnight UTC on a date, regardless of the session time zone."""
    return f"TIMESTAMP '{day.isoformat()} 00:00:00Z'"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    return f"timestamp_seconds(3600 * floor(unix_seconds({timestamp}) / 3600))"


def quarter_of(day: date, offset: int = 0) -> str:
    """Return the quarter label for a Python date, shifted by ``offset`` quarters, as plain text rather than SQL."""
    year, quarter = divmod(4 * day.year + (day.month - 1) // 3 + offset, 4)
    return f"{year}Q{quarter + 1}"


def first_day_of(label: str) -> date:
    """Return the first day of a quarter such as ``2023Q3`` as a Python date."""
    match = re.fullmatch(r"([0-9]{4})Q([1-4])", label)
    if not match:
        raise ValueError(f"a quarter is written like 2023Q3, not {label!r}")
    return date(int(match[1]), 3 * int(match[2]) - 2, 1)
