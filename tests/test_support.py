"""Test that the shared row assertion helpers detect mismatches."""

import math

import pytest

from tests.support import INF, assert_matches_sql, assert_rows, write_tables


@pytest.mark.parametrize(
    ("actual", "expected"),
    [
        ([1.0], [1.00001]),
        ([1.0], [None]),
        ([INF], [-INF]),
        ([math.nan], [math.nan]),
        ([1.0, 1.0], [1.0]),
        ([], [1.0]),
    ],
)
def test_assert_rows_fails_on_row_mismatch(frame, actual, expected):
    with pytest.raises(AssertionError):
        assert_rows(frame("x DOUBLE", zip(actual)), zip(expected))


def test_assert_matches_sql_fails_on_type_mismatch(frame, tmp_path):
    with pytest.raises(AssertionError):
        assert_matches_sql(
            frame("x INT", [(1,)]), write_tables(tmp_path), "SELECT 1::BIGINT AS x"
        )
