"""Salted joins for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quarterlens.functions import with_sql_columns

SALT = "_salt"
_NUM_SALT_BUCKETS = 256


def with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    """Add a ``SALT`` column that distributes a key's rows across buckets by hashing the ``salt_by`` column."""
    return with_sql_columns(
        df, **{SALT: f"pmod(xxhash64({salt_by}), {_NUM_SALT_BUCKETS})"}
    )


def salted_left_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join a lookup table that is unique on ``join_keys``, salting by the ``salt_by`` column to spread hot keys.

    Lookup rows are replicated only for the salt values that occur, so rare keys add no extra cost.
    """
    salted = with_salt(df, salt_by)
    salted_lookup = (
        salted.select(*join_keys, SALT).distinct().join(lookup, list(join_keys))
    )
    return salted.join(salted_lookup, [*join_keys, SALT], "left").drop(SALT)
