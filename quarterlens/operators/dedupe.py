"""Deduplication by key.

:func:`deduplicate` uses an aggregation rather than a ranking window, so duplicates are combined before the shuffle
and hot keys cause no skew. When most keys are unique, partial aggregation removes very little and only widens
the rows and causes spills; the other two functions sort instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.functions import identifier, aggregate_by

# Approximate row count at which a key is considered hot, and the corresponding count in the detection sample.
_HOT_KEY_MIN_ROWS = 100_000
_HOT_KEY_MIN_SAMPLES = 100


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, preserving nulls. Tied rows must be exact duplicates."""
    # Avoiding a struct for one column keeps the buffers fixed-width, so Spark can use hash rather than sort aggregation.
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    agg_exprs = {
        name: f"max_by({identifier(name)}, {sort_key})"
        for name in df.columns
        if name not in keys
    }
    return aggregate_by(df, list(keys), **agg_exprs).selectExpr(
        *map(identifier, df.columns)
    )


def deduplicate_small_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like :func:`deduplicate`, but for data with few rows per key."""
    return _deduplicate_by_row_number(df.repartition(*keys), keys, order_by)


def deduplicate_sorted(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], num_partitions: int
) -> DataFrame:
    """Like :func:`deduplicate`, using one shuffle that also produces balanced range partitions sorted by key.

    Only hot keys are pre-aggregated before the shuffle. They are detected by sampling, which does not affect the result.
    """
    key_hash = F.xxhash64(*keys)
    sample_counts = (
        df.select(key_hash.alias("key"))
        .sample(_HOT_KEY_MIN_SAMPLES / _HOT_KEY_MIN_ROWS, seed=0)
        .groupBy("key")
        .count()
    )
    if hot_key_hashes := [
        row.key
        for row in sample_counts.filter(
            F.col("count") >= _HOT_KEY_MIN_SAMPLES
        ).collect()
    ]:
        is_hot_key = key_hash.isin(hot_key_hashes)
        df = df.filter(~is_hot_key).unionByName(
            deduplicate(df.filter(is_hot_key), keys, order_by)
        )
    return _deduplicate_by_row_number(
        df.repartitionByRange(num_partitions, *keys), keys, order_by
    )


def _deduplicate_by_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    return (
        df.withColumn("_place", F.row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )
