"""Row numbers and running aggregates over groups that are too large for one task.

A plain window shuffles a whole group to one task. These operators split the group into consecutive
blocks, process each block independently, and propagate only one summary row per block across the group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quarterlens.functions import with_sql_columns, aggregate_by
from quarterlens.sources.storage import checkpoint
from quarterlens.sources.tables import create_local_dataframe


class IndexedRows(NamedTuple):
    """A DataFrame with a ``row_index`` column, and its row count."""

    rows: DataFrame
    total: int


def assign_row_index(df: DataFrame, order: Sequence[str]) -> IndexedRows:
    """Add a contiguous, zero-based ``row_index`` following ``order``, which must be a total ordering.

    The rows are range-sorted, numbered within each partition and offset by the sizes of the
    preceding partitions. Range bounds are sampled, so the sorted rows are checkpointed to ensure
    that a retried task sees the same rows. One count per partition is collected to the driver.
    """
    sorted_df = with_sql_columns(
        df.orderBy(*order),
        _block="spark_partition_id()",
        _id="monotonically_increasing_id()",
    )
    sorted_df = checkpoint(sorted_df)
    block_stats = sorted(
        aggregate_by(
            sorted_df, ["_block"], first_id="min(_id)", size="count(*)"
        ).collect()
    )
    start_indices = [0, *accumulate(block.size for block in block_stats)]
    offsets = [
        (block["_block"], start - block.first_id)
        for block, start in zip(block_stats, start_indices)
    ]
    joined_df = sorted_df.join(
        F.broadcast(
            create_local_dataframe(
                df.sparkSession, offsets, "_block INT, _shift BIGINT"
            )
        ),
        "_block",
    )
    return IndexedRows(
        with_sql_columns(joined_df, row_index="_id + _shift").drop(
            "_block", "_id", "_shift"
        ),
        start_indices[-1],
    )


def assign_range_blocks(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Add a ``block`` ID that is non-decreasing in ``order``. Bounds are sampled quantiles, so blocks are balanced.

    The result is checkpointed so that all downstream consumers see the same bounds.
    """
    return checkpoint(
        with_sql_columns(df.repartitionByRange(*order), block="spark_partition_id()")
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: str, block: str, amounts: Sequence[str]
) -> DataFrame:
    """Add the inclusive running total ``<amount>_so_far`` and the total ``<amount>_total`` per group of ``keys``.

    ``order`` and ``block`` are SQL expressions; ``block`` must be non-decreasing in ``order``.
    """
    df = with_sql_columns(df, _block=block)
    block_totals_df = aggregate_by(
        df, [*keys, "_block"], **{name: f"sum({name})" for name in amounts}
    )
    unbounded_window = _block_order_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    initial_state_df = block_totals_df.withColumns(
        {
            **{
                name: F.sum(name).over(_preceding_blocks_window(keys))
                for name in amounts
            },
            **{f"{name}_total": F.sum(name).over(unbounded_window) for name in amounts},
        }
    )
    running_totals = {f"{name}_so_far": F.sum(name) for name in amounts}
    group_totals = {f"{name}_total": F.first(f"{name}_total") for name in amounts}
    return _accumulate_within_blocks(
        df, initial_state_df, keys, order, {**running_totals, **group_totals}
    )


def forward_fill_by_block(
    df: DataFrame, keys: Sequence[str], order: str, block: str, column: str
) -> DataFrame:
    """Forward-fill nulls in ``column`` within each group of ``keys``.

    ``order`` and ``block`` are SQL expressions; ``block`` must be non-decreasing in ``order``.
    """
    df = with_sql_columns(df, _block=block)
    last_value_expr = f"max_by({column}, {order}) FILTER (WHERE {column} IS NOT NULL)"
    block_last_values_df = aggregate_by(
        df, [*keys, "_block"], **{column: last_value_expr}
    )
    last_non_null = F.last(column, ignorenulls=True)
    initial_state_df = block_last_values_df.withColumn(
        column, last_non_null.over(_preceding_blocks_window(keys))
    )
    return _accumulate_within_blocks(
        df, initial_state_df, keys, order, {column: last_non_null}
    )


def _block_order_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("_block")


def _preceding_blocks_window(keys: Sequence[str]) -> WindowSpec:
    return _block_order_window(keys).rowsBetween(Window.unboundedPreceding, -1)


def _accumulate_within_blocks(
    df: DataFrame,
    initial_state_df: DataFrame,
    keys: Sequence[str],
    order: str,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Compute running aggregates per block, starting from an initial state row that summarizes all preceding blocks."""
    combined_df = with_sql_columns(df, _opening="false").unionByName(
        with_sql_columns(initial_state_df, _opening="true"), allowMissingColumns=True
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(
        F.desc("_opening"), F.expr(order)
    )
    cumulative_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    result_df = combined_df.withColumns(
        {
            name: aggregate.over(cumulative_window)
            for name, aggregate in aggregates.items()
        }
    )
    return result_df.filter("NOT _opening").drop("_opening", "_block")
