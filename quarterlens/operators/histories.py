"""Windows and joins over per-key histories of unbounded length, such as a company's reports with all restatements."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quarterlens.functions import with_sql_columns, aggregate_by
from quarterlens.functions.dates import QUARTERS_PER_YEAR
from quarterlens.operators.ordering import assign_row_index
from quarterlens.operators.skew import salted_left_join

# A history with at most this many rows is processed in a single task.
MAX_UNSPLIT_HISTORY_ROWS = 5000

# Maximum row offset (lag or lead) that a window function may use.
MAX_WINDOW_OFFSET = QUARTERS_PER_YEAR


def get_max_history_length(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group of ``keys``. Only the key columns are read."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


@dataclass(frozen=True)
class Histories:
    """Per-key histories: rows partitioned by ``keys`` and sorted by ``order``, which must be a total ordering.

    If ``block_rows`` is set, histories are split into blocks of that many rows and processed independently.
    Splitting costs an extra sort, so :meth:`sized_for` enables it only if a history is too long for one task.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block_rows: int | None = None

    def sized_for(self, max_length: int) -> Histories:
        """Return a copy that splits histories if needed, keeping both the block size and the block count small."""
        block_rows = (
            max(MAX_UNSPLIT_HISTORY_ROWS, math.isqrt(max_length))
            if max_length > MAX_UNSPLIT_HISTORY_ROWS
            else None
        )
        return Histories(self.keys, self.order, block_rows)

    def left_join(
        self, df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Left join a lookup table that is unique on ``join_keys``, salting long histories to avoid skew."""
        if self.block_rows is None:
            return df.join(lookup_df, list(join_keys), "left")
        return salted_left_join(
            df, lookup_df, join_keys, salt_by=f"struct({', '.join(self.order)})"
        )

    def apply(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame, WindowSpec], DataFrame],
        filled: Sequence[str] = (),
    ) -> DataFrame:
        """Apply a transform that adds columns or filters rows using a window over each history.

        The transform may look up to :data:`MAX_WINDOW_OFFSET` rows back or ahead. For the ``filled`` columns it may
        also forward-fill from any distance and check whether the history has a non-null value. Each block is
        padded with the few rows it needs from other blocks, so splitting does not change the result.
        """
        if self.block_rows is None:
            return transform(df, Window.partitionBy(*self.keys).orderBy(*self.order))
        indexed_df = assign_row_index(df, [*self.keys, *self.order]).rows
        block_range_expr = f"sequence((row_index - {MAX_WINDOW_OFFSET}) div {self.block_rows}, (row_index + {MAX_WINDOW_OFFSET}) div {self.block_rows})"
        blocks_df = indexed_df.selectExpr("*", f"explode({block_range_expr}) AS _block")
        if filled:
            blocks_df = blocks_df.unionByName(
                indexed_df.join(self._fill_sources(indexed_df, filled), "row_index")
            )
        result_df = transform(
            blocks_df, Window.partitionBy("_block", *self.keys).orderBy("row_index")
        )
        return result_df.filter(f"_block = row_index div {self.block_rows}").drop(
            "_block", "row_index"
        )

    def _fill_sources(self, indexed_df: DataFrame, filled: Sequence[str]) -> DataFrame:
        """Return ``_block, row_index`` for the extra rows that each block needs for forward-filling.

        For each column, this is the last non-null row before the padded block, falling back to any non-null row.
        """
        last_non_null_df = aggregate_by(
            with_sql_columns(
                indexed_df,
                _block=f"(row_index + {MAX_WINDOW_OFFSET}) div {self.block_rows}",
            ),
            [*self.keys, "_block"],
            _first_row="min(row_index)",
            **{name: f"max(IF({name} IS NULL, NULL, row_index))" for name in filled},
        )
        block_window = Window.partitionBy(*self.keys).orderBy("_block")
        preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
        unbounded_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        source_indices = F.array(
            *(
                F.coalesce(
                    F.max(name).over(preceding_window),
                    F.max(name).over(unbounded_window),
                )
                for name in filled
            )
        )
        # A history's first summary row also covers the block where the history starts, which may be an earlier one.
        first_target_block = F.coalesce(
            F.lag("_block").over(block_window) + 1,
            F.expr(f"_first_row div {self.block_rows}"),
        )
        return (
            last_non_null_df.select(
                F.array_distinct(source_indices).alias("sources"),
                F.sequence(first_target_block, "_block").alias("served"),
            )
            .selectExpr("explode(served) AS _block", "sources")
            .selectExpr("_block", "explode(sources) AS row_index")
            .filter(
                f"row_index - _block * {self.block_rows} NOT BETWEEN {-MAX_WINDOW_OFFSET} AND {self.block_rows + MAX_WINDOW_OFFSET - 1}"
            )
        )
