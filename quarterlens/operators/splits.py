"""Train/test splits and cross-validation folds.

Every split is exact and deterministic, regardless of input row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from quarterlens.functions import with_sql_columns, string, aggregate_by
from quarterlens.operators.ordering import assign_row_index

TIME_ORDER = ("date", "ticker")


def train_and_test(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets of a DataFrame with a ``split`` column."""
    return split.filter("split = 'train'"), split.filter("split = 'test'")


def collect_distinct_quarters(rows: DataFrame) -> list[str]:
    """Collect the distinct quarters in ascending order. There are at most four per year, regardless of row count."""
    return sorted(quarter for (quarter,) in rows.select("quarter").distinct().collect())


def quarter_index(quarters: list[str]) -> str:
    """Return a SQL expression for the zero-based index of a row's quarter in ``quarters``."""
    return f"int(array_position(CAST(array({', '.join(map(string, quarters))}) AS ARRAY<STRING>), quarter) - 1)"


def chronological_split_sql(
    quarters: list[str], test_size: float, embargo_quarters: int = 0
) -> str:
    """Return SQL that labels the latest ``test_size`` fraction of quarters ``test`` and earlier ones ``train``.

    Outcomes look a year ahead, so the last training labels overlap the test period. The
    ``embargo_quarters`` just before that period are labeled ``embargo`` and excluded from both sets.
    """
    first_test_index = math.floor((1 - _validate_test_size(test_size)) * len(quarters))

    def is_in_first_quarters(count: int) -> str:
        return f"quarter <= {string(quarters[count - 1])}" if count > 0 else "false"

    return f"""CASE WHEN {is_in_first_quarters(first_test_index - embargo_quarters)} THEN 'train'
                    WHEN {is_in_first_quarters(first_test_index)} THEN 'embargo'
                    ELSE 'test' END"""


def split_chronologically(
    rows: DataFrame, test_size: float, embargo_quarters: int = 0
) -> DataFrame:
    """Add a ``split`` column that assigns the latest whole quarters to the test set."""
    return with_sql_columns(
        rows,
        split=chronological_split_sql(
            collect_distinct_quarters(rows), test_size, embargo_quarters
        ),
    )


def split_off_tail(
    rows: DataFrame, test_size: float, order: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Add ``row_index`` and a ``split`` column that holds out exactly the last ``test_rows`` rows in ``order``."""
    _validate_test_size(test_size)
    indexed, total_rows = assign_row_index(rows, order)
    test_rows = math.ceil(test_size * total_rows)
    return with_sql_columns(
        indexed,
        test_rows=f"{test_rows}L",
        split=f"IF(row_index < {total_rows - test_rows}, 'train', 'test')",
    )


def split_randomly(rows: DataFrame, test_size: float, seed: int) -> DataFrame:
    """Add a ``split`` column that holds out exactly ``test_rows`` rows, sampled by a seeded hash of their keys."""
    hashed = with_sql_columns(rows, _draw=f"xxhash64({seed}L, ticker, quarter)")
    return split_off_tail(hashed, test_size, ["_draw", "ticker", "quarter"]).drop(
        "_draw", "row_index"
    )


def assign_folds(rows: DataFrame, num_folds: int) -> DataFrame:
    """Add a stratified ``fold`` column by splitting each label's rows into contiguous chronological blocks.

    Block sizes match a round-robin assignment that starts with the label of the earliest row
    and continues with the other. Fold sizes therefore differ by at most one, per label and overall.
    """
    if num_folds < 2:
        raise ValueError(f"cross-validation needs two folds or more, not {num_folds}")
    indexed = assign_row_index(rows, ["label", *TIME_ORDER]).rows
    label_stats = aggregate_by(
        indexed,
        ["label"],
        first="min(struct(date, ticker))",
        start="min(row_index)",
        size="count(*)",
    )
    block_ends, assigned_count = [], 0
    for stats in sorted(label_stats.collect(), key=lambda stats: stats.first):
        fold_sizes = [
            len(range((fold - assigned_count) % num_folds, stats.size, num_folds))
            for fold in range(num_folds)
        ]
        block_ends += [
            (stats.start + end, fold)
            for fold, end in enumerate(accumulate(fold_sizes))
            if fold_sizes[fold]
        ]
        assigned_count += stats.size
    when_clauses = " ".join(
        f"WHEN row_index < {end} THEN {fold}" for end, fold in sorted(block_ends)
    )
    return with_sql_columns(
        indexed, fold=f"CASE {when_clauses} END" if when_clauses else "0"
    ).drop("row_index")


def _validate_test_size(test_size: float) -> float:
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}")
    return test_size
