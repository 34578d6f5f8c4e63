"""Cleaning and labelling key statistics for training and scoring."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.columns import OUTCOMES
from quarterlens.functions import with_sql_columns, double, aggregate_by
from quarterlens.functions.arithmetic import finite_or_null, is_infinite, outperforms
from quarterlens.functions.dates import date_literal, first_day_of

EXAMPLE_KEY = ["ticker", "quarter"]

# A trailing P/E beyond this comes from near-zero earnings and is not a meaningful valuation.
EXTREME_PE = 10000


def split_by_cutoff(keystats: DataFrame, cutoff: date) -> dict[str, DataFrame]:
    """Split rows into ``in_sample`` (on or before the cutoff) and ``out_of_sample`` (after it).

    The extra ``year`` predicate enables partition pruning on tables partitioned by year.
    """
    return {
        "in_sample": keystats.filter(
            f"year <= {cutoff.year} AND date <= {date_literal(cutoff)}"
        ),
        "out_of_sample": keystats.filter(
            f"year >= {cutoff.year} AND date > {date_literal(cutoff)}"
        ),
    }


def is_complete(columns: Sequence[str]) -> str:
    """Return a SQL predicate that is true when all the columns are non-null."""
    return "(" + " AND ".join(f"{name} IS NOT NULL" for name in columns) + ")"


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Defaults to all columns, including unused ones."""
    return df.dropna(subset=None if columns is None else list(columns))


def replace_infinities_with_zero(df: DataFrame) -> DataFrame:
    """Replace positive and negative infinity, which result from division by zero, with 0."""
    return df.replace(
        [math.inf, -math.inf],
        0.0,
        [name for name, dtype in df.dtypes if dtype == "double"],
    )


def replace_outliers_with_zero(
    df: DataFrame, column: str = "trailing_pe", limit: float = EXTREME_PE
) -> DataFrame:
    """Set values whose magnitude exceeds ``limit`` to 0 rather than clipping them."""
    return with_sql_columns(
        df, **{column: f"IF(abs({column}) > {double(limit)}, 0D, {column})"}
    )


def build_labelled_examples(
    keystats: DataFrame,
    cutoff: date,
    threshold: float,
    required_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Return complete in-sample rows with infinities zeroed and a ``label`` for whether the stock outperformed the index."""
    complete_df = drop_incomplete(
        split_by_cutoff(keystats, cutoff)["in_sample"], required_cols
    )
    return with_sql_columns(
        replace_infinities_with_zero(complete_df),
        label=outperforms(*OUTCOMES, threshold),
    )


def candidates(keystats: DataFrame, quarters: Sequence[str]) -> DataFrame:
    """Return the scorable rows for the given quarters. Outcomes are zeroed so rows with unknown outcomes are kept.

    The ``year`` predicate enables partition pruning on tables partitioned by year.
    """
    years = sorted({first_day_of(quarter).year for quarter in quarters})
    filtered_df = keystats.filter(
        F.col("year").isin(*years) & F.col("quarter").isin(*quarters)
    )
    return replace_infinities_with_zero(
        drop_incomplete(with_sql_columns(filtered_df, **dict.fromkeys(OUTCOMES, "0D")))
    )


def build_cleaning_report(
    keystats: DataFrame, features: Sequence[str], threshold: float
) -> DataFrame:
    """Count the rows per quarter that cleaning keeps, modifies, or drops only because of nulls in unused columns."""
    double_cols = [name for name, dtype in keystats.dtypes if dtype == "double"]
    cleaned_outcomes = (f"coalesce({finite_or_null(name)}, 0D)" for name in OUTCOMES)
    return aggregate_by(
        with_sql_columns(keystats, complete=is_complete(keystats.columns)),
        ["quarter"],
        total_rows="count(*)",
        examples="count_if(complete)",
        lost_to_unused=f"count_if(NOT complete AND {is_complete([*OUTCOMES, *features])})",
        with_infinity=f"count_if(complete AND ({' OR '.join(map(is_infinite, double_cols))}))",
        extreme_pe=f"count_if(complete AND abs({finite_or_null('trailing_pe')}) > {EXTREME_PE})",
        positives=f"count_if(complete AND {outperforms(*cleaned_outcomes, threshold)})",
    )
