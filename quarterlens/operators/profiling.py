"""Single-pass profiling of large tables. Only counters and fixed-size sketches are shuffled."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from quarterlens.functions import (
    with_sql_columns,
    double,
    identifier,
    string,
    aggregate_by,
)
from quarterlens.functions.arithmetic import finite_or_null, is_infinite
from quarterlens.functions.dates import quarter_number_to_label, quarter_number
from quarterlens.sources.tables import create_local_dataframe

FEATURE_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# Base-2 logarithm of the number of entries in a distinct-count sketch; the standard error is 0.8%.
_SKETCH_SIZE = 14


def profile_nulls(df: DataFrame, max_null_percent: int = 10) -> DataFrame:
    """Count nulls and infinities per column, and flag columns within ``max_null_percent`` as ``kept``."""

    def build_counts_expr(name: str, dtype: str) -> str:
        infinity_count_expr = (
            f"count_if({is_infinite(identifier(name))})" if dtype == "double" else "0L"
        )
        return f"struct({string(name)} AS column_name, count({identifier(name)}) AS filled, {infinity_count_expr} AS infinities)"

    totals_df = aggregate_by(
        df,
        [],
        total_rows="count(*)",
        columns=f"array({', '.join(build_counts_expr(*column) for column in df.dtypes)})",
    )
    profile_df = with_sql_columns(
        totals_df.selectExpr("total_rows", "inline(columns)"),
        nulls="total_rows - filled",
    )
    return profile_df.selectExpr(
        "column_name",
        "total_rows",
        "nulls",
        "infinities",
        "try_divide(nulls, total_rows) AS null_share",
        f"100 * nulls <= {max_null_percent} * total_rows AS kept",
    )


def compute_quantiles(
    df: DataFrame, keys: list[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute a column's approximate quantiles and its exact count ``n``, ``lowest`` and ``highest`` per group."""
    quantiles_expr = f"percentile_approx({column}, array({', '.join(map(double, probabilities.values()))}), {_QUANTILE_ACCURACY})"
    stats_df = aggregate_by(
        df,
        keys,
        n=f"count({column})",
        lowest=f"min({column})",
        highest=f"max({column})",
        _at=quantiles_expr,
    )
    return with_sql_columns(
        stats_df, **{name: f"_at[{index}]" for index, name in enumerate(probabilities)}
    ).drop("_at")


def profile_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Summarize the distribution of each feature's finite values. Features with no finite values still get a row."""
    unpivoted_df = df.unpivot([], list(features), "feature", "value")
    stats_df = compute_quantiles(
        with_sql_columns(unpivoted_df, value=finite_or_null("double(value)")),
        ["feature"],
        "value",
        FEATURE_QUANTILES,
    )
    feature_names_df = create_local_dataframe(
        df.sparkSession, [(name,) for name in features], "feature STRING"
    )
    return feature_names_df.join(stats_df, "feature", "left").fillna(0, ["n"])


def estimate_price_coverage(bars_df: DataFrame) -> DataFrame:
    """Count priced bars and estimate distinct tickers and ticker-days, per quarter and overall (``all``).

    The overall estimates merge the quarterly sketches, so the bars are scanned once. Theta sketches
    give the same estimate regardless of row order or duplicates.
    """
    priced_df = with_sql_columns(
        bars_df.filter("adj_close IS NOT NULL"), number=quarter_number("date")
    )
    quarterly_sketches_df = aggregate_by(
        priced_df,
        ["number"],
        bars="count(*)",
        tickers=f"theta_sketch_agg(xxhash64(ticker), {_SKETCH_SIZE})",
        ticker_days=f"theta_sketch_agg(xxhash64(ticker, date), {_SKETCH_SIZE})",
    )
    rollup_input_df = quarterly_sketches_df.selectExpr(
        "*", f"explode(array({quarter_number_to_label('number')}, 'all')) AS quarter"
    )
    zero_total_df = create_local_dataframe(
        bars_df.sparkSession, [("all", 0)], "quarter STRING, bars BIGINT"
    )
    return aggregate_by(
        rollup_input_df.unionByName(zero_total_df, allowMissingColumns=True),
        ["quarter"],
        bars="sum(bars)",
        tickers=f"theta_sketch_estimate(theta_union_agg(tickers, {_SKETCH_SIZE}))",
        ticker_days=f"theta_sketch_estimate(theta_union_agg(ticker_days, {_SKETCH_SIZE}))",
    )
