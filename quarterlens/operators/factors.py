"""Single-factor screening: how well each feature ranks a quarter's stocks by one-year forward excess return."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quarterlens.functions import with_sql_columns, string, aggregate_by
from quarterlens.functions.arithmetic import snap_to_zero
from quarterlens.operators.ordering import assign_range_blocks, with_running_totals
from quarterlens.operators.skew import salted_left_join


def screen_factors(
    examples: DataFrame, features: Sequence[str], num_quantiles: int = 5
) -> DataFrame:
    """Compute each feature's rank correlation with excess return, and its top and bottom quantiles' mean excess, per quarter.

    The top and bottom quantiles each contain ``1 / num_quantiles`` of the rows, rounded up, plus any ties.
    Rows are aggregated by value before ranking, and no quarter is sorted in a single task.
    """
    df = examples.selectExpr(
        "ticker", "quarter", "fwd_return - index_fwd_return AS excess", *features
    )
    return_ranks = _with_centered_rank(
        aggregate_by(df, ["quarter", "excess"], n="count(*)"), ["quarter"], "excess"
    )
    df = salted_left_join(
        df,
        return_ranks.selectExpr("quarter", "excess", "rank AS outcome"),
        ["quarter", "excess"],
        "ticker",
    )

    feature_structs = ", ".join(
        f"struct({string(name)} AS feature, double({name}) AS value)"
        for name in features
    )
    value_stats = aggregate_by(
        df.selectExpr(
            "quarter", "excess", "outcome", f"inline(array({feature_structs}))"
        ),
        ["quarter", "feature", "value"],
        n="count(*)",
        excess="sum(excess)",
        outcomes="sum(outcome)",
        squares="sum(outcome * outcome)",
    )
    value_stats = with_sql_columns(
        _with_centered_rank(value_stats, ["quarter", "feature"], "value"),
        size=f"(n_total + {num_quantiles - 1}) DIV {num_quantiles}",
    )
    quantile_exprs = {}
    for quantile, more_extreme_count in (
        ("top", "n_total - n_so_far"),
        ("bottom", "n_so_far - n"),
    ):
        quantile_filter = f"FILTER (WHERE {more_extreme_count} < size)"
        quantile_exprs[f"{quantile}_rows"] = f"sum(n) {quantile_filter}"
        quantile_exprs[f"{quantile}_excess"] = snap_to_zero(
            f"sum(excess) {quantile_filter} / sum(n) {quantile_filter}"
        )
    correlation = snap_to_zero(
        "try_divide(sum(rank * outcomes), sqrt(sum(n * rank * rank) * sum(squares)))"
    )
    return aggregate_by(
        value_stats,
        ["quarter", "feature"],
        examples="sum(n)",
        rank_correlation=correlation,
        **quantile_exprs,
    )


def _with_centered_rank(
    value_counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the average ``rank`` of each value's ``n`` tied rows, centered on zero within its group."""
    cumulative = with_running_totals(
        assign_range_blocks(value_counts, [*keys, value_col]),
        keys,
        value_col,
        "block",
        ["n"],
    )
    return with_sql_columns(cumulative, rank="n_so_far - (n + n_total) / 2")
