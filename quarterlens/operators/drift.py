"""Feature drift between a model's training data and recent quarters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quarterlens.functions import with_sql_columns, string, aggregate_by
from quarterlens.functions.arithmetic import snap_to_zero
from quarterlens.operators.ordering import assign_range_blocks, with_running_totals

# Added to every bin count to avoid log(0) for empty bins.
_SMOOTHING = "0.5D"


def measure_drift(
    baseline: DataFrame,
    recent: DataFrame,
    quarters: Sequence[str],
    features: Sequence[str],
    num_bins: int = 10,
) -> DataFrame:
    """Compute the population stability index ``psi`` and Kolmogorov-Smirnov distance ``ks`` per feature and recent quarter.

    Bin upper bounds are the baseline's distinct quantiles. Both statistics are exact: rows are counted per distinct
    value and dataset, and running totals over range blocks give each dataset's empirical CDF. No feature is sorted
    in a single task. Features must not be null. An empty baseline or quarter produces no rows.
    """
    dataset_filters = {
        "base": "side IS NULL",
        **{f"n{i}": f"side = {string(name)}" for i, name in enumerate(quarters)},
    }
    feature_structs = ", ".join(
        f"struct({string(name)} AS feature, double({name}) AS value)"
        for name in features
    )
    combined = baseline.selectExpr("string(NULL) AS side", *features).union(
        recent.select("quarter", *features)
    )
    count_exprs = {
        dataset: f"count_if({condition})"
        for dataset, condition in dataset_filters.items()
    }
    value_counts = aggregate_by(
        combined.selectExpr("side", f"inline(array({feature_structs}))"),
        ["feature", "value"],
        **count_exprs,
    )
    cumulative = with_running_totals(
        assign_range_blocks(value_counts, ["feature", "value"]),
        ["feature"],
        "value",
        "block",
        list(dataset_filters),
    )

    # A value exceeds the k-th quantile iff at least k / num_bins of the baseline is below it, so no bin edges are needed.
    quantiles_below = (
        f"least({num_bins} * (base_so_far - base) DIV base_total, {num_bins - 1})"
    )
    binned = with_sql_columns(cumulative.filter("base_total > 0"), bin=quantiles_below)
    quarter_structs = ", ".join(
        f"struct({name} AS quarter, {dataset} AS n, {dataset}_so_far AS n_so_far, {dataset}_total AS candidates)"
        for dataset, name in zip(
            dataset_filters, ["string(NULL)", *map(string, quarters)]
        )
    )
    quarter_counts = binned.selectExpr("*", f"inline(array({quarter_structs}))").filter(
        "quarter IS NOT NULL AND candidates > 0"
    )
    keys = ["quarter", "feature", "base_total", "candidates"]
    max_cdf_diff = "max(abs(n_so_far / candidates - base_so_far / base_total))"
    bin_counts = aggregate_by(
        quarter_counts, [*keys, "bin"], base="sum(base)", n="sum(n)", gap=max_cdf_diff
    )
    histograms = aggregate_by(
        bin_counts,
        keys,
        bins="sort_array(collect_list(struct(bin, base, n)))",
        gap="max(gap)",
    )

    # Upper bounds are inclusive, so only the last bin can be empty in every dataset.
    empty_last_bin = f"struct({num_bins - 1}L AS bin, 0L AS base, 0L AS n)"
    padded = with_sql_columns(
        histograms,
        bins=f"IF(array_max(bins.bin) = {num_bins - 1}, bins, array_append(bins, {empty_last_bin}))",
    )
    expected, actual = (
        f"((bin.{count_field} + {_SMOOTHING}) / ({total_col} + {_SMOOTHING} * size(bins)))"
        for count_field, total_col in (("base", "base_total"), ("n", "candidates"))
    )
    psi_df = with_sql_columns(
        padded,
        psi=f"aggregate(bins, 0D, (psi, bin) -> psi + ({actual} - {expected}) * ln({actual} / {expected}))",
    )
    drift_exprs = (f"{snap_to_zero('psi')} AS psi", f"{snap_to_zero('gap')} AS ks")
    return psi_df.selectExpr(
        "quarter", "feature", "base_total AS baseline_rows", "candidates", *drift_exprs
    )
