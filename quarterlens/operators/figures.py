"""Reports with arbitrary metrics, stored in a ``figures`` map column to keep the table schema fixed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quarterlens.columns import METRICS
from quarterlens.functions import with_sql_columns, identifier, string, aggregate_by
from quarterlens.operators.reports import REPORT_KEY
from quarterlens.operators.series import GROWTH_LAGS, forward_fill, with_growth_rates
from quarterlens.sources.tables import create_local_dataframe
from quarterlens.sources.versioned import PARTITION_COLUMN


def to_metric_map(reports: DataFrame) -> DataFrame:
    """Convert the standard metric columns to a ``figures`` map column."""
    entries = ", ".join(f"{string(name)}, {name}" for name in METRICS)
    return reports.selectExpr(*REPORT_KEY, f"map({entries}) AS figures")


def build_metric_column_mapping(reports: DataFrame) -> DataFrame:
    """Map every standard or reported ``metric``, including all-null ones, to its wide-format ``column_name``."""
    standard_metrics = create_local_dataframe(
        reports.sparkSession, zip(METRICS), "metric STRING"
    )
    metrics = (
        reports.selectExpr("explode(map_keys(figures)) AS metric")
        .union(standard_metrics)
        .distinct()
    )
    return with_sql_columns(metrics, column_name=_to_column_name("metric"))


def to_metric_columns(reports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Expand the ``figures`` map into the given metric columns.

    Map lookups need a linear scan per column. Parsing the map into a struct via JSON resolves each
    entry by name instead, so the cost per row is O(entries + columns) rather than O(entries * columns).
    """
    schema = StructType([StructField(name, DoubleType()) for name in columns])
    metrics_json = F.expr(
        f"to_json(transform_keys(figures, (metric, value) -> {_to_column_name('metric')}))"
    )
    return reports.select(
        *REPORT_KEY, F.from_json(metrics_json, schema).alias("figures")
    ).select(*REPORT_KEY, "figures.*")


def compute_column_coverage(wide_df: DataFrame) -> DataFrame:
    """Return the ``reports`` and ``companies`` counts and the date range for each metric column with non-null values."""
    metrics_struct = f"struct({', '.join(identifier(name) for name in wide_df.columns if name not in REPORT_KEY)})"
    # Nulls are omitted from the JSON, so a sparse metric only produces rows for the reports that have it.
    non_null_keys = (
        f"json_object_keys(to_json({metrics_struct}, map('ignoreNullFields', 'true')))"
    )
    exploded = wide_df.selectExpr(
        *REPORT_KEY, f"explode_outer({non_null_keys}) AS column_name"
    )
    date_range_exprs = {"first_date": "min(date)", "last_date": "max(date)"}
    coverage = aggregate_by(
        exploded,
        ["column_name"],
        reports="count(*)",
        companies="count(DISTINCT source_name)",
        **date_range_exprs,
    )
    return coverage.filter("column_name IS NOT NULL")


def compute_metric_growth(reports: DataFrame) -> DataFrame:
    """Return ``value``, ``filled`` and growth rates per report and metric, starting at the company's first non-null value.

    Reports must be unique per company and date, so a company's report count is bounded by the number of calendar dates.
    """
    values = reports.selectExpr(
        *REPORT_KEY, "explode(figures) AS (metric, value)"
    ).filter("value IS NOT NULL")
    series = aggregate_by(
        values,
        ["source_name", "metric"],
        known="map_from_entries(collect_list(struct(date, value)))",
    )
    report_dates = aggregate_by(reports, ["source_name"], dates="collect_list(date)")
    date_spine = with_sql_columns(
        series.join(report_dates, "source_name"), date="explode(dates)"
    )
    long_df = date_spine.select(
        *REPORT_KEY,
        "metric",
        *(F.expr("known[date]").alias(name) for name in ("value", "filled")),
    )
    window = Window.partitionBy("source_name", "metric").orderBy("date")
    rates = with_growth_rates(
        forward_fill(long_df, ["filled"], window).filter("filled IS NOT NULL"),
        ["filled"],
        window,
    )
    return rates.withColumnsRenamed(
        {f"filled_{suffix}": suffix for suffix in GROWTH_LAGS}
    )


def _to_column_name(metric: str) -> str:
    """Return SQL for a metric's column name, prefixing names that are empty, reserved, or could collide with a prefixed name."""
    reserved_pattern = string(
        rf"\A(metric_)*({'|'.join(('', *REPORT_KEY, PARTITION_COLUMN))})\z"
    )
    return (
        f"IF({metric} RLIKE {reserved_pattern}, concat('metric_', {metric}), {metric})"
    )
