"""The append-only report store: typed loads, deduplicated reports and their history.

``loads`` and ``reports`` both have ``source_name, date, loaded_at`` and numeric metric columns.
Loads contain duplicates whenever a company's history is fetched again; reports are deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quarterlens.columns import METRICS
from quarterlens.functions import with_sql_columns, string, aggregate_by
from quarterlens.functions.dates import (
    QUARTERS_PER_YEAR,
    quarter_number_to_label,
    last_day_of_quarter,
    quarter_label,
    quarter_number,
    utc_date,
    utc_midnight,
)
from quarterlens.functions.text import parse_number, source_name_of
from quarterlens.operators.dedupe import deduplicate
from quarterlens.operators.histories import (
    MAX_UNSPLIT_HISTORY_ROWS,
    Histories,
    get_max_history_length,
)

REPORT_KEY = ["source_name", "date"]

# Each company's reports in chronological order, with restatements directly after the original report.
COMPANY_HISTORIES = Histories(keys=("source_name",), order=("date", "loaded_at"))

_METRIC_VALUES = f"array({', '.join(METRICS)})"
_METRIC_NAMES = f"array({', '.join(map(string, METRICS))})"


def parse_loads(store: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Extract the company from the store's key and parse ``metrics`` as numbers, or null if invalid."""
    # A single array transform runs about twice as fast as generated code with a parser per column.
    metrics_expr = f"transform(array({', '.join(metrics)}), text -> {parse_number('text')}) AS figures"
    parsed = store.selectExpr(
        f"{source_name_of('date_ticker')} AS source_name",
        "date",
        "loaded_at",
        metrics_expr,
    )
    return parsed.selectExpr(
        *REPORT_KEY,
        "loaded_at",
        *(f"figures[{i}] AS {name}" for i, name in enumerate(metrics)),
    )


def split_loads(loads: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split rows into those loaded before the UTC date ``cutoff`` and those loaded on or after it."""
    return loads.filter(f"loaded_at < {utc_midnight(cutoff)}"), loads.filter(
        f"loaded_at >= {utc_midnight(cutoff)}"
    )


def deduplicate_reports(loads: DataFrame, count_loads: bool = False) -> DataFrame:
    """Deduplicate reloads with identical metrics, keeping the earliest ``loaded_at``. Restatements are preserved.

    Reloads are partially aggregated before the shuffle, so a frequently loaded company does not become a hot key.
    """
    count_exprs = {"loads": "count(DISTINCT loaded_at)"} if count_loads else {}
    reports = aggregate_by(
        loads, [*REPORT_KEY, *METRICS], loaded_at="min(loaded_at)", **count_exprs
    )
    return reports.selectExpr(*REPORT_KEY, "loaded_at", *count_exprs, *METRICS)


def build_company_histories(store: DataFrame) -> Histories:
    """Return ``Histories`` sized for the store's distinct reports, using blocks if a history may be very long.

    A cheap row count is nearly always sufficient; distinct reports are counted only if it exceeds the limit.
    """
    report_hashes = store.selectExpr(
        f"{source_name_of('date_ticker')} AS source_name",
        f"xxhash64(date, string({_METRIC_VALUES}))",
    )
    max_length = get_max_history_length(report_hashes, COMPANY_HISTORIES.keys)
    if max_length > MAX_UNSPLIT_HISTORY_ROWS:
        max_length = get_max_history_length(
            report_hashes.distinct(), COMPANY_HISTORIES.keys
        )
    return COMPANY_HISTORIES.sized_for(max_length)


def get_latest_reports(loads: DataFrame) -> DataFrame:
    """Return the latest load for each company and report date."""
    return deduplicate(loads, REPORT_KEY, ["loaded_at"])


def get_company_tickers(universe: DataFrame) -> DataFrame:
    """Return each listed company's ``source_name`` and its ``ticker``, uppercased to match downloads."""
    return universe.selectExpr("source_name", "upper(ticker) AS ticker")


def with_tickers(
    reports: DataFrame, histories: Histories, universe: DataFrame
) -> DataFrame:
    """Add the price symbol as ``ticker``; null for a company that is not listed."""
    return histories.left_join(reports, get_company_tickers(universe), ["source_name"])


def with_calendar_keys(df: DataFrame) -> DataFrame:
    """Add ``year`` and ``quarter`` columns derived from ``date``."""
    return with_sql_columns(df, year="year(date)", quarter=quarter_label("date"))


def find_restatements(loads: DataFrame) -> DataFrame:
    """Return one row per metric that changed between consecutive loads of the same report."""

    def with_previous_load(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "old": F.lag("new").over(window),
                "previous_loaded_at": F.lag("loaded_at").over(window),
            }
        )

    histories = Histories(REPORT_KEY, ["loaded_at"]).sized_for(
        get_max_history_length(loads, REPORT_KEY)
    )
    metric_arrays = loads.selectExpr(
        *REPORT_KEY, "loaded_at", f"{_METRIC_VALUES} AS new"
    )
    # Duplicate loads are adjacent and produce no changes, so deduplicate only when there may be many of them.
    lagged = histories.apply(
        metric_arrays.distinct() if histories.block_rows else metric_arrays,
        with_previous_load,
    )
    changes = _explode_changed_metrics(lagged.filter("old IS NOT NULL"))
    return changes.select(
        *REPORT_KEY,
        "loaded_at",
        "metric",
        "previous_loaded_at",
        "old_value",
        "new_value",
    )


def find_new_or_changed_reports(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming reports that are not already stored with the same metric values."""
    existing = stored.selectExpr(*REPORT_KEY, f"{_METRIC_VALUES} AS _figures")
    return (
        with_sql_columns(incoming, _figures=_METRIC_VALUES)
        .join(existing, existing.columns, "left_anti")
        .drop("_figures")
    )


def find_changed_companies(stored: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the ``source_name`` of each company with a report in only one input. Both inputs must be deduplicated."""
    comparison_columns = (*REPORT_KEY, "loaded_at", f"{_METRIC_VALUES} AS figures")
    combined = stored.selectExpr(*comparison_columns).union(
        reports.selectExpr(*comparison_columns)
    )
    return (
        combined.groupBy(combined.columns)
        .count()
        .filter("count = 1")
        .select("source_name")
        .distinct()
    )


def diff_reports(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one row per metric that incoming reports would add or change. Each input must have one row per key."""
    existing = stored.selectExpr(*REPORT_KEY, f"{_METRIC_VALUES} AS old")
    joined = incoming.selectExpr(*REPORT_KEY, f"{_METRIC_VALUES} AS new").join(
        existing, REPORT_KEY, "left"
    )
    changes = _explode_changed_metrics(joined)
    return changes.selectExpr(
        *REPORT_KEY, "metric", "old_value", "new_value", "old IS NULL AS new_report"
    )


def classify_merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each merged report with the ``action`` that the merge applied to it."""
    previous = before.selectExpr(
        *REPORT_KEY, "loaded_at AS old_loaded_at", f"{_METRIC_VALUES} AS old"
    )
    action_expr = f"""CASE WHEN old IS NULL THEN 'inserted'
                      WHEN loaded_at = old_loaded_at THEN 'kept'
                      WHEN old = {_METRIC_VALUES} THEN 'unchanged'
                      ELSE 'updated' END AS action"""
    return after.join(previous, REPORT_KEY, "left").selectExpr(
        *REPORT_KEY, "loaded_at", action_expr, *METRICS
    )


def get_reports_as_of_quarter_ends(
    loads: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Return each company's latest report loaded as of each quarter end, with its age in days.

    Quarters run from the company's first load to the last load of any company. Loads are first
    reduced to one per company and quarter, then forward-filled until the company's next load.
    """
    loads = with_sql_columns(loads, loaded_in=quarter_number(utc_date("loaded_at")))
    final_quarter = loads.select(F.max("loaded_in")).scalar()
    report_struct = f"struct(date, loaded_at, {', '.join(metrics)})"
    latest_per_quarter = aggregate_by(
        loads, ["source_name", "loaded_in"], report=f"max({report_struct})"
    )
    window = Window.partitionBy("source_name").orderBy("loaded_in")
    as_of = latest_per_quarter.withColumns(
        {
            "report": F.max("report").over(window),
            "next": F.lead("loaded_in").over(window),
        }
    )
    as_of = as_of.withColumn(
        "known_until", F.coalesce(F.expr("next - 1"), final_quarter)
    )
    snapshots = as_of.selectExpr(
        "source_name", "explode(sequence(loaded_in, known_until)) AS number", "report.*"
    )
    return snapshots.selectExpr(
        "source_name",
        f"{quarter_number_to_label('number')} AS quarter",
        "date",
        "loaded_at",
        f"datediff({last_day_of_quarter('number')}, date) AS age_days",
        *metrics,
    )


def audit_calendars(loads: DataFrame) -> DataFrame:
    """Count each company's missing and duplicate quarters, which make four reports span more or less than a year."""
    window = Window.partitionBy("source_name").orderBy("date")
    report_dates = with_sql_columns(
        loads.select(*REPORT_KEY).distinct(), number=quarter_number("date")
    ).withColumns(
        {
            "before": F.lag("number").over(window),
            "after": F.lead("number").over(window),
            "fourth_next": F.lead("number", QUARTERS_PER_YEAR).over(window),
        }
    )
    is_first_in_quarter = "NOT (number <=> before)"
    return aggregate_by(
        report_dates,
        ["source_name"],
        reports="count(*)",
        first_quarter=quarter_number_to_label("min(number)"),
        last_quarter=quarter_number_to_label("max(number)"),
        skipped_quarters=f"max(number) - min(number) + 1 - count_if({is_first_in_quarter})",
        doubled_quarters=f"count_if({is_first_in_quarter} AND after = number)",
        uneven_years=f"count_if(fourth_next - number <> {QUARTERS_PER_YEAR})",
    )


def summarize_histories(reports: DataFrame) -> DataFrame:
    """Return each company's report count, date range, null metric count and latest revenue."""
    return aggregate_by(
        reports,
        ["source_name"],
        reports="count(*)",
        first_date="min(date)",
        last_date="max(date)",
        null_cells=f"sum({' + '.join(f'int({name} IS NULL)' for name in METRICS)})",
        last_revenue="max_by(revenue, date)",
    )


def _explode_changed_metrics(df: DataFrame) -> DataFrame:
    """Explode the ``old`` and ``new`` arrays into one row per changed metric, using null-safe equality."""
    exploded = df.filter("NOT (old <=> new)").selectExpr(
        "*", "posexplode(new) AS (slot, new_value)"
    )
    metric_values = with_sql_columns(
        exploded, metric=f"{_METRIC_NAMES}[slot]", old_value="old[slot]"
    )
    return metric_values.filter("NOT (old_value <=> new_value)")
