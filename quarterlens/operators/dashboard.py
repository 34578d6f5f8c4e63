"""Chart series for a company's financial dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Series names by chart panel.
PANELS = {
    1: ("revenue", "grossprofit", "netincome", "ebitda"),
    2: ("cashonhand", "longtermdebt"),
    3: (
        "cashflowfromoperatingactivities",
        "fcf",
        "cashflowfrominvestingactivities",
        "netincome",
    ),
    4: ("totalassets", "shareholderequity"),
    5: ("currentratio",),
    6: (
        "totalassets",
        "totalliabilities",
        "totalcurrentassets",
        "totalcurrentliabilities",
    ),
    7: ("epsearningspershare",),
    8: ("roereturnonequity", "roareturnonassets", "roireturnoninvestment"),
    9: ("debtequityratio",),
    10: ("sharesoutstanding",),
}

# Series that are scaled for display; all others use the metric column of the same name.
SCALED_SERIES = {
    "fcf": "freecashflowpershare * sharesoutstanding / 1000",
    "roereturnonequity": "roereturnonequity / 10000",
    "roareturnonassets": "roareturnonassets / 10000",
    "roireturnoninvestment": "roireturnoninvestment / 10000",
}


def build_chart_series(reports: DataFrame) -> DataFrame:
    """Unpivot reports to one ``value`` per report, ``panel`` and ``series``, keeping nulls."""
    series_structs = ", ".join(
        f"struct({panel} AS panel, '{name}' AS series, {SCALED_SERIES.get(name, name)} AS value)"
        for panel, names in PANELS.items()
        for name in names
    )
    return reports.selectExpr("source_name", "date", f"inline(array({series_structs}))")
