"""DuckDB reference SQL for the key statistics of a research run with default settings."""

from quarterlens.plans.features_sql import build_keystats_sql
from quarterlens.plans.reports_sql import METRIC_LIST, QUARTER, TYPED_LOADS
from quarterlens.plans.statements_sql import CRAWLED_REPORTS

_REPORTS_WITH_CRAWL = f"""
SELECT source_name, date, min(loaded_at) AS loaded_at, upper(u.ticker) AS ticker,
       year(date)::INT AS year, {QUARTER} AS quarter, {METRIC_LIST}
FROM (
    {TYPED_LOADS}
    UNION ALL
    SELECT source_name, date, TIMESTAMPTZ '9999-01-01 00:00:00+00', {METRIC_LIST} FROM ({CRAWLED_REPORTS})
) LEFT JOIN universe u USING (source_name)
GROUP BY ALL
"""

KEY_STATISTICS_WITH_CRAWL = (
    f"SELECT * EXCLUDE (split) FROM ({build_keystats_sql(_REPORTS_WITH_CRAWL)})"
)
