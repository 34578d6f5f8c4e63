"""DuckDB reference SQL for the statement page and grid jobs with default settings."""

from quarterlens.columns import METRICS, STATEMENTS
from quarterlens.plans.prices_sql import ratio
from quarterlens.plans.reports_sql import CURRENT_REPORTS, METRIC_LIST, parse_number_sql


def rewrite_for_later_crawl(query: str) -> str:
    """Rewrite a query to read the follow-up crawl, ``later_pages``, instead of ``statement_pages``."""
    return query.replace("statement_pages", "later_pages")


PARSED_PAGES = r"""
WITH cut AS (SELECT *, regexp_extract(regexp_extract(html, 'var originalData = (.*)', 1), '(.*);', 1) AS payload
             FROM statement_pages)
SELECT * EXCLUDE (payload),
       CASE WHEN json_valid(payload) AND starts_with(ltrim(payload), '[')
            THEN json_extract(payload, '$[*]') END AS objects,
       regexp_extract_all(regexp_extract(html, '(?s)datafields:.*?\[(.*?)\]', 1), '\d{4}-\d{2}-\d{2}') AS dates
FROM cut
"""

_LINE_ITEMS = rf"""
WITH objects AS (
    SELECT page_id, source_name, statement, dates, unnest(objects) AS cells, generate_subscripts(objects, 1) AS line
    FROM ({PARSED_PAGES})
)
SELECT *, replace(regexp_extract(cells ->> 'field_name', '<(?:a|span)(?: [^>]*)?>([^<]*)', 1), '&amp;', '&') AS title,
       regexp_replace(lower(replace(title, '&', 'and')), '[ ,./()-]', '', 'g') AS metric
FROM objects WHERE regexp_matches(cells ->> 'field_name', '<(a|span)[ >]')
"""

_CELL = "replace(replace(replace(cells ->> day, '$', ''), ' ', ''), ',', '.')"

STATEMENT_FACTS = f"""
WITH lines AS (SELECT * FROM ({_LINE_ITEMS}) QUALIFY row_number() OVER (PARTITION BY page_id, metric ORDER BY line) = 1),
days AS (
    SELECT page_id, day, (row_number() OVER (PARTITION BY page_id ORDER BY min(place)) - 1)::INT AS position
    FROM (SELECT page_id, unnest(dates) AS day, generate_subscripts(dates, 1) AS place FROM ({PARSED_PAGES}))
    GROUP BY page_id, day
)
SELECT page_id, source_name, statement, metric, title, day::DATE AS date, position, {parse_number_sql(_CELL)} AS value
FROM lines JOIN days USING (page_id)
"""

_LATEST_COLUMNS = f"""
WITH newest AS (
    SELECT page_id, fetched_at FROM ({PARSED_PAGES}) WHERE len(objects) > 0 AND statement IN {STATEMENTS}
    QUALIFY row_number() OVER (PARTITION BY source_name, statement ORDER BY fetched_at DESC, page_id DESC) = 1
), dated AS (
    SELECT page_id, source_name, statement, fetched_at, date, position,
           list(metric ORDER BY metric) AS metrics, list(value ORDER BY metric) AS figures
    FROM ({STATEMENT_FACTS}) JOIN newest USING (page_id) GROUP BY ALL
)
SELECT *, position > min(position) OVER (PARTITION BY page_id, figures) AS collapsed FROM dated
"""

JOINED_STATEMENTS = f"""
SELECT source_name, date, max(fetched_at) AS as_of,
       {", ".join(f"max(figures[list_position(metrics, '{name}')]) AS {name}" for name in METRICS)}
FROM ({_LATEST_COLUMNS}) WHERE NOT collapsed AND source_name IN (SELECT source_name FROM universe)
GROUP BY source_name, date HAVING count(*) = 4
"""

CRAWLED_REPORTS = f"""
SELECT source_name, date, source_name || '-' || date AS date_ticker, {METRIC_LIST} FROM ({JOINED_STATEMENTS})
"""

MISSING_STATEMENT_DATES = f"""
SELECT source_name, date,
       list_filter({sorted(STATEMENTS)}, lambda name: NOT list_contains(present, name)) AS absent_from, collapsed_in
FROM (
    SELECT source_name, date, list(statement) AS present,
           coalesce(list(statement ORDER BY statement) FILTER (collapsed), []) AS collapsed_in
    FROM ({_LATEST_COLUMNS}) GROUP BY source_name, date HAVING count(*) FILTER (NOT collapsed) < 4
)
"""

PAGE_AUDIT = f"""
WITH pages AS (SELECT *, contains(url, 'stocks') AS found, found AND len(objects) > 0 AS readable FROM ({PARSED_PAGES}))
SELECT source_name, ticker,
       CASE WHEN count(page_id) = 0 THEN 'missing' WHEN count(*) FILTER (found) = 0 THEN 'invalid'
            WHEN count(*) FILTER (readable) = 0 THEN 'empty' ELSE 'success' END AS status,
       count(page_id) AS pages, count(DISTINCT statement) FILTER (readable) AS statements,
       string_split(last(url ORDER BY fetched_at, page_id) FILTER (found), '/')[6] AS symbol,
       string_split(last(url ORDER BY fetched_at, page_id) FILTER (found), '/')[7] AS slug
FROM universe LEFT JOIN pages USING (source_name) GROUP BY source_name, ticker
"""

METRIC_CATALOG = f"""
SELECT statement, metric, list_sort(list(DISTINCT title)) AS titles, count(DISTINCT page_id) AS pages,
       count(DISTINCT source_name) AS companies, metric IN {METRICS} AS stored
FROM ({_LINE_ITEMS}) WHERE statement IS NOT NULL GROUP BY statement, metric
"""

CRAWL_CHANGES = f"""
SELECT source_name, date, metric, s.value AS old_value, c.value AS new_value, s.loaded_at IS NULL AS new_report
FROM (FROM ({CRAWLED_REPORTS}) UNPIVOT INCLUDE NULLS (value FOR metric IN ({METRIC_LIST}))) c
LEFT JOIN (FROM ({CURRENT_REPORTS}) UNPIVOT INCLUDE NULLS (value FOR metric IN ({METRIC_LIST}))) s
     USING (source_name, date, metric)
WHERE s.value IS DISTINCT FROM c.value
"""

MERGED_REPORTS = f"""
WITH crawl AS (SELECT source_name, date, {METRIC_LIST} FROM ({CRAWLED_REPORTS}))
SELECT * FROM crawl
UNION ALL
SELECT source_name, date, {METRIC_LIST} FROM ({CURRENT_REPORTS}) ANTI JOIN crawl USING (source_name, date)
"""

FIGURES_BY_HEADER = """
WITH cells AS (
    SELECT DISTINCT *, starts_with(token, '-') OR regexp_full_match(replace(token, '.', ''), '[0-9]+') AS is_figure
    FROM grid_tokens WHERE token IS NOT NULL
), headed AS (
    SELECT *, last_value(CASE WHEN NOT is_figure THEN token END IGNORE NULLS)
              OVER (PARTITION BY doc_id ORDER BY position) AS header
    FROM cells
)
SELECT doc_id, min(position) AS first_position, header, list(token ORDER BY position) AS figures
FROM headed WHERE is_figure GROUP BY doc_id, header
"""

PARSED_MAGNITUDES = f"""
SELECT doc_id, position, token,
       CASE WHEN missing THEN NULL WHEN token = '>0' THEN 0
            WHEN contains(token, 'B') THEN {parse_number_sql("replace(token, 'B', '')")} * 1e9
            WHEN contains(token, 'M') THEN {parse_number_sql("replace(token, 'M', '')")} * 1e6
            WHEN contains(token, 'K') THEN {parse_number_sql("replace(token, 'K', '')")} * 1e3
            ELSE {parse_number_sql("token")} END AS value,
       CASE WHEN missing THEN 'missing' WHEN value IS NULL THEN 'invalid' ELSE 'number' END AS status
FROM (SELECT DISTINCT *, coalesce(regexp_matches(token, 'N/A|NaN'), true) AS missing FROM grid_tokens)
"""

_CRAWLED_FIGURES = f"""
SELECT source_name, date, unnest(metrics) AS metric, unnest(figures) AS value
FROM (
    SELECT * FROM ({_LATEST_COLUMNS}) WHERE NOT collapsed AND source_name IN (SELECT source_name FROM universe)
    QUALIFY count(*) OVER (PARTITION BY source_name, date) = 4
)
"""

_CURRENT_CELLS_CTE = f"""
loads AS (
    SELECT 0 AS number, source_name, date, unnest({list(METRICS)}) AS metric, unnest([{METRIC_LIST}]) AS value
    FROM ({CURRENT_REPORTS})
    UNION ALL SELECT 1, * FROM ({_CRAWLED_FIGURES})
    UNION ALL SELECT 2, * FROM ({rewrite_for_later_crawl(_CRAWLED_FIGURES)})
), cells AS (
    SELECT source_name, date, metric, max(value) AS value
    FROM (SELECT * FROM loads QUALIFY number = max(number) OVER (PARTITION BY source_name, date)) GROUP BY ALL
)"""

COLUMN_HISTORY = f"""
WITH {_CURRENT_CELLS_CTE},
listed AS (
    SELECT metric, min(number) AS number
    FROM (SELECT metric, number FROM loads UNION ALL SELECT unnest({list(METRICS)}), 0) GROUP BY metric
)
SELECT CASE WHEN regexp_full_match(metric, '(metric_)*(|source_name|date|table_part)') THEN 'metric_' || metric
            ELSE metric END AS column_name,
       (row_number() OVER (ORDER BY number, list_position({list(METRICS)}, metric), metric) - 1)::INT AS position,
       metric, ['fundamentals', 'statement_pages', 'later_pages'][number + 1] AS added_by,
       count(value) AS reports, count(DISTINCT source_name) AS companies,
       min(date) AS first_date, max(date) AS last_date
FROM listed LEFT JOIN (SELECT * FROM cells WHERE value IS NOT NULL) USING (metric) GROUP BY metric, number
"""

ALL_METRICS_GROWTH = f"""
WITH {_CURRENT_CELLS_CTE}, carried AS (
    SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY source_name, metric ORDER BY date) AS filled
    FROM (SELECT DISTINCT source_name, date FROM cells)
    JOIN (SELECT DISTINCT source_name, metric FROM cells) USING (source_name)
    LEFT JOIN cells USING (source_name, date, metric)
)
SELECT *, {ratio("filled", "lag(filled) OVER w")} - 1 AS qoq, {ratio("filled", "lag(filled, 4) OVER w")} - 1 AS yoy
FROM carried WHERE filled IS NOT NULL WINDOW w AS (PARTITION BY source_name, metric ORDER BY date)
"""
