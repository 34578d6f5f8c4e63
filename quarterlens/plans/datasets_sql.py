"""DuckDB reference queries for the cleaning and splitting jobs under default settings."""

from quarterlens.columns import (
    BACKTEST_FEATURES,
    FEATURES,
    KEYSTATS_COLUMNS,
    OUTCOMES,
    SELECTION_FEATURES,
    TREND_FLAGS,
)
from quarterlens.plans.prices_sql import LABEL, snap_to_zero

_DOUBLE_COLUMNS = [
    name
    for name in KEYSTATS_COLUMNS
    if name not in ("date", "year", "quarter", "ticker", *TREND_FLAGS)
]
_WITHOUT_INFINITIES = ", ".join(
    f"CASE WHEN isinf({name}) THEN 0 ELSE {name} END AS {name}"
    for name in _DOUBLE_COLUMNS
)

SAMPLE_SPLITS = """
SELECT *, CASE WHEN date <= '2023-09-30' THEN 'in_sample' ELSE 'out_of_sample' END AS split FROM keystats
"""

NULL_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS "nulls",
           count(*) FILTER ({f"isinf({name})" if name in _DOUBLE_COLUMNS else "false"}) AS infinities,
           "nulls" / nullif(total_rows, 0) AS null_share, 10 * "nulls" <= total_rows AS kept
    FROM keystats
    """ for name in KEYSTATS_COLUMNS)

TRAINING_SET = f"""
SELECT * REPLACE (CASE WHEN abs(trailing_pe) > 10000 THEN 0 ELSE trailing_pe END AS trailing_pe), {LABEL} AS label
FROM (SELECT * REPLACE ({_WITHOUT_INFINITIES}) FROM keystats WHERE date <= '2023-09-30' AND COLUMNS(*) IS NOT NULL)
"""

SCORING_SLICE = f"""
SELECT ticker, quarter, date, 0::DOUBLE AS fwd_return, 0::DOUBLE AS index_fwd_return, {", ".join(SELECTION_FEATURES)}
FROM (SELECT * REPLACE ({_WITHOUT_INFINITIES}) FROM keystats)
WHERE quarter BETWEEN '2023Q4' AND '2024Q3' AND COLUMNS(* EXCLUDE (fwd_return, index_fwd_return)) IS NOT NULL
"""

CLEANING_LOSSES = f"""
SELECT quarter, count(*) AS total_rows, count(label) AS examples,
       count(*) FILTER (label IS NULL AND list_count([{", ".join((*OUTCOMES, *BACKTEST_FEATURES))}]) = 10)
           AS lost_to_unused,
       count(label) FILTER ({" OR ".join(f"isinf({name})" for name in _DOUBLE_COLUMNS)}) AS with_infinity,
       count(label) FILTER (isfinite(trailing_pe) AND abs(trailing_pe) > 10000) AS extreme_pe,
       count(*) FILTER (label) AS positives
FROM keystats LEFT JOIN (SELECT ticker, quarter, label FROM ({TRAINING_SET})) USING (ticker, quarter)
WHERE date <= '2023-09-30' GROUP BY quarter
"""

CHRONOLOGICAL_SPLITS = f"""
SELECT ticker, quarter, quarter_index,
       CASE WHEN quarter_index < floor((1 - 0.2::DOUBLE) * quarters) THEN 'train' ELSE 'test' END AS split_20,
       CASE WHEN quarter_index < floor((1 - 0.3::DOUBLE) * quarters) THEN 'train' ELSE 'test' END AS split_30
FROM (
    SELECT *, (dense_rank() OVER (ORDER BY quarter) - 1)::INT AS quarter_index,
           count(DISTINCT quarter) OVER () AS quarters
    FROM ({TRAINING_SET})
)
"""

TAIL_SPLIT = f"""
SELECT ticker, quarter, date, row_number() OVER (ORDER BY date, ticker) - 1 AS row_index,
       CASE WHEN row_number() OVER (ORDER BY date DESC, ticker DESC) <= ceil(0.2::DOUBLE * count(*) OVER ())
            THEN 'test' ELSE 'train' END AS split
FROM ({TRAINING_SET})
"""

STRATIFIED_FOLDS = f"""
WITH examples AS (
    SELECT *, label <> first_value(label) OVER (ORDER BY date, ticker) AS dealt_second,
           row_number() OVER (PARTITION BY label ORDER BY date, ticker) AS place
    FROM ({TRAINING_SET})
), dealt AS (
    SELECT label, ((row_number() OVER (ORDER BY dealt_second, place) - 1) % 5)::INT AS fold FROM examples
)
SELECT ticker, quarter, label, fold
FROM examples
JOIN (SELECT *, row_number() OVER (PARTITION BY label ORDER BY fold) AS place FROM dealt) USING (label, place)
"""

FACTOR_SCREEN = f"""
WITH cells AS (
    SELECT quarter, fwd_return - index_fwd_return AS excess, unnest({list(FEATURES)}) AS feature,
           unnest([{", ".join(FEATURES)}]) AS value
    FROM ({TRAINING_SET})
), ranked AS (
    SELECT *, ceil(count(*) OVER w / 5) AS k,
           rank() OVER (w ORDER BY value) AS upwards, rank() OVER (w ORDER BY value DESC) AS downwards,
           rank() OVER (w ORDER BY excess) - rank() OVER (w ORDER BY excess DESC) AS outcome
    FROM cells WINDOW w AS (PARTITION BY quarter, feature)
)
SELECT quarter, feature, count(*) AS examples,
       {snap_to_zero("nullif(corr(upwards - downwards, outcome), 'nan'::DOUBLE)")} AS rank_correlation,
       count(*) FILTER (downwards <= k) AS top_rows, {snap_to_zero("avg(excess) FILTER (downwards <= k)")} AS top_excess,
       count(*) FILTER (upwards <= k) AS bottom_rows, {snap_to_zero("avg(excess) FILTER (upwards <= k)")} AS bottom_excess
FROM ranked GROUP BY quarter, feature
"""

_UNPIVOTED_FEATURES = (
    f"unnest({list(FEATURES)}) AS feature, unnest([{', '.join(FEATURES)}]) + 0 AS value"
)

FEATURE_DRIFT = f"""
WITH baseline AS (SELECT {_UNPIVOTED_FEATURES} FROM ({TRAINING_SET})),
recent AS (
    SELECT quarter, feature,
           CASE WHEN isinf(value) OR feature = 'trailing_pe' AND abs(value) > 10000 THEN 0 ELSE value END AS value
    FROM (
        SELECT quarter, {_UNPIVOTED_FEATURES} FROM keystats
        WHERE date > '2023-09-30' AND COLUMNS(* EXCLUDE (fwd_return, index_fwd_return)) IS NOT NULL
    )
), cuts AS (
    SELECT feature, list_distinct([ordered[(k * len(ordered) + 9) // 10] FOR k IN range(1, 10)]) AS points
    FROM (SELECT feature, list(value ORDER BY value) AS ordered FROM baseline GROUP BY feature)
), sides AS (
    SELECT *, len([point FOR point IN points IF point < value]) AS bin
    FROM (
        SELECT quarter, feature, value, 0 AS old, 1 AS new FROM recent
        UNION ALL
        SELECT quarter, feature, value, 1, 0
        FROM baseline JOIN (SELECT DISTINCT quarter, feature FROM recent) USING (feature)
    ) JOIN cuts USING (feature)
), totals AS (
    SELECT quarter, feature, sum(old)::BIGINT AS baseline_rows, sum(new)::BIGINT AS candidates,
           max(len(points)) + 1 AS bins, max(gap) AS gap
    FROM (
        SELECT *, abs(sum(old) OVER upto / sum(old) OVER w - sum(new) OVER upto / sum(new) OVER w) AS gap
        FROM sides WINDOW w AS (PARTITION BY quarter, feature), upto AS (PARTITION BY quarter, feature ORDER BY value)
    ) GROUP BY ALL
), shares AS (
    SELECT *, (coalesce(old, 0) + 0.5::DOUBLE) / (baseline_rows + 0.5::DOUBLE * bins) AS a,
              (coalesce(new, 0) + 0.5::DOUBLE) / (candidates + 0.5::DOUBLE * bins) AS b
    FROM (SELECT *, unnest(range(bins)) AS bin FROM totals)
    LEFT JOIN (SELECT quarter, feature, bin, sum(old) AS old, sum(new) AS new FROM sides GROUP BY ALL)
    USING (quarter, feature, bin)
)
SELECT quarter, feature, baseline_rows, candidates,
       {snap_to_zero("sum((a - b) * ln(a / b))")} AS psi, {snap_to_zero("max(gap)")} AS ks
FROM shares GROUP BY ALL
"""
