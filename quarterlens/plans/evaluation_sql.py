"""DuckDB reference queries for the evaluation jobs."""

from quarterlens.columns import BACKTEST_FEATURES

SCORED = "SELECT DISTINCT *, fwd_return - index_fwd_return AS excess FROM predictions"
WITH_RETURNS = f"SELECT * FROM ({SCORED}) WHERE excess IS NOT NULL"
_LABELLED = f"SELECT * FROM ({SCORED}) WHERE label IS NOT NULL"

CONFUSION_MATRIX = f"""
WITH labelled AS ({_LABELLED}),
cells AS (
    SELECT run_id, unnest([false, false, true, true]) AS label, unnest([false, true, false, true]) AS prediction
    FROM (SELECT DISTINCT run_id FROM labelled)
)
SELECT run_id, label, c.prediction, count(*) FILTER (l.prediction = c.prediction) AS n,
       n / nullif(count(l.ticker), 0) AS share
FROM cells c LEFT JOIN labelled l USING (run_id, label) GROUP BY 1, 2, 3
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT run_id, class, avg((label = prediction)::INT) AS accuracy, count(*) FILTER (label = class) AS support,
           coalesce(avg((label = class)::INT) FILTER (prediction = class), 0) AS p,
           coalesce(avg((prediction = class)::INT) FILTER (label = class), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, unnest([false, true]) AS class FROM ({_LABELLED}))
    GROUP BY run_id, class HAVING bool_or(class IN (label, prediction))
)
SELECT run_id, class::VARCHAR AS scope, p AS precision, r AS recall, f AS f1, support, accuracy FROM classes
UNION ALL
SELECT run_id, 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT, max(accuracy) FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted', wavg(p, support), wavg(r, support), wavg(f, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY run_id
"""

ROC_POINTS = f"""
WITH scores AS (
    SELECT run_id, label, unnest(['prediction', 'p1']) AS score, unnest([prediction::DOUBLE, p1]) AS value
    FROM ({_LABELLED})
), thresholds AS (
    SELECT run_id, score, value AS threshold FROM scores UNION SELECT run_id, score, NULL FROM scores
)
SELECT run_id, score, row_number() OVER (PARTITION BY run_id, score ORDER BY threshold DESC NULLS FIRST) - 1 AS point,
       threshold, avg(coalesce(value >= threshold, false)::INT) FILTER (NOT label) AS fpr,
       avg(coalesce(value >= threshold, false)::INT) FILTER (label) AS tpr
FROM thresholds JOIN scores USING (run_id, score) GROUP BY run_id, score, threshold
"""

_MEAN_RECALL = "(avg(prediction::INT) FILTER (label) + avg(1 - prediction::INT) FILTER (NOT label)) / 2"

ROC_AUC = f"""
SELECT run_id, count(*) FILTER (label) AS positives, count(*) FILTER (NOT label) AS negatives,
       {_MEAN_RECALL} AS auc_hard,
       (sum(mid_rank) FILTER (label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc_p1
FROM (
    SELECT *, rank() OVER (PARTITION BY run_id ORDER BY p1) + (count(*) OVER (PARTITION BY run_id, p1) - 1) / 2
              AS mid_rank
    FROM ({_LABELLED})
) GROUP BY run_id
"""

SCORE_HISTOGRAM = f"""
SELECT run_id, bin::INT AS bin, count(*) FILTER (least(greatest(floor(10 * p1) + 1, 1), 10) = bin) AS p1_rows,
       count(*) FILTER (bin = CASE WHEN prediction THEN 10 ELSE 1 END) AS hard_rows
FROM (SELECT *, unnest(range(1, 11)) AS bin FROM ({SCORED})) GROUP BY 1, 2
"""

CLASS_PROFILE = " UNION ALL ".join(f"""
    SELECT run_id, '{name}' AS measure, avg({name}::DOUBLE) FILTER (NOT prediction) AS mean_unpicked,
           avg({name}::DOUBLE) FILTER (prediction) AS mean_picked
    FROM ({SCORED}) GROUP BY run_id
    """ for name in (*BACKTEST_FEATURES, "label", "p0", "p1"))

THRESHOLD_SWEEP = f"""
SELECT run_id, cutoff::INT AS cutoff_percent, count(*) FILTER (picked) AS trades,
       avg(label::INT) FILTER (picked) AS precision, avg(picked::INT) FILTER (label) AS recall,
       avg(excess) FILTER (picked) AS mean_excess
FROM (
    SELECT *, p1 > cutoff / 100 AS picked
    FROM (SELECT *, unnest(range(5, 100, 5)) AS cutoff FROM ({WITH_RETURNS}) WHERE label IS NOT NULL)
) GROUP BY 1, 2
"""

METRICS_BY_SETTINGS = f"""
SELECT split_mode, test_size, trees, coalesce(max_depth, -1) AS max_depth, min_leaf, min_split, count(*) AS runs,
       count(trades) AS scored_runs, avg(trades) AS mean_trades, avg(auc) AS mean_auc, avg(gain) AS mean_excess
FROM backtest_runs LEFT JOIN (
    SELECT run_id, count(*) FILTER (prediction) AS trades, {_MEAN_RECALL} AS auc,
           avg(excess) FILTER (prediction) AS gain
    FROM ({WITH_RETURNS}) WHERE label IS NOT NULL GROUP BY run_id
) USING (run_id)
GROUP BY 1, 2, 3, 4, 5, 6
"""
