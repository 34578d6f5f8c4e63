"""Classification metrics for any number of runs at once.

``scored`` has one row per ``run_id``, ``ticker`` and ``quarter``, with ``label`` (null if the
outcome is unknown), ``prediction``, ``p0``, ``p1`` and both forward returns. Rows are pre-aggregated
to counts before being shuffled by run, so a very large run does not become a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.columns import OUTCOMES
from quarterlens.functions import with_sql_columns, double, string, aggregate_by
from quarterlens.functions.arithmetic import ratio_or_zero
from quarterlens.operators.ordering import assign_range_blocks, with_running_totals

SCORED_KEY = ["run_id", "ticker", "quarter"]
RUN_SETTINGS = [
    "split_mode",
    "test_size",
    "trees",
    "max_depth",
    "min_leaf",
    "min_split",
]

EXCESS_RETURN = "(fwd_return - index_fwd_return)"

# Confusion matrix counts; rows with a null label are excluded.
CELL_COUNTS = {
    "tp": "count_if(prediction AND label)",
    "fp": "count_if(prediction AND NOT label)",
    "fn": "count_if(NOT prediction AND label)",
    "tn": "count_if(NOT prediction AND NOT label)",
}

# Metrics derived from the confusion matrix. The ROC AUC of hard predictions is the mean recall of both classes.
HARD_AUC = "(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2"
ACCURACY = ratio_or_zero("tp + tn", "tp + fp + fn + tn")
PRECISION = ratio_or_zero("tp", "tp + fp")


def deduplicate_scores(predictions: DataFrame) -> DataFrame:
    """Drop duplicates left by retried writes."""
    return predictions.dropDuplicates(SCORED_KEY)


def filter_known_returns(scored: DataFrame) -> DataFrame:
    """Keep rows whose stock and index returns are both non-null."""
    return scored.filter("fwd_return IS NOT NULL AND index_fwd_return IS NOT NULL")


def count_outcomes(scored: DataFrame) -> DataFrame:
    """Compute confusion counts, hard-prediction ``auc`` and the picks' ``mean_excess`` per run with labelled rows."""
    mean_excess = f"avg({EXCESS_RETURN}) FILTER (WHERE prediction)"
    counts = aggregate_by(
        scored.filter("label IS NOT NULL"),
        ["run_id"],
        **CELL_COUNTS,
        mean_excess=mean_excess,
    )
    return with_sql_columns(counts, auc=HARD_AUC)


def build_confusion_matrix(counts: DataFrame) -> DataFrame:
    """Return four rows per run, with each cell's count and its share of the true class."""
    stack_expr = """stack(4, false, false, tn, tn + fp,
                        false, true, fp, tn + fp,
                        true, false, fn, tp + fn,
                        true, true, tp, tp + fn) AS (label, prediction, n, support)"""
    return with_sql_columns(
        counts.selectExpr("run_id", stack_expr), share="try_divide(n, support)"
    ).drop("support")


def compute_class_metrics(counts: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for each class present, plus macro and support-weighted averages."""
    class_counts = counts.selectExpr(
        "run_id",
        f"{ACCURACY} AS accuracy",
        "stack(2, 'false', tn, tn + fn, tn + fp, 'true', tp, tp + fp, tp + fn) AS (class, correct, predicted, support)",
    ).filter("predicted + support > 0")
    weighted = class_counts.selectExpr(
        "*", "stack(3, class, 1L, 'macro', 1L, 'weighted', support) AS (scope, weight)"
    )
    metric_exprs = {
        "precision": ratio_or_zero("correct", "predicted"),
        "recall": ratio_or_zero("correct", "support"),
        "f1": ratio_or_zero("2 * correct", "predicted + support"),
    }
    mean_exprs = {
        name: f"sum(weight * {expr}) / sum(weight)"
        for name, expr in metric_exprs.items()
    }
    return aggregate_by(
        weighted,
        ["run_id", "scope"],
        **mean_exprs,
        support="sum(support)",
        accuracy="max(accuracy)",
    )


def compute_roc_points(
    scored: DataFrame, score_cols: Sequence[str] = ("prediction", "p1")
) -> DataFrame:
    """Compute the ROC curve per run and score column: the origin as point 0, then one point per distinct score."""
    point = "struct(steps_so_far AS point, threshold, negatives_so_far AS fp, positives_so_far AS tp)"
    origin = "struct(0L AS point, double(NULL) AS threshold, 0L AS fp, 0L AS tp)"
    points = _count_labels_by_threshold(scored, score_cols).selectExpr(
        "run_id",
        "score",
        "negatives_total",
        "positives_total",
        f"inline(IF(steps_so_far = 1, array({origin}, {point}), array({point})))",
    )
    rates = with_sql_columns(
        points,
        fpr="try_divide(fp, negatives_total)",
        tpr="try_divide(tp, positives_total)",
    )
    return rates.select("run_id", "score", "point", "threshold", "fpr", "tpr")


def compute_roc_auc(scored: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC per run for both hard predictions and probabilities.

    AUC is the fraction of correctly ranked positive-negative pairs, with ties counting as one half.
    Pairs are never materialized: distinct scores are split into balanced range blocks, then running
    totals count the pairs within each block and block totals count the pairs across blocks.
    """
    labelled = scored.filter("label IS NOT NULL")
    cell_sums = {cell: f"sum({cell})" for cell in CELL_COUNTS}

    def count_concordant_pairs(
        counts: DataFrame, keys: list[str], order_col: str
    ) -> DataFrame:
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy(F.desc(order_col))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        cumulative = counts.withColumn(
            "above", F.expr("sum(tp + fn)").over(preceding_window)
        )
        return aggregate_by(
            cumulative,
            keys,
            **cell_sums,
            pairs="sum(pairs + coalesce(above, 0D) * (fp + tn))",
        )

    score_counts = aggregate_by(labelled, ["run_id", "p1"], **CELL_COUNTS)
    score_counts = with_sql_columns(
        assign_range_blocks(score_counts, ["run_id", "p1"]),
        pairs="(tp + fn) / 2 * (fp + tn)",
    )
    run_counts = count_concordant_pairs(
        count_concordant_pairs(score_counts, ["run_id", "block"], "p1"),
        ["run_id"],
        "block",
    )
    return run_counts.selectExpr(
        "run_id",
        "tp + fn AS positives",
        "fp + tn AS negatives",
        f"{HARD_AUC} AS auc_hard",
        "try_divide(pairs, double(tp + fn) * (fp + tn)) AS auc_p1",
    )


def compute_score_histogram(scored: DataFrame, num_bins: int = 10) -> DataFrame:
    """Count each run's probabilities and hard predictions in equal-width bins numbered from 1, including empty bins."""
    binned = with_sql_columns(
        scored, p1_bin=f"least(greatest(floor({num_bins} * p1) + 1, 1), {num_bins})"
    )
    run_counts = aggregate_by(
        binned,
        ["run_id"],
        counts=f"array({', '.join(f'count_if(p1_bin = {bin_number})' for bin_number in range(1, num_bins + 1))})",
        picked="count_if(prediction)",
        unpicked="count_if(NOT prediction)",
    )
    hard_count_expr = (
        f"IF(slot = 0, unpicked, 0) + IF(slot = {num_bins - 1}, picked, 0) AS hard_rows"
    )
    bin_counts = run_counts.selectExpr("*", "posexplode(counts) AS (slot, p1_rows)")
    return bin_counts.selectExpr(
        "run_id", "slot + 1 AS bin", "p1_rows", hard_count_expr
    )


def compute_class_means(scored: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the mean of each feature, the label and both probabilities per run and predicted class."""
    mean_structs = ", ".join(
        f"""struct({string(name)} AS measure,
                   avg(IF(prediction, NULL, double({name}))) AS mean_unpicked,
                   avg(IF(prediction, double({name}), NULL)) AS mean_picked)"""
        for name in (*features, "label", "p0", "p1")
    )
    return aggregate_by(scored, ["run_id"], means=f"array({mean_structs})").selectExpr(
        "run_id", "inline(means)"
    )


def sweep_thresholds(
    scored: DataFrame, cutoff_percents: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute each run's trade count, precision, recall and mean excess return above each probability cutoff.

    Rows are pre-aggregated by the highest cutoff they exceed, so only the aggregates are exploded.
    """
    when_clauses = " ".join(
        f"WHEN p1 > {double(percent / 100)} THEN {percent}"
        for percent in sorted(cutoff_percents, reverse=True)
    )
    cutoff_totals = aggregate_by(
        with_sql_columns(
            scored.dropna(subset=["label", *OUTCOMES]),
            passed=f"CASE {when_clauses} ELSE -1 END",
        ),
        ["run_id", "passed"],
        n="count(*)",
        hits="count_if(label)",
        excess=f"sum({EXCESS_RETURN})",
    )
    cutoff_filter = "FILTER (WHERE passed >= cutoff_percent)"
    return aggregate_by(
        cutoff_totals.selectExpr(
            "*",
            f"explode(array({', '.join(map(str, cutoff_percents))})) AS cutoff_percent",
        ),
        ["run_id", "cutoff_percent"],
        trades=f"coalesce(sum(n) {cutoff_filter}, 0)",
        precision=f"sum(hits) {cutoff_filter} / sum(n) {cutoff_filter}",
        recall=f"try_divide(coalesce(sum(hits) {cutoff_filter}, 0), sum(hits))",
        mean_excess=f"sum(excess) {cutoff_filter} / sum(n) {cutoff_filter}",
    )


def aggregate_metrics_by_settings(runs: DataFrame, scored: DataFrame) -> DataFrame:
    """Average the trade count, AUC and excess return across runs with the same split and forest settings."""
    run_metrics = count_outcomes(filter_known_returns(scored))
    return aggregate_by(
        runs.fillna(-1, ["max_depth"]).join(run_metrics, "run_id", "left"),
        RUN_SETTINGS,
        runs="count(*)",
        scored_runs="count(tp)",
        mean_trades="avg(tp + fp)",
        mean_auc="avg(auc)",
        mean_excess="avg(mean_excess)",
    )


def _count_labels_by_threshold(
    scored: DataFrame, score_cols: Sequence[str]
) -> DataFrame:
    """Count labels per run, score column and distinct ``threshold``, with running totals by descending threshold."""
    score_structs = ", ".join(
        f"struct({string(name)} AS score, double({name}) AS threshold)"
        for name in score_cols
    )
    threshold_counts = aggregate_by(
        scored.filter("label IS NOT NULL").selectExpr(
            "run_id", "label", f"inline(array({score_structs}))"
        ),
        ["run_id", "score", "threshold"],
        positives="count_if(label)",
        negatives="count_if(NOT label)",
    )
    return with_running_totals(
        with_sql_columns(
            assign_range_blocks(
                threshold_counts, ["run_id", "score", F.desc("threshold")]
            ),
            steps="1L",
        ),
        keys=["run_id", "score"],
        order="-threshold",
        block="block",
        amounts=["steps", "positives", "negatives"],
    )
