"""Streaming jobs that score stocks and evaluate predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterlens.columns import OUTCOMES
from quarterlens.functions import with_sql_columns, aggregate_by
from quarterlens.models.forest import Forest
from quarterlens.operators.evaluation import (
    ACCURACY,
    CELL_COUNTS,
    PRECISION,
    SCORED_KEY,
)
from quarterlens.operators.examples import (
    EXAMPLE_KEY,
    is_complete,
    split_by_cutoff,
    replace_infinities_with_zero,
)
from quarterlens.plans.selection import fit_selection_forest
from quarterlens.settings import DEFAULTS, Settings
from quarterlens.sources.stages import read_stage
from quarterlens.sources.storage import job_folder
from quarterlens.sources.tables import read_table
from quarterlens.sources.versioned import KeyedTable, hash_partition_expr
from quarterlens.streaming.runner import (
    build_append_writer,
    run_available_now,
    deduplicate_stream,
    for_each_batch,
    stream_table,
)


def stream_run_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert each run's trade count, accuracy and precision from the prediction stream, deduplicating retries."""
    job_dir = job_folder(spark, "stream_run_quality", settings)
    predictions_df = stream_table(spark, data_dir, "predictions", job_dir).select(
        *SCORED_KEY, "label", "prediction"
    )
    counts_df = aggregate_by(
        deduplicate_stream(predictions_df),
        ["run_id"],
        scored="count(*)",
        trades="count_if(prediction)",
        pending="count_if(label IS NULL)",
        **CELL_COUNTS,
    )
    metrics_df = with_sql_columns(counts_df, accuracy=ACCURACY, precision=PRECISION)
    partition_expr = hash_partition_expr("run_id", settings.table_buckets)
    # A run's row count only increases, so the highest count identifies its latest version.
    table = KeyedTable(
        job_dir / "quality",
        metrics_df.schema,
        partition_expr,
        keys=["run_id"],
        order=["scored"],
    )
    run_available_now(job_dir, quality=for_each_batch(metrics_df, table.upsert))
    return table.read()


def stream_stock_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the stream of out-of-sample key statistics. Incomplete rows are kept with a null score.

    The first run fits the model and saves it under ``model``; later runs reuse it.
    """
    job_dir = job_folder(spark, "stream_stock_scores", settings)
    if Forest.is_saved(job_dir / "model"):
        forest = Forest.load(job_dir / "model")
    else:
        forest = fit_selection_forest(read_table(spark, data_dir, "keystats"), settings)
        forest.save(job_dir / "model")

    keystats_df = split_by_cutoff(
        stream_table(spark, data_dir, "keystats", job_dir), settings.cutoff
    )["out_of_sample"]
    complete_expr = is_complete(
        [name for name in keystats_df.columns if name not in OUTCOMES]
    )
    features_df = keystats_df.selectExpr(
        *EXAMPLE_KEY, "date", f"{complete_expr} AS complete", *forest.features
    )
    scores_df = forest.score(
        replace_infinities_with_zero(features_df).fillna(0, list(forest.features))
    ).selectExpr(
        *EXAMPLE_KEY,
        "date",
        "complete",
        "IF(complete, p1, NULL) AS p1",
        "IF(complete, prediction, NULL) AS picked",
    )
    run_available_now(
        job_dir, scores=build_append_writer(scores_df, job_dir / "scores")
    )
    return read_stage(job_dir / "scores", scores_df.schema)
