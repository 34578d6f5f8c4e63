"""Streaming job that deduplicates loads from the report store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterlens.operators.reports import parse_loads
from quarterlens.settings import DEFAULTS, Settings
from quarterlens.sources.stages import read_stage
from quarterlens.sources.storage import job_folder
from quarterlens.streaming.runner import (
    build_append_writer,
    run_available_now,
    deduplicate_stream,
    stream_table,
)


def stream_new_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append each distinct report to ``reports`` once, even though loads repeatedly append the full history."""
    job_dir = job_folder(spark, "stream_new_reports", settings)
    loads = parse_loads(stream_table(spark, data_dir, "fundamentals", job_dir))
    reports = deduplicate_stream(loads.drop("loaded_at"))
    run_available_now(
        job_dir, reports=build_append_writer(reports, job_dir / "reports")
    )
    return read_stage(job_dir / "reports", reports.schema)
