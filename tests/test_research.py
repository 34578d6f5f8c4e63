"""Tests for the end-to-end research pipeline, including reuse of completed stages on rerun."""

import json
from pathlib import Path

import pytest

from quarterlens import Settings
from quarterlens.plans import features_sql, research, research_sql
from tests.support import assert_matches_sql, assert_rows, run_sql, write_tables


def get_completed_stage_mtimes(output_dir: Path) -> dict[str, float]:
    return {
        str(marker.parent.relative_to(output_dir)): marker.stat().st_mtime_ns
        for marker in output_dir.glob("*/*/_SUCCESS")
    }


def read_stored_keystats(spark, output_dir: Path):
    (version_dir,) = (output_dir / "keystats").iterdir()
    return spark.read.parquet(str(version_dir))


def test_pipeline_resumes_after_interruption_and_recomputes_only_affected_stages(
    spark, sample, tmp_path, monkeypatch
):
    settings_file = tmp_path / "settings.json"
    output_dir = tmp_path / "research_run"
    settings_file.write_text(json.dumps({"output_dir": str(tmp_path), "trees": 10}))

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(research, "key_statistics", interrupt)
        research.research_run_end_to_end(spark, sample, str(settings_file))
    partial_mtimes = get_completed_stage_mtimes(output_dir)
    picks_df = research.research_run_end_to_end(spark, sample, str(settings_file))
    final_mtimes = get_completed_stage_mtimes(output_dir)
    assert (len(partial_mtimes), len(final_mtimes)) == (
        4,
        6,
    ) and partial_mtimes.items() <= final_mtimes.items()

    keystats_sql = research_sql.KEY_STATISTICS_WITH_CRAWL
    assert_matches_sql(read_stored_keystats(spark, output_dir), sample, keystats_sql)
    scorable_sql = f"""
        WITH rows AS ({keystats_sql})
        SELECT ticker, quarter, date, close,
               (SELECT count(*) FROM rows WHERE date <= '2023-09-30' AND COLUMNS(*) IS NOT NULL) AS train_rows
        FROM rows
        WHERE quarter BETWEEN '2023Q4' AND '2024Q3' AND COLUMNS(* EXCLUDE (fwd_return, index_fwd_return)) IS NOT NULL"""
    assert run_sql(sample, scorable_sql).num_rows > 0
    assert_matches_sql(picks_df.drop("p1", "picked"), sample, scorable_sql)

    assert_rows(
        research.research_run_end_to_end(spark, sample, str(settings_file)),
        picks_df.collect(),
    )
    assert get_completed_stage_mtimes(output_dir) == final_mtimes
    research.research_run_end_to_end(
        spark, sample, Settings(output_dir=str(tmp_path), trees=5)
    )
    assert [
        name.split("/")[0]
        for name, _ in get_completed_stage_mtimes(output_dir).items()
        - final_mtimes.items()
    ] == ["picks"]


def test_statement_stage_can_be_skipped(spark, sample, tmp_path):
    data_dir = tmp_path / "data"
    data_dir.mkdir()
    for table in ("universe", "fundamentals", "price_bars", "index_bars"):
        (data_dir / f"{table}.parquet").symlink_to(Path(sample, f"{table}.parquet"))
    settings = Settings(output_dir=str(tmp_path), read_statements=False, trees=2)
    research.research_run_end_to_end(spark, str(data_dir), settings)
    expected_sql = f"SELECT * EXCLUDE (split) FROM ({features_sql.KEY_STATISTICS})"
    assert_matches_sql(
        read_stored_keystats(spark, tmp_path / "research_run"), sample, expected_sql
    )


def test_empty_input_returns_no_picks(spark, tmp_path):
    assert research.research_run_end_to_end(spark, write_tables(tmp_path)).count() == 0
