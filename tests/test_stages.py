"""Tests for atomic stage overwrites and partition pruning on stages partitioned by year."""

import re
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest

from quarterlens import Settings
from quarterlens.plans import features, selection
from quarterlens.plans.inputs import read_examples
from quarterlens.sources import schemas
from quarterlens.sources.stages import (
    BY_YEAR,
    is_stage_complete,
    read_stage,
    store,
    materialize_splits,
    write_stage,
)
from quarterlens.sources.storage import Location
from tests.support import assert_rows, configured, read_rows, write_tables

FAILING_ID_EXPR = "IF(id < 3, id, raise_error('stop')) AS id"


def partition_filters(spark, df) -> list[str]:
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        re.sub(r"#\d+", "", match)
        for match in re.findall(r"PartitionFilters: \[(.*?)\]", plan)
    ]


@contextmanager
def stopped_after(moves: int):
    """Allow ``moves`` renames, then fail the next one and assert that the block raises InterruptedError."""
    allowed_moves = iter(range(moves))

    def move_to(source, target, original=Location.move_to):
        if next(allowed_moves, None) is None:
            raise InterruptedError
        original(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", move_to)
        yield


def split_ids_at(spark, cutoff: int) -> dict:
    return {"early": spark.range(0, cutoff, 1, 1), "late": spark.range(cutoff, 4, 1, 1)}


def split_sizes(folder: Location, file_format: str = "parquet") -> list[int]:
    return [
        read_stage(folder / name, "id BIGINT", file_format).count()
        for name in ("early", "late")
    ]


@pytest.fixture(scope="module")
def built(spark, sample, tmp_path_factory) -> Settings:
    """Settings that point to key statistics built from the sample."""
    output_dir = tmp_path_factory.mktemp("built")
    features.build_keystats(spark, sample, Settings(output_dir=str(output_dir)))
    return Settings(keystats_dir=str(output_dir / "build_keystats"), trees=5)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_failed_write_leaves_stage_unchanged(spark, folder, file_format):
    failing_df = spark.range(0, 4, 1, 4).selectExpr(FAILING_ID_EXPR)
    for existing_df in (None, spark.range(2)):
        if existing_df:
            write_stage(existing_df, folder / "ids", file_format)
        with pytest.raises(Exception, match="stop"):
            write_stage(failing_df, folder / "ids", file_format)
        assert [path.name for path in Path(folder.path).iterdir()] == (
            ["ids"] if existing_df else []
        )
    assert_rows(read_stage(folder / "ids", "id BIGINT", file_format), [(0,), (1,)])


def test_failed_rebuild_leaves_previous_panel_readable(
    spark, sample, lasting, folder, monkeypatch
):
    panel = features.build_quarterly_panel(spark, sample, lasting).toArrow()

    def failing_store(df, *args, **kwargs):
        failing_expr = (
            "IF(year < 2020, beats_index, raise_error('stop')) AS beats_index"
        )
        return store(
            df.selectExpr("* EXCEPT (beats_index)", failing_expr), *args, **kwargs
        )

    monkeypatch.setattr(features, "store", failing_store)
    with pytest.raises(Exception, match="stop"):
        features.build_quarterly_panel(
            spark, sample, replace(lasting, outperformance=0.5)
        )
    stored_df = read_stage(folder / "build_quarterly_panel/panel", schemas.PANEL)
    assert_rows(stored_df, [tuple(row.values()) for row in panel.to_pylist()])
    for file in Path(folder.path).glob("build_quarterly_panel/panel/year=*/*.parquet"):
        dates = [row["date"] for row in read_rows(file)]
        assert dates == sorted(dates) and {f"year={date.year}" for date in dates} == {
            file.parent.name
        }


@pytest.mark.parametrize(("moves", "found"), [(0, 1), (1, 1), (2, 2)])
def test_overwrite_is_atomic_when_any_rename_fails(spark, folder, moves, found):
    write_stage(spark.range(1), folder)
    with stopped_after(moves):
        write_stage(spark.range(2), folder)
    assert (
        is_stage_complete(folder) and read_stage(folder, "id BIGINT").count() == found
    )
    assert store(spark.range(3), folder).count() == len(read_rows(folder.path)) == 3
    backup_dir = folder.beside("replaced")
    assert [
        len(read_rows((backup_dir / name).path)) for name in backup_dir.names()
    ] == [1, 2][:found]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_failed_split_write_leaves_all_splits_unchanged(spark, folder, file_format):
    materialize_splits(split_ids_at(spark, 1), folder, file_format)
    new_splits = split_ids_at(spark, 3)
    with pytest.raises(Exception, match="stop"):
        materialize_splits(
            {**new_splits, "late": new_splits["late"].selectExpr(FAILING_ID_EXPR)},
            folder,
            file_format,
        )
    assert split_sizes(folder, file_format) == [1, 3]


@pytest.mark.parametrize(("moves", "sizes"), [(0, [1, 3]), (1, [1, 3]), (2, [3, 1])])
def test_splits_share_one_cutoff_when_any_rename_fails(spark, folder, moves, sizes):
    materialize_splits(split_ids_at(spark, 1), folder)
    with stopped_after(moves):
        materialize_splits(split_ids_at(spark, 3), folder)
    assert split_sizes(folder) == sizes
    assert_rows(
        materialize_splits(split_ids_at(spark, 2), folder),
        [(0, "early"), (1, "early"), (2, "late"), (3, "late")],
    )


def test_stage_can_be_overwritten_by_query_that_reads_it(spark, folder):
    doubled_df = store(spark.range(3), folder).selectExpr("2 * id AS id")
    assert_rows(store(doubled_df, folder), [(0,), (2,), (4,)])


@pytest.mark.parametrize(
    "rows",
    [[], [("a", 2020, 1.0), ("b", 2021, None), ("c", None, 3.0)]],
    ids=["empty", "odd"],
)
def test_partitioning_by_year_preserves_column_order(frame, folder, rows):
    stored_df = store(
        frame("name STRING, year INT, x DOUBLE", rows), folder, partition_by=BY_YEAR
    )
    assert stored_df.dtypes == [("name", "string"), ("year", "int"), ("x", "double")]
    assert_rows(stored_df, rows)


def test_selection_prunes_partitions_to_candidate_years(
    spark, sample, built, monkeypatch
):
    scored_dfs = []

    def pick_lists_spy(df, *args, original=selection.pick_lists):
        scored_dfs.append(df)
        return original(df, *args)

    monkeypatch.setattr(selection, "pick_lists", pick_lists_spy)
    selection.select_stocks(spark, sample, built)
    assert partition_filters(spark, scored_dfs[0]) == ["year IN (2023,2024)"] * 2


def test_training_prunes_partitions_after_cutoff_year(spark, sample, built):
    examples_df = read_examples(
        spark, sample, replace(built, cutoff=built.cutoff.replace(year=2015))
    )
    filters = partition_filters(spark, examples_df)
    assert len(filters) == 2 and all(
        "(year <= 2015)" in predicate for predicate in filters
    )


def test_partitioned_and_unpartitioned_keystats_produce_same_picks(
    spark, sample, built, tmp_path
):
    splits = [Path(built.keystats_dir, name) for name in ("in_sample", "out_of_sample")]
    assert all(
        len(list(year_dir.glob("*.parquet"))) == 1
        for split in splits
        for year_dir in split.glob("year=*")
    )
    unpartitioned_dir = write_tables(
        tmp_path, keystats=[row for split in splits for row in read_rows(split)]
    )
    expected = selection.select_stocks(
        spark, unpartitioned_dir, replace(built, keystats_dir=None)
    ).collect()
    assert sum(quarter.candidates for quarter in expected) > 0
    assert_rows(selection.select_stocks(spark, sample, built), expected)
