"""Tests for stages, versioned tables, the shared folder and the report database. Corrupt inputs are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from quarterlens.sources.stages import (
    read_csv_by_header,
    read_stage,
    read_or_build_stage,
    store,
)
from quarterlens.sources.storage import checkpoint, job_folder, shared_folder
from quarterlens.sources.versioned import KeyedTable, VersionedTable
from tests.support import INF, assert_rows, collect_column, day

ROW_SCHEMA = "key INT, version INT, x DOUBLE"
REPORTS_SCHEMA = "date_ticker STRING, date DATE, revenue STRING"


def make_keyed_table(folder, max_layers: int = 8) -> KeyedTable:
    return KeyedTable(folder, ROW_SCHEMA, "key % 2", ["key"], ["version"], max_layers)


def make_report(
    ticker: str, revenue: str | None, report_date: str = "2023-03-31"
) -> tuple:
    return f"{ticker}-{report_date}", day(report_date), revenue


def test_csv_stage_round_trip_is_lossless(frame, folder):
    rows = [
        (' a,"b" ', 0.1 + 0.2),
        ("", INF),
        (None, -INF),
        ("É\\", 5e-324),
        ("#x", None),
    ]
    stored_df = store(frame("name STRING, x DOUBLE", rows), folder, "csv")
    assert {tuple(row) for row in stored_df.collect()} == set(rows)


@pytest.mark.parametrize(
    "text", ["name,y\na,1\n", "name,x\na,one\n", "name,x\na,1,2\n", "name,x\na\n"]
)
def test_csv_stage_rejects_schema_mismatch_in_unselected_column(folder, text):
    (folder / "part.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_stage(folder, "name STRING, x DOUBLE", "csv").select("name").collect()


def test_external_csv_columns_are_resolved_by_header(folder):
    (folder / "export.csv").write_text(",x,key,version\n0,-inf,7,1\n1,,8,2\n")
    assert_rows(read_csv_by_header(folder, ROW_SCHEMA), [(7, 1, -INF), (8, 2, None)])


def test_only_complete_stages_are_reused(frame, folder):
    (folder / "part-0.parquet").write_text("left over from a stopped write")
    for value in (1.0, 2.0):
        assert_rows(
            read_or_build_stage(
                folder, ROW_SCHEMA, lambda: frame(ROW_SCHEMA, [(1, 1, value)])
            ),
            [(1, 1, 1.0)],
        )


def test_failed_upsert_leaves_table_unchanged(frame, folder):
    make_keyed_table(folder).upsert("first", frame(ROW_SCHEMA, [(1, 1, 1.0)]))
    failing_df = folder.spark.range(4).selectExpr(
        "int(id) AS key", "2 AS version", "IF(id < 3, 2D, raise_error('stop')) AS x"
    )
    with pytest.raises(Exception, match="stop"):
        make_keyed_table(folder).upsert("second", failing_df)
    assert_rows(make_keyed_table(folder).read(), [(1, 1, 1.0)])
    make_keyed_table(folder).upsert("second", frame(ROW_SCHEMA, [(1, 2, None)]))
    assert_rows(make_keyed_table(folder).read(), [(1, 2, None)])
    assert_rows(make_keyed_table(folder).read_after("first"), [(1, 1, 1.0)])


def test_append_skips_already_committed_batch(frame, folder):
    for batch_id in ("a-1", "a-1", "a-2"):
        VersionedTable(folder, ROW_SCHEMA, "key").append(
            batch_id, frame(ROW_SCHEMA, [(1, 1, 1.0)])
        )
    assert VersionedTable(folder, ROW_SCHEMA, "key").read().count() == 2


def test_replace_rewrites_only_affected_partition(frame, folder):
    table = VersionedTable(folder, ROW_SCHEMA, "key % 2")
    table.append("start", frame(ROW_SCHEMA, [(1, 1, 1.0), (2, 1, 1.0), (3, 1, 1.0)]))
    files_before = set(table.read().inputFiles())
    table.replace("remove", frame(ROW_SCHEMA, []), frame("key INT", [(1,)]))
    assert collect_column(table.read(), "key", "key") == [2, 3]
    assert len(files_before & set(table.read().inputFiles())) == 1


def test_layer_compaction_preserves_rows(frame, folder):
    table = make_keyed_table(folder, max_layers=2)
    for version in (1, 4, 2, 3):
        table.upsert(
            f"v{version}",
            frame(
                ROW_SCHEMA, [(1, version, float(version)), (2 * version + 1, 1, 0.0)]
            ),
        )
        assert len(table.read().inputFiles()) <= 2
    assert_rows(table.read(), [(1, 4, 4.0), *((key, 1, 0.0) for key in (3, 5, 7, 9))])


def test_large_upsert_writes_sorted_key_ranges(spark, frame, folder):
    # Skewed input: half of the rows are versions of key 0; every other key has two versions.
    df = spark.range(600_000).selectExpr(
        "int(IF(id < 300000, 0, id % 150000 + 1)) AS key", "int(id) AS version"
    )
    table = make_keyed_table(folder)
    table.upsert("large", df.selectExpr("*", "IF(version >= 450000, NULL, 1D) AS x"))
    for file in table.read().inputFiles():
        keys = pq.ParquetFile(file.removeprefix("file://")).read()["key"].to_pylist()
        assert keys == list(range(keys[0], keys[-1] + 1, 2))
    table.upsert("late", frame(ROW_SCHEMA, [(0, 5, 5.0), (1, 10**6, 2.0)]))
    assert tuple(table.read().selectExpr("count(*)", "count(x)").first()) == (
        150_001,
        2,
    )
    assert_rows(
        table.read().filter("key < 3"),
        [(0, 299_999, 1.0), (1, 10**6, 2.0), (2, 450_001, None)],
    )


def test_output_and_checkpoints_use_shared_folder(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert job_folder(spark, "job").path.startswith(shared_dir)
    assert job_folder(spark, "job") != job_folder(spark, "job")
    checkpoints_before = set(Path(shared_dir).glob("*/rdd-*"))
    checkpoint(spark.range(3))
    assert len(set(Path(shared_dir).glob("*/rdd-*")) - checkpoints_before) == 1


def test_shared_folder_defaults_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    folder = shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    assert checkpoint_dirs == [folder.path] and Path(folder.path).parent == tmp_path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
