"""Staging tables passed between jobs, stored as Parquet or CSV.

A stage is a plain directory that any tool can read. It is overwritten by renaming a fully written
temporary directory, so a failed write leaves the existing data intact.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterlens.functions import identifier
from quarterlens.session import map_concurrently
from quarterlens.sources.storage import Location, scratch_folder, unique_name

_log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS}

# Spark reads quoted empty strings as null unless they are mapped to a non-empty value.
_EMPTY_STRING_SENTINEL = "\0"

# Partition columns for stages that are read by date range.
BY_YEAR = ("year",)


@contextmanager
def replacing(stage: Location) -> Iterator[Location]:
    """Yield a temporary directory that replaces the entire stage if the block exits without an error.

    Previous data is archived next to the stage under ``_NAME.replaced``, not deleted. If the process stops
    between the two renames, :func:`resolve_stage_location` still finds it. Concurrent writers are not supported.
    """
    backup_dir = stage.beside("outgoing")

    def archive_backup() -> None:
        if backup_dir.exists():
            archive_dir = stage.beside("replaced")
            backup_dir.move_to(
                archive_dir / f"{len(archive_dir.names()):06d}-{unique_name()}"
            )

    with scratch_folder(stage.spark, "draft", near=stage) as temp_dir:
        yield temp_dir
        if stage.exists():
            archive_backup()
            stage.move_to(backup_dir)
        temp_dir.move_to(stage)
    archive_backup()
    _log.info("wrote %s", stage.path)


def resolve_stage_location(stage: Location) -> Location:
    """Return the stage's location, or its backup if an overwrite of the stage or its parent was interrupted."""
    if stage.exists():
        return stage
    parent_dir, name = stage.split()
    backup_dir = (
        stage.beside("outgoing")
        if parent_dir.exists()
        else parent_dir.beside("outgoing") / name
    )
    return backup_dir if backup_dir.exists() else stage


def write_stage(
    df: DataFrame,
    stage: Location,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Atomically overwrite the stage with ``df``, partitioned by the ``partition_by`` columns."""
    with replacing(stage) as temp_dir:
        _save(df, temp_dir, file_format, partition_by)


def read_stage(
    stage: Location, schema: StructType | str, file_format: str = "parquet"
) -> DataFrame:
    """Read a stage with an explicit schema. CSV reads are lossless and fail on a mismatched header or malformed row.

    Filters on partition columns use partition pruning. Partition columns keep their position in the schema.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = stage.spark.read.schema(struct_type)
    path = resolve_stage_location(stage).path
    if file_format == "csv":
        df = reader.csv(
            path,
            **_CSV_OPTIONS,
            enforceSchema=False,
            mode="FAILFAST",
            emptyValue=_EMPTY_STRING_SENTINEL,
        )
        # This no-op filter references every column, which forces Spark to parse and validate all of them.
        df = df.dropna(thresh=0).replace(_EMPTY_STRING_SENTINEL, "")
    else:
        df = reader.load(path, file_format)
    return (
        df
        if df.columns == struct_type.names
        else df.selectExpr(*map(identifier, struct_type.names))
    )


def repartition_by_year(df: DataFrame) -> DataFrame:
    """Rebalance for a :data:`BY_YEAR` write: a small year becomes one file, and a large one is split across tasks."""
    return df.hint("rebalance", *BY_YEAR)


def read_csv_by_header(stage: Location, schema: str) -> DataFrame:
    """Read CSV from other tools, matching schema columns by name and dropping extras such as row numbers."""
    raw_df = stage.spark.read.csv(
        resolve_stage_location(stage).path,
        **_CSV_OPTIONS,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return raw_df.select(
        *(
            F.col(identifier(field.name)).cast(field.dataType)
            for field in StructType.fromDDL(schema)
        )
    )


def store(
    df: DataFrame,
    stage: Location,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the stage with ``df`` and read it back to avoid recomputation."""
    write_stage(df, stage, file_format, partition_by)
    return read_stage(stage, df.schema, file_format)


def materialize_splits(
    splits: Mapping[str, DataFrame],
    base_dir: Location,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write each split under its name and return their union, with the name in a ``split`` column.

    The whole directory is replaced atomically, so a row that moves between splits is never duplicated or lost.
    """

    def read_split(name: str) -> DataFrame:
        return read_stage(base_dir / name, splits[name].schema, file_format).withColumn(
            "split", F.lit(name)
        )

    with replacing(base_dir) as temp_dir:
        map_concurrently(
            base_dir.spark,
            lambda name: _save(
                splits[name], temp_dir / name, file_format, partition_by
            ),
            splits,
        )
    return reduce(
        DataFrame.unionByName, map_concurrently(base_dir.spark, read_split, splits)
    )


def materialize_tables(
    base_dir: Location, /, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, each under its own name."""
    tables = map_concurrently(
        base_dir.spark, lambda name: store(builders[name](), base_dir / name), builders
    )
    return dict(zip(builders, tables))


def is_stage_complete(stage: Location) -> bool:
    """Return whether the stage has the ``_SUCCESS`` marker of a completed write."""
    return (resolve_stage_location(stage) / "_SUCCESS").exists()


def read_or_build_stage(
    stage: Location,
    schema: StructType | str,
    build: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Read a stage, building it first unless a previous run completed it."""
    if is_stage_complete(stage):
        _log.info("reusing %s", stage.path)
    else:
        write_stage(build(), stage, partition_by=partition_by)
    return read_stage(stage, schema)


def get_or_create_shared_stage(df: DataFrame, base_dir: Location) -> DataFrame:
    """Read a completed copy of ``df`` from ``base_dir``, writing one first if none exists.

    Each writer uses a unique subdirectory, so concurrent or interrupted jobs cannot corrupt each other's output.
    """
    completed_name = next(
        (name for name in base_dir.names() if is_stage_complete(base_dir / name)), None
    )
    return (
        read_stage(base_dir / completed_name, df.schema)
        if completed_name
        else store(df, base_dir / unique_name())
    )


def _save(
    df: DataFrame, target_dir: Location, file_format: str, partition_by: Sequence[str]
) -> None:
    df.write.save(
        target_dir.path,
        file_format,
        partitionBy=list(partition_by),
        **WRITE_OPTIONS[file_format],
    )
