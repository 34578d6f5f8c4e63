"""Readers for the input tables, with explicit schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterlens.functions.dates import date_literal
from quarterlens.settings import DEFAULTS, Settings
from quarterlens.sources.schemas import INPUT_TABLES
from quarterlens.sources.storage import Location


def read_settings(spark: SparkSession, path: str) -> Settings:
    """Read and validate a JSON settings file."""
    return Settings.from_json(Location(spark, str(path)).read_text())


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_ticker_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV ticker list with a ticker symbol and a search name per row. The header line is ignored."""
    return spark.read.csv(
        path, schema=INPUT_TABLES["universe"], header=True, escape='"', mode="FAILFAST"
    )


def read_universe(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the stock universe, using ``settings.ticker_file`` if set."""
    if settings.ticker_file:
        return read_ticker_file(spark, settings.ticker_file)
    return read_table(spark, data_dir, "universe")


def read_price_bars(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the stock price bars within the study period, including every fetched version."""
    return read_table(spark, data_dir, "price_bars").where(
        _study_period_filter(settings)
    )


def read_index_bars(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the index fund's bars within the study period."""
    return read_table(spark, data_dir, "index_bars").where(
        _study_period_filter(settings)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python tuples, such as parameters or model metadata.

    Converting through Arrow produces a local relation, so the optimizer knows its size and
    reading it starts no Python workers.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _study_period_filter(settings: Settings) -> str:
    return f"date >= {date_literal(settings.price_start)} AND date < {date_literal(settings.price_end)}"
