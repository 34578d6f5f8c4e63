"""Bucketed, sorted tables that support per-key operations without a shuffle."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from quarterlens.functions import string
from quarterlens.sources.stages import is_stage_complete
from quarterlens.sources.storage import Location, unique_name

_log = logging.getLogger(__name__)


def get_or_create_bucketed_table(
    df: DataFrame, folder: Location, sort_columns: Sequence[str], buckets: int
) -> DataFrame:
    """Return ``df`` as a table bucketed by the first sort column, writing it first if no complete copy exists.

    Each bucket is one sorted file read by one task, so the key must not be heavily skewed. Each writer uses a
    new subfolder prefixed with its bucket count. Spark reads bucketing metadata only from the catalog, so an
    existing copy is registered there as an external table whose name is derived from its path.
    """
    spark, bucket_key = folder.spark, sort_columns[0]
    subfolder = next(
        (
            name
            for name in folder.names()
            if name.partition("-")[1] and is_stage_complete(folder / name)
        ),
        None,
    )
    if not subfolder:
        subfolder = f"{buckets}-{unique_name()}"
        writer = (
            df.repartition(buckets, bucket_key)
            .write.bucketBy(buckets, bucket_key)
            .sortBy(*sort_columns)
        )
        writer.saveAsTable(
            _table_name(folder / subfolder), "parquet", path=(folder / subfolder).uri()
        )
        _log.info("wrote %s", (folder / subfolder).path)
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {_table_name(folder / subfolder)} ({df.schema.toDDL()}) USING parquet
            CLUSTERED BY ({bucket_key}) SORTED BY ({", ".join(sort_columns)}) INTO {subfolder.partition("-")[0]} BUCKETS
            LOCATION {string((folder / subfolder).uri())}"""
    )
    return spark.table(_table_name(folder / subfolder))


def _table_name(location: Location) -> str:
    return f"quarterlens_{hashlib.sha256(location.uri().encode()).hexdigest()[:16]}"
