"""DataFrame helpers shared by several operators: salted aggregation, checkpointing and document lookup."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window

from quarterlens.operators.skew import SALT, with_salt
from quarterlens.sources.storage import checkpoint, job_folder

# Distinguishes documents even if ids are null or duplicated, and sorts by id, nulls last.
DOC_KEY = (
    "struct(doc_id IS NULL AS unnamed, doc_id AS doc_id, xxhash64(text) AS digest)"
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and let Spark delete its upstream shuffle files immediately, as no retry can need them.

    Spark exposes shuffle cleanup only as a session config, which is enabled while the checkpoint runs. A concurrent
    query from another thread also has its shuffle files deleted when it ends, and recomputes them if it is rerun.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return checkpoint(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_columnar(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as compressed Parquet in shared storage. Unlike a checkpoint, this supports column pruning."""
    path = job_folder(df.sparkSession, "columns").path
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def num_partitions(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions of ``partition_size`` needed to hold ``total_size``, at least one."""
    return max(1, -(-(total_size or 0) // partition_size))


def repartition_for_compute(df: DataFrame, num_groups: int, *keys: str) -> DataFrame:
    """Spread small but compute-heavy rows over many partitions, which Spark would otherwise coalesce by size."""
    num_tasks = min(
        num_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartition(num_tasks, *keys)


def sort_merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames that both grow with the corpus using a sort-merge join, which can spill to disk.

    Without the hint, Spark would use their compressed sizes and broadcast one that is several times larger in memory.
    """
    return left.join(right.hint("merge"), list(keys), how)


def with_group_min_max(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str | None,
    **aggregations: tuple[Callable[[str], Column], str],
) -> DataFrame:
    """Add min and max columns for each group of ``keys``, specified as ``name=(F.min, column)``.

    Groups are salted by a hash of the ``salt_by`` column, and the final aggregation sees only one partial row
    per salt, so groups can be any size. Pass None to skip salting when groups are known to be small.
    """
    window = Window.partitionBy(*keys)
    if salt_by is None:
        return df.withColumns(
            {
                name: agg_fn(column).over(window)
                for name, (agg_fn, column) in aggregations.items()
            }
        )
    salted = with_salt(df, salt_by)
    partial_aggs = salted.groupBy(*keys, SALT).agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregations.items())
    )
    final_aggs = partial_aggs.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregations.items()}
    )
    return salted.join(final_aggs, [*keys, SALT]).drop(SALT)


def fetch_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``doc_key`` in ``doc_keys``."""
    keyed = docs.selectExpr(
        f"{DOC_KEY} AS doc_key", "struct(*) AS document"
    ).dropDuplicates(["doc_key"])
    return sort_merge_join(keyed, doc_keys.select("doc_key"), ["doc_key"]).select(
        "document.*"
    )
