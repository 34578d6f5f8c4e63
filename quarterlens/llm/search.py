"""Exact top-k search by inner product, with columnar branch and bound.

Vectors are packed into tiles within their input partitions. Candidate tiles are partitioned into shards and query
tiles into batches, both bounded in bytes, and each task searches one shard for one batch. Neither side is broadcast
or collected, so both can scale. Each task returns k rows per query, which are trimmed again before the final shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from quarterlens.functions import with_sql_columns, double, aggregate_by
from quarterlens.functions.arithmetic import INFINITY
from quarterlens.llm.tables import num_partitions, checkpoint_and_free_shuffles
from quarterlens.llm.tiles import TILE_SCHEMA, TopKCandidates, Tile, pack_tiles

# Vectors per tile, sized so that the score matrix of a query tile and a candidate tile fits in the CPU cache.
_QUERY_ROWS = 128
_CANDIDATE_ROWS = 2048

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embedding: str, scale: float) -> str:
    """Build SQL that scales each component and floors it to a 64-bit integer; null if any is null or not finite."""
    quantized_expr = f"transform({embedding}, x -> floor({double(scale)} * double(x)))"
    return f"IF(forall({embedding}, x -> abs(x) < {INFINITY}), {quantized_expr}, NULL)"


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = False,
    block_dimensions: int = 16,
    task_bytes: int = 8 << 20,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``; other columns are ignored. Ties go to the
    smaller id, and ``skip_own`` excludes candidates with the query's id. Rows with a null in either column are
    dropped. Shorter vectors are zero-padded, and scores are clamped to the 64-bit range. Duplicate candidates are
    ranked separately. Queries are deduplicated by id, keeping the greatest vector. The result is empty if either
    input is empty. ``block_dimensions`` and ``task_bytes`` affect only performance.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_queries = queries.select("vec_id", "vector").filter(
        "forall(vector, x -> x IS NOT NULL)"
    )
    query_tiles, num_batches = _build_tiles(
        aggregate_by(valid_queries, ["vec_id"], vector="max(vector)"),
        _QUERY_ROWS,
        task_bytes,
    )
    candidate_tiles, num_shards = _build_tiles(candidates, _CANDIDATE_ROWS, task_bytes)
    num_shards = max(
        num_shards,
        num_partitions(
            queries.sparkSession.sparkContext.defaultParallelism, num_batches
        ),
    )

    def search_shard(batch: pa.Table, shard: pa.Table) -> pa.Table:
        tiles = [Tile.unpack(packed, block_dimensions) for packed in shard.to_pylist()]
        results = []
        for packed in batch.to_pylist():
            best = TopKCandidates(
                Tile.unpack(packed, block_dimensions), k, block_dimensions, skip_own
            )
            for tile in tiles:
                best.search(tile)
            results.append(
                pa.record_batch(
                    [best.queries.ids[best.rows], best.ids, best.scores], _RESULT_SCHEMA
                )
            )
        return pa.Table.from_batches(results, _RESULT_SCHEMA)

    query_tiles = with_sql_columns(
        query_tiles,
        batch=f"pmod(tile, {num_batches})",
        shard=f"explode(sequence(0L, {num_shards - 1}))",
    )
    candidate_tiles = with_sql_columns(
        candidate_tiles,
        batch=f"explode(sequence(0L, {num_batches - 1}))",
        shard=f"pmod(tile, {num_shards})",
    )
    group_keys = ["batch", "shard"]
    query_tiles, candidate_tiles = (
        df.repartition(num_batches * num_shards, *group_keys).groupBy(*group_keys)
        for df in (query_tiles, candidate_tiles)
    )
    shard_results = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search_shard, "query_id BIGINT, vec_id BIGINT, score BIGINT"
    )
    ranked = with_sql_columns(
        shard_results,
        rank="row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)",
    )
    return ranked.filter(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")


def _build_tiles(
    vectors: DataFrame, tile_size: int, task_bytes: int
) -> tuple[DataFrame, int]:
    """Return the vectors as checkpointed tiles, and the task count. ``tile`` numbers them for round-robin assignment."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist([tile])
            for batch in batches
            for tile in pack_tiles(batch, tile_size)
        )

    typed = vectors.selectExpr(
        "bigint(vec_id) AS id", "CAST(vector AS ARRAY<BIGINT>) AS vector"
    )
    tile_index_expr = (
        "spark_partition_id() + (monotonically_increasing_id() & 4294967295)"
    )
    tiles = checkpoint_and_free_shuffles(
        with_sql_columns(
            typed.mapInArrow(pack_batches, TILE_SCHEMA), tile=tile_index_expr
        )
    )
    return tiles, num_partitions(
        tiles.selectExpr("sum(length(dimensions) + 8 * size(ids))").first()[0],
        task_bytes,
    )
