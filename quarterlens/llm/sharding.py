"""Shuffle records into equal shards with a two-pass external shuffle, using only SQL functions.

The first pass assigns records to buckets that fit in memory, using a seeded hash. The second pass runs one task per
bucket, which applies a Fisher-Yates shuffle and writes the result. The concatenated buckets form a uniformly random
permutation of all records, which is split into shards. Records cross the network only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarterlens.functions import with_sql_columns, identifier, aggregate_by
from quarterlens.llm.formulas import let
from quarterlens.llm.tables import num_partitions, repartition_for_compute
from quarterlens.operators.ordering import with_running_totals

# Record size in bytes: the text plus an 8-byte id.
RECORD_SIZE = "coalesce(octet_length(text), 0) + 8L"


def write_shards(
    records: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 137,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Write the records in random order to ``shard=N`` partitions of the new directory ``path``, and read them back."""
    shuffled = shuffle_into_shards(records, num_shards, seed, bucket_bytes)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return records.sparkSession.read.schema(shuffled.schema).parquet(path)


def shuffle_into_shards(
    records: DataFrame, num_shards: int, seed: int = 137, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns (0-based, contiguous). Shard row counts differ by at most one.

    The order depends on ids, sizes and ``seed``, not on the input partitioning. Duplicate texts are distributed
    like any others. Rows with a null ``doc_id`` are hashed by text. Rows with the same id get separate slots
    but land in the same bucket. All columns are preserved, except that existing ``shard`` and ``slot`` are replaced.
    Null and empty texts are treated as ordinary records, and empty input produces no shards.
    """
    row_count, id_count, total_bytes = records.selectExpr(
        "count(*)", "count(doc_id)", f"sum({RECORD_SIZE})"
    ).first()
    num_buckets = num_partitions(total_bytes, bucket_bytes)
    payload = records.drop("shard", "slot")
    # The hash skips nulls, so both keys agree on rows with an id. Hashing only the id avoids reading text for the counts.
    hash_key = (
        "doc_id" if id_count == row_count else "doc_id, IF(doc_id IS NULL, text, NULL)"
    )
    bucket_expr = f"int(pmod(xxhash64({seed}L, {hash_key}), {num_buckets}))"
    bucketed = payload.selectExpr(f"{bucket_expr} AS bucket", "struct(*) AS record")

    # A bucket's permutation needs only its row count, so compute it separately and co-partition it with the records.
    counts = aggregate_by(bucketed, ["bucket"], n="count(*)")
    counts = repartition_for_compute(
        with_running_totals(counts, [], "bucket", "bucket DIV 4096", ["n"]),
        num_buckets,
        "bucket",
    )
    permutations = counts.selectExpr(
        "*", f"posexplode({fisher_yates('n', f'{seed}L, bucket')}) AS (step, place)"
    )
    permutations = permutations.selectExpr(
        "bucket", "step", "n_so_far - n + place AS position"
    )

    combined = bucketed.unionByName(
        permutations, allowMissingColumns=True
    ).repartitionById(num_buckets, "bucket")
    row_index_expr = "row_number() OVER (PARTITION BY bucket ORDER BY step, record.doc_id, record.text) - 1"
    numbered = with_sql_columns(combined, step=f"coalesce(step, {row_index_expr})")
    positioned = with_sql_columns(
        numbered, position="max(position) OVER (PARTITION BY step, bucket)"
    ).filter("record IS NOT NULL")
    positioned = with_sql_columns(
        positioned,
        shard=f"CAST(position * {num_shards} DIV {max(row_count, 1)} AS INT)",
    )
    slot_expr = f"position - (shard * {row_count}L + {num_shards - 1}) DIV {num_shards}"
    return positioned.selectExpr(
        *(f"record.{identifier(name)}" for name in payload.columns),
        f"{slot_expr} AS slot",
        "shard",
    )


def fisher_yates(count: str, seed: str) -> str:
    """Build SQL for the final positions of ``count`` items when step t swaps position t with a random one in [0, t].

    SQL arrays are immutable, so the swaps are traced instead of applied. Step t makes two moves: move 2t + 1
    puts item t at the random position, and move 2t puts the displaced item at position t. Sorted by position,
    every move is followed by the one that displaces its item, which links it to that item's next move. Pointer
    doubling then finds each item's last move. The result is identical to swapping in place, in O(n log n) steps.
    """

    def build_position_expr(move: str) -> str:
        return f"IF({move} % 2 = 0, {move} DIV 2, pmod(xxhash64({seed}, {move} DIV 2), {move} DIV 2 + 1))"

    displaced_expr = "get(visits, k + 1) DIV moves = visit DIV moves"
    link_expr = f"visit % moves * moves + IF({displaced_expr}, get(visits, k + 1) % moves - 1, visit % moves)"
    next_moves_expr = f"transform(sort_array(transform(visits, (visit, k) -> {link_expr})), link -> int(link % moves))"
    return let(
        f"transform(filter(last_moves, (move, k) -> k % 2 = 1), move -> {build_position_expr('move')})",
        moves=f"2L * {count}",
        visits=f"sort_array(transform(sequence(0L, moves - 1), move -> {build_position_expr('move')} * moves + move))",
        last_moves=f"aggregate(sequence(0, int(log2(moves))), {next_moves_expr}, (hop, k) -> transform(hop, m -> hop[m]))",
    )
