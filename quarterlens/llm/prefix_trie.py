"""Build a prefix trie of conversation turns to measure the savings from prefix sharing.

Turns are hashed map-side, so no text is shuffled. Conversations are sorted by their turns and range-partitioned
into equal-sized shards, so a very common prefix or conversation spans several shards instead of causing skew.
Each shard is built into a double-array trie by one task. Adjacent shards share only the ancestor nodes along
their boundary, whose partial aggregates are then summed.

Conversations are split into segments of bounded length. Each segment starts with a stem, a digest of all
preceding turns, which identifies the trie node that the segment continues from.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.functions import with_sql_columns, aggregate_by
from quarterlens.llm.double_array import PARTIAL_NODE_SCHEMA, SYMBOL_DTYPE, shard_parts
from quarterlens.llm.tables import (
    sort_merge_join,
    num_partitions,
    checkpoint_and_free_shuffles,
    repartition_for_compute,
    with_group_min_max,
)
from quarterlens.operators.histories import get_max_history_length
from quarterlens.operators.ordering import assign_row_index, with_running_totals
from quarterlens.operators.skew import salted_left_join

NODE_KEY = ["conv_id", "depth"]

# Aggregates over a node's children and subtree. On a segment, they describe the subtree below its last turn.
_SUBTREE_COLUMNS = ("n_children", "n_leaves", "saved_tokens")

_DIGEST_BATCH_SIZE = 10_000


class PrefixTrie(NamedTuple):
    """A trie of conversations. Each node is keyed by its smallest ``conv_id`` and its ``depth`` in turns.

    Attributes:
        nodes: one row per node with ``parent_conv_id``, ``n_convs``, ``n_children`` and the subtree totals
            ``n_leaves`` and ``saved_tokens`` (UTF-8 bytes of text saved by sharing common turns).
        ends: ids of the conversations that end at each node, as ascending ``members``. Long lists are split
            across rows with non-overlapping ids.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    turns_per_segment: int = 512,
    segments_per_shard: int = 2048,
) -> PrefixTrie:
    """Build a trie from rows with ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Turns are ordered by ``turn``, nulls first, with ties broken by content digest. Every row counts as a turn,
    including duplicates, and a null role or text is treated as empty. Texts of any length are compared in full,
    using 128 bits of their SHA-256. Rows with a null ``conv_id`` are dropped. ``conversations`` may supply
    additional ids; those without turns end at the root. Empty input produces no nodes. ``turns_per_segment``
    and ``segments_per_shard`` bound task size and do not affect the result.
    """
    content = "concat(octet_length(coalesce(role, '')), ':', coalesce(role, ''), coalesce(text, ''))"
    symbol = f"unhex(concat(left(sha2({content}, 256), 32), lpad(hex(octet_length(coalesce(text, ''))), 8, '0')))"
    symbols = turns.selectExpr(
        "bigint(conv_id) AS conv_id", "turn", f"{symbol} AS symbol"
    )
    if conversations is not None:
        symbols = symbols.unionByName(
            conversations.select("conv_id"), allowMissingColumns=True
        )
    symbols = checkpoint_and_free_shuffles(symbols.filter("conv_id IS NOT NULL"))

    if get_max_history_length(symbols, ["conv_id"]) > turns_per_segment:
        segments = _split_long_conversations(
            symbols, turns_per_segment, segments_per_shard
        )
    else:
        full_paths = _build_segments(
            with_sql_columns(symbols, first_depth="0L", goes_on="false")
        )
        segments = with_sql_columns(
            full_paths, path=f"concat({_stem_symbol()}, path)", stem_conv_id="conv_id"
        )
    local_nodes, shared_nodes = _build_partial_nodes(segments, segments_per_shard)

    # Among shard-local nodes, only the children of shared nodes need a cross-shard parent lookup.
    nodes = local_nodes.union(shared_nodes.filter("leads")).filter(
        "depth = 0 OR NOT is_stem"
    )
    parents = shared_nodes.selectExpr(
        "shard", "key AS parent_key", "conv_id AS parent_conv_id"
    )
    resolved_children = sort_merge_join(
        nodes.drop("parent_conv_id"), parents, ["shard", "parent_key"]
    )
    nodes = nodes.filter("parent_key IS NULL").unionByName(resolved_children)
    terminal_nodes = local_nodes.union(shared_nodes).filter("size(members) > 0")
    return PrefixTrie(
        nodes.select(*NODE_KEY, "parent_conv_id", "n_convs", *_SUBTREE_COLUMNS),
        terminal_nodes.select(*NODE_KEY, "members"),
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the SHA-256 of the ascending, comma-separated ids that end at each.

    SHA-256 cannot be merged from partial results, so each node's ``ends`` rows are streamed through it in order.
    """
    sorted_ends = trie.ends.repartition(*NODE_KEY).sortWithinPartitions(
        *NODE_KEY, "members"
    )
    id_lists = with_sql_columns(
        sorted_ends, members="array_join(CAST(members AS ARRAY<STRING>), ',')"
    )
    digests = id_lists.mapInArrow(
        _hash_id_lists, "conv_id BIGINT, depth BIGINT, ends_sha256 STRING"
    )
    return sort_merge_join(trie.nodes, digests, NODE_KEY, "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _stem_symbol(high: str = "0L", low: str = "0L") -> str:
    """Build SQL that encodes a 128-bit prefix digest as a symbol. The defaults give the root symbol."""
    hex_digest = f"concat(lpad(hex({high}), 16, '0'), lpad(hex({low}), 16, '0'))"
    return f"unhex(rpad({hex_digest}, {2 * SYMBOL_DTYPE.itemsize}, '0'))"


def _build_segments(symbols: DataFrame) -> DataFrame:
    """Return one row per conversation and ``first_depth``, with ordered symbols in ``path`` and zero subtree totals."""
    hex_symbols = "transform(sort_array(collect_list(struct(turn, symbol))), own -> hex(own.symbol))"
    paths = aggregate_by(
        symbols,
        ["conv_id", "first_depth", "goes_on"],
        path=f"unhex(array_join({hex_symbols}, ''))",
    )
    return with_sql_columns(paths, **dict.fromkeys(_SUBTREE_COLUMNS, "0L"))


def _split_long_conversations(
    symbols: DataFrame, turns_per_segment: int, segments_per_shard: int
) -> DataFrame:
    """Split conversations into stem-prefixed segments, each with the totals of the subtree below its last turn.

    Subtrees under non-root stems are aggregated first. Each subtree's totals are assigned to ``stem_conv_id``,
    the smallest conversation id at the stem's node. That conversation passes through every ancestor, so each
    ancestor counts the totals exactly once. Per-conversation windows process only one small row per segment.
    """
    counted = with_sql_columns(symbols, n="bigint(symbol IS NOT NULL)")
    numbered = with_running_totals(
        counted,
        ["conv_id"],
        "struct(turn, symbol)",
        f"turn DIV {turns_per_segment}",
        ["n"],
    )
    numbered = with_sql_columns(
        numbered,
        first_depth=f"greatest(n_so_far - 1, 0) DIV {turns_per_segment} * {turns_per_segment}",
    )
    raw_segments = checkpoint_and_free_shuffles(
        _build_segments(
            with_sql_columns(
                numbered, goes_on=f"first_depth + {turns_per_segment} < n_total"
            )
        )
    )

    segment_key = ["conv_id", "first_depth"]
    window_spec = "PARTITION BY conv_id ORDER BY first_depth"
    digests = raw_segments.selectExpr(
        *segment_key, "sha2(concat(first_depth, ':', hex(path)), 256) AS digest"
    )
    digest_halves = (
        f"bigint(conv(substring(digest, {start}, 16), 16, -10))" for start in (1, 17)
    )
    prefix_symbol = _stem_symbol(
        *(f"bit_xor({half}) OVER ({window_spec})" for half in digest_halves)
    )
    prefix_digests = digests.selectExpr(*segment_key, f"{prefix_symbol} AS through")
    stems = with_group_min_max(
        prefix_digests, ["through"], "conv_id", smallest=(F.min, "conv_id")
    ).selectExpr(
        *segment_key,
        f"coalesce(lag(through) OVER ({window_spec}), {_stem_symbol()}) AS stem",
        f"coalesce(lag(smallest) OVER ({window_spec}), conv_id) AS stem_conv_id",
    )
    segments = checkpoint_and_free_shuffles(
        with_sql_columns(
            sort_merge_join(raw_segments, stems, segment_key), path="concat(stem, path)"
        ).drop("stem")
    )

    local_nodes, shared_nodes = _build_partial_nodes(
        segments.filter("first_depth > 0"), segments_per_shard
    )
    subtree_roots = local_nodes.union(shared_nodes.filter("leads")).filter("is_stem")
    subtree_roots = subtree_roots.selectExpr(
        "conv_id", f"depth - {turns_per_segment} AS first_depth", *_SUBTREE_COLUMNS
    )
    subtree_totals = sort_merge_join(
        segments.select(segment_key), subtree_roots, segment_key, "left"
    ).fillna(0)
    subtree_totals = with_sql_columns(
        subtree_totals,
        **{
            name: f"sum({name}) OVER ({window_spec} DESC)"
            for name in ("n_leaves", "saved_tokens")
        },
    )
    return sort_merge_join(
        segments.drop(*_SUBTREE_COLUMNS), subtree_totals, segment_key
    )


def _build_partial_nodes(
    segments: DataFrame, segments_per_shard: int
) -> tuple[DataFrame, DataFrame]:
    """Return the shard-local nodes and the nodes shared across shards.

    A shared node has one row per shard, each holding the totals over all shards. ``leads`` marks exactly one of them.
    """
    indexed, segment_count = assign_row_index(segments, ["path", "goes_on", "conv_id"])
    row_shard, next_row_shard = (
        f"{index_expr} DIV {segments_per_shard}"
        for index_expr in ("row_index", f"least(row_index + 1, {segment_count - 1})")
    )
    sharded = with_sql_columns(
        with_sql_columns(
            indexed, shard=f"explode(sequence({row_shard}, {next_row_shard}))"
        ),
        borrowed=f"shard > {row_shard}",
    )
    shards = repartition_for_compute(
        sharded, num_partitions(segment_count, segments_per_shard), "shard"
    ).groupBy("shard")
    partial_nodes = checkpoint_and_free_shuffles(
        shards.applyInArrow(shard_parts, PARTIAL_NODE_SCHEMA)
    )

    boundary_nodes = partial_nodes.filter("key IS NOT NULL")
    sum_exprs = {name: f"sum({name})" for name in ("n_convs", *_SUBTREE_COLUMNS)}
    merged = aggregate_by(
        boundary_nodes,
        ["key"],
        conv_id="min(conv_id)",
        first_shard="min(shard)",
        **sum_exprs,
    )
    shared_nodes = with_sql_columns(
        salted_left_join(
            boundary_nodes.drop("conv_id", *sum_exprs), merged, ["key"], "shard"
        ),
        leads="shard = first_shard",
    )
    return with_sql_columns(
        partial_nodes.filter("key IS NULL"), leads="true"
    ), checkpoint_and_free_shuffles(
        shared_nodes.select(*partial_nodes.columns, "leads")
    )


def _hash_id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node_key, node_rows in groupby(rows, lambda row: row[:2]):
            digest = hashlib.sha256(next(node_rows)[2].encode())
            for _, _, members in node_rows:
                digest.update(f",{members}".encode())
            yield *node_key, digest.hexdigest()

    digests = iter_digests()
    while batch_rows := list(islice(digests, _DIGEST_BATCH_SIZE)):
        yield pa.record_batch(
            list(map(pa.array, zip(*batch_rows))), [*NODE_KEY, "ends_sha256"]
        )
