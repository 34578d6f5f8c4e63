"""Mix sources according to target weights by sampling fixed-size blocks of words.

Each source's documents are concatenated and split into blocks. Each output shard samples its number of
slots per source from a multinomial distribution. A source's n-th slot gets the n-th block of a
pseudorandom permutation of its blocks, and a new permutation starts only once all blocks are used.
Slots are then joined to documents on source and block, so a large source cannot skew the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarterlens.functions import with_sql_columns, double, aggregate_by
from quarterlens.llm.batches import splitmix64
from quarterlens.llm.formulas import let, words
from quarterlens.llm.tables import (
    DOC_KEY,
    fetch_documents,
    sort_merge_join,
    num_partitions,
    checkpoint_and_free_shuffles,
    repartition_for_compute,
)
from quarterlens.operators.ordering import assign_row_index, with_running_totals
from quarterlens.operators.skew import salted_left_join

# Null-safe join key, so that documents without a source join like any others.
_SOURCE_KEY = "coalesce(concat('+', source), '')"

_FEISTEL_ROUNDS = 6
_SLOT_SCHEMA = "shard BIGINT, slot BIGINT, source_key STRING, epoch BIGINT, block BIGINT, block_size BIGINT"


@dataclass(frozen=True)
class MixConfig:
    """Sampling volume and output layout of a mix.

    Attributes:
        volume: ratio of words in the mix to words in the corpus.
        max_epochs: maximum times a word can be sampled. A source's shortfall is redistributed to the others by weight.
        block_words: words per block. Only a source's last block and its last slot can be shorter.
        shard_blocks: approximate number of slots per output shard.
        planned_shards: number of shards planned per task.
        seed: seed for all random choices.
    """

    volume: float = 1.5
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 4096
    planned_shards: int = 16
    seed: int = 137


class MixPlan(NamedTuple):
    """Sampling plan for a mix, without the document text.

    Attributes:
        sources: ``source``, ``weight``, ``source_size`` and ``target``, with sizes in words.
        documents: ``doc_id`` and ``size`` of each input row.
        spans: maps ``length`` words of ``doc_id``, from word ``start``, to ``offset`` in ``slot`` of ``shard``.
    """

    sources: DataFrame
    documents: DataFrame
    spans: DataFrame


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with null last."""
    sources = with_sql_columns(
        docs.select("source").distinct(), unnamed="source IS NULL"
    )
    weight_expr = f"array({', '.join(map(double, weights))})[CAST(row_index % {len(weights)} AS INT)]"
    return assign_row_index(sources, ["unnamed", "source"]).rows.selectExpr(
        "source", f"{weight_expr} AS weight"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``docs`` according to the ``weight`` of each ``source``.

    Each source contributes its target, rounded to whole words. Null is treated as a regular source, and a source
    without a positive weight contributes nothing. Null and empty texts have size 0 and are never sampled.
    Duplicate rows count separately, and other columns are ignored. The plan depends only on the rows and the
    config, not on row order or partitioning. An empty table produces an empty mix.
    """
    doc_columns = (
        "doc_id",
        "source",
        f"{_SOURCE_KEY} AS source_key",
        f"CAST(size({words('text')}) AS BIGINT) AS size",
    )
    documents = checkpoint_and_free_shuffles(
        docs.selectExpr(
            "monotonically_increasing_id() AS row_id",
            f"{DOC_KEY} AS doc_key",
            *doc_columns,
        )
    )
    source_sizes = aggregate_by(
        documents, ["source_key", "source"], source_size="sum(size)"
    )
    source_weights = aggregate_by(
        with_sql_columns(weights, source_key=_SOURCE_KEY),
        ["source_key"],
        weight="max(weight)",
    )
    weighted = with_sql_columns(
        source_sizes.join(source_weights, "source_key", "left"),
        weight="greatest(weight, 0D)",
    )
    sources = _with_targets(checkpoint_and_free_shuffles(weighted), config)

    sampled = sort_merge_join(
        _compute_block_spans(documents, config),
        _assign_slots(sources, config),
        ["source_key", "block"],
    )
    spans = with_sql_columns(
        sampled.where("offset < block_size"),
        length="least(length, block_size - offset)",
    )
    return MixPlan(sources, documents, spans.drop("source_key", "block_size"))


def count_sampled_words(mix: MixPlan) -> DataFrame:
    """Return each input row's ``doc_id``, ``size``, ``source_size``, ``target`` and sampled word count (``taken``)."""
    sampled_counts = aggregate_by(mix.spans, ["row_id"], taken="sum(length)")
    docs_with_targets = salted_left_join(
        mix.documents, mix.sources.drop("source"), ["source_key"], "row_id"
    )
    joined = sort_merge_join(docs_with_targets, sampled_counts, ["row_id"], "left")
    return joined.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
    )


def build_mixed_blocks(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Build the mix as one row per block: ``shard``, ``slot``, ``source`` and ``words``."""
    spans_by_doc = aggregate_by(
        mix.spans,
        ["doc_key"],
        spans="collect_list(struct(shard, slot, source, offset, start, length))",
    )
    unique_docs = docs.selectExpr(f"{DOC_KEY} AS doc_key", "text").dropDuplicates(
        ["doc_key"]
    )
    texts = sort_merge_join(unique_docs, spans_by_doc, ["doc_key"])
    slice_struct = "struct(s.shard, s.slot, s.source, s.offset, slice(every, int(s.start) + 1, int(s.length)) AS words)"
    slices_expr = let(f"transform(spans, s -> {slice_struct})", every=words("text"))
    return aggregate_by(
        texts.selectExpr(
            f"inline({slices_expr}) AS (shard, slot, source, offset, words)"
        ),
        ["shard", "slot", "source"],
        words="flatten(sort_array(collect_list(struct(offset, words))).words)",
    )


def build_mixed_documents(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Build the mix from whole documents, emitting a row of ``docs`` each time its first word is sampled."""
    return fetch_documents(docs, mix.spans.where("start = 0"))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources cover the remainder."""
    limit = f"source_size * {double(config.max_epochs)}"
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = f"{limit} <= weight * {double(words_per_weight)}"
        total_words, num_capped, capped_words, uncapped_weight = sources.selectExpr(
            "sum(source_size)",
            f"count_if({is_capped})",
            f"sum(IF({is_capped}, {limit}, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if not uncapped_weight or num_capped == prev_num_capped:
            return with_sql_columns(
                sources, target=f"least({limit}, weight * {double(words_per_weight)})"
            )
        words_per_weight = max(
            words_per_weight,
            (config.volume * total_words - capped_words) / uncapped_weight,
        )
        prev_num_capped = num_capped


def _compute_block_spans(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Concatenate each source's documents in a seeded order and split them at block boundaries."""
    block_words = config.block_words
    ordered = with_sql_columns(
        documents.where("size > 0"), turn=f"xxhash64(doc_key, {config.seed})"
    )
    doc_offsets = with_running_totals(
        ordered,
        ["source_key"],
        "struct(turn, doc_key, row_id)",
        "shiftright(turn, 52)",
        ["size"],
    )
    doc_offsets = with_sql_columns(doc_offsets, first_word="size_so_far - size")
    doc_blocks = with_sql_columns(
        doc_offsets,
        block=f"explode(sequence(first_word DIV {block_words}, (size_so_far - 1) DIV {block_words}))",
    )
    begin = f"greatest(first_word, block * {block_words})"
    end = f"least(size_so_far, (block + 1) * {block_words})"
    span_exprs = (
        f"{begin} - first_word AS start",
        f"{end} - {begin} AS length",
        f"{begin} % {block_words} AS offset",
    )
    return doc_blocks.selectExpr(
        "row_id", "doc_key", "doc_id", "source", "source_key", "block", *span_exprs
    )


def _assign_slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Assign a block to each slot. Each source's draws are spread evenly across tasks that plan a few shards each."""
    block_words = config.block_words
    targets = with_sql_columns(
        sources,
        words="CAST(round(target) AS BIGINT)",
        blocks=f"(source_size + {block_words - 1}) DIV {block_words}",
    )
    targets = with_sql_columns(
        targets.where("words > 0"),
        draws=f"words DIV source_size * blocks + (words % source_size + {block_words - 1}) DIV {block_words}",
        secret=f"xxhash64(source_key, {config.seed})",
    )
    num_shards = num_partitions(
        targets.selectExpr("sum(draws)").first()[0], config.shard_blocks
    )
    num_plans = num_partitions(num_shards, config.planned_shards)
    quotas = with_sql_columns(
        with_sql_columns(
            targets, turn=f"explode(sequence(0, least(draws, {num_plans}) - 1))"
        ),
        plan=f"(turn + pmod(secret, {num_plans})) % {num_plans}",
        quota=f"draws DIV {num_plans} + IF(turn < draws % {num_plans}, 1, 0)",
        first_draw=f"draws DIV {num_plans} * turn + least(turn, draws % {num_plans})",
    )
    planner = _make_shard_planner(config, num_partitions(num_shards, num_plans))
    return (
        repartition_for_compute(quotas, num_plans, "plan")
        .groupBy("plan")
        .applyInArrow(planner, _SLOT_SCHEMA)
    )


def _make_shard_planner(config: MixConfig, shards_per_plan: int):
    block_words = config.block_words

    def plan_shards(quotas: pa.Table) -> pa.Table:
        quotas = quotas.sort_by("source_key")
        plan_id = quotas["plan"][0].as_py()
        remaining = quotas["quota"].to_numpy().copy()
        rng = np.random.default_rng([config.seed, plan_id])
        shard_sources = []
        for shards_left in range(shards_per_plan, 0, -1):
            counts = _sample_capped_multinomial(
                rng, -(-remaining.sum() // shards_left), remaining
            )
            shard_sources.append(
                rng.permutation(np.repeat(np.arange(len(remaining)), counts))
            )
            remaining -= counts

        source_indices = np.concatenate(shard_sources)
        slots = quotas.take(source_indices).to_pandas()
        draw_index = slots.first_draw + slots.groupby(source_indices).cumcount()
        epoch, index_in_epoch = np.divmod(
            draw_index.to_numpy(), slots.blocks.to_numpy()
        )
        source_size = slots.source_size.to_numpy()
        keys = splitmix64(
            slots.secret.to_numpy().view(np.uint64) + epoch.view(np.uint64)
        )
        words_left = (
            np.minimum(source_size, slots.words.to_numpy() - epoch * source_size)
            - index_in_epoch * block_words
        )
        return pa.table(
            {
                "shard": np.repeat(
                    plan_id * shards_per_plan + np.arange(shards_per_plan),
                    [len(shard) for shard in shard_sources],
                ),
                "slot": np.concatenate(
                    [np.arange(len(shard)) for shard in shard_sources]
                ),
                "source_key": quotas["source_key"].take(source_indices),
                "epoch": epoch,
                "block": permute(index_in_epoch, source_size // block_words, keys),
                "block_size": np.minimum(words_left, block_words),
            }
        )

    return plan_shards


def _sample_capped_multinomial(
    rng: np.random.Generator, num_slots: int, remaining: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts in proportion to each source's ``remaining`` quota, resampling any excess draws."""
    counts = np.zeros_like(remaining)
    while shortfall := num_slots - counts.sum():
        available = remaining - counts
        counts += np.minimum(
            rng.multinomial(shortfall, available / available.sum()), available
        )
    return counts


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each ``index`` through its ``key``'s permutation of 0 to ``size`` - 1. Larger indexes are unchanged.

    Uses a Feistel network over the next power of four, reapplied until the value is in range
    (cycle walking). The permutation is never materialized.
    """
    result = index.astype(np.uint64)
    half_bits = (np.frexp(size)[1].astype(np.uint64) + 1) // 2
    pending = np.flatnonzero(index < size)
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        high = result[pending] >> bits
        low = result[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            high, low = low, high ^ (
                splitmix64(key[pending] + low * _FEISTEL_ROUNDS + round_index) & mask
            )
        result[pending] = high << bits | low
        pending = pending[result[pending] >= size[pending]]
    return result.astype(np.int64)
