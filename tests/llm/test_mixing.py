"""Test that source mixing meets hand-computed targets and that block contents match the sampling plan."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from quarterlens.llm import jobs, mixing
from quarterlens.llm.tables import DOC_KEY
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    edge_case_rows,
    get_physical_plan,
    write_corpus,
)
from tests.support import assert_rows, collect_records

SMALL_RECIPE = mixing.MixConfig(block_words=7, shard_blocks=5, planned_shards=3)


def make_unique_word_docs(source_sizes):
    """Build documents of 1 to 20 globally unique words that add up to each source's word count."""
    rng, rows = random.Random(2), []
    for source, remaining in source_sizes.items():
        while remaining:
            size = min(remaining, rng.randint(1, 20))
            rows.append(
                (
                    len(rows),
                    " ".join(f"{len(rows)}:{position}" for position in range(size)),
                    source,
                )
            )
            remaining -= size
    return rows


def test_redistributes_excess_quota_of_exhausted_sources_by_weight(spark, tmp_path):
    # Weights are 3, 1, 2, 3 and the target is 1,500 words. "B" is capped at 100, then the null source at 600.
    rows = make_unique_word_docs({"B": 50, "a": 350, "é": 300, None: 300})
    result = collect_records(jobs.mix_sources(spark, write_corpus(tmp_path, rows)))
    assert len(result) == len(rows)
    assert {row["source"]: row["target"] for row in result} == pytest.approx(
        {"B": 100, "a": 800 / 3, "é": 1600 / 3, None: 600}
    )
    sampled_counts = Counter()
    for row in result:
        sampled_counts[row["source"]] += row["taken"]
        epochs = row["target"] / row["source_size"]
        assert (
            np.floor(epochs) * row["size"]
            <= row["taken"]
            <= np.ceil(epochs) * row["size"]
        )
    assert sampled_counts == {"B": 100, "a": 267, "é": 533, None: 600}


def test_mixed_blocks_match_chunks_of_concatenated_source_documents(frame):
    source_sizes = {"a": 200, "b": 45, "c": 155}
    docs = frame(DOCUMENTS_SCHEMA, make_unique_word_docs(source_sizes))
    mix = mixing.mix_sources(
        docs,
        frame("source STRING, weight DOUBLE", [(name, 1.0) for name in source_sizes]),
        SMALL_RECIPE,
    )
    blocks = collect_records(mixing.build_mixed_blocks(docs, mix))
    ordered_rows = collect_records(
        docs.selectExpr("*", f"xxhash64({DOC_KEY}, {SMALL_RECIPE.seed}) AS turn"),
        "turn",
    )
    for source, target in {"a": 255, "b": 90, "c": 255}.items():
        words = [
            word
            for row in ordered_rows
            if row["source"] == source
            for word in row["text"].split()
        ]
        expected_blocks = {
            words[start]: words[start : start + 7] for start in range(0, len(words), 7)
        }
        source_blocks = [
            block["words"] for block in blocks if block["source"] == source
        ]
        truncated = [
            block for block in source_blocks if block != expected_blocks[block[0]]
        ]
        assert len(truncated) <= 1 and all(
            block == expected_blocks[block[0]][: len(block)] for block in truncated
        )
        counts = Counter(block[0] for block in source_blocks)
        assert (
            sum(map(len, source_blocks)) == target
            and counts.keys() == expected_blocks.keys()
            and max(counts.values()) == 2
        )


def test_blocks_match_sampling_plan_regardless_of_partitioning(frame):
    rows = make_unique_word_docs({"a": 400, "b": 90, "c": 210, "unwanted": 30})
    docs = frame(DOCUMENTS_SCHEMA, rows)
    weights = frame(
        "source STRING, weight DOUBLE", [("a", 1.0), ("b", 1.0), ("c", 2.0)]
    )
    mix = mixing.mix_sources(docs, weights, SMALL_RECIPE)
    blocks = collect_records(mixing.build_mixed_blocks(docs, mix), "shard", "slot")

    word_counts = Counter(
        int(word.split(":")[0]) for block in blocks for word in block["words"]
    )
    assert word_counts == {
        row["doc_id"]: row["taken"]
        for row in collect_records(mixing.count_sampled_words(mix))
        if row["taken"]
    }
    assert all(
        rows[int(word.split(":")[0])][2] == block["source"]
        for block in blocks
        for word in block["words"]
    )
    assert {block["source"] for block in blocks} == {"a", "b", "c"}
    assert sum(len(block["words"]) != 7 for block in blocks) <= 2 * 3
    shard_sizes = Counter(block["shard"] for block in blocks)
    expected_positions = [
        (shard, slot)
        for shard in range(len(shard_sizes))
        for slot in range(shard_sizes[shard])
    ]
    assert [(block["shard"], block["slot"]) for block in blocks] == expected_positions
    assert (
        len(
            {
                tuple(sorted(b["source"] for b in blocks if b["shard"] == shard))
                for shard in shard_sizes
            }
        )
        > 5
    )

    shuffled_df = frame(DOCUMENTS_SCHEMA, rows[::-1]).repartition(5)
    assert (
        collect_records(
            mixing.build_mixed_blocks(
                shuffled_df, mixing.mix_sources(shuffled_df, weights, SMALL_RECIPE)
            ),
            "shard",
            "slot",
        )
        == blocks
    )


def test_two_full_epochs_sample_edge_case_rows_twice(odd_docs):
    mix = mixing.mix_sources(
        odd_docs,
        mixing.assign_cyclic_weights(odd_docs, [1]),
        mixing.MixConfig(volume=5),
    )
    doc_sizes = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, _ in edge_case_rows()
    ]
    assert_rows(
        mixing.count_sampled_words(mix).select("doc_id", "size", "taken"),
        [(*row, 2 * row[1]) for row in doc_sizes],
    )
    mixed_df = mixing.build_mixed_documents(odd_docs, mix)
    assert mixed_df.columns == odd_docs.columns
    assert_rows(
        mixed_df.select("doc_id", "text", "source"),
        2 * [row for row in edge_case_rows() if (row[1] or "").strip()],
    )


def test_document_and_block_tables_are_not_broadcast(odd_docs):
    mix = mixing.mix_sources(odd_docs, mixing.assign_cyclic_weights(odd_docs, [1]))
    plans = get_physical_plan(mixing.count_sampled_words(mix)) + get_physical_plan(
        mixing.build_mixed_documents(odd_docs, mix)
    )
    joins = re.findall(r"(\w+Join) \[(?:row_id|doc_key|source_key#\d+, block)#", plans)
    assert len(joins) >= 4 and set(joins) == {"SortMergeJoin"}


def test_empty_input_produces_empty_mix(no_docs):
    mix = mixing.mix_sources(no_docs, mixing.assign_cyclic_weights(no_docs, [1]))
    assert mixing.count_sampled_words(mix).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_different_keys_produce_different_permutations(size):
    orders = [
        mixing.permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        )
        for key in (1, 2**63)
    ]
    assert all(sorted(order) == list(range(size)) for order in orders)
    assert size < 16 or (orders[0] == orders[1]).mean() < 0.3
