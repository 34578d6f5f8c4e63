"""Test SimHash fingerprints, the near-duplicate index and connected components against brute-force references."""

import random
import re

import numpy as np
import pytest
import xxhash

from quarterlens.llm import jobs, simhash
from quarterlens.llm.components import EDGE_SCHEMA, connected_components
from quarterlens.llm.gray_index import choose_key_blocks, find_near_duplicate_edges
from tests.llm.corpus import edge_case_rows
from tests.support import assert_rows, executed_plan, collect_records


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def test_near_duplicates_job_matches_brute_force(spark, small_sample, small_texts):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in small_texts.items()
    }
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    roots = reference_connected_components(fingerprints, edges)
    assert len(set(roots.values())) < len(roots)
    assert_rows(
        jobs.group_near_duplicates(spark, small_sample),
        [(n, f"{fingerprints[n]:016x}", roots[n]) for n in fingerprints],
    )


@pytest.mark.parametrize(
    ("distance", "key_blocks", "page_size"),
    [(4, 2, 4096), (4, 2, 20), (3, 1, 64), (4, 3, 500), (4, 4, 700)],
)
def test_index_preserves_connectivity_of_dense_clusters_and_chains(
    frame, distance, key_blocks, page_size
):
    rng = random.Random(7)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    centre = rng.getrandbits(64)
    values += [flip_random_bits(centre, rng.randint(1, 5)) for _ in range(300)]
    for _ in range(900):
        values.append(
            flip_random_bits(
                rng.choice(values), rng.choice([distance, distance, distance + 1])
            )
        )
    unsigned = np.array(values, np.uint64)
    nodes = unsigned.view(np.int64).tolist()
    pairs = np.argwhere(np.bitwise_count(unsigned[:, None] ^ unsigned) <= distance)

    edges = collect_records(
        find_near_duplicate_edges(
            frame("fingerprint BIGINT", zip(nodes)), distance, key_blocks, page_size
        )
    )
    expected = reference_connected_components(
        nodes, [(nodes[a], nodes[b]) for a, b in pairs]
    )
    assert (
        reference_connected_components(
            nodes, [(edge["node"], edge["root"]) for edge in edges]
        )
        == expected
    )


def test_key_width_scales_with_corpus_to_keep_rows_per_key_below_page_size():
    key_bits = {2: 20, 3: 27, 4: 32, 5: 35}
    blocks_by_count = {
        10**power: choose_key_blocks(10**power, max_distance=4) for power in range(13)
    }
    assert list(blocks_by_count.values()) == sorted(blocks_by_count.values()) and set(
        blocks_by_count.values()
    ) == set(key_bits)
    assert all(
        count / 2 ** key_bits[blocks] < 512 for count, blocks in blocks_by_count.items()
    )


@pytest.mark.parametrize(
    ("distance", "key_blocks"), [(-1, None), (31, None), (4, 0), (4, 29)]
)
def test_rejects_invalid_index_parameters(frame, distance, key_blocks):
    with pytest.raises(ValueError, match="max_distance"):
        find_near_duplicate_edges(frame("fingerprint BIGINT", []), distance, key_blocks)


def test_index_traversal_uses_only_equi_joins(spark):
    plan = executed_plan(
        find_near_duplicate_edges(
            spark.range(300).selectExpr("xxhash64(id) AS fingerprint"), 4, page_size=50
        )
    )
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", plan)


def test_connected_components_are_merged_across_tasks(frame):
    chain = random.Random(8).sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(900, 1100) if leaf != 1000),
        (5000, 5001),
    ]
    actual = connected_components(
        frame(EDGE_SCHEMA, [(max(edge), min(edge)) for edge in edges * 2]),
        task_links=200,
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )


def test_groups_and_deduplicates_edge_case_rows(odd_docs):
    duplicate_to_root = {2: 1, 4: 3, 5: 3}
    signed_hashes = [
        (reference_simhash(text) + 2**63) % 2**64 - 2**63
        for _, text, _ in edge_case_rows()
    ]
    expected = [
        (row[0], value, duplicate_to_root.get(row[0], row[0]))
        for row, value in zip(edge_case_rows(), signed_hashes)
    ]
    assert_rows(simhash.find_near_duplicate_groups(odd_docs), expected)
    deduplicated = simhash.drop_near_duplicates(odd_docs.unionByName(odd_docs))
    assert deduplicated.columns == odd_docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text", "source"),
        [row for row in edge_case_rows() if row[0] not in duplicate_to_root],
    )


def test_empty_input_returns_no_groups(no_docs):
    assert simhash.find_near_duplicate_groups(no_docs).count() == 0
