"""Test the prefix trie against a reference dictionary of all prefixes. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarterlens.llm import jobs
from quarterlens.llm.double_array import MISSING, ROOT, build_double_array
from quarterlens.llm.prefix_trie import build_prefix_trie, with_end_digests
from tests.support import assert_rows, read_rows, collect_records

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def reference_prefix_trie(conversations: dict[int, list[tuple]]):
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            children[turns[:depth]].update(turns[depth : depth + 1])
    for prefix, conv_ids in members.items():
        subtree = [node for node in members if node[: len(prefix)] == prefix]
        saved_bytes = sum(
            (len(members[node]) - 1) * len(node[-1][1].encode())
            for node in subtree
            if node
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        counts = (
            len(conv_ids),
            len(children[prefix]),
            sum(not children[node] for node in subtree),
        )
        parent = members[prefix[:-1]][0] if prefix else None
        yield conv_ids[0], len(prefix), parent, *counts, saved_bytes, hashlib.sha256(
            terminal_ids.encode()
        ).hexdigest()


def forks(count: int) -> dict[int, list[tuple]]:
    """Generate conversations with shared prefixes. A third are identical, and some have no turns."""
    rng = random.Random(count)
    turns = [
        ("user", "a"),
        ("use", "ra"),
        ("bot", "a"),
        ("bot", "é😀"),
        (None, "x"),
        ("", "x"),
        ("user", None),
    ]
    conversations = [rng.choices(turns, k=6)] * (count // 3) + [
        [],
        rng.choices(turns, k=23),
    ]
    while len(conversations) < count:
        conversations.append(
            rng.choice(conversations[-40:])[: rng.randint(0, 20)]
            + rng.choices(turns, k=rng.randint(0, 3))
        )
    return {
        rng.randrange(-(2**63), 2**63) >> rng.choice([0, 40]): conversation
        for conversation in conversations
    }


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300), min_size=1, max_size=4), min_size=1, max_size=40
    )
)
def test_double_array_accepts_exactly_the_inserted_prefixes(sequences):
    trie, visited, _ = build_double_array(
        np.concatenate(sequences), np.array(list(map(len, sequences)))
    )
    prefixes = [
        tuple(sequence[: depth + 1])
        for sequence in sequences
        for depth in range(len(sequence))
    ]
    states = {(): ROOT, **dict(zip(prefixes, visited))}
    assert [states[prefix] for prefix in prefixes] == list(visited) and len(
        set(states.values())
    ) == len(states)
    for prefix, state in states.items():
        expected = [states.get((*prefix, code), MISSING) for code in range(302)]
        assert list(trie.step(np.full(302, state), np.arange(302))) == expected


def test_double_array_is_compact_with_sparse_sibling_codes():
    rng = np.random.default_rng(0)
    sequences = np.column_stack(
        [rng.integers(0, 1000, 4000), rng.integers(0, 8000, (4000, 3))]
    )
    trie, visited, _ = build_double_array(sequences.ravel(), np.full(4000, 4))
    assert len(trie.check) < 2 * len(set(visited))


@pytest.mark.parametrize(
    ("segment_turns", "shard_segments"), [(512, 2048), (512, 7), (512, 1), (3, 5)]
)
def test_nodes_are_independent_of_segment_and_shard_size(
    frame, segment_turns, shard_segments
):
    conversations = forks(150)
    rows = [
        (conv_id, 3 * n - 9 if n else None, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    turns_df = frame(TURNS_SCHEMA, random.Random(0).sample(rows, len(rows)))
    conv_ids_df = frame("conv_id BIGINT", zip(conversations))
    trie = build_prefix_trie(turns_df, conv_ids_df, segment_turns, shard_segments)
    assert_rows(with_end_digests(trie), reference_prefix_trie(conversations))
    assert (
        max(len(row["members"]) for row in collect_records(trie.ends)) <= shard_segments
    )


def test_handles_edge_case_turns(frame):
    long_text = "x" * 300_000
    conversations = {
        1: [("user", long_text)] * 2,
        2: [("user", long_text)],
        3: [("user", f"{long_text}y")],
    }
    rows = [
        (conv_id, None, *turn)
        for conv_id, turns in conversations.items()
        for turn in turns
    ]
    conflicting_columns = {
        name: F.lit("extra")
        for name in ("symbol", "path", "depth", "shard", "n", "key")
    }
    turns = frame(TURNS_SCHEMA, [*rows, (None, 0, "user", "lost")]).withColumns(
        conflicting_columns
    )
    assert_rows(
        with_end_digests(build_prefix_trie(turns)), reference_prefix_trie(conversations)
    )


def test_turn_order_ties_are_broken_deterministically(frame):
    rows = [
        (conv_id, 0, "user", text)
        for conv_id, texts in enumerate(["abc", "cab", "bca"])
        for text in texts
    ]
    assert_rows(
        build_prefix_trie(frame(TURNS_SCHEMA, rows)).nodes.select("depth", "n_convs"),
        [(depth, 3) for depth in range(4)],
    )


def test_shared_prefixes_job_matches_reference(spark, small_sample):
    conversations = defaultdict(list)
    for row in sorted(
        read_rows(Path(small_sample, "conversations.parquet")),
        key=lambda row: row["turn"],
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    assert_rows(
        jobs.find_shared_prefixes(spark, small_sample),
        reference_prefix_trie(conversations),
    )


def test_empty_input_returns_no_nodes(frame):
    assert with_end_digests(build_prefix_trie(frame(TURNS_SCHEMA, []))).collect() == []
