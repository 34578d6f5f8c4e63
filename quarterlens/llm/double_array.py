"""Double-array trie, used to compute per-node aggregates for one shard of conversations.

The child of ``state`` for ``code`` is stored in slot ``BASE[state] + code`` and exists if that slot's ``CHECK``
equals ``state``. A transition is thus one addition, and ``CHECK`` doubles as the parent pointer. See Aoe, 1989.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ROOT = 0
MISSING = -1

# Each conversation turn is encoded as a 16-byte digest followed by its size.
SYMBOL_DTYPE = np.dtype([("digest", "V16"), ("size", ">u4")])

PARTIAL_NODE_SCHEMA = """shard BIGINT, key BINARY, parent_key BINARY, is_stem BOOLEAN, conv_id BIGINT, depth BIGINT,
    parent_conv_id BIGINT, n_convs BIGINT, n_children BIGINT, n_leaves BIGINT, saved_tokens BIGINT,
    members ARRAY<BIGINT>"""

_FREE, _NO_PARENT = -2, -3
_BASE_BATCH_SIZE = 128


class DoubleArray:
    """The ``base`` and ``check`` arrays of a trie over dense codes. Initially contains only the ``ROOT`` state."""

    def __init__(self) -> None:
        self.base = np.zeros(1, np.int64)
        self.check = np.full(1, _NO_PARENT)

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return each state's child for the corresponding code, or ``MISSING`` if there is none."""
        slots = self.base[states] + codes
        found = (slots < len(self.check)) & (
            self.check.take(slots, mode="clip") == states
        )
        return np.where(found, slots, MISSING)

    def branch(self, states: np.ndarray, codes: np.ndarray) -> None:
        """Insert all children of the given leaf states at once, so that no node ever needs relocating.

        A state with multiple children takes the next base at which all of them fit. Single children fit anywhere
        and fill the remaining gaps.
        """
        states, codes = np.divmod(np.unique(states << 32 | codes), 1 << 32)
        parents, starts, counts = np.unique(
            states, return_index=True, return_counts=True
        )
        slot = 0
        for parent, start, count in zip(
            parents[counts > 1], starts[counts > 1], counts[counts > 1]
        ):
            offsets = codes[start : start + count] - codes[start]
            slot = self._fit(offsets, slot)
            self.base[parent], self.check[slot + offsets] = slot - codes[start], parent

        single_children = starts[counts == 1]
        self._reserve(np.count_nonzero(self.check != _FREE) + len(single_children))
        slots = np.flatnonzero(self.check == _FREE)[: len(single_children)]
        self.base[states[single_children]], self.check[slots] = (
            slots - codes[single_children],
            states[single_children],
        )

    def _fit(self, offsets: np.ndarray, start: int) -> int:
        """Return the first free slot at or after ``start`` that also has a free slot at each of ``offsets``."""
        while True:
            self._reserve(start + _BASE_BATCH_SIZE + offsets[-1])
            slots = np.arange(start, start + _BASE_BATCH_SIZE)
            valid_slots = slots[
                (self.check[slots[:, None] + offsets] == _FREE).all(axis=1)
            ]
            if len(valid_slots):
                return valid_slots[0]
            start += _BASE_BATCH_SIZE

    def _reserve(self, capacity: int) -> None:
        if capacity > len(self.check):
            padding = (0, max(capacity - len(self.check), len(self.check) // 2))
            self.base, self.check = np.pad(self.base, padding), np.pad(
                self.check, padding, constant_values=_FREE
            )


def build_double_array(
    codes: np.ndarray, lengths: np.ndarray
) -> tuple[DoubleArray, np.ndarray, list[np.ndarray]]:
    """Build a trie from concatenated sequences. Return it, the state each code reaches, and the states per level."""
    trie = DoubleArray()
    visited = np.empty(len(codes), np.int64)
    levels = []
    states = np.full(len(lengths), ROOT)
    positions = np.cumsum(lengths) - lengths
    while len(positions):
        trie.branch(states, codes[positions])
        states = visited[positions] = trie.step(states, codes[positions])
        levels.append(np.unique(states))
        has_more = lengths > len(levels)
        states = states[has_more]
        positions = positions[has_more] + 1
        lengths = lengths[has_more]
    return trie, visited, levels


def shard_parts(segments: pa.Table) -> pa.Table:
    """Compute this shard's partial aggregates for every node its segments visit, as ``PARTIAL_NODE_SCHEMA``.

    A node's partial aggregates sum to its totals. The first segment may be a ``borrowed`` copy of the previous
    shard's last one. All nodes common to both shards lie on its path, so it is included in the aggregation and
    its own contribution is then subtracted. Only nodes on the first and last paths can also occur in other
    shards, so only they get a ``key``.
    """
    segments = segments.sort_by("row_index")
    conv_ids, borrowed, continues = (
        segments[name].to_numpy() for name in ("conv_id", "borrowed", "goes_on")
    )
    symbols = np.frombuffer(b"".join(segments["path"].to_pylist()), SYMBOL_DTYPE)
    lengths = pc.binary_length(segments["path"]).to_numpy() // SYMBOL_DTYPE.itemsize
    turns = pa.Array.from_buffers(
        pa.binary(SYMBOL_DTYPE.itemsize),
        len(symbols),
        [None, pa.py_buffer(symbols.base)],
    )
    trie, visited, levels = build_double_array(
        turns.dictionary_encode().indices.to_numpy(), lengths
    )

    def sum_by_state(states: np.ndarray, amounts: np.ndarray | int = 1) -> np.ndarray:
        sums = np.zeros(len(trie.check), np.int64)
        np.add.at(sums, states, amounts)
        return sums

    end_offsets = np.cumsum(lengths)
    nodes = np.concatenate(levels)
    end_states = visited[end_offsets - 1]
    parents = trie.check[nodes]
    min_conv_id = np.full(len(trie.check), conv_ids.max())
    depth = np.zeros(len(trie.check), np.int64)
    np.minimum.at(min_conv_id, visited, np.repeat(conv_ids, lengths))
    np.minimum.at(
        min_conv_id, visited[end_offsets - lengths], segments["stem_conv_id"].to_numpy()
    )
    depth[visited] = np.arange(len(visited)) + np.repeat(
        segments["first_depth"].to_numpy() - end_offsets + lengths, lengths
    )

    size = np.zeros_like(depth)
    size[visited] = symbols["size"]
    conv_counts = sum_by_state(visited)
    child_counts = sum_by_state(parents)
    is_leaf = child_counts + sum_by_state(end_states[continues]) == 0
    local_metrics = {
        "n_children": child_counts,
        "n_leaves": is_leaf,
        "saved_tokens": (conv_counts - 1) * size,
    }
    metrics = {
        name: local_metrics[name]
        + sum_by_state(end_states, segments[name].to_numpy() * ~borrowed)
        for name in local_metrics
    }
    for level in reversed(levels):
        for name in ("n_leaves", "saved_tokens"):
            np.add.at(metrics[name], trie.check[level], metrics[name][level])
    if borrowed[0]:
        path = visited[: lengths[0]]
        conv_counts[path] -= 1
        metrics["n_children"][path[:-1]] -= 1
        metrics["n_leaves"][path] -= not continues[0]

    keys = np.full(len(trie.check), None)
    for boundary in (0, -1):
        prefix_hash = hashlib.blake2b(digest_size=16)
        for position in range(
            end_offsets[boundary] - lengths[boundary], end_offsets[boundary]
        ):
            prefix_hash.update(symbols[position].tobytes())
            keys[visited[position]] = prefix_hash.digest()

    terminal_rows = np.flatnonzero(~(borrowed | continues))
    terminal_rows = terminal_rows[np.argsort(end_states[terminal_rows], kind="stable")]
    members = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sum_by_state(end_states[terminal_rows]))),
        conv_ids[terminal_rows],
    )
    return pa.table(
        {
            "shard": pa.repeat(segments["shard"][0], len(nodes)),
            "key": pa.array(keys[nodes], pa.binary()),
            "parent_key": pa.array(keys[parents], pa.binary()),
            "is_stem": parents == ROOT,
            "conv_id": min_conv_id[nodes],
            "depth": depth[nodes],
            "parent_conv_id": pa.array(min_conv_id[parents], mask=parents == ROOT),
            "n_convs": conv_counts[nodes],
            **{name: values[nodes] for name, values in metrics.items()},
            "members": members.take(nodes),
        }
    )
