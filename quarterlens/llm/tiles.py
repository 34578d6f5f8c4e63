"""Columnar tiles of integer vectors, and branch-and-bound search of candidate tiles for a tile of queries."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

TILE_SCHEMA = "ids ARRAY<BIGINT>, number_type STRING, dimensions BINARY"

_LONG = np.iinfo(np.int64)

# Matrix multiplication is far faster on floats than on integers, and floats sum integers exactly up to these limits.
_MAX_EXACT_INT = {np.float32: 2**24, np.float64: 2**53}

# Norms are inflated by more than the single-precision rounding error, so that rounding never prunes a result.
_MARGIN = 1 + 1e-6

# Once fewer than one pair in this many remains, gathering those pairs is cheaper than a dense matrix product.
_SPARSE = 24


def pack_tiles(vectors: pa.RecordBatch, tile_size: int) -> Iterator[dict]:
    """Pack ``id`` and ``vector`` into ``TILE_SCHEMA`` rows.

    Each tile holds at most ``tile_size`` vectors of equal length, stored in the narrowest integer type.
    """
    vectors = vectors.drop_null()
    ids = vectors["id"].to_numpy()
    lengths = vectors["vector"].value_lengths().to_numpy()
    flat_values = vectors["vector"].flatten()
    is_valid = np.ones(len(ids), bool)
    end_offsets = np.cumsum(lengths)
    is_valid[
        np.searchsorted(
            end_offsets, np.flatnonzero(flat_values.is_null()), side="right"
        )
    ] = False
    flat_values = flat_values.fill_null(0).to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(is_valid & (lengths == length))
        for tile_indices in (
            indices[start : start + tile_size]
            for start in range(0, len(indices), tile_size)
        ):
            values = flat_values[
                end_offsets[tile_indices] + np.arange(-length, 0)[:, None]
            ]
            dtype = np.min_scalar_type(
                min(values.min(initial=0), ~values.max(initial=0))
            ).newbyteorder("<")
            yield {
                "ids": ids[tile_indices],
                "number_type": dtype.str,
                "dimensions": values.astype(dtype).tobytes(),
            }


@dataclass(frozen=True)
class Tile:
    """A group of vectors in columnar layout.

    Attributes:
        ids: one id per vector.
        values: one row per dimension, so that a block of dimensions is contiguous for all vectors.
        remaining: per block of dimensions, each vector's L2 norm from that block onward, followed by a row of zeros.
    """

    ids: np.ndarray
    values: np.ndarray
    remaining: np.ndarray

    @classmethod
    def unpack(cls, packed: dict, block: int) -> Tile:
        """Deserialize a ``TILE_SCHEMA`` row for a search in blocks of ``block`` dimensions."""
        ids, values = np.array(packed["ids"]), np.frombuffer(
            packed["dimensions"], packed["number_type"]
        )
        values = values.reshape(-1, len(ids))
        blocks = (
            values[start : start + block]
            for start in range(0, len(values) + block, block)
        )
        squared_norms = [
            np.square(block_values, dtype=float).sum(axis=0) for block_values in blocks
        ]
        return cls(
            ids, values, _MARGIN * np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])
        )

    def __getitem__(self, index: slice | np.ndarray) -> Tile:
        return Tile(self.ids[index], self.values[:, index], self.remaining[:, index])


class TopKCandidates:
    """The running top ``k`` candidates for each query in a tile, ordered by query, descending score and id."""

    def __init__(self, queries: Tile, k: int, block: int, skip_own: bool) -> None:
        self.queries = queries
        self.k = k
        self.block = block
        self.skip_own = skip_own
        self.rows, self.scores, self.ids = (np.empty(0, np.int64) for _ in range(3))
        self.floor = np.full(len(queries.ids), _LONG.min)
        self.floor_id = np.full(len(queries.ids), _LONG.max)
        self.seen = self.products = 0

    def search(self, candidates: Tile) -> None:
        """Update the top k from a candidate tile. Batches start small to establish a pruning threshold early."""
        while len(candidates.ids):
            batch_size = min(4 * max(self.seen, self.k), len(candidates.ids))
            self._admit(*self._survivors(candidates[:batch_size]))
            self.seen, candidates = self.seen + batch_size, candidates[batch_size:]

    def _survivors(self, candidates: Tile) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, exact score and candidate id of pairs not pruned by the query's threshold (``floor``).

        After each block, the remaining dimensions can add at most the product of the two remaining norms.
        While many pairs remain, whole candidates are pruned; once they are sparse, pairs are scored individually.
        """
        queries = self.queries
        shared_dims = min(len(self.queries.values), len(candidates.values))
        max_abs_score = queries.remaining[0].max() * candidates.remaining[0].max()
        dtype = next(
            (
                float_type
                for float_type, limit in _MAX_EXACT_INT.items()
                if max_abs_score < limit
            ),
            None,
        )
        if dtype is None:
            exact_scores = queries.values[:shared_dims].astype(
                object
            ).T @ candidates.values[:shared_dims].astype(object)
            rows, columns = np.indices(exact_scores.shape).reshape(2, -1)
            return (
                rows,
                exact_scores.clip(_LONG.min, _LONG.max).astype(np.int64).ravel(),
                candidates.ids[columns],
            )

        blocks = enumerate(
            (
                slice(start, min(start + self.block, shared_dims))
                for start in range(0, shared_dims, self.block)
            ),
            1,
        )
        thresholds = self.floor.astype(dtype)
        scores = np.zeros((len(queries.ids), len(candidates.ids)), dtype)
        pair_mask = np.ones(scores.shape, bool)
        for blocks_done, block in blocks:
            scores += queries.values[block].astype(dtype).T @ candidates.values[
                block
            ].astype(dtype)
            self.products += scores.size
            upper_bounds = np.outer(
                queries.remaining[blocks_done].astype(dtype),
                candidates.remaining[blocks_done].astype(dtype),
            )
            pair_mask = (
                np.add(upper_bounds, scores, out=upper_bounds) >= thresholds[:, None]
            )
            if np.count_nonzero(pair_mask) * _SPARSE < pair_mask.size:
                break
            if not (candidate_mask := pair_mask.any(axis=0)).all():
                candidates = candidates[candidate_mask]
                scores = scores[:, candidate_mask]
                pair_mask = pair_mask[:, candidate_mask]

        rows, columns = np.nonzero(pair_mask)
        scores = scores[rows, columns].astype(float)
        for blocks_done, block in blocks:
            pairs = queries.values[block].take(rows, axis=1), candidates.values[
                block
            ].take(columns, axis=1)
            scores += np.multiply(*pairs, dtype=dtype).sum(axis=0)
            self.products += scores.size
            pair_mask = (
                scores
                + queries.remaining[blocks_done, rows]
                * candidates.remaining[blocks_done, columns]
                >= self.floor[rows]
            )
            rows = rows[pair_mask]
            columns = columns[pair_mask]
            scores = scores[pair_mask]
        return rows, scores.astype(np.int64), candidates.ids[columns]

    def _admit(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        is_eligible = (scores > self.floor[rows]) | (scores == self.floor[rows]) & (
            ids <= self.floor_id[rows]
        )
        if self.skip_own:
            is_eligible &= ids != self.queries.ids[rows]
        current = (self.rows, self.scores, self.ids)
        rows, scores, ids = (
            np.append(old, new[is_eligible])
            for old, new in zip(current, (rows, scores, ids))
        )
        order = np.lexsort((ids, ~scores, rows))
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) + 1
        top_indices = order[ranks <= self.k]
        kth_indices = order[ranks == self.k]
        self.rows, self.scores, self.ids = (
            rows[top_indices],
            scores[top_indices],
            ids[top_indices],
        )
        self.floor[rows[kth_indices]], self.floor_id[rows[kth_indices]] = (
            scores[kth_indices],
            ids[kth_indices],
        )
