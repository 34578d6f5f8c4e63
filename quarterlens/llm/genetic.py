"""Evolution of a single island in the grouping genetic algorithm for bin packing.

A packing is an array mapping each item to its bin, with bins numbered consecutively from 0. The genes are
the bins: offspring inherit whole bins, never individual item assignments. Items are sorted longest first.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass

import numpy as np

# Maximum fractions of the donor's bins that a crossover injects and of the host's unfilled bins that it
# eliminates. Up to _FEW_BINS bins are always allowed.
_INJECTED_SHARE = 1 / 64
_MUTATED_SHARE = 1 / 16
_FEW_BINS = 3

# Swap search limits: candidate bins per displaced item, and candidate items per bin.
_SWAP_BINS = 2
_SWAP_ITEMS = 3

_LENGTH_JITTER = 0.1
_UNPLACED = -1


@dataclass(frozen=True)
class Island:
    """Evolves packings of items with the given ``lengths`` into bins of size ``capacity``."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, then best fit on slightly perturbed item orders."""
        weights = [
            self.lengths * self.random.normal(1, _LENGTH_JITTER, len(self.lengths))
            for _ in range(count - 1)
        ]
        orders = [
            np.argsort(-weight, kind="stable") for weight in (self.lengths, *weights)
        ]
        return [
            self.best_fit(np.full(len(order), _UNPLACED), order) for order in orders
        ]

    def evolve(
        self, packings: list[np.ndarray], population_size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Return the ``population_size`` fittest packings, best first. Stop early at the lower bound on bin count."""
        ranked = sorted(
            ((self.cost(bins), bins) for bins in packings), key=lambda entry: entry[0]
        )[:population_size]
        min_bins = -(-int(self.lengths.sum()) // self.capacity)
        for _ in range(num_offspring):
            if ranked[0][0][0] == min_bins:
                break
            host, donor = sorted(self.random.choice(len(ranked), 2, replace=False))
            child = self.cross(ranked[host][1], ranked[donor][1])
            cost = self.cost(child)
            if all(cost != existing_cost for existing_cost, _ in ranked):
                insort(ranked, (cost, child), key=lambda entry: entry[0])
                del ranked[population_size:]
        return [bins for _, bins in ranked]

    def cost(self, bins: np.ndarray) -> tuple[int, int]:
        """Return a cost favouring fewer bins, then uneven loads, since a nearly empty bin is easiest to eliminate."""
        loads = self._loads(bins)
        return len(loads), -int(loads @ loads)

    def cross(self, host: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform a crossover by injecting well-filled bins of ``donor`` into ``host``.

        Host bins that now contain a duplicate item are eliminated, as are some underfilled bins as a mutation.
        Their remaining items may be swapped with placed ones, and the rest are reinserted by best fit.
        """
        donor_loads = self._loads(donor)
        host_loads = self._loads(host)
        well_filled = self.random.permutation(
            np.flatnonzero(donor_loads >= np.median(donor_loads))
        )
        injected = np.isin(
            donor, well_filled[: self._some(len(donor_loads) * _INJECTED_SHARE)]
        )
        mutation_candidates = np.argsort(
            (host_loads - self.capacity) * self.random.random(len(host_loads))
        )
        mutated = mutation_candidates[
            : self._some(np.count_nonzero(host_loads < self.capacity) * _MUTATED_SHARE)
        ]
        displaced = np.isin(host, np.concatenate([host[injected], mutated]))
        child = self.trade(
            np.where(
                injected, donor + len(host_loads), np.where(displaced, _UNPLACED, host)
            )
        )
        return self.best_fit(child, np.flatnonzero(child == _UNPLACED))

    def trade(self, bins: np.ndarray) -> np.ndarray:
        """In a sample of unfilled bins, swap an item for one or two unplaced items that fill the bin exactly.

        Best fit alone cannot use a gap that is smaller than every item. An evicted item is available for later swaps.
        """
        loads = self._loads(bins)
        unplaced_by_length = defaultdict(list)
        unplaced = np.flatnonzero(bins == _UNPLACED)
        for item in unplaced.tolist():
            unplaced_by_length[self.lengths[item]].append(item)
        # Length 0 is a sentinel for "no second item".
        length_counts = np.bincount(
            np.append(self.lengths[unplaced], 0), minlength=self.capacity + 1
        )
        unfilled = self.random.permutation(
            np.flatnonzero((loads > 0) & (loads < self.capacity))
        )
        candidate_bins = unfilled[: _SWAP_BINS * len(unplaced)]
        items_by_bin = defaultdict(list)
        for item in self.random.permutation(
            np.flatnonzero(np.isin(bins, candidate_bins))
        ).tolist():
            items_by_bin[bins[item]].append(item)

        for bin_id, items in items_by_bin.items():
            for item in items[:_SWAP_ITEMS]:
                gap = self.capacity - loads[bin_id] + self.lengths[item]
                pairs = length_counts[: gap + 1] * length_counts[gap::-1]
                pairs[gap // 2] *= gap % 2 or length_counts[gap // 2] > 1
                if len(valid_lengths := pairs.nonzero()[0]):
                    first_length = valid_lengths[
                        self.random.integers(len(valid_lengths))
                    ]
                    for length in filter(None, (first_length, gap - first_length)):
                        bins[unplaced_by_length[length].pop()] = bin_id
                        length_counts[length] -= 1
                    bins[item] = _UNPLACED
                    unplaced_by_length[self.lengths[item]].append(item)
                    length_counts[self.lengths[item]] += 1
                    break
        return bins

    def best_fit(self, bins: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each of the unplaced ``items``, in order, to the fullest bin that has room, or to a new bin."""
        loads = self._loads(bins)
        num_bins = len(loads)
        unfilled = np.flatnonzero((loads > 0) & (loads < self.capacity))
        gaps = sorted(
            zip((self.capacity - loads[unfilled]).tolist(), unfilled.tolist())
        )
        assignments = []
        for length in self.lengths[items].tolist():
            index = bisect_left(gaps, (length, 0))
            if index < len(gaps):
                free_space, bin_id = gaps.pop(index)
            else:
                free_space = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            if free_space > length:
                insort(gaps, (free_space - length, bin_id))
            assignments.append(bin_id)
        bins[items] = assignments
        return (np.cumsum(np.bincount(bins) > 0) - 1)[bins].astype(np.int32)

    def _some(self, max_count: float) -> int:
        return self.random.integers(1, max(int(max_count), _FEW_BINS), endpoint=True)

    def _loads(self, bins: np.ndarray) -> np.ndarray:
        placed = bins != _UNPLACED
        return np.bincount(bins[placed], self.lengths[placed]).astype(np.int64)
