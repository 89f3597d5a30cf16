"""Plan a bin packing from a histogram of item lengths, using linear grouping.

Follows Fernandez de la Vega and Lueker (1981). Bins with identical contents are processed as a
group, so time and memory scale with the capacity rather than the number of items.
"""

from bisect import bisect_right
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# An item is large if its length exceeds the capacity divided by one of these. Both are tried: the
# first suits hard-to-pack distributions, and the second rounds less when small items can fill gaps.
LARGE_FRACTIONS = (16, 3)
# Number of large-item groups. Rounding wastes about 1 / (2 * NUM_LENGTH_GROUPS) of a bin per item.
NUM_LENGTH_GROUPS = 512
# Stopping criteria for column generation: relative optimality gap and iteration limit.
_TOLERANCE, _MAX_STEPS = 1e-4, 100


class BinGroup(NamedTuple):
    """A group of `count` bins that each hold the same (length, copies) pairs."""

    count: int
    contents: tuple[tuple[int, int], ...]


def build_linear_groups(counts: np.ndarray, num_groups: int) -> dict[int, np.ndarray]:
    """Split the sorted items into equal-sized groups, rounding lengths up to the group maximum.

    `counts[n]` is the number of items of length `n`. Returns one such histogram per rounded length.
    """
    cum_counts, histograms = np.cumsum(counts), {}
    bounds = sorted(
        {int(cum_counts[-1]) * group // num_groups for group in range(num_groups + 1)}
    )
    for low, high in zip(bounds, bounds[1:]):
        max_len = int(np.searchsorted(cum_counts, high))
        histograms[max_len] = histograms.get(max_len, 0) + np.diff(
            cum_counts.clip(low, high), prepend=low
        )
    return histograms


def _solve_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> list[list[int]]:
    """Return the best knapsack configuration containing each size, sorted by descending value."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for size_idx, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
        if price <= best_value[size]:
            continue
        for start in range(size, capacity + 1, size):
            stop = min(start + size, capacity + 1)
            candidate = best_value[start - size : stop - size] + price
            last_item[start:stop][candidate > best_value[start:stop]] = size_idx
            np.maximum(best_value[start:stop], candidate, out=best_value[start:stop])

    order = np.argsort(-prices - best_value[capacity - sizes], kind="stable")
    configs = []
    sizes = sizes.tolist()
    last_item = last_item.tolist()
    for size_idx in order.tolist():
        config, free_space = [], capacity
        while size_idx >= 0:
            config.append(size_idx)
            free_space -= sizes[size_idx]
            size_idx = last_item[free_space]
        configs.append(config)
    return configs


class _Basis:
    """A simplex basis: as many configurations as sizes, with `amounts` that meet the demands."""

    def __init__(self, demands: np.ndarray):
        self.configurations = [[size_idx] for size_idx in range(len(demands))]
        self.inverse = np.eye(len(demands))
        self.prices = np.ones(len(demands))
        # Perturb the demands to break ties in the ratio test, which can stall the simplex method.
        self.amounts = demands + np.random.default_rng(0).uniform(0, 1e-4, len(demands))

    def enter(self, config: list[int]) -> int:
        """Pivot `config` into the basis and return the index of the leaving configuration."""
        direction = self.inverse[:, config].sum(axis=1)
        candidates = np.flatnonzero(direction > 1e-7)
        pivot = candidates[np.argmin(self.amounts[candidates] / direction[candidates])]
        row = self.inverse[pivot] / direction[pivot]
        amount = self.amounts[pivot] / direction[pivot]
        nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-13)
        self.inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], row)
        self.prices -= (self.prices[config].sum() - 1) * row
        self.amounts = np.maximum(self.amounts - amount * direction, 0)
        self.configurations[pivot], self.inverse[pivot], self.amounts[pivot] = (
            config,
            row,
            amount,
        )
        return pivot


def optimise_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[float, list[int]]]:
    """Return (amount, configuration) pairs that meet the demands with the fewest bins.

    A configuration lists indices into `sizes`, which must be ascending. Amounts may be fractional.
    Uses the simplex method with column generation (Gilmore and Gomory, 1961), initialised with
    greedy longest-first configurations.
    """
    basis = _Basis(demands)
    unpacked = list(range(len(sizes)))
    while unpacked:
        config, free_space = [], capacity
        while num_fitting := bisect_right(unpacked, free_space, key=sizes.item):
            config.append(unpacked[num_fitting - 1])
            free_space -= sizes[config[-1]]
        unpacked.remove(basis.enter(config))

    for _ in range(_MAX_STEPS if len(sizes) else 0):
        configs = _solve_knapsack(sizes, basis.prices, capacity)
        num_bins = basis.amounts.sum()
        lower_bound = max(
            sizes @ demands / capacity, num_bins / basis.prices[configs[0]].sum()
        )
        if num_bins <= lower_bound * (1 + _TOLERANCE):
            break
        for config in configs:
            if basis.prices[config].sum() > 1 + _TOLERANCE:
                basis.enter(config)
    return list(zip(basis.amounts.tolist(), basis.configurations))


def _fill_bins_from_groups(
    num_bins: int, histograms: list[np.ndarray]
) -> list[BinGroup]:
    """Fill `num_bins` bins with one item per length group, decrementing `histograms` in place."""
    filled = [BinGroup(num_bins, ())]
    for histogram in histograms:
        pending, filled = deque(filled), []
        for length in np.flatnonzero(histogram).tolist():
            while pending and histogram[length]:
                bins = pending.popleft()
                num_filled = min(bins.count, int(histogram[length]))
                histogram[length] -= num_filled
                filled.append(BinGroup(num_filled, (*bins.contents, (length, 1))))
                if num_filled < bins.count:
                    pending.appendleft(BinGroup(bins.count - num_filled, bins.contents))
        filled += pending
    return [bins for bins in filled if bins.contents]


def best_fit_decreasing(
    open_bins: list[BinGroup], counts: np.ndarray, capacity: int
) -> list[BinGroup]:
    """Assign each item, longest first, to the fullest bin it fits in, or to a new bin."""
    by_free_space: list[list[BinGroup]] = [[] for _ in range(capacity + 1)]

    def add_bins(count: int, contents: tuple[tuple[int, int], ...]) -> None:
        if count:
            used_space = sum(length * copies for length, copies in contents)
            by_free_space[capacity - used_space].append(BinGroup(count, contents))

    for bins in [*open_bins, BinGroup(int(counts.sum()), ())]:
        add_bins(*bins)
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        free_space = length
        while remaining:
            while not by_free_space[free_space]:
                free_space += 1
            bins = by_free_space[free_space].pop()
            # A bin remains the best fit after receiving an item, so add as many copies as fit.
            copies = min(free_space // length, remaining)
            num_filled = min(bins.count, remaining // copies)
            add_bins(bins.count - num_filled, bins.contents)
            add_bins(num_filled, (*bins.contents, (length, copies)))
            remaining -= num_filled * copies
    return [bins for bucket in by_free_space[:capacity] for bins in bucket]


def _build_grouped_plan(
    counts: np.ndarray, num_groups: int, large_fraction: int
) -> list[BinGroup]:
    capacity = len(counts) - 1
    lengths = np.arange(len(counts))
    is_large = (lengths * large_fraction > capacity) & (lengths < capacity)
    length_groups = build_linear_groups(counts * is_large, num_groups)
    sizes = np.array(list(length_groups), int)
    histograms = list(length_groups.values())
    demands = np.array([histogram.sum() for histogram in histograms])

    open_bins = []
    for amount, config in optimise_configurations(sizes, demands, capacity):
        if num_bins := int(amount + 0.01):
            open_bins += _fill_bins_from_groups(
                num_bins, [histograms[i] for i in config]
            )
    # Rounding fractional amounts down leaves a few large items, which are packed with the small ones.
    return best_fit_decreasing(open_bins, sum(histograms, counts * ~is_large), capacity)


def plan_bins(
    counts: np.ndarray, num_groups: int = NUM_LENGTH_GROUPS
) -> list[BinGroup]:
    """Plan bins for `counts[n]` items of each length `n`, from 1 to the capacity `len(counts) - 1`."""
    plans = [
        _build_grouped_plan(counts, num_groups, fraction)
        for fraction in LARGE_FRACTIONS
    ]
    return min(plans, key=lambda plan: sum(bins.count for bins in plan))


class SlotRange(NamedTuple):
    """A range of `count` slots for items of one length, `copies` per bin in consecutive bins."""

    length: int
    first_bin: int
    offset: int
    copies: int
    count: int


def iter_slot_ranges(plan: list[BinGroup]) -> Iterator[SlotRange]:
    """Yield the slot ranges for a plan's items, numbering the bins from 0."""
    first_bin = 0
    for bins in plan:
        offset = 0
        for length, copies in bins.contents:
            yield SlotRange(length, first_bin, offset, copies, bins.count * copies)
            offset += length * copies
        first_bin += bins.count
