"""BagMinHash signatures (Ertl, 2018) for bags of word shingles.

An element of weight ``w`` has one unit-rate Poisson process for each weight level from 1 to ``w``. Each point of a
process maps to one signature slot, and each slot keeps its earliest point. All randomness is derived by hashing the
element and level, so the probability that two bags match in a slot is exactly their weighted Jaccard similarity.

Per-level processes are generated top-down: a process over a range of levels is split in half, and a half is pruned
as soon as its levels exceed the weight or its first point is past the time horizon. The cost therefore scales with
the number of distinct elements, and only logarithmically with their weights.
"""

from typing import NamedTuple

import numpy as np

from keepwatch.llm.arrays import Ragged, hash_pairs, concat_ranges, mix64
from keepwatch.llm.text import Texts, words

# Times are integer ticks so that sums are exact and do not depend on how bags are batched.
_TICKS_PER_UNIT = 2.0**36
_INFINITE_TIME = np.iinfo(np.int64).max


class Bags(NamedTuple):
    """A batch of multisets: each bag's distinct elements in ascending order, with their integer weights."""

    elements: Ragged
    weights: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The total weight of each bag."""
        return self.elements.holding(self.weights).sums().astype(np.int64)

    def units(self) -> Ragged:
        """Expand each bag into a set, replacing an element of weight ``w`` with ``w`` distinct hashes."""
        levels = concat_ranges(np.zeros_like(self.weights), self.weights)
        hashes = hash_pairs(np.repeat(self.elements.values, self.weights), levels)
        return Ragged(hashes, np.append(0, np.cumsum(self.sizes)))


def build_shingle_bags(texts: Texts, shingle_size: int) -> Bags:
    """Count the shingles of ``shingle_size`` words in each text. A shorter text yields a single shingle."""
    tokens = words(texts)
    positions = concat_ranges(np.ones(len(tokens), np.int64), tokens.lengths)
    is_complete = positions >= np.repeat(
        np.minimum(tokens.lengths, shingle_size), tokens.lengths
    )
    return Bags(
        *tokens.holding(tokens.ngrams(shingle_size)[-1]).where(is_complete).counted()
    )


def _sample_waiting_times(seeds: np.ndarray, rates: np.ndarray | int) -> np.ndarray:
    """Sample exponential waiting times, in ticks."""
    uniform = ((seeds >> np.uint64(11)).view(np.int64) + 0.5) * 2.0**-53
    return (np.log(uniform) * (-_TICKS_PER_UNIT / rates)).astype(np.int64)


def _generate_first_points(
    elements: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> list[np.ndarray]:
    """Return the element index, seed and first arrival time of each single-level process that starts by its horizon.

    The root processes cover the levels (0, 1], (1, 2], (2, 4], (4, 8] and so on. The sum of a range's endpoints is
    unique within this hierarchy, so it is used as the range's ID.
    """
    root_counts = np.frexp(weights - 1)[1] + 1
    index = np.repeat(np.arange(len(elements)), root_counts)
    high = 1 << concat_ranges(np.zeros_like(weights), root_counts)
    low = high >> 1
    seed = hash_pairs(elements[index], low + high)
    time = _sample_waiting_times(seed, high - low)
    leaves = []
    while len(index):
        in_bounds = (time <= horizons[index]) & (low < weights[index])
        leaf_indices = np.flatnonzero(in_bounds & (high - low == 1))
        leaves.append((index[leaf_indices], seed[leaf_indices], time[leaf_indices]))

        # A fair coin flip decides which half inherits the first point. The other half adds its own waiting time.
        split = np.flatnonzero(in_bounds & (high - low > 1))
        middle = (low[split] + high[split]) >> 1
        heads = (seed[split] & np.uint64(1)) == 1
        index = np.tile(index[split], 2)
        low = np.append(low[split], middle)
        high = np.append(middle, high[split])
        seed = hash_pairs(elements[index], low + high)
        time = np.tile(time[split], 2) + np.append(
            heads, ~heads
        ) * _sample_waiting_times(seed, high - low)
    return [np.concatenate(column) for column in zip(*leaves, strict=True)]


def _generate_all_points(
    bag: np.ndarray, seed: np.ndarray, time: np.ndarray, horizons: np.ndarray
) -> list[np.ndarray]:
    """Return the bag index, ID and arrival time of each point, running every process just past its bag's horizon."""
    points = [(bag, seed, time)]
    num_drawn = np.zeros(len(seed), np.int64)
    while len(seed):
        counts = (horizons[bag] - time) // int(_TICKS_PER_UNIT) + 1
        point_ids = hash_pairs(
            np.repeat(seed, counts), concat_ranges(num_drawn, counts)
        )
        elapsed = np.cumsum(_sample_waiting_times(point_ids, 1))
        last = np.cumsum(counts) - 1
        times = elapsed + np.repeat(time - np.append(0, elapsed[last[:-1]]), counts)
        points.append((np.repeat(bag, counts), point_ids, times))
        active = np.flatnonzero(times[last] <= horizons[bag])
        bag = bag[active]
        seed = seed[active]
        time = times[last[active]]
        num_drawn = (num_drawn + counts)[active]
    return [np.concatenate(column) for column in zip(*points, strict=True)]


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Compute a signature of ``num_slots`` 64-bit values per bag. Empty bags get an all-zero signature."""
    sizes, bag_ids = bags.sizes, bags.elements.owners
    signatures = np.zeros((len(sizes), num_slots), np.uint64)
    # A bag very likely fills every slot by this horizon. Bags that do not are retried with the horizon doubled.
    horizons = (
        _TICKS_PER_UNIT * num_slots * (np.log(num_slots) + 2.5) / np.maximum(sizes, 1)
    ).astype(np.int64)
    pending = sizes > 0
    while pending.any():
        idx = np.flatnonzero(pending[bag_ids])
        pos, seed, time = _generate_first_points(
            bags.elements.values[idx], bags.weights[idx], horizons[bag_ids[idx]]
        )
        bag, point_ids, time = _generate_all_points(
            bag_ids[idx[pos]], seed, time, horizons
        )
        flat_slots = bag * num_slots + (
            ((mix64(point_ids) >> np.uint64(32)).view(np.int64) * num_slots) >> 32
        )
        min_times = np.full(signatures.size, _INFINITE_TIME)
        np.minimum.at(min_times, flat_slots, time)
        min_indices = np.flatnonzero(min_times[flat_slots] == time)
        signatures.flat[flat_slots[min_indices]] = point_ids[min_indices]
        pending &= min_times.reshape(signatures.shape).max(axis=1) > horizons
        horizons = 2 * horizons
    return signatures
