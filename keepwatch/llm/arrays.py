"""Hashing and rows of uneven length, for work on many documents at once inside a task."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit numbers one to one to numbers whose bits look independent."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_pairs(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of each ordered pair of a hash and a whole number."""
    return mix64(
        first * GOLDEN_GAMMA + np.asarray(second).astype(np.uint64, copy=False)
    )


def hash_to_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The place of each hash in a table of ``2**bits`` slots."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths start when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of whole numbers with these starts and lengths, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Ragged:
    """Rows of uneven length in one array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Rows of the same lengths with other values."""
        return Ragged(values, self.offsets)

    def rows(self) -> list[np.ndarray]:
        """A view of each row."""
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def sums(self) -> np.ndarray:
        """The sum of each row, in double precision; 0 for an empty one."""
        filled = self.lengths > 0
        sums = np.zeros(len(self))
        sums[filled] = np.add.reduceat(
            self.values, self.offsets[:-1][filled], dtype=np.float64
        )
        return sums

    def shifted(self, by: int, fill: int = 0) -> np.ndarray:
        """For each value, the one ``by`` places before it in its row (after it, if negative), else ``fill``."""
        moved = np.roll(self.values, by)
        lengths = self.lengths
        for place in range(abs(by)):
            edge = self.offsets[:-1] + place if by > 0 else self.offsets[1:] - 1 - place
            moved[edge[lengths > place]] = fill
        return moved

    def ngrams(self, longest: int) -> list[np.ndarray]:
        """For each order up to ``longest``, the hash of the n-gram that ends at each value.

        Rows are padded at the start, so no n-gram reaches into the row before.
        """
        orders = [self.values]
        for _ in range(longest - 1):
            orders.append(hash_pairs(self.holding(orders[-1]).shifted(1), self.values))
        return orders

    def passages(self, longest: int) -> tuple[np.ndarray, np.ndarray]:
        """Cut each row into the fewest equal parts of at most this length: their offsets, and the row of each."""
        counts = np.maximum(-(-self.lengths // longest), 1)
        rows = np.repeat(np.arange(len(self)), counts)
        starts = (
            self.offsets[rows]
            + self.lengths[rows]
            * concat_ranges(np.zeros_like(counts), counts)
            // counts[rows]
        )
        return np.append(starts, self.offsets[-1]), rows

    def where(self, kept: np.ndarray) -> "Ragged":
        """The same rows with only the values marked in ``kept``."""
        places = np.flatnonzero(kept)
        return Ragged(self.values[places], np.searchsorted(places, self.offsets))

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """The distinct values of each row in ascending order, and how often each occurs in that row."""
        ordered = self.holding(self.values.copy())
        for row in ordered.rows():
            row.sort()
        is_new = ordered.values != np.roll(ordered.values, 1)
        is_new[self.offsets[:-1][self.lengths > 0]] = True
        return ordered.where(is_new), np.diff(
            np.flatnonzero(is_new), append=len(is_new)
        )
