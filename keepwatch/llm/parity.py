"""A similarity prefilter for shingle bags that has no false negatives and uses about three bits per shingle.

Each unit (shingle occurrence) in a bag flips one bit of a bitmap. Every bit that differs between two bitmaps implies at
least one unit in only one of the bags, so the Hamming distance gives an upper bound on weighted Jaccard similarity.
"""

from collections.abc import Sequence

import numpy as np

from keepwatch.llm.arrays import Ragged, lengths_to_offsets
from keepwatch.llm.bagminhash import Bags

_WORDS_PER_BATCH = 1 << 17


def build_parity_bitmaps(bags: Bags) -> list[bytes]:
    """Build a parity bitmap for each bag. Its length is a power of two, with two to four bits per unit."""
    units = bags.units()
    bits = np.maximum(2 << np.frexp(units.lengths)[1].astype(np.int64), 64)
    offsets = lengths_to_offsets(bits)
    owners = units.owners
    flips = np.bincount(
        offsets[owners] + (units.values.view(np.int64) & (bits[owners] - 1)),
        minlength=offsets[-1],
    )
    return [
        row.tobytes() for row in Ragged(np.packbits(flips & 1), offsets // 8).rows()
    ]


def similarity_upper_bounds(
    bitmaps: Sequence[bytes], sizes: np.ndarray, probes: np.ndarray, threshold: float
) -> np.ndarray:
    """Return an upper bound on the similarity of each probe to each bag, or 0 where it is below ``threshold``.

    Bags of very different sizes cannot be similar. The rest are compared at the length of their shortest bitmap;
    longer bitmaps are XOR-folded to that length, which preserves parity.
    """
    words = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps]
    widths = np.array([len(row) for row in words])
    differences = np.abs(sizes[probes, None] - sizes)
    for width in set(widths[probes].tolist()):
        rows = np.flatnonzero(widths[probes] == width)
        probe_sizes = sizes[probes[rows]]
        candidates = np.flatnonzero(
            (sizes >= threshold * probe_sizes.min())
            & (threshold * sizes <= probe_sizes.max())
        )
        min_width = widths[candidates].min()
        folded = np.array(
            [
                np.bitwise_xor.reduce(words[bag].reshape(-1, min_width))
                for bag in candidates
            ]
        )
        for batch in np.array_split(
            rows, min(len(rows), len(rows) * folded.size // _WORDS_PER_BATCH + 1)
        ):
            differing_bits = np.bitwise_count(
                folded[np.searchsorted(candidates, probes[batch]), None] ^ folded
            )
            indices = np.ix_(batch, candidates)
            differences[indices] = np.maximum(
                differences[indices], differing_bits.sum(axis=2, dtype=np.int64)
            )
    total_sizes = sizes[probes, None] + sizes
    bounds = (total_sizes - differences) / (total_sizes + differences)
    return np.where(bounds >= threshold, bounds, 0)
