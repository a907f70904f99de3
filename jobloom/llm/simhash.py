"""SimHash fingerprints of sliding windows, and an index that finds all fingerprints within a Hamming radius.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Norouzi, Punjani and Fleet,
"Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

import numpy as np

from jobloom.llm import arrays

_BLOCKS = 4
_BLOCK_VALUES = 1 << 16


class BitVotePrefixSums:
    """Prefix sums of weighted votes for each of the 64 bits, used to compute the fingerprint of any window.

    Several counters are packed into each machine word. Overflow between them is safe because it cancels out when
    the prefix sums are subtracted, provided the window's total weight is at most ``max_window_weight``.
    """

    def __init__(
        self, features: np.ndarray, weights: np.ndarray, max_window_weight: int
    ):
        self.width = next(
            width for width in (8, 16, 32, 64) if max_window_weight < 2**width - 1
        )
        self.ones = np.uint64((2**64 - 1) // (2**self.width - 1))
        self.planes = np.arange(self.width, dtype=np.uint64)[:, None]
        self.totals = arrays.bounds(weights).astype(np.uint64)
        self.sums = np.zeros((self.width, len(features) + 1), np.uint64)
        np.cumsum(
            (features >> self.planes & self.ones) * weights.astype(np.uint64),
            axis=1,
            out=self.sums[:, 1:],
        )

    def fingerprints(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return each window's fingerprint, setting the bits that have a strict weighted majority."""
        high_bit = np.uint64(2 ** (self.width - 1))
        counters = self.sums[:, ends] - self.sums[:, starts]
        counters += (
            high_bit - np.uint64(1) - (self.totals[ends] - self.totals[starts] >> 1)
        ) * self.ones
        counters &= high_bit * self.ones
        counters >>= self.planes[::-1]
        return np.bitwise_or.reduce(counters, axis=0)


class HammingIndex:
    """Multi-index hash tables that key each fingerprint by its four 16-bit blocks and their Hamming neighbours.

    The radius is divided among the blocks, so by the pigeonhole principle any two fingerprints within the radius
    match in at least one table.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        self.tables = []
        for block in range(_BLOCKS):
            flip_masks = values[
                np.bitwise_count(values) < (radius + _BLOCKS - block) // _BLOCKS
            ]
            keys = (
                fingerprints.view(np.uint16)[block::_BLOCKS, None] ^ flip_masks
            ).ravel()
            bucket_sizes = np.bincount(keys, minlength=_BLOCK_VALUES).astype(np.int32)
            entries = (
                np.argsort(keys, kind="stable") // max(len(flip_masks), 1)
            ).astype(np.int32)
            self.tables.append(
                (
                    bucket_sizes > 0,
                    arrays.bounds(bucket_sizes).astype(np.int32),
                    entries,
                )
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and entry indices of all pairs within the radius. The result may contain duplicates."""
        pairs = [(np.zeros(0, np.intp), np.zeros(0, np.int32))]
        for block, (occupied, offsets, entries) in enumerate(self.tables):
            keys = queries.view(np.uint16)[block::_BLOCKS].astype(np.intp)
            query_idx = np.flatnonzero(occupied.take(keys))
            keys = keys.take(query_idx)
            cursors = offsets.take(keys)
            ends = offsets[1:].take(keys)
            while len(query_idx):
                entry_idx = entries.take(cursors)
                is_match = (
                    np.bitwise_count(
                        queries.take(query_idx) ^ self.fingerprints.take(entry_idx)
                    )
                    <= self.radius
                )
                pairs.append((query_idx[is_match], entry_idx[is_match]))
                cursors += 1
                active = np.flatnonzero(cursors < ends)
                query_idx = query_idx.take(active)
                cursors = cursors.take(active)
                ends = ends.take(active)
        return tuple(map(np.concatenate, zip(*pairs)))
