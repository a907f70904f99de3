"""One-permutation MinHash with optimal densification.

See Li, Owen and Zhang, "One Permutation Hashing" (2012), and Shrivastava, "Optimal Densification for Fast and
Accurate Minwise Hashing" (2017).
"""

from collections.abc import Sequence

import numpy as np

from jobloom.llm import arrays

_EMPTY_BIN = np.uint64(2**64 - 1)


def compute_signatures(hash_sets: Sequence[np.ndarray], bins: int) -> np.ndarray:
    """Return a MinHash signature of ``bins`` values for each set of hashes.

    Two signatures match in a bin with probability equal to the Jaccard similarity of their sets. Each element is
    hashed once: its high bits select the bin, and each bin keeps its minimum.
    """
    sizes = np.array([len(hashes) for hashes in hash_sets])
    elements = np.concatenate(hash_sets)
    flat_indexes = arrays.segment_ids(sizes) * bins + (
        (elements >> 32) * np.uint64(bins) >> 32
    ).astype(np.int64)
    minima = np.full(len(hash_sets) * bins, _EMPTY_BIN)
    np.minimum.at(minima, flat_indexes, elements)
    return _densify(minima.reshape(-1, bins))


def _densify(minima: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its random probe sequence, which all sets share."""
    bins = minima.shape[1]
    is_filled = minima != _EMPTY_BIN
    dense = minima.copy()
    rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    num_attempts = 0
    while len(rows):
        attempts = np.arange(num_attempts, num_attempts + min(num_attempts + 1, 64))
        probes = (
            arrays.mix64(np.arange(bins)[:, None] << 32 | attempts) % np.uint64(bins)
        ).astype(np.int32)[empty_bins]
        hits = is_filled[rows[:, None], probes]
        has_hit = hits.any(axis=1)
        dense[rows[has_hit], empty_bins[has_hit]] = minima[
            rows[has_hit], probes[has_hit, hits[has_hit].argmax(axis=1)]
        ]
        rows = rows[~has_hit]
        empty_bins = empty_bins[~has_hit]
        num_attempts = num_attempts + len(attempts)
    return dense


def band_keys(hash_sets: Sequence[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """Return one LSH bucket key per set and band of ``rows`` bins. Different bands produce different keys."""
    banded = compute_signatures(hash_sets, bands * rows).reshape(
        len(hash_sets), bands, rows
    )
    keys = np.arange(bands, dtype=np.uint64)
    for row in range(rows):
        keys = arrays.mix64(keys + banded[:, :, row])
    return keys.view(np.int64)
