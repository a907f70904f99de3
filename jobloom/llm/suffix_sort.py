"""Deep-shallow suffix sorting, based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction
Algorithm" (2004).

Multikey quicksort orders the suffixes by a short prefix, which is enough to distinguish most of them. Each group
of remaining ties is then sorted with a blind trie. Both steps are vectorized across all unsorted groups, one level
at a time, instead of recursing into each group.
"""

import numpy as np

from jobloom.llm import arrays

SHALLOW_DEPTH = 16


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by ``limit`` bytes using 8-byte keys. Return the order and a mask of where each tie group starts."""
    order = np.arange(len(starts))
    is_group_start = np.zeros(len(starts), bool)
    group_starts = np.array([0])
    sizes = np.array([len(starts)])
    depths = np.array([0])
    rng = np.random.default_rng(0)
    while True:
        is_group_start[group_starts[sizes > 0]] = True
        unsorted = (sizes > 1) & (depths < limit)
        if not unsorted.any():
            return order, is_group_start
        group_starts = group_starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        suffix_ids = order[arrays.concat_ranges(group_starts, sizes)]
        bounds = arrays.bounds(sizes)[:-1]
        offsets = np.repeat(depths, sizes)
        keys = arrays.read_uint64_prefixes(
            data, starts[suffix_ids] + offsets, limit - offsets
        ).byteswap()
        samples = keys[bounds + rng.integers(sizes, size=(3, len(sizes)))]
        pivots = np.repeat(np.sort(samples, axis=0)[1], sizes)

        partitions = []
        for mask, depth_step in (
            (keys < pivots, 0),
            (keys == pivots, 8),
            (keys > pivots, 0),
        ):
            counts = np.add.reduceat(mask, bounds, dtype=np.int64)
            order[arrays.concat_ranges(group_starts, counts)] = suffix_ids[mask]
            partitions.append((group_starts, counts, depths + depth_step))
            group_starts = group_starts + counts
        group_starts, sizes, depths = map(np.concatenate, zip(*partitions))


def _common_prefix_lengths(
    data: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_lengths: np.ndarray,
    limit: int,
) -> np.ndarray:
    """Return each suffix pair's longest common prefix length, capped at ``limit``, given that ``min_lengths`` bytes match."""
    lengths = min_lengths.copy()
    active = np.flatnonzero(lengths < limit)
    while len(active):
        offsets = lengths[active]
        left_keys, right_keys = (
            arrays.read_uint64_prefixes(data, starts[active] + offsets, limit - offsets)
            for starts in (left, right)
        )
        diff_bits = left_keys ^ right_keys
        lengths[active] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        )
        active = active[(diff_bits == 0) & (offsets + 8 < limit)]
    return np.minimum(lengths, limit)


def _blind_trie_sort(
    data: np.ndarray,
    starts: np.ndarray,
    order: np.ndarray,
    is_group_start: np.ndarray,
    depth: int,
    limit: int,
):
    """Sort each group with a common ``depth``-byte prefix in place, into the leaf order of its blind trie.

    A node stores only the offset at which its suffixes first differ, and an edge only the byte at that offset. The
    common prefix is skipped in one step, regardless of its length.
    """
    active = np.arange(len(order))
    depths = np.full(len(order), depth)
    while True:
        is_singleton = (
            is_group_start[active]
            & np.append(is_group_start[active[1:]], True)[: len(active)]
        )
        unsorted = ~is_singleton & (depths < limit)
        active = active[unsorted]
        depths = depths[unsorted]
        if not len(active):
            return
        group_starts = np.flatnonzero(is_group_start[active])
        node_ids = np.cumsum(is_group_start[active]) - 1
        suffixes = starts[order[active]]
        prefix_lengths = _common_prefix_lengths(
            data, suffixes, suffixes[group_starts][node_ids], depths, limit
        )
        branch_depths = np.minimum.reduceat(prefix_lengths, group_starts)[node_ids]
        edge_keys = node_ids << 8 | np.where(
            branch_depths < limit, data[suffixes + branch_depths], 0
        )
        edge_order = np.argsort(edge_keys, kind="stable")
        order[active] = order[active[edge_order]]
        is_group_start[active] = arrays.run_start_mask(edge_keys[edge_order])
        depths = branch_depths + 1


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, limit: int, shallow_depth: int = SHALLOW_DEPTH
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``limit`` bytes. Each must be at least that long.

    Returns the suffix array, as indexes into ``starts``, and a mask of entries that differ from their predecessor.
    """
    shallow_depth = min(shallow_depth, limit)
    order, is_group_start = _multikey_quicksort(data, starts, shallow_depth)
    _blind_trie_sort(data, starts, order, is_group_start, shallow_depth, limit)
    return order, is_group_start
