"""Whole-array building blocks for the work inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

# Byte arrays end in this many spare bytes, so that eight can be loaded at any position.
PADDING = 8


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = values.astype(np.uint64) + _HASH_MULTIPLIER
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def bounds(sizes: np.ndarray) -> np.ndarray:
    """Where parts of these sizes start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The integers of many ranges, one range after the other."""
    edges = bounds(sizes)
    return np.repeat(starts - edges[:-1], sizes) + np.arange(edges[-1])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For each element of parts laid end to end, the number of its part."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Whether each element is the first, or differs from the one before it in some key."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and sizes of the runs of equal neighbours."""
    starts = np.flatnonzero(run_start_mask(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order of appearance, and each element's place among them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def find_sorted_indexes(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each value's place in a sorted array, or -1 if it is absent."""
    if not len(ordered):
        return np.full(len(values), -1)
    places = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[places] == values, places, -1)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unite half-open spans that overlap or touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive hashes, which depends on their order."""
    count = max(len(hashes) - width + 1, 0)
    rolling = hashes[:count].copy()
    for step in range(1, width):
        rolling *= _HASH_MULTIPLIER
        rolling += hashes[step : step + count]
    return mix64(rolling)


def pad_bytes(data: bytes) -> np.ndarray:
    """The bytes as an array that ends in the spare ones."""
    return np.frombuffer(data + b" " * PADDING, np.uint8)


def read_uint64_prefixes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """The first eight bytes of each span as a little-endian integer; a shorter span is filled with zeros."""
    return (
        np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[starts]
        & _PREFIX_MASKS[np.minimum(sizes, 8)]
    )


def span_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    hashes = mix64(read_uint64_prefixes(data, starts, sizes)) + sizes.astype(np.uint64)
    long = np.flatnonzero(sizes > 8)
    more = (sizes[long] - 1) // 8
    depth = 8 * concat_ranges(1, more)
    parts = read_uint64_prefixes(
        data,
        np.repeat(starts[long], more) + depth,
        np.repeat(sizes[long], more) - depth,
    )
    hashes[long] += np.add.reduceat(
        mix64(parts + depth.astype(np.uint64) * _HASH_MULTIPLIER), bounds(more)[:-1]
    )
    return mix64(hashes)


def to_binary_array(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The memory of ``values`` cut at ``edges`` into binary cells, without a copy."""
    offsets = pa.array(edges * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(edges) - 1,
        [None, offsets, pa.py_buffer(values.view(np.uint8))],
    )


def _copy_spans(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The spans' bytes and sizes, half a megabyte at a time, as the index of a byte takes eight."""
    cuts = find_runs(np.cumsum(sizes) >> 19)[0][1:]
    for some_starts, some_sizes in zip(np.split(starts, cuts), np.split(sizes, cuts)):
        yield data[concat_ranges(some_starts, some_sizes)], some_sizes


def gather_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of the spans, laid end to end."""
    return np.concatenate([copied for copied, _ in _copy_spans(data, starts, sizes)])


def factorize_spans(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Number the spans so that exactly those with equal bytes get equal numbers. Only distinct ones are held."""
    if not len(starts):
        return np.zeros(0, np.int64)
    parts = [
        to_binary_array(copied, bounds(some)).dictionary_encode()
        for copied, some in _copy_spans(data, starts, sizes)
    ]
    unified = pa.chunked_array(parts).unify_dictionaries()
    return np.concatenate([part.indices.to_numpy() for part in unified.chunks]).astype(
        np.int64
    )
