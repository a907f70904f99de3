"""Compare the text around repeated anchors. Shared by substring and suffix-array deduplication.

Both operators look for fixed-length *windows* of words or bytes that also occur earlier. Each candidate window is
assigned a content-defined *anchor* inside it, so identical windows have identical anchors. Consecutive windows with
the same anchor are shuffled to its bucket as one *excerpt*, where the operator determines which windows are equal.
Hashes are used only for partitioning: every removal is verified by comparing bytes.

To avoid skew, the windows of a hot anchor are partitioned individually by their own hash. Each shard deduplicates
excerpts before sending them, so no passage can overload a bucket, regardless of its frequency or context.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from jobloom.llm import arrays
from jobloom.llm.shards import RequestBatch

SPANS_TYPE = "array<struct<start: long, end: long>>"

_RECORD_DTYPE = np.dtype(
    [
        ("anchor", "<u4"),
        ("doc", "<i8"),
        ("start", "<i4"),
        ("size", "<i4"),
        ("lead", "<i2"),
        ("windows", "<i2"),
    ]
)
# All windows in an excerpt overlap, so the first and last repeated windows determine the covered span.
_REPEAT_RANGE_DTYPE = np.dtype([("first", "<i2"), ("last", "<i2")])
MAX_WINDOW = np.iinfo(np.int16).max


class Excerpts(NamedTuple):
    """Runs of windows, as parallel arrays: start offset, window count, anchor offset, routing hash and hot-key flag."""

    first: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    route: np.ndarray
    hot: np.ndarray

    def take(self, indexes: np.ndarray) -> "Excerpts":
        return Excerpts(*(field[indexes] for field in self))


class ConcatenatedDocs(NamedTuple):
    """A shard's concatenated documents, indexed in units of words or bytes.

    ``byte_span`` maps a unit offset and window count to a byte span in ``data``. ``place`` maps a unit offset to
    the document id and start position used to order occurrences.
    """

    data: np.ndarray
    byte_span: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    place: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def ordering_ids(rows: pa.Table) -> np.ndarray:
    """Return the document ids as sort keys, with nulls last."""
    return rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()


class _DuplicateGroups:
    """Elements grouped by code, with each group's earliest occurrence and a mask of later duplicates."""

    def __init__(self, codes: np.ndarray, doc: np.ndarray, start: np.ndarray):
        order = np.lexsort((start, doc, codes))
        is_group_start = arrays.run_start_mask(codes[order])
        self.earliest = order[is_group_start]
        self.classes = np.empty_like(order)
        self.classes[order] = np.cumsum(is_group_start) - 1
        earliest_idx = self.earliest[self.classes]
        self.later = (doc != doc[earliest_idx]) | (start != start[earliest_idx])

    def verdicts(
        self, earliest_ranges: np.ndarray, n_windows: np.ndarray
    ) -> np.ndarray:
        """Return each excerpt's repeat range: all windows for later duplicates, else the earliest member's range."""
        ranges = earliest_ranges[self.classes]
        ranges["first"][self.later] = 0
        ranges["last"][self.later] = n_windows[self.later] - 1
        return ranges


def _aggregate_repeat_ranges(
    n_excerpts: int, excerpt_idx: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Aggregate repeated window ranges by excerpt. ``last`` is -1 for excerpts with no repeats."""
    ranges = np.full(n_excerpts, np.array((MAX_WINDOW, -1), _REPEAT_RANGE_DTYPE))
    starts = arrays.find_runs(excerpt_idx)[0]
    ranges["first"][excerpt_idx[starts]] = np.minimum.reduceat(first, starts)
    ranges["last"][excerpt_idx[starts]] = np.maximum.reduceat(last, starts)
    return ranges


class ShardComparison:
    """Builds a shard's excerpt comparison requests and maps the responses back to its text."""

    def __init__(self, stream: ConcatenatedDocs, excerpts: Excerpts):
        self.stream, self.excerpts = stream, excerpts
        self.copies = self._copies(excerpts)

        distinct = excerpts.take(self.copies.earliest)
        n_parts = np.where(distinct.hot, distinct.windows, 1)
        self.whole = arrays.segment_ids(n_parts)
        self.shift = arrays.concat_ranges(0, n_parts)
        starts, n_windows, anchor_offsets, hashes, is_hot = distinct.take(self.whole)
        starts = starts + self.shift
        anchor_offsets = anchor_offsets - self.shift
        n_windows = np.where(is_hot, 1, n_windows)
        hashes[is_hot] = arrays.span_hashes(
            stream.data, *stream.byte_span(starts[is_hot], n_windows[is_hot])
        )
        self.parts = Excerpts(starts, n_windows, anchor_offsets, hashes, is_hot)
        self.part_copies = self._copies(self.parts)
        self.order = np.argsort(hashes[self.part_copies.earliest], kind="stable")

    def _copies(self, excerpts: Excerpts) -> _DuplicateGroups:
        codes = arrays.factorize_spans(
            self.stream.data, *self.stream.byte_span(excerpts.first, excerpts.windows)
        )
        return _DuplicateGroups(codes, *self.stream.place(excerpts.first))

    def questions(self) -> RequestBatch:
        outgoing = self.parts.take(self.part_copies.earliest[self.order])
        starts, sizes = self.stream.byte_span(outgoing.first, outgoing.windows)
        fields = [
            outgoing.route,
            *self.stream.place(outgoing.first),
            sizes,
            outgoing.lead,
            outgoing.windows,
        ]
        records = np.rec.fromarrays(fields, dtype=_RECORD_DTYPE).view(np.ndarray)
        return RequestBatch(
            outgoing.route,
            records,
            arrays.gather_spans(self.stream.data, starts, sizes),
            sizes,
        )

    def repeated_windows(self, response: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the unit offsets of the first and last repeated window of each excerpt that has repeats."""
        response_ranges = np.empty(len(self.order), _REPEAT_RANGE_DTYPE)
        response_ranges[self.order] = np.frombuffer(response, _REPEAT_RANGE_DTYPE)
        part_ranges = self.part_copies.verdicts(response_ranges, self.parts.windows)
        has_repeat = part_ranges["last"] >= 0
        first, last = (
            part_ranges[field][has_repeat] + self.shift[has_repeat]
            for field in _REPEAT_RANGE_DTYPE.names
        )
        distinct_ranges = _aggregate_repeat_ranges(
            len(self.copies.earliest), self.whole[has_repeat], first, last
        )
        ranges = self.copies.verdicts(distinct_ranges, self.excerpts.windows)
        has_repeat = ranges["last"] >= 0
        return tuple(
            self.excerpts.first[has_repeat] + ranges[field][has_repeat]
            for field in _REPEAT_RANGE_DTYPE.names
        )


def judge(
    records: np.ndarray, text: np.ndarray, classify: Callable, within_documents: bool
) -> np.ndarray:
    """For each excerpt in a bucket, return the first and last of its windows that also occur earlier.

    ``classify(data, starts, sizes, anchor_offsets, n_windows)`` assigns equal codes to identical windows of the given
    excerpts. It receives one copy of each excerpt that shares its anchor with a different excerpt.
    """
    records = records.view(_RECORD_DTYPE)
    data = arrays.pad_bytes(text.tobytes())
    starts = arrays.bounds(records["size"])[:-1]
    groups = _DuplicateGroups(
        arrays.factorize_spans(data, starts, records["size"]),
        records["doc"],
        records["start"],
    )
    anchor_codes = arrays.factorize(records["anchor"][groups.earliest])[1]
    candidate_idx = np.flatnonzero(np.bincount(anchor_codes)[anchor_codes] > 1)

    candidates = records[groups.earliest[candidate_idx]]
    sizes, anchor_offsets, n_windows = (
        candidates[field].astype(np.int64) for field in ("size", "lead", "windows")
    )
    excerpt = arrays.segment_ids(n_windows)
    window = arrays.concat_ranges(0, n_windows)
    codes = classify(
        data, starts[groups.earliest[candidate_idx]], sizes, anchor_offsets, n_windows
    )
    is_repeat = _DuplicateGroups(
        codes,
        candidates["doc"][excerpt],
        candidates["start"][excerpt] + window * within_documents,
    ).later
    distinct_ranges = _aggregate_repeat_ranges(
        len(groups.earliest),
        candidate_idx[excerpt[is_repeat]],
        window[is_repeat],
        window[is_repeat],
    )
    return groups.verdicts(distinct_ranges, records["windows"])


def spans_by_document(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Merge spans within each document and return them as ``SPANS_TYPE``, with document-relative offsets."""
    doc = np.searchsorted(bounds, starts, "right") - 1
    # Shift each document by its index so that spans do not merge across document boundaries.
    starts, ends = arrays.merge_spans(starts + doc, ends + doc)
    shifted_bounds = bounds + np.arange(len(bounds))
    list_offsets = np.searchsorted(starts, shifted_bounds)
    doc_starts = np.repeat(shifted_bounds[:-1], np.diff(list_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(list_offsets, spans)


def between(units: bytes | list[bytes], spans: list[dict]) -> list:
    """Return the segments of a document before, between and after the given spans."""
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(units)]
    return [units[start:end] for start, end in zip(starts, ends)]
