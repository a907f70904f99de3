"""Byte-level substring deduplication across documents using a partitioned suffix array.

Suffixes are partitioned by their *minimizer*: the lowest-ranked k-gram in their first ``min_bytes`` bytes, where k
is two fifths of ``min_bytes``. Suffixes with a common prefix of ``min_bytes`` bytes therefore share a partition.
Adjacent suffixes usually do too, so they can be shuffled as a single excerpt. A first pass counts the minimizers,
and suffixes with a unique minimizer skip the shuffle. Each partition is then ordered by deep-shallow sorting, which
makes matching suffixes adjacent.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobloom.llm import arrays, excerpts, shards
from jobloom.llm.suffix_sort import sort_suffixes
from jobloom.llm.texts import doc_id, text_bytes

_CHUNK_SIZE = 1 << 15


def _minimizer_runs(
    data: np.ndarray, length: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and minimizer offset of each run of suffixes sharing a ``width``-byte minimizer."""
    start_chunks = [np.zeros(0, np.int64)]
    anchor_chunks = [np.zeros(0, np.uint32)]
    num_suffixes = len(data) - arrays.PADDING - length + 1
    kgrams_per_window = length - width + 1
    for begin in range(0, num_suffixes, _CHUNK_SIZE):
        end = min(begin + _CHUNK_SIZE, num_suffixes) + kgrams_per_window - 1
        sort_keys = (
            arrays.read_uint64_prefixes(data, slice(begin, end), width)
            * np.uint64(0xD6E8FEB86659FD93)
            >> 32
            << 32
        )
        sort_keys |= np.arange(begin, end, dtype=np.uint64)
        minimizer_offsets = arrays.window_minima(sort_keys, kgrams_per_window).astype(
            np.uint32
        )
        local_starts = np.flatnonzero(arrays.run_start_mask(minimizer_offsets))
        start_chunks.append(local_starts + begin)
        anchor_chunks.append(minimizer_offsets[local_starts])
    starts = np.concatenate(start_chunks)
    anchors = np.concatenate(anchor_chunks).astype(np.int64)
    is_run_start = arrays.run_start_mask(anchors)
    return starts[is_run_start], anchors[is_run_start]


class _Shard:
    """A shard's bytes, with its suffixes of at least ``length`` bytes grouped into runs that share a minimizer."""

    def __init__(self, rows: pa.Table, length: int):
        self.length = length
        width = max(2 * length // 5, 1)
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.texts = self.rows["text"].to_pylist()
        self.data = arrays.pad_bytes(b"".join(self.texts))
        self.bounds = arrays.bounds([len(text) for text in self.texts])

        starts, anchors = _minimizer_runs(self.data, length, width)
        doc_idx = np.searchsorted(self.bounds, anchors, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(self.data))[: len(starts)],
            self.bounds[doc_idx + 1] - length + 1,
        )
        starts = np.maximum(starts, self.bounds[doc_idx])
        non_empty = starts < ends
        self.first = starts[non_empty]
        self.suffixes = (ends - starts)[non_empty]
        self.anchor = anchors[non_empty]
        self.hashes = np.zeros(len(self.anchor), np.uint64)
        for offset in range(0, width, 8):
            self.hashes = arrays.mix64(
                self.hashes
                ^ arrays.read_uint64_prefixes(
                    self.data, self.anchor + offset, width - offset
                )
            )

    def candidates(self, count_reply: bytes) -> excerpts.ShardComparison:
        """Return the suffixes whose minimizer occurs more than once in the corpus."""
        statuses = shards.decode_key_statuses(self.hashes, count_reply)
        all_excerpts = excerpts.Excerpts(
            self.first,
            self.suffixes,
            self.anchor - self.first,
            self.hashes,
            statuses == shards.HOT,
        )
        concatenated = excerpts.ConcatenatedDocs(
            self.data,
            lambda start, count: (start, count + self.length - 1),
            self._place,
        )
        return excerpts.ShardComparison(
            concatenated, all_excerpts.take(statuses != shards.ALONE)
        )

    def _place(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return excerpts.ordering_ids(self.rows)[
            np.searchsorted(self.bounds, offsets, "right") - 1
        ], np.zeros_like(offsets)

    def without_repeats(self, count_reply: bytes, match_reply: bytes) -> pa.Table:
        first, last = self.candidates(count_reply).repeated_windows(match_reply)
        repeats = excerpts.spans_by_document(first, last + self.length, self.bounds)
        deduped_bytes = list(self.texts)
        decoded_texts = [None] * len(self.texts)
        for row_idx, spans in enumerate(repeats.to_pylist()):
            if spans:
                segments = excerpts.between(self.texts[row_idx], spans)
                deduped_bytes[row_idx] = b"".join(segments)
                decoded_texts[row_idx] = "".join(
                    segment.decode(errors="ignore") for segment in segments
                )
        columns = {
            "doc_id": self.rows["doc_id"],
            "n_bytes": np.diff(self.bounds),
            "repeats": repeats,
            "kept": pa.array(deduped_bytes, pa.binary()),
            "text": pa.array(decoded_texts, pa.string()),
            "carried": self.rows["carried"],
        }
        return pa.table(columns)


def _matches(data, starts, sizes, leads, suffixes, length: int) -> np.ndarray:
    """Assign the same equivalence class ID to suffixes in a partition that share their first ``length`` bytes."""
    suffix_array, is_new_class = sort_suffixes(
        data, arrays.concat_ranges(starts, suffixes), length
    )
    class_ids = np.empty_like(suffix_array)
    class_ids[suffix_array] = np.cumsum(is_new_class)
    return class_ids


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    carry: Column | None = None,
    spread: shards.ShardingConfig = shards.ShardingConfig(),
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Text is encoded as UTF-8, and matches never cross document boundaries. Substrings are matched against the
    original input, not the text remaining after removal.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``repeats`` (the maximal removed spans, as end-exclusive
    byte offsets), ``kept`` (the remaining bytes) and ``text`` (those bytes decoded, dropping partial characters).
    If given, ``carry`` is passed through as ``carried``, which avoids joining the result back to the input.

    Null text is treated as empty, and null IDs sort last. Rows with the same ID count as one document and are not
    deduplicated against each other. Each text is processed by a single task, regardless of length. Other columns
    are ignored, and empty input produces an empty result.
    """
    if not 0 < min_bytes < excerpts.MAX_WINDOW:
        raise ValueError(
            f"A match must be between 1 and {excerpts.MAX_WINDOW - 1} bytes long"
        )
    load_shard = partial(_Shard, length=min_bytes)
    prepared_docs = docs.select(
        doc_id(),
        text_bytes(),
        (F.lit(False) if carry is None else carry).alias("carried"),
    )

    corpus = shards.Shards(prepared_docs, spread)
    key_statuses = corpus.tally(lambda rows: (load_shard(rows).hashes, True))
    matches = corpus.ask(
        lambda rows, count_reply: load_shard(rows).candidates(count_reply).questions(),
        partial(
            excerpts.judge,
            classify=partial(_matches, length=min_bytes),
            within_documents=False,
        ),
        key_statuses,
    )
    schema = StructType.fromDDL(
        f"doc_id long, n_bytes long, repeats {excerpts.SPANS_TYPE}, kept binary, text string"
    )
    schema.add(prepared_docs.schema["carried"])
    deduped = corpus.map(
        lambda rows, *replies: load_shard(rows).without_repeats(*replies),
        schema,
        key_statuses,
        matches,
    )
    deduped = deduped.withColumn(
        "text", F.coalesce("text", F.col("kept").cast("string"))
    )
    return deduped.drop("carried") if carry is None else deduped
