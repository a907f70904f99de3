"""Word-level substring deduplication using fixed-block anchors.

Each document is split into non-overlapping blocks of half a window. Every window contains a full block, so the
first occurrence of a repeated window is in the block index, and later occurrences find it by probing the index
with every block-sized sliding window. Hits are extended word by word in both directions, and extensions that reach
the window length are merged into maximal repeated spans.
"""

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.llm import arrays, excerpts, shards
from jobloom.llm.texts import Words, doc_id, text_bytes

_NO_HIT = np.uint64(2**64 - 1)


class _Shard:
    """A shard split into words, with one probe per sliding window of ``block`` words within a document."""

    def __init__(self, rows: pa.Table, window: int, block: int):
        self.window, self.block = window, block
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.texts = [b" ".join(text.split()) for text in self.rows["text"].to_pylist()]
        self.words = Words.of(self.texts)
        word_counts = np.diff(self.words.bounds)
        self.doc = arrays.segment_ids(word_counts)
        self.position = arrays.concat_ranges(0, word_counts)
        self.remaining = np.repeat(word_counts, word_counts) - self.position
        self.probes = np.flatnonzero(self.remaining >= block)
        self.hashes = arrays.window_hashes(self.words.hashes(), block)[self.probes]

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe hashes and a mask of the block-aligned probes, which form the index."""
        return self.hashes, self.position[self.probes] % self.block == 0

    def hits(self, count_reply: bytes) -> excerpts.ShardComparison:
        """Find the windows that contain an index hit, anchoring each on the hit with the smallest hash."""
        statuses = shards.decode_key_statuses(self.hashes, count_reply)
        hits = np.flatnonzero(statuses != shards.ALONE)
        sort_keys = np.full(len(self.doc) + self.window - self.block, _NO_HIT)
        sort_keys[self.probes[hits]] = self.hashes[hits] << 32 | hits.astype(np.uint64)
        min_keys = arrays.window_minima(sort_keys, self.window - self.block + 1)
        min_keys[self.remaining < self.window] = _NO_HIT
        starts, windows = arrays.find_runs(min_keys)
        starts, windows = (
            starts[min_keys[starts] != _NO_HIT],
            windows[min_keys[starts] != _NO_HIT],
        )
        anchors = min_keys[starts].astype(np.uint32)
        fields = (
            starts,
            windows,
            self.probes[anchors] - starts,
            self.hashes[anchors],
            statuses[anchors] == shards.HOT,
        )
        concatenated = excerpts.ConcatenatedDocs(
            self.words.data, self._byte_span, self._place
        )
        return excerpts.ShardComparison(concatenated, excerpts.Excerpts(*fields))

    def _byte_span(
        self, first_word: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        start = self.words.starts[first_word]
        last_word = first_word + windows + self.window - 2
        return start, self.words.starts[last_word] + self.words.sizes[last_word] - start

    def _place(self, word_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            excerpts.ordering_ids(self.rows)[self.doc[word_idx]],
            self.position[word_idx],
        )

    def without_repeats(self, count_reply: bytes, match_reply: bytes) -> pa.Table:
        first, last = self.hits(count_reply).repeated_windows(match_reply)
        repeats = excerpts.spans_by_document(
            first, last + self.window, self.words.bounds
        )
        deduped_texts = [
            (
                b" ".join(chain.from_iterable(excerpts.between(text.split(), spans)))
                if spans
                else text
            )
            for text, spans in zip(self.texts, repeats.to_pylist())
        ]
        columns = [
            self.rows["doc_id"],
            np.diff(self.words.bounds),
            repeats,
            pa.array(deduped_texts, pa.binary()),
        ]
        return pa.table(columns, ["doc_id", "n_words", "repeats", "text"])


def _extend_hits(
    data, starts, sizes, leads, windows, window: int, block: int
) -> np.ndarray:
    """Extend all hits on a block at once and assign the same equivalence class ID to identical windows.

    Classes are refined word by word to the left and right of the block. Two windows are identical if their hits
    match far enough in both directions. This avoids comparing hits pairwise.
    """
    words = Words.of(
        arrays.to_binary_array(
            arrays.gather_spans(data, starts, sizes), arrays.bounds(sizes)
        ).to_pylist()
    )
    word_ids = arrays.factorize_spans(words.data, words.starts, words.sizes)

    def refine_classes(class_ids, offset):
        return arrays.factorize(
            class_ids << 32
            | word_ids.take(words.bounds[:-1] + leads + offset, mode="clip")
        )[1]

    block_classes = np.zeros(len(starts), np.int64)
    for offset in range(block):
        block_classes = refine_classes(block_classes, offset)
    left_classes = [block_classes]
    right_classes = [block_classes]
    for step in range(window - block):
        left_classes.append(refine_classes(left_classes[-1], -1 - step))
        right_classes.append(refine_classes(right_classes[-1], block + step))

    hit_idx = arrays.segment_ids(windows)
    left_len = leads[hit_idx] - arrays.concat_ranges(0, windows)
    left = np.stack(left_classes)[left_len, hit_idx]
    right = np.stack(right_classes)[window - block - left_len, hit_idx]
    return (left_len * len(starts) + left) * len(starts) + right


def remove_repeated_words(
    docs: DataFrame,
    window: int = 20,
    spread: shards.ShardingConfig = shards.ShardingConfig(),
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position. Words are split on ASCII whitespace and compared
    exactly. Windows are matched against the original input, not the text remaining after removal.

    Returns one row per input row: ``doc_id``, ``n_words``, ``repeats`` (the maximal removed spans, as end-exclusive
    word offsets) and ``text`` (the remaining words, joined by single spaces).

    Null or blank text has no words, and null IDs sort last. Rows with the same ID count as one document, so their
    windows are ordered by start position only and duplicate rows do not erase each other. Each text is processed
    by a single task, regardless of length. Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < window < excerpts.MAX_WINDOW:
        raise ValueError(
            f"The window must be between 1 and {excerpts.MAX_WINDOW - 1} words"
        )
    size_kwargs = {"window": window, "block": (window + 1) // 2}
    load_shard = partial(_Shard, **size_kwargs)
    extend_hits = partial(_extend_hits, **size_kwargs)

    corpus = shards.Shards(docs.select(doc_id(), text_bytes()), spread)
    key_statuses = corpus.tally(lambda rows: load_shard(rows).keys())
    matches = corpus.ask(
        lambda rows, count_reply: load_shard(rows).hits(count_reply).questions(),
        partial(excerpts.judge, classify=extend_hits, within_documents=True),
        key_statuses,
    )
    schema = f"doc_id long, n_words long, repeats {excerpts.SPANS_TYPE}, text binary"
    deduped = corpus.map(
        lambda rows, *replies: load_shard(rows).without_repeats(*replies),
        schema,
        key_statuses,
        matches,
    )
    return deduped.withColumn("text", F.col("text").cast("string"))
