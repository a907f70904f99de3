"""Find documents that contain an exact or near-duplicate copy of a benchmark item.

An item-sized window slides over every document. Its SimHash fingerprint is looked up in an index of the items, and
each candidate is verified by the weighted Jaccard similarity of the shingles. Items within 25% of each other's
length share a pass: the window has the length of the shortest, longer items are indexed at their start, middle and
end, and verification uses each item's full length.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.llm import arrays
from jobloom.llm.simhash import HammingIndex, BitVotePrefixSums
from jobloom.llm.texts import Words, doc_id, normalize_text, split_batches, text_bytes
from jobloom.operators.joins import filter_by_keys
from jobloom.session import configure_arrow_batch_size
from jobloom.sources.scratch import checkpoint

BLOCK_BYTES = 1 << 20

_FULL_WEIGHT = 4
_WINDOW_SIZE_RATIO = 1.25
_WINDOW_BATCH_SIZE = 1 << 13
_MATCHES_SCHEMA = (
    "row_key string, doc_id long, item_id long, similarity double, start long"
)


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a window to an item. Every window within Hamming distance ``radius`` is verified.

    An exact copy has distance 0, and a window with similarity 0.8 differs in about 10 of the 64 bits.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 11

    def shingles(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        return Words.of([normalize_text(text) for text in texts.to_pylist()]).shingles(
            self.shingle_words
        )


class _BenchmarkIndex:
    """A block of benchmark items, with a Hamming index for each window size."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self.matching = config
        self.shingles = config.shingles(items["text"])
        distinct, item_counts = np.unique_counts(
            np.concatenate([np.unique(shingles) for shingles in self.shingles])
        )
        self.common = distinct[item_counts > 2]
        self.common_weights = np.maximum(
            _FULL_WEIGHT + 1 - np.ceil(np.log2(item_counts[item_counts > 2])), 1
        )

        self.indexes = {}
        sizes = np.array([len(shingles) for shingles in self.shingles])
        pending = np.flatnonzero(sizes)
        while len(pending):
            width = int(sizes[pending].min())
            in_group = sizes[pending] <= width * _WINDOW_SIZE_RATIO
            max_offsets = sizes - width
            entries = sorted(
                {
                    (item, max_offsets[item] * i // 2)
                    for item in pending[in_group]
                    for i in range(3)
                }
            )
            fingerprints = [
                self._fingerprint(self.shingles[item][offset : offset + width])
                for item, offset in entries
            ]
            self.indexes[width] = (
                HammingIndex(np.concatenate(fingerprints), config.radius),
                *np.array(entries).T,
            )
            pending = pending[~in_group]

    def _weights(self, shingles: np.ndarray) -> np.ndarray:
        """Down-weight shingles that occur in many items, since shared instructions do not identify a specific item."""
        return np.append(self.common_weights, _FULL_WEIGHT).astype(np.int64)[
            arrays.find_sorted_indexes(self.common, shingles)
        ]

    def _fingerprint(self, shingles: np.ndarray) -> np.ndarray:
        return BitVotePrefixSums(
            shingles, self._weights(shingles), _FULL_WEIGHT * len(shingles)
        ).fingerprints([0], [-1])

    def _candidates(self, docs: list[np.ndarray]) -> Iterator[tuple[int, int, int]]:
        """Yield (document index, item index, estimated item start) for each window within the Hamming radius."""
        shingles = np.concatenate(docs)
        bounds = arrays.bounds([len(doc) for doc in docs])
        max_width = max(self.indexes, default=0)
        for batch_start in range(0, len(shingles), _WINDOW_BATCH_SIZE):
            batch = shingles[batch_start : batch_start + _WINDOW_BATCH_SIZE + max_width]
            votes = BitVotePrefixSums(
                batch, self._weights(batch), _FULL_WEIGHT * max_width
            )
            first, last = np.searchsorted(
                bounds[:-1], [batch_start, batch_start + _WINDOW_BATCH_SIZE]
            )
            starts = bounds[first:last] - batch_start
            ends = bounds[first + 1 : last + 1] - batch_start
            for width, (index, items, offsets) in self.indexes.items():
                n_windows = min(max(len(batch) - width + 1, 0), _WINDOW_BATCH_SIZE)
                fingerprints = votes.fingerprints(
                    slice(0, n_windows), slice(width, width + n_windows)
                )
                is_short = (ends - starts < width) & (ends - starts >= width / 2)
                window, entry = index.search(
                    np.concatenate(
                        [
                            fingerprints,
                            votes.fingerprints(starts[is_short], ends[is_short]),
                        ]
                    )
                )
                if len(window):
                    positions = (
                        batch_start
                        + np.concatenate([np.arange(n_windows), starts[is_short]])[
                            window
                        ]
                    )
                    doc = np.searchsorted(bounds, positions, "right") - 1
                    in_doc = (window >= n_windows) | (
                        positions + width <= bounds[doc + 1]
                    )
                    yield from zip(
                        doc[in_doc],
                        items[entry[in_doc]],
                        (positions - bounds[doc] - offsets[entry])[in_doc],
                    )

    def _best_window(
        self, doc: np.ndarray, item: np.ndarray, starts: set[int]
    ) -> tuple[float, int]:
        """Return the similarity and start of the best item-sized window near ``starts``; ties go to the earliest."""
        width = min(len(item), len(doc))
        margin = 2 + len(item) // 8
        clipped = np.clip(np.array(list(starts)), 0, len(doc) - width)
        lows, highs = arrays.merge_spans(
            np.maximum(clipped - margin, 0),
            np.minimum(clipped + margin, len(doc) - width) + 1,
        )
        starts = arrays.concat_ranges(lows, highs - lows)
        similarities = []
        for batch in np.array_split(starts, len(starts) // 32 + 1):
            distinct, codes = arrays.factorize(
                np.concatenate([item, doc[batch[:, None] + np.arange(width)].ravel()])
            )
            row = arrays.segment_ids([len(item), *[width] * len(batch)])
            counts = np.bincount(
                row * len(distinct) + codes, minlength=(len(batch) + 1) * len(distinct)
            )
            weighted = counts.reshape(-1, len(distinct)) * self._weights(distinct)
            intersection = np.minimum(weighted[1:], weighted[0]).sum(axis=1)
            similarities.append(
                intersection / np.maximum(weighted[1:], weighted[0]).sum(axis=1)
            )
        similarity = np.concatenate(similarities)
        return similarity.max(), starts[similarity.argmax()]

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int]]:
        """Yield (text index, item index, similarity, starting word offset) for each verified match."""
        docs = self.matching.shingles(texts)
        candidates = defaultdict(set)
        for doc, item, start in self._candidates(docs):
            candidates[doc, item].add(start)
        for (doc, item), starts in candidates.items():
            similarity, start = self._best_window(
                docs[doc], self.shingles[item], starts
            )
            if similarity >= self.matching.threshold:
                yield doc, item, similarity, start


def _row_key() -> Column:
    """Hash the id and text into a join key that distinguishes rows with duplicate or null ids."""
    return F.md5(
        F.concat_ws(
            " ",
            F.coalesce(doc_id().cast("string"), F.lit("")),
            F.col("text").cast("string"),
        )
    )


def _scan_documents(docs: DataFrame, items: pa.Table, config: MatchConfig) -> DataFrame:
    def scan_partition(batches):
        index = None
        for batch in split_batches(batches):
            index = index or _BenchmarkIndex(items, config)
            if matches := list(index.matches(batch["text"])):
                row, item, similarity, start = map(pa.array, zip(*matches))
                item_id = items["item_id"].take(item).combine_chunks()
                columns = [
                    batch["row_key"].take(row),
                    batch["doc_id"].take(row),
                    item_id,
                    similarity,
                    start,
                ]
                yield pa.record_batch(
                    columns, ["row_key", "doc_id", "item_id", "similarity", "start"]
                )

    return docs.select(_row_key().alias("row_key"), doc_id(), text_bytes()).mapInArrow(
        scan_partition, _MATCHES_SCHEMA
    )


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per matching pair from ``docs`` (``doc_id``, ``text``) and ``benchmark`` (``item_id``, ``text``).

    The output has ``row_key`` (a digest of id and text), ``doc_id``, ``item_id``, the best window's ``similarity``
    and its ``start`` word offset. Case, whitespace and punctuation are ignored. The benchmark is shipped to executors
    in blocks of about ``block_bytes``. Each block requires one scan of the documents, which are not shuffled.

    Texts that are null or have no words never match, on either side. An item with fewer words than a shingle matches
    only a document of exactly those words. Items are deduplicated by text, keeping the minimum id. Null and duplicate
    ids are passed through. Texts are scanned in full regardless of length. Other columns are ignored, and either
    input may be empty.
    """
    configure_arrow_batch_size(docs.sparkSession)
    item_id = F.min(F.col("item_id").cast("long")).alias("item_id")
    items = checkpoint(benchmark.groupBy(text_bytes()).agg(item_id))
    n_blocks = (
        items.agg(F.ceil(F.sum(F.octet_length("text") + 200) / block_bytes)).first()[0]
        or 0
    )
    match_dfs = [docs.sparkSession.createDataFrame([], _MATCHES_SCHEMA).filter("false")]
    for block in range(n_blocks):
        if block_items := items.filter(
            F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block
        ).toArrow():
            match_dfs.append(checkpoint(_scan_documents(docs, block_items, config)))
    return reduce(DataFrame.union, match_dfs)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, the match count ``n_items`` and the best match for each input row.

    The best match is given as ``item_id`` (the minimum on ties; null if none) and ``similarity`` (0 if none).
    Edge cases are handled as in ``find_benchmark_items``.
    """
    matches = find_benchmark_items(docs, benchmark, config).distinct()
    summary = matches.groupBy("row_key").agg(
        F.count("*").alias("n_items"),
        F.min(F.struct(-F.col("similarity"), "item_id")).item_id.alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    joined = docs.select(doc_id(), _row_key().alias("row_key")).join(
        summary, "row_key", "left"
    )
    contaminated = F.col("n_items").isNotNull().alias("contaminated")
    flagged = joined.select("doc_id", contaminated, "n_items", "item_id", "similarity")
    return flagged.fillna(0, ["n_items", "similarity"])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` matched by ``find_benchmark_items``, preserving all columns."""
    contaminated_keys = find_benchmark_items(docs, benchmark, config).select("row_key")
    keyed_docs = docs.select(F.struct("*").alias("row"), _row_key().alias("row_key"))
    return filter_by_keys(keyed_docs, contaminated_keys, "left_anti").select("row.*")
