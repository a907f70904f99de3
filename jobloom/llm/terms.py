"""Term extraction (words and their stems) and selection of the terms associated with a label."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.llm import arrays
from jobloom.llm.texts import Words, normalize_text, split_batches

# Stems are fixed-length byte prefixes, a language-independent way to group a word's inflections.
STEM_BYTES = (4, 5, 6, 7)

NO_TERMS = np.zeros(0, np.uint64)

# Cap on a term's frequency within a single document.
_USES_PER_DOCUMENT = 4

# Thresholds for discriminative terms. Labels may be soft, so three positive documents can sum to less than three.
_MIN_DOCUMENTS = 2.5
_MIN_LIFT = 0.4
_MIN_LOG_LIKELIHOOD_RATIO = 10


def word_terms(words: str) -> np.ndarray:
    """Return the sorted, distinct term hashes of a whitespace-separated word list."""
    return np.unique(Words.of([normalize_text(words.encode())]).hashes())


class TermBatch:
    """A batch of texts normalized for case and punctuation. Terms are computed once per distinct word."""

    def __init__(self, texts: Sequence[bytes]):
        words = Words.of([normalize_text(text) for text in texts])
        self.word_counts = np.diff(words.bounds)
        self._text = arrays.segment_ids(self.word_counts)
        unique_hashes, self._word = arrays.factorize(words.hashes())
        occurrence_idx = np.zeros(len(unique_hashes), np.int64)
        occurrence_idx[self._word] = np.arange(len(self._word))
        stems = [
            arrays.mix64(
                arrays.read_uint64_prefixes(
                    words.data, words.starts[occurrence_idx], size
                )
            )
            for size in STEM_BYTES
        ]
        self._hashes = np.column_stack([unique_hashes, *stems])
        self._exists = words.sizes[occurrence_idx, None] >= [0, *STEM_BYTES]

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted hashes of all terms and a mask of those that are stems."""
        terms = np.unique_counts(self._hashes[self._exists]).values
        return terms, arrays.find_sorted_indexes(np.sort(self._hashes[:, 0]), terms) < 0

    def _places(self, vocabulary: np.ndarray) -> np.ndarray:
        return np.where(
            self._exists,
            arrays.find_sorted_indexes(vocabulary, self._hashes.ravel()).reshape(
                self._hashes.shape
            ),
            -1,
        )

    def uses(
        self, vocabulary: np.ndarray, hidden: np.ndarray = NO_TERMS
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse term frequencies over a sorted vocabulary as (text indexes, term indexes, counts).

        Words with any term in the sorted ``hidden`` array are excluded entirely.
        """
        term_idx = self._places(vocabulary)
        is_included = (term_idx >= 0).any(axis=1) & (self._places(hidden) < 0).all(
            axis=1
        )
        included_idx = np.flatnonzero(is_included[self._word])
        pairs = (
            self._text[included_idx, None] << 32 | term_idx[self._word[included_idx]]
        )
        pairs, counts = np.unique_counts(pairs[pairs >= 0])
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _log_ratio(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)


def select_discriminative_terms(examples: DataFrame, limit: int) -> pa.Table:
    """Select the ``limit`` terms in the examples' ``text`` most strongly associated with a high ``label`` (0 to 1).

    Returns ``term``, ``is_stem`` and ``lift``: the mean label of the term's occurrences, rescaled so that the base
    rate is 0 and the maximum is 1. Terms are ranked by log-likelihood ratio against independence from the label.
    """

    def count_terms(batches):
        for batch in split_batches(batches):
            term_batch = TermBatch(batch["text"].to_pylist())
            vocabulary, is_stem = term_batch.vocabulary()
            text_idx, term_idx, term_freq = term_batch.uses(vocabulary)
            labels, term_freq = batch["label"].to_numpy()[text_idx], np.minimum(
                term_freq, _USES_PER_DOCUMENT
            )
            sums = [
                np.bincount(term_idx, weights, len(vocabulary)).astype(float)
                for weights in (term_freq, term_freq * labels, labels)
            ]
            yield pa.record_batch(
                [vocabulary.view(np.int64), is_stem, *sums], column_names
            )

    column_names = ["term", "is_stem", "uses", "positive", "documents"]
    base_rate = examples.agg(
        (F.zeroifnull(F.sum("label")) + 0.5) / (F.count("*") + 1)
    ).first()[0]
    partial_counts = examples.mapInArrow(
        count_terms,
        "term long, is_stem boolean, uses double, positive double, documents double",
    )
    term_stats = partial_counts.groupBy("term", "is_stem").agg(
        *(F.sum(name).alias(name) for name in column_names[2:])
    )
    total, positive = F.col("uses"), F.col("positive")
    lift = (positive / total - base_rate) / (1 - base_rate)
    llr = F.round(
        _log_ratio(positive, total * base_rate)
        + _log_ratio(total - positive, total * (1 - base_rate)),
        6,
    )
    is_significant = (F.col("documents") >= _MIN_DOCUMENTS) & (
        llr >= _MIN_LOG_LIKELIHOOD_RATIO
    )
    candidates = term_stats.filter(is_significant & (lift >= _MIN_LIFT))
    return (
        candidates.orderBy(llr.desc(), "term")
        .limit(limit)
        .select("term", "is_stem", lift.alias("lift"))
        .toArrow()
    )
