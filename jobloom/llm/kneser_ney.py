"""Character language models with interpolated Kneser-Ney smoothing, stored as sorted arrays of hashes.

Each n-gram is packed into one integer with 16 bits per character and the last character in the lowest bits, so a
mask drops the first character and a shift drops the last. See Chen and Goodman, "An Empirical Study of Smoothing
Techniques for Language Modeling" (1998).
"""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from jobloom.llm import arrays

ORDER = 4
ALPHABET_SIZE = 1 << 16

_SPACE = 0x20


def _encode_code_point(code_point: int) -> int:
    """Keep letters and marks and map all else to a space. Those beyond 16 bits share the unused surrogate range."""
    if unicodedata.category(chr(code_point))[0] not in "LM":
        return _SPACE
    return code_point if code_point < ALPHABET_SIZE else 0xD800 + code_point % 0x800


def _gram_suffixes(grams: np.ndarray, length: int) -> np.ndarray:
    return grams & np.uint64(ALPHABET_SIZE**length - 1)


def character_ngrams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each character of the texts, and the n-gram count per text.

    Texts are lowercased, and each run of non-letters is collapsed to a single space. A text with no letters has no
    n-grams.
    """
    decoded = (text.decode(errors="replace").lower() for text in texts)
    padded = [
        " " * (ORDER - 1) + (text if any(map(str.isalpha, text)) else "") + " "
        for text in decoded
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    lookup = np.bincount(code_points).astype(np.uint64)
    lookup[lookup > 0] = [
        _encode_code_point(code_point) for code_point in np.flatnonzero(lookup)
    ]
    symbols = lookup[code_points]

    text_offsets = arrays.bounds([len(text) for text in padded])[:-1]
    score_mask = symbols != _SPACE
    score_mask[1:] |= symbols[:-1] != _SPACE
    keep_mask = score_mask.copy()
    keep_mask[text_offsets[:, None] + np.arange(ORDER - 1)] = True
    symbols = symbols[keep_mask]
    grams = symbols.copy()
    for lag in range(1, ORDER):
        grams[lag:] |= symbols[:-lag] << 16 * lag
    return grams[score_mask[keep_mask]], np.add.reduceat(
        score_mask, text_offsets, dtype=np.int64
    )


class HashArray(NamedTuple):
    """A lookup table that uses binary search over sorted key hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, parts: list[tuple[np.ndarray, np.ndarray]]) -> "HashArray":
        keys, values = map(np.concatenate, zip(*parts))
        hashes = arrays.mix64(keys)
        sort_order = np.argsort(hashes)
        return cls(hashes[sort_order], values[sort_order].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indexes = arrays.find_sorted_indexes(self.hashes, hashes)
        return np.where(indexes >= 0, self.values[indexes], default)


class CharacterModel(NamedTuple):
    """A Kneser-Ney model with a discounted probability per n-gram and a backoff weight per context."""

    discounted: HashArray
    leftover: HashArray
    alphabet: int

    @classmethod
    def estimate(
        cls, grams: np.ndarray, counts: np.ndarray, coverage: float = 1.0
    ) -> "CharacterModel":
        """Fit a model from the counts of distinct n-grams. Lower orders use continuation counts.

        If rare n-grams were pruned, ``coverage`` is the fraction of the text retained. Each order passes the pruned
        probability mass to the next lower order.
        """
        discounted, backoff_weights = [], []
        for order in range(ORDER, 0, -1):
            singletons = np.count_nonzero(counts == 1)
            doubletons = np.count_nonzero(counts == 2)
            discount = np.clip(
                (singletons + 1) / (singletons + 2 * doubletons + 2), 0.1, 0.9
            )
            contexts, context_ids, num_successors = np.unique(
                grams >> 16, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_ids, counts)
            discounted.append(
                (grams, coverage * (counts - discount) / totals[context_ids])
            )
            backoff_weights.append(
                (contexts, 1 - coverage + coverage * discount * num_successors / totals)
            )
            grams, counts = np.unique(
                _gram_suffixes(grams, order - 1), return_counts=True
            )
        return cls(
            HashArray.of(discounted),
            HashArray.of(backoff_weights),
            alphabet=int(counts[0]),
        )


def code_lengths(
    models: Sequence[CharacterModel], grams: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return code lengths in bits by text (row) and model (column). Each distinct n-gram is looked up once."""
    unique_grams, gram_ids = arrays.factorize(grams)
    levels = []
    for order in range(1, ORDER + 1):
        suffix = _gram_suffixes(unique_grams, order)
        levels.append(
            [np.unique_inverse(arrays.mix64(key)) for key in (suffix, suffix >> 16)]
        )

    bits = np.zeros((len(counts), len(models)))
    starts = arrays.bounds(counts[counts > 0])[:-1]
    for model_index, model in enumerate(models):
        probability = np.full(len(unique_grams), 1 / ALPHABET_SIZE)
        for (suffix_hashes, suffix), (context_hashes, context) in levels:
            probability *= model.leftover.get(context_hashes, 1.0)[context]
            probability += model.discounted.get(suffix_hashes, 0.0)[suffix]
        bits[counts > 0, model_index] = np.add.reduceat(
            -np.log2(probability)[gram_ids], starts
        )
    return bits
