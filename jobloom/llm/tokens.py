"""Encode texts as token ids, using a per-task cache to avoid tokenizing the same word repeatedly."""

import json
import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from jobloom.llm import arrays

_MAX_CACHE_BYTES = 16 << 20
_WORDS_PER_CALL = 200

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class Encoder:
    """Encodes whole texts using a tokenizer's JSON definition, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text. Texts must be valid UTF-8."""
        encodings = (
            self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)
            for text in texts
        )
        return [np.array(encoding.ids, np.uint32) for [encoding] in encodings]


def _space_before_word_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces followed by a byte that cannot start a whitespace character."""
    return (data[:-1] == 0x20) & ~_MAY_START_WHITESPACE[data[1:]]


class WordEncoder(Encoder):
    """Caching encoder for byte-level tokenizers that split before every word. Produces the same ids several times faster."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids, self.sizes = (
            pa.array([], pa.binary()),
            np.zeros(0, np.uint32),
            np.zeros(0, np.int64),
        )

    def _learn(self, words: pa.BinaryArray) -> None:
        """Tokenize new words in concatenated chunks and cache their ids, recovering word boundaries from token lengths."""
        offsets = arrays.bounds(pc.binary_length(words).to_numpy())
        data = arrays.pad_bytes(words.buffers()[2].to_pybytes()[: offsets[-1]])
        continues_chunk = _space_before_word_mask(data)[offsets[:-1]] & (
            np.diff(offsets) > 1
        )
        continues_chunk[::_WORDS_PER_CALL] = False
        ids = np.concatenate(
            super().encode(
                arrays.to_binary_array(
                    data, offsets[np.append(~continues_chunk, True)]
                ).to_pylist()
            )
        )
        token_counts = np.diff(
            np.searchsorted(arrays.bounds(self.token_bytes[ids]), offsets)
        )
        self.words = pa.concat_arrays([self.words, words])
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate(
            [self.sizes, token_counts]
        )

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        data = arrays.pad_bytes(b"".join(texts))
        text_bounds = arrays.bounds([len(text) for text in texts])
        is_boundary = _space_before_word_mask(data)
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(data, word_bounds).dictionary_encode()

        if self.words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        dictionary_idx = (
            pc.index_in(self.words, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(words.dictionary), -1)
        cache_idx[dictionary_idx[dictionary_idx >= 0]] = np.flatnonzero(
            dictionary_idx >= 0
        )
        if len(cache_misses := np.flatnonzero(cache_idx < 0)):
            cache_idx[cache_misses] = len(self.words) + np.arange(len(cache_misses))
            self._learn(words.dictionary.take(cache_misses))

        word_idx = words.indices.to_numpy()
        token_starts = arrays.bounds(self.sizes)[cache_idx][word_idx]
        token_counts = self.sizes[cache_idx][word_idx]
        text_ends = arrays.bounds(token_counts)[
            np.searchsorted(word_bounds, text_bounds[1:-1])
        ]
        return np.split(
            self.ids[arrays.concat_ranges(token_starts, token_counts)], text_ends
        )


def select_encoder_class(tokenizer_json: str) -> type[Encoder]:
    """Return the fastest encoder class that reproduces this tokenizer's ids exactly."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]

    def is_cache_safe(token: dict) -> bool:
        return (
            token["content"].isascii()
            and " " not in token["content"]
            and not (token["lstrip"] or token["rstrip"])
        )

    supports_word_cache = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
        and all(map(is_cache_safe, config["added_tokens"]))
    )
    return WordEncoder if supports_word_cache else Encoder
