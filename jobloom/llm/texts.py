"""Utilities for reading documents and splitting batches of them into words and shingles."""

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from jobloom.llm import arrays

_NON_ASCII_SYMBOLS = re.compile(r"[^\x00-\x7f\w]")
_SYMBOLS_TO_SPACES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
)


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_bytes(text_col: Column | str = "text") -> Column:
    """Return the text column as UTF-8 bytes, treating null as empty."""
    text_col = F.col(text_col) if isinstance(text_col, str) else text_col
    return F.coalesce(text_col.cast("string"), F.lit("")).cast("binary").alias("text")


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` of text to limit per-task memory use."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).to_numpy() + 256
        for start, num_rows in zip(
            *arrays.find_runs(arrays.bounds(row_sizes)[:-1] // target_bytes)
        ):
            yield batch.slice(start, num_rows)
    pa.default_memory_pool().release_unused()


def map_texts(
    func: Callable[[list[bytes]], pa.Array],
    return_type: str,
    text_col: Column | str = "text",
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in batches of about one megabyte."""

    @F.arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(batch["text"].to_pylist())
                for batch in split_batches([pa.record_batch({"text": texts})])
            ]
        )

    return apply_in_batches(text_bytes(text_col))


def normalize_text(text: bytes) -> bytes:
    """Apply NFKC normalization and case folding, and replace non-alphanumeric characters with spaces."""
    if not text.isascii():
        casefolded = unicodedata.normalize(
            "NFKC", text.decode(errors="replace")
        ).casefold()
        text = _NON_ASCII_SYMBOLS.sub(" ", casefolded).encode()
    return text.lower().translate(_SYMBOLS_TO_SPACES)


class Words(NamedTuple):
    """The words of multiple texts in one contiguous buffer. Words are delimited by ASCII whitespace."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Words":
        """Split texts into words. The words of text ``i`` have indexes ``bounds[i]:bounds[i + 1]``."""
        data = arrays.pad_bytes(b" ".join([b"", *texts]))
        is_whitespace = (data == 0x20) | (data - np.uint8(0x09) <= 4)
        word_boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        starts = word_boundaries[::2].copy()
        text_starts = arrays.bounds([len(text) + 1 for text in texts])
        return cls(
            data,
            starts,
            word_boundaries[1::2] - starts,
            np.searchsorted(starts, text_starts),
        )

    def hashes(self) -> np.ndarray:
        return arrays.span_hashes(self.data, self.starts, self.sizes)

    def shingles(self, width: int) -> list[np.ndarray]:
        """Return each text's ``width``-word shingle hashes in order. A shorter non-empty text yields one shingle."""
        word_hashes = self.hashes()
        shingle_hashes = arrays.window_hashes(word_hashes, width)
        return [
            (
                shingle_hashes[start : end - width + 1]
                if end - start >= width
                else arrays.window_hashes(word_hashes[start:end], max(end - start, 1))
            )
            for start, end in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist())
        ]
