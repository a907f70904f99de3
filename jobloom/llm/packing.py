"""Pack tokenised documents into training sequences, splitting only those that exceed the sequence length.

Pieces of equal length are interchangeable, so bin packing is planned on a length histogram whose size is bounded
by the sequence length. Each piece is then assigned a slot by its rank among pieces of that length. Token ids are
excluded from these steps and shuffled only once, to join them to their slots.
"""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.llm import arrays
from jobloom.llm.packing_plan import Run, plan_bins
from jobloom.llm.texts import doc_id, split_batches, text_bytes
from jobloom.llm.tokens import select_encoder_class
from jobloom.operators.ranking import number_rows
from jobloom.session import configure_arrow_batch_size
from jobloom.sources.scratch import checkpoint

_PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
)
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "last_rank",
    "times",
    "first_sequence",
    "first_offset",
]


def _tokenize_and_split(
    docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int, with_ids: bool
) -> DataFrame:
    encoder_class = select_encoder_class(tokenizer_json)

    def tokenize_batches(batches):
        encoder = None
        for batch in split_batches(batches, 4 << 20):
            encoder = encoder or encoder_class(tokenizer_json)
            encoded = [
                np.append(ids, np.uint32(end_id))
                for ids in encoder.encode(batch["text"].to_pylist())
            ]
            doc_lengths, ids = np.array(
                [len(tokens) for tokens in encoded]
            ), np.concatenate(encoded).astype("<u4")
            piece_counts = -(-doc_lengths // capacity)
            doc_indexes = arrays.segment_ids(piece_counts)
            piece_indexes = arrays.concat_ranges(0, piece_counts)
            end = (
                doc_lengths[doc_indexes]
                - (piece_counts[doc_indexes] - 1 - piece_indexes) * capacity
            )
            start = np.maximum(end - capacity, 0)
            offsets = arrays.bounds(end - start)
            columns = {
                "doc_id": batch["doc_id"].take(doc_indexes),
                "piece": piece_indexes.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids_crc32": [
                    zlib.crc32(ids[low:high]) for low, high in zip(offsets, offsets[1:])
                ],
                "ids": pa.ListArray.from_arrays(
                    offsets * with_ids, ids[: len(ids) * with_ids].astype(np.int32)
                ),
            }
            yield pa.record_batch(columns)

    pieces = docs.select(doc_id(), text_bytes(F.make_valid_utf8("text"))).mapInArrow(
        tokenize_batches, _PIECES_SCHEMA
    )
    return pieces if with_ids else pieces.drop("ids")


def _assign_slots(runs: list[Run]) -> pa.Table:
    """Assign each run a range of ranks per piece length, numbering the sequences consecutively."""
    slots, assigned, sequence_id = [], Counter(), 0
    for run in runs:
        offset = 0
        for length, count in run.contents:
            slots.append(
                (
                    length,
                    assigned[length] + 1,
                    assigned[length] + run.bins * count,
                    count,
                    sequence_id,
                    offset,
                )
            )
            assigned[length] += run.bins * count
            offset += length * count
        sequence_id += run.bins
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = 2048,
    end_id: int = 0,
    num_groups: int = 512,
    small_fraction: float = 1 / 3,
    with_ids: bool = True,
) -> DataFrame:
    """Pack documents, each followed by ``end_id``, into a near-minimal number of sequences of ``capacity`` tokens.

    Longer documents are split into full-length pieces, with the remainder in the first piece. Pieces longer than
    ``small_fraction`` of a sequence have their lengths rounded up within ``num_groups`` equal-sized groups. The best
    configurations of those rounded lengths are filled with the actual pieces, and the rest are packed by best fit.
    ``tokenizer_file`` is a ``tokenizers`` JSON file and only needs to exist where the job is submitted.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length``, ``ids_crc32`` (over little-endian 32-bit ids), ``ids`` (if ``with_ids``), ``sequence_id`` and
    ``offset``.

    A null text is treated as empty and produces only the end id. Every row is packed, including those with null or
    duplicate ids. Pieces of equal length are placed in id order. Texts are never truncated. Other columns are
    ignored, and empty input produces an empty result.
    """
    configure_arrow_batch_size(docs.sparkSession)
    tokenized = _tokenize_and_split(
        docs, Path(tokenizer_file).read_text("utf-8"), capacity, end_id, with_ids
    )
    pieces = checkpoint(tokenized.withColumn("serial", F.monotonically_increasing_id()))
    piece_metadata = checkpoint(pieces.drop("ids")) if with_ids else pieces
    histogram = dict(piece_metadata.groupBy("length").count().collect())
    slots = docs.sparkSession.createDataFrame(
        _assign_slots(plan_bins(histogram, capacity, num_groups, small_fraction))
    )

    ranked = number_rows(
        piece_metadata, ["length"], ["doc_id", "piece", "ids_crc32", "serial"], "rank"
    )
    with_slots = ranked.join(F.broadcast(slots), "length").filter(
        "rank BETWEEN first_rank AND last_rank"
    )
    position_cols = {
        "sequence_id": F.expr("first_sequence + (rank - first_rank) DIV times"),
        "offset": F.expr("first_offset + (rank - first_rank) % times * length"),
    }
    packed = with_slots.withColumns(position_cols)
    if with_ids:
        packed = packed.join(pieces.select("serial", "ids"), "serial")
    return packed.select(*tokenized.columns, *position_cols)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and the start ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id", "flatten(pieces.ids) AS ids", "pieces.offset AS offsets"
    )
