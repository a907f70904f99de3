"""Batched corpus-wide lookups for keys too numerous to shuffle as individual rows, such as one key per word.

Documents are hash-partitioned into *shards* of a few megabytes, and keys into the same number of *buckets*. A shard
sends each bucket one request row with its distinct keys for that bucket, and receives one reply row. This limits
skew: even a key that makes up a third of the corpus reaches its bucket only once per shard. Positions are never
shuffled, because a shard recomputes its requests to decode the replies. The text is shuffled once, and every step
is a pure function of its group, so any task can safely be retried.

With very many buckets, a request row would degenerate to a single key. Requests are then routed through relays,
each of which merges those from a subset of shards for a subset of buckets. Replies return along the same path.
"""

import math
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobloom.llm import arrays

# Key status by corpus frequency. A key that is never marked as indexed is treated as ALONE.
ALONE, REPEATED, HOT = 0, 1, 2

_REQUEST_SCHEMA = (
    "receiver int, asker int, records binary, text binary, buckets binary, sizes binary"
)
_REPLY_SCHEMA = "receiver int, asker int, reply binary"


class ShardingConfig(NamedTuple):
    """Partitioning settings, which do not affect results.

    Sets the text bytes per shard, the occurrence threshold for hot keys, and the maximum rows emitted per sender.
    """

    shard_bytes: int = 4 << 20
    hot: int = 4096
    fan_out: int = 1 << 15


class RequestBatch(NamedTuple):
    """Fixed-size records in ascending order of routing hash, with optional text payloads."""

    routes: np.ndarray
    records: np.ndarray
    text: np.ndarray = np.zeros(0, np.uint8)
    sizes: np.ndarray = np.zeros(0, np.int32)


def _concat_binary_column(
    cells: pa.Table, column: str, dtype: type = np.uint8
) -> np.ndarray:
    return np.frombuffer(b"".join(cells[column].to_pylist()), dtype)


def _route_requests(sender: int, batch: RequestBatch, span: int) -> pa.Table:
    """Build one request row per receiver, each covering ``span`` buckets. ``batch.routes`` must hold bucket IDs."""
    receivers = (batch.routes // span * span + sender % span).astype(np.int32)
    starts, counts = arrays.find_runs(receivers)
    offsets = arrays.bounds(counts)
    text_offsets = offsets * (len(batch.sizes) > 0)
    columns = {
        "receiver": receivers[starts],
        "asker": np.full(len(starts), sender, np.int32),
        "records": arrays.to_binary_array(batch.records, offsets),
        "text": arrays.to_binary_array(
            batch.text, arrays.bounds(batch.sizes)[text_offsets]
        ),
        "buckets": arrays.to_binary_array(
            batch.routes.astype(np.int32), offsets * (span > 1)
        ),
        "sizes": arrays.to_binary_array(
            batch.sizes.astype(np.int32), text_offsets * (span > 1)
        ),
    }
    return pa.table(columns)


def _relay_requests(cells: pa.Table, span: int) -> pa.Table:
    """Merge a relay's incoming requests and forward them in bucket order."""
    cells = cells.sort_by("asker")
    buckets, sizes = (
        _concat_binary_column(cells, column, np.int32)
        for column in ("buckets", "sizes")
    )
    order = np.argsort(buckets, kind="stable")
    records = _concat_binary_column(cells, "records")
    batch = RequestBatch(
        buckets[order], records.view(f"V{len(records) // len(order)}")[order]
    )
    if len(sizes):
        text = arrays.gather_spans(
            _concat_binary_column(cells, "text"),
            arrays.bounds(sizes)[order],
            sizes[order],
        )
        batch = batch._replace(text=text, sizes=sizes[order])
    return _route_requests(cells["receiver"][0].as_py(), batch, span)


def _build_replies(cells: pa.Table, values: np.ndarray) -> pa.Table:
    """Split the per-record ``values`` into one reply row per request row."""
    offsets = arrays.bounds(pc.binary_length(cells["records"]).to_numpy())
    offsets //= offsets[-1] // len(values)
    return cells.select(["receiver", "asker"]).append_column(
        "reply", arrays.to_binary_array(values, offsets)
    )


def _relay_replies(cells, replies):
    cells = cells.sort_by("asker")
    values = _concat_binary_column(replies.sort_by("receiver"), "reply")
    order = np.argsort(_concat_binary_column(cells, "buckets", np.int32), kind="stable")
    return _build_replies(
        cells, values.view(f"V{len(values) // len(order)}")[np.argsort(order)]
    )


class Shards:
    """Rows with a ``doc_id`` and a binary ``text``, hash-partitioned into shards of roughly equal size."""

    def __init__(self, docs: DataFrame, spread: ShardingConfig = ShardingConfig()):
        target_shards = (
            docs.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 1
        ) / spread.shard_bytes
        num_hops = max(math.ceil(math.log(target_shards, spread.fan_out)), 1)
        fan_out = math.ceil(target_shards ** (1 / num_hops))
        self.count, *self.spans = (fan_out**power for power in range(num_hops, -1, -1))
        self.hot = spread.hot
        self.rows = docs.withColumn(
            "shard", F.abs(F.xxhash64("doc_id", "text") % self.count).cast("int")
        )

    def map(
        self,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        *replies: DataFrame,
    ) -> DataFrame:
        """Apply ``func`` to each shard, passing its rows and its reply bytes from each DataFrame in ``replies``."""
        shards = self.rows.groupBy("shard")
        if not replies:
            return shards.applyInArrow(lambda rows: func(rows), schema)
        steps = range(len(replies))

        def apply_with_replies(rows, cells):
            cells = cells.sort_by("receiver")
            replies_by_step = (
                cells["reply"].filter(pc.equal(cells["step"], step)) for step in steps
            )
            return func(
                rows,
                *(
                    b"".join(step_replies.to_pylist())
                    for step_replies in replies_by_step
                ),
            )

        all_replies = reduce(
            DataFrame.union,
            (replies[step].withColumn("step", F.lit(step)) for step in steps),
        )
        return shards.cogroup(all_replies.groupBy("asker")).applyInArrow(
            apply_with_replies, schema
        )

    def ask(
        self,
        request_fn: Callable[..., RequestBatch],
        reply_fn: Callable[..., np.ndarray],
        *replies: DataFrame,
    ) -> DataFrame:
        """Route each shard's requests to their buckets and return the replies for later steps.

        ``reply_fn`` takes the bytes of a bucket's records and text, and returns one value per record. Each shard
        receives these values in request order.
        """
        num_buckets = np.uint64(self.count)
        first_span = self.spans[0]

        def send_requests(rows, *prior_replies):
            batch = request_fn(rows, *prior_replies)
            buckets = (batch.routes >> 32) * num_buckets >> 32
            return _route_requests(
                rows["shard"][0].as_py(), batch._replace(routes=buckets), first_span
            )

        def handle_requests(cells):
            return _build_replies(
                cells,
                reply_fn(
                    _concat_binary_column(cells, "records"),
                    _concat_binary_column(cells, "text"),
                ),
            )

        def add_relay_hop(requests, span):
            return requests.applyInArrow(
                lambda cells: _relay_requests(cells, span), _REQUEST_SCHEMA
            ).groupBy("receiver")

        hops = [self.map(send_requests, _REQUEST_SCHEMA, *replies).groupBy("receiver")]
        for span in self.spans[1:]:
            hops.append(add_relay_hop(hops[-1], span))
        hop_replies = hops.pop().applyInArrow(handle_requests, _REPLY_SCHEMA)
        for requests in reversed(hops):
            hop_replies = requests.cogroup(hop_replies.groupBy("asker")).applyInArrow(
                _relay_replies, _REPLY_SCHEMA
            )
        return hop_replies

    def tally(
        self, key_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray | bool]]
    ) -> DataFrame:
        """Count 64-bit keys across the corpus and return replies for ``decode_key_statuses``.

        ``key_fn`` returns a shard's keys and a mask of those that are indexed. Each key is shuffled as four bytes:
        28 key bits, the indexed flag, and its count rounded up to a power of four. Frequencies are therefore
        overestimated for a few keys per thousand but never underestimated, and equal keys get the same reply in
        every shard.
        """
        hot_threshold = self.hot

        def build_requests(rows):
            hashes, is_indexed = key_fn(rows)
            flagged_keys = np.sort(hashes >> 4 << 4 | np.uint64(8) * is_indexed)
            starts, counts = arrays.find_runs(flagged_keys >> 4)
            distinct_keys = flagged_keys[starts + counts - 1]
            exponents = np.searchsorted(4 ** np.arange(7), counts)
            return RequestBatch(
                distinct_keys,
                distinct_keys.astype(np.uint32) | exponents.astype(np.uint32),
            )

        def classify_keys(records, _):
            records = records.view(np.uint32)
            key_ids = np.unique(records >> 4, return_inverse=True)[1]
            counts = np.bincount(key_ids, 1 << 2 * (records & 7)) * (
                np.bincount(key_ids, records & 8) > 0
            )
            return np.select(
                [counts < 2, counts < hot_threshold], [ALONE, REPEATED], HOT
            ).astype(np.uint8)[key_ids]

        return self.ask(build_requests, classify_keys)


def decode_key_statuses(hashes: np.ndarray, reply: bytes) -> np.ndarray:
    """Return ``ALONE``, ``REPEATED`` or ``HOT`` for each key that a shard passed to ``Shards.tally``."""
    return np.frombuffer(reply, np.uint8)[
        np.unique(hashes >> 4, return_inverse=True)[1]
    ]
