"""Stateful operators that load state only for the keys in a micro-batch and avoid skew from hot keys.

Unlike aggregations, Spark's stateful operators have no map-side combine. To avoid shuffling every row of a hot key
to one task, each operator here first deduplicates every Arrow batch by key.
"""

import json
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

# Each Python call costs as much as processing hundreds of rows, so keys are hashed into this many state store entries.
STATE_BUCKETS = 1 << 15


def deduplicate_within_batch(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per key in each Arrow batch, choosing the row with the highest ``order_by`` values."""

    def deduplicate_batches(batches):
        for batch in batches:
            rows = (
                batch.sort_by([(name, "descending") for name in order_by])
                if order_by
                else batch
            )
            indexed_keys = pa.table(rows.select(keys)).append_column(
                "_row", pa.array(np.arange(len(rows)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield rows.take(first_indices["_row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def track_value_changes(observations_df: DataFrame) -> DataFrame:
    """Emit ``old`` and ``new`` for each ``global_key`` whose latest string ``value`` changes in a micro-batch.

    The latest record is chosen by ``scraped_at``, with ties broken by the highest ``feed_id``. ``old`` is null for a
    new key. State is stored in hash buckets of unbounded size, and a micro-batch loads only the buckets for its keys.
    """
    order_cols = ["micros", "feed_id"]
    output_cols = pd.Index(["old", "new"])

    def update_state(bucket, chunks, state):
        incoming = {}
        for chunk in chunks:
            for key, *record, _ in chunk.to_numpy().tolist():
                if key not in incoming or record > incoming[key]:
                    incoming[key] = record
        stored = json.loads(zlib.decompress(state.get[0])) if state.exists else {}
        upserts = {
            key: record
            for key, record in incoming.items()
            if key not in stored or record[:2] > stored[key][:2]
        }
        value_pairs = [
            (stored[key][2] if key in stored else None, record[2])
            for key, record in upserts.items()
        ]
        if upserts:
            state.update((zlib.compress(json.dumps(stored | upserts).encode(), 1),))
        if changes := [(old, new) for old, new in value_pairs if old != new]:
            yield pd.DataFrame(
                np.array(changes, object), columns=output_cols, dtype=object
            )

    records_df = observations_df.select(
        "global_key", F.unix_micros("scraped_at").alias("micros"), "feed_id", "value"
    )
    bucket = F.pmod(F.xxhash64("global_key"), F.lit(STATE_BUCKETS))
    buckets = (
        deduplicate_within_batch(records_df, ["global_key"], order_cols)
        .withColumn("bucket", bucket)
        .groupBy("bucket")
    )
    schemas = "old string, new string", "postings binary"
    return buckets.applyInPandasWithState(
        update_state, *schemas, "append", GroupStateTimeout.NoTimeout
    )
