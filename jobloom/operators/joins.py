"""Join helpers for large tables, with size-aware broadcasting and skew handling."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.functions.text import column
from jobloom.sources.scratch import checkpoint

MAX_BROADCAST_BYTES = 64 << 20
_OVERHEAD_BYTES_PER_KEY = 48


def estimate_hash_table_bytes(keys_df: DataFrame) -> int:
    """Estimate the keys' hash table size in bytes. Triggers a job, so the input should be cached or on disk."""
    string_cols = [column(name).cast("string") for name in keys_df.columns]
    row_bytes = F.octet_length(F.concat_ws("", *string_cols)) + _OVERHEAD_BYTES_PER_KEY
    return keys_df.agg(F.sum(row_bytes)).first()[0] or 0


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    how: str = "left_semi",
    key_bytes: int | None = None,
) -> DataFrame:
    """Return the rows that match a key in ``keys_df`` or, with ``left_anti``, the rows that do not.

    The keys are broadcast if their size is within ``MAX_BROADCAST_BYTES``; otherwise both sides are shuffled.
    The size is estimated unless ``key_bytes`` is provided.
    """
    size = estimate_hash_table_bytes(keys_df) if key_bytes is None else key_bytes
    filtered_df = df.join(
        F.broadcast(keys_df) if size <= MAX_BROADCAST_BYTES else keys_df,
        keys_df.columns,
        how,
    )
    return filtered_df.select([column(name) for name in df.columns])


def left_join_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join ``lookup`` on ``key``, broadcasting it if its estimated size is within ``MAX_BROADCAST_BYTES``."""
    lookup = checkpoint(lookup)
    return df.join(
        (
            F.broadcast(lookup)
            if estimate_hash_table_bytes(lookup) <= MAX_BROADCAST_BYTES
            else lookup
        ),
        key,
        "left",
    )


def filter_new_keys(
    candidates: DataFrame, existing: DataFrame, keys: list[str]
) -> DataFrame:
    """Return candidates whose key is not in the much larger ``existing`` table. ``candidates`` should be cached."""
    return candidates.join(
        filter_by_keys(existing.select(keys), candidates.select(keys)).distinct(),
        keys,
        "left_anti",
    )


def without_repeats(
    df: DataFrame,
    key: str,
    deduplicate: Callable[
        [DataFrame], DataFrame
    ] = lambda duplicates: duplicates.distinct(),
) -> DataFrame:
    """Deduplicate by ``key``, optimized for data in which most keys are unique.

    Rows that share a key are assumed to be identical; pass ``deduplicate`` to choose between rows that differ.
    A key-only scan finds the duplicate keys. If they are small enough to broadcast, only their rows are shuffled.
    """
    duplicate_keys = checkpoint(df.groupBy(key).count().filter("count > 1").select(key))
    if (size := estimate_hash_table_bytes(duplicate_keys)) > MAX_BROADCAST_BYTES:
        return deduplicate(df)
    return filter_by_keys(df, duplicate_keys, "left_anti", size).union(
        deduplicate(filter_by_keys(df, duplicate_keys, "left_semi", size))
    )


def join_group_summary(
    df: DataFrame, summary: DataFrame, group: list[str] | str
) -> DataFrame:
    """Inner join each row to its group's row in ``summary``, dropping groups that have none.

    The summary is checkpointed first so that adaptive query execution (AQE) can split skewed partitions. AQE does
    not apply this optimization when the other side of the join is an aggregation in the same plan.
    """
    return df.join(checkpoint(summary), group)
