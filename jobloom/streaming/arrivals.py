"""Streaming queries that deduplicate postings within a collection cycle and audit newly ingested keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobloom.functions.identity import portal_key
from jobloom.functions.placeholders import clean
from jobloom.operators.columns import literal_rows, union_all
from jobloom.operators.joins import filter_new_keys
from jobloom.operators.ranking import running_total, top_per_group
from jobloom.operators.sightings import parse_scraped_at
from jobloom.portals import PORTAL_NAMES
from jobloom.sources.scratch import cached
from jobloom.sources.warehouse import Warehouse
from jobloom.streaming.inbox import DEFAULT_INTERVAL, Interval, start_stream
from jobloom.streaming.layers import LayeredTable
from jobloom.streaming.state import deduplicate_within_batch

_CYCLE_KEYS = ["portal", "cycle_id"]
_POSTING_KEYS = ["portal", "portal_key"]
_AUDIT_COUNTS = ("rows_in", "rows_rejected", "rows_saved", "new_keys")


def keep_first_arrivals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the lowest ``feed_id`` per key, dropping rows with a null in any key column."""
    return top_per_group(df.dropna(subset=list(keys)), keys, ["feed_id"], 1).drop(
        "rank"
    )


def deduplicated_rows_table(warehouse: Warehouse) -> LayeredTable:
    """Return the table holding the first record of each posting in each collection cycle."""
    return LayeredTable(warehouse.table("live/first_sightings"))


def dedupe_cycles(
    warehouse: Warehouse, feed: DataFrame, interval: Interval = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Append the first row per cycle and non-null posting key to ``deduplicated_rows_table``, exactly once.

    Each micro-batch is only compared with existing output in its own ``cycle_id`` range.
    """
    keys = ["cycle_id", "portal", "portal_key"]

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_table = deduplicated_rows_table(warehouse)
        with cached(keep_first_arrivals(batch_df, keys)) as deduped_df:
            if not output_table.layers():
                output_table.add(deduped_df, batch_id)
                return
            in_cycle_range = F.col("cycle_id").between(
                *deduped_df.agg(F.min("cycle_id"), F.max("cycle_id")).first()
            )
            with cached(
                filter_new_keys(
                    deduped_df, output_table.read().filter(in_cycle_range), keys
                )
            ) as new_rows_df:
                output_table.add(new_rows_df, batch_id)

    keyed_df = feed.select(
        "cycle_id",
        "portal",
        portal_key().alias("portal_key"),
        "feed_id",
        "title",
        parse_scraped_at(feed).alias("scraped_at"),
    )
    return start_stream(keyed_df, warehouse, "cycle_dedupe", append_batch, interval)


def _audit_counts_table(warehouse: Warehouse) -> LayeredTable:
    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("portal", "cycle_id").agg(
            *(F.sum(name).alias(name) for name in _AUDIT_COUNTS)
        )

    return LayeredTable(warehouse.table("live/ingest_audit"), sum_counts)


def read_ingest_audit(warehouse: Warehouse) -> DataFrame:
    """Return received, rejected, saved and new-key counts per portal and cycle, with a running total of new keys."""
    counts_df = _audit_counts_table(warehouse).read()
    return running_total(
        counts_df, ["portal"], ["cycle_id"], F.col("new_keys"), "new_keys_total"
    )


def _count_batch(batch_df: DataFrame) -> DataFrame:
    """Compute audit counts from a batch of feed rows, keys new to the state store and stored keys, tagged by ``kind``."""
    kind = F.col("kind")
    row_counts_df = (
        batch_df.filter(kind == "row")
        .groupBy(_CYCLE_KEYS)
        .agg(
            F.count("*").alias("rows_in"),
            F.count_if(F.col("portal_key").isNull()).alias("rows_rejected"),
            F.count("portal_key").alias("rows_saved"),
        )
    )
    is_new = F.bool_or(kind == "unknown") & ~F.bool_or(kind == "stored")
    keys_df = batch_df.groupBy(_POSTING_KEYS).agg(
        is_new.alias("is_new"), F.min_by("cycle_id", "feed_id").alias("cycle_id")
    )
    return union_all(
        [
            row_counts_df,
            keys_df.filter("is_new")
            .groupBy(_CYCLE_KEYS)
            .agg(F.count("*").alias("new_keys")),
        ]
    ).fillna(0)


def audit_ingest(
    warehouse: Warehouse, feed: DataFrame, interval: Interval = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Write audit counts for each micro-batch. A key is new in the cycle where it first appears, unless already stored.

    The state store tracks all keys, so each batch looks up only its own. The first batch seeds it with the stored keys.
    These are snapshotted when the audit first starts, so it can run alongside a job that upserts the same feed.
    """
    keyed_df = feed.filter(F.col("portal").isin(*PORTAL_NAMES)).select(
        *_CYCLE_KEYS, "feed_id", portal_key().alias("portal_key")
    )
    stored_df = _initial_keys_stream(warehouse)
    unseen_df = deduplicate_within_batch(
        keyed_df.select(_POSTING_KEYS).dropna().union(stored_df), _POSTING_KEYS
    ).dropDuplicates()
    streams_by_kind = {"row": keyed_df, "stored": stored_df, "unknown": unseen_df}

    def audit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df, eager=True), cached(_count_batch(batch_df)) as counts_df:
            _audit_counts_table(warehouse).add(counts_df, batch_id)

    tagged_df = union_all(
        df.withColumn("kind", F.lit(kind)) for kind, df in streams_by_kind.items()
    )
    return start_stream(tagged_df, warehouse, "ingest_audit", audit_batch, interval)


def _initial_keys_stream(warehouse: Warehouse) -> DataFrame:
    """Return a stream that emits a snapshot of the stored keys once."""
    baseline = warehouse.table("live/stored_keys")
    schema = "portal string, portal_key string"
    if not baseline.latest():
        stored_key_dfs = [
            df.select(
                F.lit(portal.name).alias("portal"),
                clean(portal.key).alias("portal_key"),
            )
            for portal, df in warehouse.read_portals().items()
        ]
        baseline.publish(
            union_all(
                [literal_rows(warehouse.spark, [], schema), *stored_key_dfs]
            ).dropna()
        )
    return warehouse.spark.readStream.schema(schema).parquet(
        baseline.latest().location().path
    )
