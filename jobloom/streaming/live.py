"""Live dashboard tables: the master table of latest postings, daily job counts and top-N rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobloom.functions.placeholders import SERIES
from jobloom.functions.values import SECONDS_PER_DAY, utc_day
from jobloom.operators.boards import TOP_LISTS, top_labels
from jobloom.operators.cleaning import clean_posting_columns
from jobloom.operators.columns import stack_columns
from jobloom.operators.sightings import (
    with_scrape_day,
    dated_sightings,
    with_global_key,
    newest_sightings,
)
from jobloom.sources.scratch import cached
from jobloom.sources.warehouse import Warehouse
from jobloom.streaming.inbox import DEFAULT_INTERVAL, Interval, start_stream
from jobloom.streaming.layers import LayeredTable
from jobloom.streaming.state import track_value_changes, deduplicate_within_batch

LIVE_PANELS = "live/highlights"
_PANEL_LENGTHS = {
    name: TOP_LISTS[name]
    for name in ("location", "company", "category_primary", "country")
}


def live_master(warehouse: Warehouse) -> LayeredTable:
    """Return the table holding the latest cleaned record for each posting."""
    return LayeredTable(warehouse.table("live/master"), newest_sightings)


def maintain_master(
    warehouse: Warehouse, feed: DataFrame, interval: Interval = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Upsert the latest records into ``live_master``. Arrival order does not matter, so no watermark is needed."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = newest_sightings(batch_df)
        with cached(
            latest_df.select("global_key", "feed_id", *clean_posting_columns(latest_df))
        ) as cleaned_df:
            live_master(warehouse).add(cleaned_df, batch_id)

    return start_stream(
        with_global_key(feed).drop("description", "industry"),
        warehouse,
        "master",
        upsert_batch,
        interval,
    )


def live_daily_counts(warehouse: Warehouse) -> LayeredTable:
    """Return the table of distinct feed record (``sightings``) and posting counts per day and source."""

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("day", "source").agg(
            *(F.sum(name).alias(name) for name in ("sightings", "postings"))
        )

    return LayeredTable(warehouse.table("live/daily_counts"), sum_counts)


def maintain_daily_counts(
    warehouse: Warehouse,
    feed: DataFrame,
    interval: Interval = DEFAULT_INTERVAL,
    *,
    open_days: int | None = None,
) -> StreamingQuery:
    """Maintain exact counts in ``live_daily_counts`` by deduplicating IDs in the state store and summing batches.

    By default, late rows are always counted. ``open_days`` sets a watermark to bound the state: a day is finalized
    and its IDs are evicted once a date that many days later has been seen.
    """
    day_start = F.timestamp_seconds(
        F.unix_date("day").cast("bigint") * SECONDS_PER_DAY
    ).alias("day_start")
    stacked_ids = F.expr(
        "stack(2, feed_id, NULL, NULL, global_key) AS (sighting, posting)"
    )
    ids_df = dated_sightings(feed).select(day_start, "source", stacked_ids)
    ids_df = deduplicate_within_batch(ids_df, ids_df.columns)
    if open_days is not None:
        ids_df = ids_df.withWatermark("day_start", f"{open_days} days")

    def update_counts(new_ids_df: DataFrame, batch_id: int) -> None:
        grouped = new_ids_df.groupBy(utc_day("day_start").alias("day"), "source")
        aggregates = [
            F.count("sighting").alias("sightings"),
            F.count("posting").alias("postings"),
        ]
        # Cache eagerly: the state store only commits a batch that has been consumed, and add() skips replays.
        with cached(grouped.agg(*aggregates), eager=True) as counts_df:
            live_daily_counts(warehouse).add(counts_df, batch_id)

    return start_stream(
        ids_df.dropDuplicates(), warehouse, "daily_counts", update_counts, interval
    )


def _label_counts_table(warehouse: Warehouse) -> LayeredTable:
    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return (
            counts_df.groupBy("panel", "label")
            .agg(F.sum("jobs").alias("jobs"))
            .filter("jobs != 0")
        )

    return LayeredTable(warehouse.table("live/label_counts"), sum_counts)


def maintain_highlights(
    warehouse: Warehouse, feed: DataFrame, interval: Interval = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Publish top-N label rankings for current postings with a scrape date after each micro-batch.

    The state store holds each posting's latest labels. A change emits a delta of -1 for the old labels and +1 for
    the new ones. The deltas are added to the stored counts, which are then ranked.
    """
    labels_json = F.to_json(
        F.struct(*(SERIES.label(name).alias(name) for name in _PANEL_LENGTHS))
    )
    changes_df = track_value_changes(
        with_global_key(with_scrape_day(feed)).withColumn("value", labels_json)
    )

    def publish_rankings(batch_df: DataFrame, batch_id: int) -> None:
        deltas_df = batch_df.selectExpr("stack(2, old, -1L, new, 1L) AS (labels, jobs)")
        exploded_labels = F.explode(F.from_json("labels", "map<string, string>")).alias(
            "panel", "label"
        )
        label_deltas_df = deltas_df.select(exploded_labels, "jobs")
        totals_table = _label_counts_table(warehouse)
        with cached(
            label_deltas_df.groupBy("panel", "label").agg(F.sum("jobs").alias("jobs")),
            eager=True,
        ) as counts_df:
            totals_table.add(counts_df, batch_id)
        warehouse.table(LIVE_PANELS).publish(
            top_labels(totals_table.read(), _PANEL_LENGTHS), batch_id=batch_id
        )

    return start_stream(changes_df, warehouse, "highlights", publish_rankings, interval)
