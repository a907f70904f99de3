"""Queries that assign posting keys, deduplicate postings into a master table, and publish and read that table."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.identity import global_key, global_key_kind, source_name
from jobloom.functions.placeholders import clean_columns
from jobloom.jobs.exports import export_json
from jobloom.jobs.master import ACTIONS, merge_into_master, publish_master
from jobloom.operators.cleaning import clean_posting_columns, type_master_records
from jobloom.operators.history import detect_field_changes
from jobloom.operators.linking import cluster_postings, find_cross_portal_duplicates
from jobloom.operators.master import duplicate_report
from jobloom.operators.sightings import current_postings, union_portal_tables
from jobloom.operators.taxonomy import Taxonomy
from jobloom.schema import MASTER_COLUMNS, MASTER_CSV_COLUMNS
from jobloom.sources.master_csv import (
    HEADER,
    MALFORMED,
    parse_records,
    read_master_files,
)
from jobloom.sources.snapshots import Snapshots
from jobloom.sources.tables import (
    read_current_postings,
    read_feed,
    read_table,
    table_location,
)
from jobloom.sources.warehouse import Warehouse, read_stored

WATCHED_FIELDS = ("title", "company", "location", "work_mode", "compensation")

# Exclusive upper bounds on landed_at for the recovery drill's first two snapshot versions.
DRILL_CUTOFFS = (
    datetime(2025, 12, 1, tzinfo=timezone.utc),
    datetime(2026, 2, 1, tzinfo=timezone.utc),
)


def global_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sighting's cross-portal key and the kind of identifier it was derived from."""
    return read_feed(spark, data_dir).select(
        "feed_id",
        source_name().alias("source"),
        global_key().alias("global_key"),
        global_key_kind().alias("key_kind"),
    )


def dedupe_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest full record for each posting, with cleaned values and a sighting count."""
    feed_df = read_feed(spark, data_dir)
    counts_df = feed_df.groupBy(global_key().alias("global_key")).agg(
        F.count_distinct("feed_id").alias("sightings")
    )
    postings_df = current_postings(feed_df).join(counts_df, "global_key")
    return postings_df.select(
        "global_key", "feed_id", *clean_posting_columns(postings_df), "sightings"
    )


def stored_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all portal tables into one schema with cleaned values and global keys, without deduplicating."""
    combined_df = union_portal_tables(read_stored(spark, data_dir))
    return combined_df.select(
        "portal", "row_no", "global_key", *clean_posting_columns(combined_df)
    )


def dedupe_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each portal's stored rows are retained or dropped when building the master."""
    return duplicate_report(read_stored(spark, data_dir))


def build_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the master from the portal tables, and publish it as a table and as CSV."""
    return publish_master(
        Warehouse(spark, out_dir, data_dir), Taxonomy.read(spark, data_dir)
    ).read()


def refresh_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the published master, bootstrapping it from the stored tables if it does not exist.

    Returns the merge action for each key. If the keyword tables are missing, unlabelled rows get the taxonomy defaults.
    """
    has_taxonomy = table_location(spark, data_dir, "role_terms").exists()
    taxonomy = Taxonomy.read(spark, data_dir) if has_taxonomy else Taxonomy([])
    snapshot = merge_into_master(
        Warehouse(spark, out_dir, data_dir), read_feed(spark, data_dir), taxonomy
    )
    columns = [
        "action",
        *clean_columns("title", "company", "location", "compensation"),
        "scraped_at",
        "previous_scraped_at",
    ]
    return (
        snapshot.read()
        .join(snapshot.read(ACTIONS), "global_key")
        .select("global_key", *columns)
    )


def load_master_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the master CSV into typed records, and publish them partitioned by status.

    The dashboards read the ``ok`` partition; ``malformed`` holds quarantined records along with their raw text.
    """
    records_df = type_master_records(
        parse_records(read_table(spark, data_dir, "master_records", heavy=True))
    )
    malformed_record = F.when(F.col("status") == MALFORMED, F.col("record"))
    draft = Warehouse(spark, out_dir).table("loaded_master").draft()
    draft.write(records_df.withColumn("record", malformed_record), folders=["status"])
    return (
        draft.commit().read().select("record_no", "status", *MASTER_CSV_COLUMNS, "day")
    )


def reload_published_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the master, and read its CSV files back as an external dashboard would."""
    snapshot = publish_master(
        Warehouse(spark, out_dir, data_dir), Taxonomy.read(spark, data_dir)
    )
    records_df = type_master_records(
        read_master_files(spark, snapshot.location("csv").path)
    )
    return records_df.filter(F.col("status") != HEADER).select(
        "status", *MASTER_COLUMNS, "day"
    )


def export_postings_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the current postings as JSON Lines per portal, and return the contents of the exported files."""
    return export_json(
        Warehouse(spark, out_dir).table("exports/json"),
        read_current_postings(spark, data_dir),
    )


def _summarize_visible_snapshot(snapshots: Snapshots, stage: str) -> DataFrame:
    version = snapshots.latest()
    aggregations = [
        F.count("*").alias("postings"),
        F.max("scraped_at").alias("newest_time"),
    ]
    portal_stats_df = version.read().groupBy("portal").agg(*aggregations)
    return portal_stats_df.select(
        F.lit(stage).alias("stage"),
        "portal",
        F.lit(version.number).alias("version"),
        "postings",
        "newest_time",
    )


def recover_last_good_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[datetime] = DRILL_CUTOFFS,
) -> DataFrame:
    """Run a recovery drill, reporting the snapshot visible to readers after an interrupted publish and after a retry.

    Use this to validate a new storage system before hosting a warehouse on it. It publishes the current postings as
    of each of the ``cutoffs``, simulates a failure with an uncommitted partial write, then publishes all postings.
    """
    feed_df = read_feed(spark, data_dir)
    snapshots = Warehouse(spark, out_dir).table("recovery_drill")
    for cutoff in cutoffs:
        snapshots.publish(current_postings(feed_df.filter(F.col("landed_at") < cutoff)))

    snapshots.draft().write(
        current_postings(feed_df.filter(F.col("landed_at") >= cutoffs[-1]))
    )
    after_failure_df = _summarize_visible_snapshot(snapshots, "after_stop")
    snapshots.publish(current_postings(feed_df))
    return after_failure_df.unionByName(
        _summarize_visible_snapshot(snapshots, "after_restart")
    )


def field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect field changes between sightings of a posting, which a fill-only upsert would hide."""
    return detect_field_changes(read_feed(spark, data_dir), WATCHED_FIELDS)


def cross_portal_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vacancies listed on multiple portals under different URLs."""
    return find_cross_portal_duplicates(read_current_postings(spark, data_dir))


def link_posting_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster global keys that refer to the same vacancy, linked transitively by shared IDs and descriptions."""
    return cluster_postings(read_feed(spark, data_dir, heavy=True))
