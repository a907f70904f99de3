"""Queries that validate the feed and ingest its rows into the portal tables."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.identity import portal_key
from jobloom.jobs.cycle import run_cycle
from jobloom.jobs.exports import export_lines
from jobloom.jobs.ingest import ingest_feed, read_ingested
from jobloom.jobs.master import MASTER
from jobloom.operators.cleaning import tidy_feed
from jobloom.operators.columns import union_all
from jobloom.operators.deliveries import compare_keys, find_feed_issues, latest_keys
from jobloom.operators.taxonomy import Taxonomy
from jobloom.operators.upsert import filled_cells
from jobloom.portals import CEDAR, PORTALS, Portal, select_portals
from jobloom.schema import POSTING_COLUMNS
from jobloom.sources.tables import read_delivered_feed, read_feed
from jobloom.sources.warehouse import Warehouse, read_stored

# Columns whose values can change while a posting is listed.
CHANGING_COLUMNS = (
    "title",
    "posted_date",
    "num_applicants",
    "work_mode",
    "compensation",
)


def collection_cycle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, portal: str = "all"
) -> DataFrame:
    """Run one full collection cycle over the feed, and return metrics for each portal table and the master."""
    portals = select_portals(portal)
    feed_df = read_delivered_feed(spark, data_dir, portals)
    report_df = run_cycle(
        Warehouse(spark, out_dir, data_dir),
        feed_df,
        Taxonomy.read(spark, data_dir),
        portals,
    ).read()
    count_columns = (
        "rows_before",
        "rows_in",
        "rows_rejected",
        "keys_inserted",
        "rows_after",
        "rows_backfilled",
    )
    portal_sparsity = F.when(F.col("dataset") != MASTER, F.col("core_sparsity"))
    return report_df.select(
        "dataset", *count_columns, portal_sparsity.alias("core_sparsity")
    )


def _upsert_and_read(warehouse: Warehouse, portals: Sequence[Portal]) -> DataFrame:
    reports = ingest_feed(
        warehouse,
        read_delivered_feed(warehouse.spark, warehouse.seed_dir, portals),
        portals,
    )
    return read_ingested(
        warehouse, {portal: report.first_new_row for portal, report in reports.items()}
    )


def ingest_feed_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed: insert new keys, fill missing values where the portal allows, and keep the latest timestamp."""
    return _upsert_and_read(Warehouse(spark, out_dir, data_dir), PORTALS)


def upsert_fill_blanks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed, filling missing values in all columns of every portal table, and count the cells it supplied."""
    warehouse = Warehouse(spark, out_dir, data_dir)
    baseline_dfs = [
        filled_cells(stored_df, portal.key).withColumn("portal", F.lit(portal.name))
        for portal, stored_df in warehouse.read_portals().items()
    ]
    merged_df = _upsert_and_read(
        warehouse, [replace(portal, update_columns=None) for portal in PORTALS]
    )
    non_null_count = sum(
        F.col(name).isNotNull().cast("int")
        for name in POSTING_COLUMNS
        if name != "scraped_at"
    )
    if not baseline_dfs:
        return merged_df.withColumn("cells_from_feed", non_null_count)
    joined_df = merged_df.join(
        union_all(baseline_dfs), ["portal", "portal_key"], "left"
    )
    return joined_df.withColumn(
        "cells_from_feed", non_null_count - F.zeroifnull("filled_cells")
    ).drop("filled_cells")


def upsert_overwrite(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    update_columns: Sequence[str] = CHANGING_COLUMNS,
) -> DataFrame:
    """Upsert cedar's rows, overwriting ``update_columns`` with the last non-missing value delivered."""
    portal = replace(CEDAR, update_columns=tuple(update_columns), overwrite=True)
    merged_df = _upsert_and_read(Warehouse(spark, out_dir, data_dir), [portal])
    return merged_df.select(
        "job_id",
        *CHANGING_COLUMNS,
        "company",
        "location",
        "skills",
        "scraped_at",
        "inserted"
    )


def clean_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the feed as a cleaned, typed table with duplicate deliveries removed."""
    cleaned_df = tidy_feed(read_feed(spark, data_dir, heavy=True))
    return Warehouse(spark, out_dir).table("clean_feed").publish(cleaned_df).read()


def validate_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish full feed rows to ``accepted`` and ``quarantined`` partitions, and return the data quality issues."""
    feed_df = read_delivered_feed(spark, data_dir)
    validation_status = F.when(portal_key().isNull(), "quarantined").otherwise(
        "accepted"
    )
    draft = Warehouse(spark, out_dir).table("validated_feed").draft()
    draft.write(feed_df.withColumn("verdict", validation_status), folders=["verdict"])
    return find_feed_issues(draft.commit().read())


def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify keys as new, existing or stored-only before an upsert."""
    return compare_keys(read_stored(spark, data_dir), read_feed(spark, data_dir))


def latest_key_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the keys from each portal's latest cycle in arrival order, and export them as text."""
    keys_df = latest_keys(read_feed(spark, data_dir))
    export_lines(
        Warehouse(spark, out_dir).table("latest_keys"),
        keys_df,
        "portal_key",
        ["line_no"],
    )
    return keys_df
