"""Data quality queries that audit table completeness and per-portal feed volume."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.jobs.quality import (
    audit_tables,
    publish_quality_report,
    publish_sparsity_comparison,
)
from jobloom.operators.deliveries import daily_volume
from jobloom.operators.sparsity import compare_policies, daily_sparsity, rank_columns
from jobloom.schema import POSTING_COLUMNS
from jobloom.sources.master_csv import read_master_records
from jobloom.sources.scratch import checkpoint
from jobloom.sources.tables import read_feed, table_location
from jobloom.sources.warehouse import Warehouse


def _read_master_if_present(spark: SparkSession, data_dir: str) -> DataFrame | None:
    return (
        read_master_records(spark, data_dir)
        if table_location(spark, data_dir, "master_records").exists()
        else None
    )


def quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the completeness report for the portal tables and the master CSV, and return its summary."""
    report = publish_quality_report(
        Warehouse(spark, out_dir, data_dir), _read_master_if_present(spark, data_dir)
    )
    return report.read("summary").drop("it_rows")


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in the portal tables and the master CSV, ranking the sparsest first."""
    return rank_columns(
        audit_tables(
            Warehouse(spark, seed_dir=data_dir),
            _read_master_if_present(spark, data_dir),
        )
    )


def sparsity_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the portal tables' sparsity under the narrow placeholder policy."""
    return publish_sparsity_comparison(Warehouse(spark, out_dir, data_dir)).read()


def placeholder_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per feed column under each placeholder policy, to show discrepancies between jobs."""
    return compare_policies(read_feed(spark, data_dir, heavy=True), POSTING_COLUMNS)


def sparsity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portal's daily missing-value rate. A spike suggests a broken parser."""
    return daily_sparsity(read_feed(spark, data_dir, heavy=True))


def row_drop_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each portal's daily row count with its prior-week baseline, and publish alerts for days below 50%."""
    daily_volume_df = checkpoint(daily_volume(read_feed(spark, data_dir)))
    Warehouse(spark, out_dir).table("reports/row_drop_alerts").publish(
        daily_volume_df.filter("alert")
    )
    return daily_volume_df
