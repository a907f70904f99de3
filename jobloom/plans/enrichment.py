"""Queries that classify postings, extract job attributes and audit the classifier."""

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.placeholders import clean_columns
from jobloom.jobs.backfill import backfill_portal
from jobloom.jobs.learning import publish_predicted_domains
from jobloom.operators.backfill import (
    needs_backfill,
    preview_backfill,
    with_taxonomy_columns,
)
from jobloom.operators.columns import union_all
from jobloom.operators.enrichment import (
    EXPERIENCE_COLUMNS,
    SALARY_COLUMNS,
    enrich,
    with_country,
    with_experience,
    with_salary,
    with_work_mode,
)
from jobloom.operators.market import label_drift
from jobloom.operators.sightings import parse_tax_confidence
from jobloom.operators.taxonomy import Taxonomy, role_text
from jobloom.portals import Portal
from jobloom.schema import LABEL_COLUMNS, TAXONOMY_COLUMNS
from jobloom.session import run_concurrently
from jobloom.sources.tables import (
    collect_lookup_rows,
    read_current_postings,
    read_feed,
    read_table,
)
from jobloom.sources.warehouse import Warehouse, read_stored


def _places(spark: SparkSession, data_dir: str) -> list[Row]:
    return collect_lookup_rows(read_table(spark, data_dir, "place_names"), "place_id")


def role_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sighting as IT or Non-IT, and assign three domain levels and a confidence score."""
    classified_df = Taxonomy.read(spark, data_dir).classify(
        read_feed(spark, data_dir, heavy=True), role_text()
    )
    return classified_df.select("feed_id", "role.*")


def it_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each sighting as IT by keyword match, total weight and title, and report whether the flags agree."""
    flagged_df = Taxonomy.read(spark, data_dir, with_rules=False).flag_it(
        read_feed(spark, data_dir, heavy=True)
    )
    flags_agree = (F.col("by_keyword") == F.col("by_weight")) & (
        F.col("by_weight") == F.col("by_title")
    )
    return flagged_df.select(
        "feed_id", "by_keyword", "by_weight", "by_title", flags_agree.alias("agree")
    )


def infer_work_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer hybrid, remote or on-site work from each sighting's text, and fill missing ``work_mode`` values."""
    return with_work_mode(read_feed(spark, data_dir, heavy=True)).select(
        "feed_id", "inferred_mode", "work_mode"
    )


def infer_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each sighting's country from place names in its location, and fill missing ``country`` values."""
    country_df = with_country(
        read_feed(spark, data_dir, heavy=True), _places(spark, data_dir)
    )
    return country_df.select("feed_id", "matched_place", "inferred_country", "country")


def parse_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the minimum and maximum years of required experience from each sighting."""
    return with_experience(read_feed(spark, data_dir, heavy=True)).select(
        "feed_id", *EXPERIENCE_COLUMNS
    )


def parse_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the salary range, currency and pay period from each sighting."""
    return with_salary(read_feed(spark, data_dir, heavy=True)).select(
        "feed_id", *SALARY_COLUMNS
    )


def enrich_postings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the analysis table: current postings with taxonomy, work mode, country, experience and salary."""
    postings_df = read_current_postings(spark, data_dir, heavy=True)
    enriched_df = enrich(
        postings_df, Taxonomy.read(spark, data_dir), _places(spark, data_dir)
    ).select(
        "global_key",
        "feed_id",
        *clean_columns("title", "company"),
        "scraped_at",
        *TAXONOMY_COLUMNS,
        "work_mode",
        "country",
        *EXPERIENCE_COLUMNS,
        *SALARY_COLUMNS,
    )
    return (
        Warehouse(spark, out_dir).table("enriched_postings").publish(enriched_df).read()
    )


def backfill_taxonomy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing taxonomy values in every portal table, and return each row's values and ``updated`` flag."""
    warehouse = Warehouse(spark, out_dir, data_dir)
    taxonomy = Taxonomy.read(spark, data_dir)

    def backfill(portal: Portal, stored_df: DataFrame) -> DataFrame:
        backfill_portal(warehouse, portal, taxonomy)
        before_df = with_taxonomy_columns(stored_df)
        flags_df = before_df.select(
            "row_no", needs_backfill(before_df).alias("updated")
        )
        after_df = with_taxonomy_columns(warehouse.read_portal(portal)).join(
            flags_df, "row_no"
        )
        confidence = parse_tax_confidence(after_df).alias("tax_confidence")
        return after_df.select(
            F.lit(portal.name).alias("portal"),
            "row_no",
            *LABEL_COLUMNS,
            confidence,
            "updated",
        )

    return union_all(
        run_concurrently(
            spark,
            [partial(backfill, *item) for item in warehouse.read_portals().items()],
        )
    )


def backfill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the backfill, reporting its effect on each portal's label columns without writing anything."""
    taxonomy = Taxonomy.read(spark, data_dir)
    return union_all(
        preview_backfill(stored_df, taxonomy).select(
            F.lit(portal.name).alias("portal"), "*"
        )
        for portal, stored_df in read_stored(spark, data_dir).items()
    )


def taxonomy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored domains with those the current rules assign, to assess a reclassification before running it."""
    return label_drift(
        read_current_postings(spark, data_dir, heavy=True),
        Taxonomy.read(spark, data_dir),
    )


def term_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each keyword's matching postings and substring-only matches, to find unused or overly broad keywords."""
    taxonomy = Taxonomy.read(spark, data_dir, with_rules=False)
    usage_df = taxonomy.count_hits(read_current_postings(spark, data_dir, heavy=True))
    terms_df = read_table(spark, data_dir, "role_terms").select(
        "term_id", "term_list", "domain_l1", "term"
    )
    return terms_df.join(usage_df, "term_id", "left").fillna(
        0, ["postings", "inside_word_only"]
    )


def learned_domain_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on labelled postings, keeping a holdout set for validation, and predict domains for all postings."""
    postings_df = read_current_postings(spark, data_dir, heavy=True)
    return publish_predicted_domains(Warehouse(spark, out_dir), postings_df).read()
